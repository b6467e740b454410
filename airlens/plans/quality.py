"""Data quality checks and cleanup queries for the stored tables and feeds."""

from pyspark.sql import DataFrame, SparkSession

from airlens import schemas
from airlens.jobs.retention import purge
from airlens.operators import quality
from airlens.operators.selection import union_all
from airlens.sources.tables import read_table, read_tables
from airlens.sources.warehouse import Warehouse

KEYED_TABLES = (
    schemas.CITIES,
    schemas.GEOCODING_CACHE,
    schemas.ETL_RUNS,
    schemas.RAW_RESPONSES,
    schemas.OBSERVATIONS,
    schemas.BATCH_ROWS,
    schemas.HISTORY_RESPONSES,
    schemas.GEOCODE_RESPONSES,
)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate natural keys in each stored table and feed."""
    return union_all(
        quality.check_key(read_table(spark, data_dir, spec), spec.key).selectExpr(
            f"'{spec.name}' AS table_name", "*"
        )
        for spec in KEYED_TABLES
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for each foreign key."""

    def count_orphans(fk: schemas.ForeignKey) -> DataFrame:
        child, parent = read_tables(spark, data_dir, fk.child, fk.parent)
        orphan_counts = quality.check_reference(
            child, fk.column, parent, fk.parent_column
        )
        return orphan_counts.selectExpr(
            f"'{fk.child.name}' AS table_name", f"'{fk.column}' AS column_name", "*"
        )

    return union_all(
        map(count_orphans, schemas.STORED_FOREIGN_KEYS + schemas.EXPORT_FOREIGN_KEYS)
    )


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exported values in each column that violate the gold table's not-null and range constraints."""
    return quality.check_columns(read_table(spark, data_dir, schemas.BATCH_ROWS))


def export_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the exports with the stored gold table for each location."""
    return quality.reconcile(
        *read_tables(spark, data_dir, schemas.BATCH_ROWS, schemas.OBSERVATIONS)
    )


def gold_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each gold row against its source payload and flag rows that missed a later correction."""
    return quality.audit_lineage(
        *read_tables(spark, data_dir, schemas.OBSERVATIONS, schemas.RAW_RESPONSES)
    )


def cutover_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine cutover checks and return the value and pass/fail result of each."""
    specs = (
        schemas.CITIES,
        schemas.ETL_RUNS,
        schemas.RUN_STATUS_EVENTS,
        schemas.RAW_RESPONSES,
        schemas.OBSERVATIONS,
    )
    return quality.verify_cutover(*read_tables(spark, data_dir, *specs))


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the purge requests and list every deleted or unlinked row."""
    return purge(
        Warehouse.working_copy(spark, data_dir),
        read_table(spark, data_dir, schemas.PURGE_REQUESTS),
    )
