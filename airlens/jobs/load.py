"""The load stage: merging rows into the gold table, and publishing a batch to its targets."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    sort_array,
    when,
)

from airlens.functions.times import as_utc, format_run_id, utc_day
from airlens.jobs.rebuild import MergeChanges, merge_and_rescore
from airlens.jobs.settings import Targets
from airlens.operators import conform
from airlens.operators.merge import IDENTITY_COLUMNS
from airlens.operators.quality import check_key
from airlens.operators.selection import keep_max_per_key, union_all
from airlens.operators.transform import risk_columns, with_risk
from airlens.schemas import BATCH_COLUMNS, EXPORT_ORDER, GOLD_KEY, MEASURES
from airlens.session import checkpoint, use_small_splits
from airlens.sources.database import Database
from airlens.sources.exports import export_parquet, object_path
from airlens.sources.warehouse import Warehouse


class NoPublishTargetError(ValueError):
    """Raised when all publish targets are disabled."""


class GoldLoadResult(NamedTuple):
    """Result of a merge into gold: the affected ``keys`` and ``days``, the load time, and the last id assigned before it.

    ``changes`` is set only if the merge also rescored rows.
    """

    keys: DataFrame
    days: Sequence[date]
    loaded_at: datetime
    last_id_before: int
    changes: MergeChanges | None = None

    def with_action(
        self, gold_df: DataFrame, is_load_time_unique: bool = True
    ) -> DataFrame:
        """Add an ``action`` column showing whether this load ``inserted``, ``updated`` or ``kept`` each gold row.

        Ids and timestamps are sufficient unless an earlier load had the same timestamp, which requires a join on the keys.
        """
        if is_load_time_unique:
            flagged_df = gold_df.withColumn(
                "_loaded", col("updated_at") == self.loaded_at
            )
        else:
            flagged_df = gold_df.join(
                self.keys.withColumn("_loaded", lit(True)), list(GOLD_KEY), "left"
            )
        action_sql = f"CASE WHEN id > {self.last_id_before} THEN 'inserted' WHEN _loaded THEN 'updated' ELSE 'kept' END"
        return flagged_df.withColumn("action", expr(action_sql)).drop("_loaded")


class Destination(NamedTuple):
    """A published output: its target type, its ``location`` relative to the root, and a function to read it back."""

    target: str
    location: str
    read: Callable[[], DataFrame]


class PublishResult(NamedTuple):
    """The row count and destinations of a publish. ``gold_load`` is None if the table target was disabled."""

    rows: int
    destinations: list[Destination]
    gold_load: GoldLoadResult | None


def conform_exports(
    warehouse: Warehouse, exports_df: DataFrame, load_id: str
) -> DataFrame:
    """Cast exported rows to the gold types without merging them, and return each with its ``problem``.

    Valid rows are written to ``conformed_rows``. Invalid rows are quarantined unchanged.
    """
    validated_df = conform.with_validation_error(exports_df).distinct()
    accepted_df = conform.to_gold_types(conform.filter_accepted_rows(validated_df))
    output_path = warehouse.load_folder("conformed_rows", load_id)
    # To deduplicate before the shuffle, each task holds every distinct row it reads, so keep splits small.
    with use_small_splits(exports_df.sparkSession):
        rejected_df = checkpoint(conform.filter_rejected_rows(validated_df))
        export_parquet(accepted_df, output_path)
    warehouse.quarantine(rejected_df, "exported_rows", load_id)
    conformed_df = warehouse.spark.read.schema(accepted_df.schema).parquet(output_path)
    return conformed_df.unionByName(
        conform.to_gold_types(rejected_df), allowMissingColumns=True
    )


def merge_exports(
    warehouse: Warehouse,
    exports_df: DataFrame,
    loaded_at: datetime | None = None,
    measures: Sequence[str] = MEASURES,
    rescore: bool = False,
    load_id: str | None = None,
) -> GoldLoadResult:
    """Upsert exported rows into gold, writing the ``measures`` present in the input.

    Invalid rows are quarantined in ``exported_rows`` under ``load_id``, which defaults to the load time. Valid rows
    are deduplicated to the latest export per key. Category and risk score are recomputed for each merged row. With
    ``rescore``, the same write also updates the rolling means of the merged rows and the 23 rows after each.
    """
    loaded_at = as_utc(loaded_at)
    gold = warehouse.gold
    deduplicated_df = _validate_and_deduplicate(exports_df, measures)
    last_id_before = gold.last_id()
    with use_small_splits(exports_df.sparkSession):
        deduplicated_df, (days,) = gold.with_new_ids_and_figures(
            deduplicated_df, _collect_valid_days()
        )
    accepted_df = _with_audit_timestamps(
        _quarantine_rejected_rows(
            warehouse,
            deduplicated_df,
            "exported_rows",
            load_id or format_run_id(loaded_at),
        ),
        loaded_at,
    )
    result = GoldLoadResult(
        accepted_df.select(*GOLD_KEY), days, loaded_at, last_id_before
    )
    if rescore:
        return result._replace(changes=merge_and_rescore(warehouse, accepted_df))
    gold.upsert(accepted_df, days, risk_columns())
    return result


def merge_exports_into_database(
    warehouse: Warehouse,
    database: Database,
    exports_df: DataFrame,
    loaded_at: datetime | None = None,
    measures: Sequence[str] = MEASURES,
) -> None:
    """Upsert like :func:`merge_exports`, but into an existing gold table in ``database`` and in one transaction."""
    loaded_at = as_utc(loaded_at)
    deduplicated_df = checkpoint(_validate_and_deduplicate(exports_df, measures))
    accepted_df = _quarantine_rejected_rows(
        warehouse, deduplicated_df, "exported_rows", format_run_id(loaded_at)
    ).drop(*EXPORT_ORDER)
    # The risk score also depends on stored measures that are missing from the batch.
    missing_measures = [name for name in MEASURES if name not in accepted_df.columns]
    if missing_measures:
        existing_df = database.read(
            warehouse.spark, warehouse.gold_table, split_by="ts"
        )
        accepted_df = accepted_df.join(
            existing_df.select(*GOLD_KEY, *missing_measures), list(GOLD_KEY), "left"
        )
    _upsert_database(
        warehouse,
        database,
        conform.to_gold_types(with_risk(accepted_df).drop(*missing_measures)),
        loaded_at,
    )


def publish(
    warehouse: Warehouse,
    batch_df: DataFrame,
    targets: Targets,
    load_id: str,
    loaded_at: datetime | None = None,
    check_keys: bool = True,
) -> PublishResult:
    """Write a scored batch, unique per location and hour, to each enabled target in turn.

    The gold table and the database are upserted, and rows they cannot store are quarantined in
    ``scored_rows``. Each export contains the full batch and nothing else. Targets do not share a transaction,
    so rerun the publish after a partial failure. Callers that have already deduplicated the keys can disable
    ``check_keys`` to avoid a shuffle.
    """
    if not targets.any_enabled:
        raise NoPublishTargetError("No publish target is enabled")
    conform.require_columns(batch_df, [*conform.REQUIRED_COLUMNS, "aqi_category"])
    columns = [name for name in BATCH_COLUMNS if name in batch_df.columns]
    spark = warehouse.spark
    table_name = warehouse.gold_table
    gold = warehouse.gold
    loaded_at = as_utc(loaded_at)
    destinations, gold_load = [], None

    last_id_before = gold.last_id()
    validated_df = conform.with_validation_error(batch_df.select(*columns))
    validated_df, (row_count, days) = gold.with_new_ids_and_figures(
        validated_df, count("*"), _collect_valid_days()
    )
    accepted_df = _quarantine_rejected_rows(
        warehouse, validated_df, "scored_rows", load_id
    )
    if check_keys and (
        duplicate_count := check_key(accepted_df, GOLD_KEY).first().duplicate_keys
    ):
        raise ValueError(
            f"The batch has {duplicate_count} location-hours more than once"
        )

    if targets.table:
        gold.upsert(_with_audit_timestamps(accepted_df, loaded_at), days)
        gold_load = GoldLoadResult(
            accepted_df.select(*GOLD_KEY), days, loaded_at, last_id_before
        )
        destinations.append(Destination("table", table_name, gold.read))
    for target, root, template in (
        ("parquet", targets.parquet_dir, ""),
        ("object_store", targets.object_store_root, targets.object_path_template),
    ):
        if root:
            location = object_path(table_name, template)
            export_df = conform.to_export_types(validated_df.select(*columns))
            uri = f"{root.rstrip('/')}/{location}"
            export_parquet(export_df, uri)
            destinations.append(
                Destination(
                    target,
                    location,
                    partial(spark.read.schema(export_df.schema).parquet, uri),
                )
            )
    if targets.database:
        _upsert_database(warehouse, targets.database, accepted_df.drop("id"), loaded_at)
        destinations.append(
            Destination(
                "database",
                table_name,
                partial(targets.database.read, spark, table_name, "ts"),
            )
        )
    return PublishResult(row_count, destinations, gold_load)


def describe_destinations(result: PublishResult) -> DataFrame:
    """Read back each destination in write order and return its summary statistics."""
    return union_all(
        destination.read().agg(
            lit(position).alias("position"),
            lit(destination.target).alias("target"),
            lit(destination.location).alias("location"),
            lit(result.rows).cast("bigint").alias("rows_published"),
            count("*").alias("rows_stored"),
            count_distinct("geo_id").alias("locations_stored"),
            F.sum("pm2_5").cast("double").alias("pm2_5_sum"),
        )
        for position, destination in enumerate(result.destinations, start=1)
    )


def _validate_and_deduplicate(
    exports_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    conform.require_columns(exports_df, [*conform.REQUIRED_COLUMNS, *EXPORT_ORDER])
    validated_df = conform.with_validation_error(
        exports_df.drop(*[name for name in MEASURES if name not in measures])
    )
    # Give each rejected row its own deduplication key, so that one pass yields both the rejects and the latest valid rows.
    candidates_df = validated_df.withColumn(
        "_refused", expr("if(problem IS NULL, NULL, row_id)")
    )
    return keep_max_per_key(
        candidates_df, [*GOLD_KEY, "_refused"], EXPORT_ORDER
    ).select(*validated_df.columns)


def _quarantine_rejected_rows(
    warehouse: Warehouse, validated_df: DataFrame, reject_type: str, load_id: str
) -> DataFrame:
    warehouse.quarantine(
        conform.filter_rejected_rows(validated_df).drop("id"), reject_type, load_id
    )
    return conform.to_gold_types(conform.filter_accepted_rows(validated_df))


def _collect_valid_days() -> Column:
    return sort_array(collect_set(when(col("problem").isNull(), utc_day("ts"))))


def _with_audit_timestamps(df: DataFrame, loaded_at: datetime) -> DataFrame:
    return df.withColumns({"created_at": lit(loaded_at), "updated_at": lit(loaded_at)})


def _upsert_database(
    warehouse: Warehouse, database: Database, df: DataFrame, loaded_at: datetime
) -> None:
    """Upsert rows with candidate ids above the database's current maximum. Only inserted rows use the new id."""
    _, max_id = database.bounds(warehouse.spark, warehouse.gold_table, "id")
    id_offset = int(max_id or 0) - warehouse.gold.last_id()
    with_ids_df = warehouse.gold.with_new_ids(df).withColumn(
        "id", col("id") + id_offset
    )
    database.upsert(
        _with_audit_timestamps(with_ids_df, loaded_at),
        warehouse.gold_table,
        GOLD_KEY,
        keep=IDENTITY_COLUMNS,
    )
