"""The warehouse tables of one deployment, stored under a single root directory."""

from functools import cached_property
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from airlens import schemas
from airlens.schemas import TableSpec
from airlens.session import new_scratch_path
from airlens.sources.files import Location
from airlens.sources.tables import ParquetTable, table_path

DEFAULT_GOLD_TABLE = "air_pollution_gold"


class Warehouse:
    """The tables maintained by jobs. A table that has never been written reads as empty.

    If ``initial_dir`` is given, each table is seeded from ``{initial_dir}/{name}.parquet`` when it exists.
    The seed data is copied on first write, and the original is never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gold_table: str = DEFAULT_GOLD_TABLE,
        initial_dir: str | None = None,
    ):
        if not gold_table.isidentifier():
            raise ValueError(f"Not a plain table name: {gold_table!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.gold_table = gold_table
        self._initial = Location.at(spark, initial_dir) if initial_dir else None
        if self._initial and not self._initial.exists():
            raise FileNotFoundError(f"No such data folder: {initial_dir}")

    @classmethod
    def working_copy(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """Create an isolated warehouse in the shared scratch directory, seeded from ``data_dir``."""
        return cls(spark, new_scratch_path(spark), initial_dir=data_dir)

    @cached_property
    def cities(self) -> ParquetTable:
        return self.table(schemas.CITIES)

    @cached_property
    def geocoding_cache(self) -> ParquetTable:
        return self.table(schemas.GEOCODING_CACHE)

    @cached_property
    def runs(self) -> ParquetTable:
        return self.table(schemas.ETL_RUNS)

    @cached_property
    def run_events(self) -> ParquetTable:
        return self.table(schemas.RUN_STATUS_EVENTS)

    @cached_property
    def raw_responses(self) -> ParquetTable:
        return self.table(schemas.RAW_RESPONSES)

    @cached_property
    def gold(self) -> ParquetTable:
        return self.table(schemas.GOLD)

    def create_tables(self) -> None:
        """Create any missing tables other than gold so that external tools can find them."""
        for table in (
            self.cities,
            self.geocoding_cache,
            self.runs,
            self.run_events,
            self.raw_responses,
        ):
            if not table.exists():
                table.overwrite(table.read())

    def table(self, spec: TableSpec) -> ParquetTable:
        """Return the table for ``spec``, including specs declared by individual jobs or streams."""
        has_seed_data = self._initial and self._initial.has(f"{spec.name}.parquet")

        def get_referenced_ids() -> list[DataFrame]:
            # Reusing a deleted row's id would link its orphaned child rows to the new row.
            foreign_keys = [
                fk
                for fk in schemas.STORED_FOREIGN_KEYS
                if (fk.parent, fk.parent_column) == (spec, "id")
            ]
            return [
                self.table(fk.child).read().selectExpr(f"{fk.column} AS id")
                for fk in foreign_keys
            ]

        return ParquetTable(
            self.spark,
            spec,
            self.folder(self.gold_table if spec == schemas.GOLD else spec.name),
            initial_path=table_path(self._initial.uri, spec) if has_seed_data else None,
            ids_in_use=get_referenced_ids,
        )

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def load_folder(self, name: str, load_id: str) -> str:
        """Return the partition path under ``name`` for one run or micro-batch."""
        return self.folder(f"{name}/load={quote(load_id, safe='')}")

    def quarantine(self, df: DataFrame, category: str, load_id: str) -> None:
        """Write a load's rejected rows to quarantine. Rerunning the load overwrites them."""
        df.write.mode("overwrite").parquet(
            self.load_folder(f"rejects/{category}", load_id)
        )

    def rejects(self, category: str) -> DataFrame:
        """Read all quarantined rows in a category, with the ``load`` that rejected them."""
        return self.spark.read.option("mergeSchema", "true").parquet(
            self.folder(f"rejects/{category}")
        )
