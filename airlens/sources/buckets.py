"""Spark bucketing for day-partitioned tables, so a merge shuffles only the incoming batch and not the target table.

Rows are bucketed by location and by their timestamp's offset within the hour. An hourly series therefore stays in one
bucket, while a higher-frequency series is distributed across buckets: no bucket key has more than 24 rows per day.

Spark only supports bucketing through its catalog, so the directory is registered as an external table for the duration
of each scan or write. All other readers see plain Parquet.
"""

import math
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, unix_micros

from airlens.functions.times import MICROS_PER_HOUR
from airlens.schemas import DAY_PARTITION_COLUMN, TableSpec
from airlens.session import temporarily
from airlens.sources.files import Location, JsonStateFile, unique_attempt_options

# Bucket count applied on each full table write. Defaults to one bucket per two cores, or more if the row
# count of the largest day partition requires it.
BUCKETS_SETTING = "spark.airlens.goldBuckets"

# Column holding the bucket ID of a location's on-the-hour rows.
HOME_BUCKET = "_home_bucket"
_MICROS_PAST_HOUR = "micros_past_hour"
_BUCKET_COUNT_FILE = "_buckets"
_BUCKET_OR_HIDDEN_FILE = re.compile(r"[._].*|.*_\d{5,}\..*")
# Above this many cores per bucket, a shuffle that uses all cores is faster than a bucketed scan.
_CORES_PER_BUCKET = 8
# Target rows per bucket per day, limited because one task sorts its bucket across all merged days.
_DAY_ROWS_PER_BUCKET = 25_000
_MAX_BUCKETS = 4096
# A merge falls back to a shuffle if a task would read more than this many bytes from storage.
_BYTES_PER_TASK = 48 * 2**20
# Row limit for a task that processes complete series and therefore holds its bucket across all days.
_ROWS_PER_TASK = 1_200_000


@dataclass(frozen=True)
class Buckets:
    """A bucketing layout that splits each day partition of a table into ``count`` buckets."""

    spark: SparkSession
    spec: TableSpec
    count: int

    @staticmethod
    def wanted(
        spark: SparkSession, spec: TableSpec, max_rows_per_day: int = 0
    ) -> "Buckets | None":
        """Return the layout for a full table write, sized for ``max_rows_per_day``, or None for an unbucketed spec."""
        count_by_size = min(
            math.ceil(max_rows_per_day / _DAY_ROWS_PER_BUCKET), _MAX_BUCKETS
        )
        default = max(2, spark.sparkContext.defaultParallelism // 2, count_by_size)
        return (
            Buckets(spark, spec, int(spark.conf.get(BUCKETS_SETTING, str(default))))
            if spec.bucketed_by
            else None
        )

    @staticmethod
    def found(
        spark: SparkSession, spec: TableSpec, folder: Location
    ) -> "Buckets | None":
        """Return the existing layout of ``folder``, or None if it is not bucketed."""
        num_buckets = (
            spec.bucketed_by and JsonStateFile(folder / _BUCKET_COUNT_FILE).read()
        )
        return Buckets(spark, spec, num_buckets) if num_buckets else None

    @property
    def join_key(self) -> tuple[str, ...]:
        """The table's natural key plus the derived column required for a bucketed join."""
        return (*self.spec.key, _MICROS_PAST_HOUR)

    def with_bucket_columns(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _MICROS_PAST_HOUR, pmod(unix_micros(self.spec.day_column), MICROS_PER_HOUR)
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by day partition and bucket to reduce the number of output files."""
        bucket_id = pmod(F.hash(self.spec.bucketed_by, _MICROS_PAST_HOUR), self.count)
        return (
            self.with_bucket_columns(df)
            .withColumn("_bucket", bucket_id)
            .hint("rebalance", DAY_PARTITION_COLUMN, "_bucket")
        )

    def can_hold_series(self, df: DataFrame) -> bool:
        """Return whether :meth:`by_series` would produce reasonably sized tasks and few output files.

        Each row that is not on the hour may require its own file.
        """
        count_exprs = "count(*)", f"count_if({_MICROS_PAST_HOUR} > 0)"
        row_count, off_hour_count = (
            self.with_bucket_columns(df).selectExpr(*count_exprs).first()
        )
        return (
            self._is_wide_enough()
            and row_count <= self.count * _ROWS_PER_TASK
            and off_hour_count <= self.count
        )

    def by_series(self, df: DataFrame) -> DataFrame:
        """Add each location's ``HOME_BUCKET`` and repartition by it, with one partition per bucket."""
        bucket_id = pmod(
            F.hash(self.spec.bucketed_by, lit(0).cast("bigint")), self.count
        )
        return df.withColumn(HOME_BUCKET, bucket_id).repartitionById(
            self.count, HOME_BUCKET
        )

    def write(
        self, df: DataFrame, folder: Location, overwrite: str | None = None
    ) -> None:
        """Append ``df``, or ``overwrite`` the full table (``static``) or only the affected partitions (``dynamic``)."""
        output_df = self.with_bucket_columns(df).selectExpr(
            *self.spec.columns, _MICROS_PAST_HOUR, DAY_PARTITION_COLUMN
        )
        with self._catalogued(
            folder,
            partitionOverwriteMode=overwrite or "static",
            **unique_attempt_options(),
        ) as table_name:
            output_df.write.insertInto(table_name, overwrite=overwrite is not None)
        if overwrite == "static":
            JsonStateFile(folder / _BUCKET_COUNT_FILE).write(self.count)

    def is_worth_scanning(self, folder: Location, days: Sequence[date]) -> bool:
        """Return whether a bucketed scan of ``days`` has enough parallelism, small tasks and only bucketed files."""
        day_dirs = [
            folder / f"{DAY_PARTITION_COLUMN}={day}"
            for day in days
            if folder.has(f"{DAY_PARTITION_COLUMN}={day}")
        ]
        file_names = (name for day_dir in day_dirs for name in day_dir.names())
        is_small_enough = (
            sum(day_dir.size() for day_dir in day_dirs) <= self.count * _BYTES_PER_TASK
        )
        return (
            self._is_wide_enough()
            and is_small_enough
            and all(map(_BUCKET_OR_HIDDEN_FILE.fullmatch, file_names))
        )

    @contextmanager
    def scan(self, folder: Location, days: Sequence[date]) -> Iterator[DataFrame]:
        """Yield a bucketed scan of ``days``. Within the context, a join on :attr:`join_key` does not shuffle it."""
        partitions = [
            f"PARTITION ({DAY_PARTITION_COLUMN} = '{day}')"
            for day in days
            if folder.has(f"{DAY_PARTITION_COLUMN}={day}")
        ]
        allow_partial_keys = temporarily(
            self.spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
        )
        with self._catalogued(folder) as table_name, allow_partial_keys:
            if partitions:
                self.spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partitions)}")
            yield self.spark.table(table_name).filter(
                col(DAY_PARTITION_COLUMN).isin(list(days))
            ).drop(DAY_PARTITION_COLUMN)

    def _is_wide_enough(self) -> bool:
        return (
            self.count * _CORES_PER_BUCKET >= self.spark.sparkContext.defaultParallelism
        )

    @contextmanager
    def _catalogued(self, folder: Location, **options: str) -> Iterator[str]:
        """Register ``folder`` as an external table and yield its name. Dropping it on exit leaves the files intact."""
        table_name = f"airlens_{uuid.uuid4().hex}"
        spec = self.spec
        options |= {**spec.parquet_options, "path": folder.qualified().uri}
        self.spark.sql(
            f"""CREATE TABLE {table_name} ({spec.ddl}, {_MICROS_PAST_HOUR} bigint, {DAY_PARTITION_COLUMN} date) USING parquet
                OPTIONS ({", ".join(f"{_quote_sql_string(option)} {_quote_sql_string(value)}" for option, value in options.items())})
                PARTITIONED BY ({DAY_PARTITION_COLUMN})
                CLUSTERED BY ({spec.bucketed_by}, {_MICROS_PAST_HOUR}) SORTED BY ({", ".join(spec.key)})
                INTO {self.count} BUCKETS"""
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
