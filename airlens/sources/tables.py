"""Parquet tables partitioned by UTC day and updated with built-in Spark writers."""

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, monotonically_increasing_id

from airlens.functions.times import utc_day
from airlens.operators.merge import upsert
from airlens.schemas import DAY_PARTITION_COLUMN, TableSpec
from airlens.session import checkpoint, write_with_metrics
from airlens.sources.buckets import HOME_BUCKET, Buckets
from airlens.sources.files import Location, TempDirectory, unique_attempt_options

log = logging.getLogger(__name__)

# The day partitions an operation applies to. None means the whole table.
Days = Sequence[date] | None

_READY, _APPLIED = "_READY", "_APPLIED"
# monotonically_increasing_id() stores the row number in the lower 33 bits and the partition id in the upper bits.
_ROW_BITS = 33
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with its declared schema."""
    return _scan(spark, spec, [table_path(data_dir, spec)])


def read_table_parallel(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning only if it is too small to use all cores."""
    df = read_table(spark, data_dir, spec)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        Location.at(spark, table_path(data_dir, spec)).size()
        < parallelism * _MIN_SPLIT_BYTES
    )
    return (
        df.repartition(parallelism, *spec.key)
        if is_small and len(df.inputFiles()) < parallelism
        else df
    )


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    return [read_table(spark, data_dir, spec) for spec in specs]


def table_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir.rstrip('/')}/{spec.name}.parquet"


class ParquetTable:
    """A single-writer table backed by a directory of Parquet files.

    Overwrites are first written in full to a staging directory next to the table, then copied into
    place. If a job is interrupted, either the existing data or the staged data is complete; readers
    use the complete version, and the next write finishes the copy.

    Until its first write, the table reads from ``initial_path``, which is never modified.
    ``ids_in_use`` returns DataFrames whose ``id`` values must not be allocated, even if absent from the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        initial_path: str | None = None,
        ids_in_use: Callable[[], list[DataFrame]] = list,
    ):
        self.spark = spark
        self.spec = spec
        self.path = path.rstrip("/")
        self._initial_path = initial_path
        self._ids_in_use = ids_in_use
        self._folder = Location.at(spark, self.path)
        self._staging = self._folder + ".staging"
        self._sequence = self._folder + ".last_id"

    def read(self, days: Days = None) -> DataFrame:
        """Read the table. If ``days`` is given, other partition directories are not listed."""
        staged_dir = self._unfinished_write()
        if staged_dir or self._folder.exists():
            return _scan(
                self.spark,
                self.spec,
                [folder.uri for folder in self._folders_holding(days, staged_dir)],
            )
        initial_df = _scan(
            self.spark, self.spec, [self._initial_path] if self._initial_path else []
        )
        return initial_df if days is None else initial_df.filter(self._is_on(days))

    def read_with_day(self) -> DataFrame:
        """Read all rows with the ``utc_day`` column, which filters can use for partition pruning."""
        if self._is_settled():
            return self.spark.read.schema(
                f"{self.spec.ddl}, {DAY_PARTITION_COLUMN} date"
            ).parquet(self.path)
        return self.read().withColumn(
            DAY_PARTITION_COLUMN, utc_day(self.spec.day_column)
        )

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return self._folder.exists() or self._unfinished_write() is not None

    def stored_days(self) -> list[date]:
        """Return the days that may contain rows, using partition directory names when available."""
        if not self._is_settled():
            return self.days_of(self.read())
        name_parts = (name.partition("=") for name in self._folder.names())
        return sorted(
            date.fromisoformat(day)
            for prefix, _, day in name_parts
            if prefix == DAY_PARTITION_COLUMN
        )

    def day_versions(self) -> dict[date, str]:
        """Map each of the :meth:`stored_days` to a version string that changes whenever its rows change."""
        days = self.stored_days()
        if not self._is_settled():
            return dict.fromkeys(days, uuid.uuid4().hex)
        return {
            day: (self._folder / name).signature()
            for day, name in zip(days, _partition_dir_names(days))
        }

    def leftovers(self) -> list["ParquetTable"]:
        """Return a table for each staged copy left behind by an interrupted write."""
        self._finish_stopped_write()
        names = (name for name in self._staging.names() if name.isalnum())
        return [
            ParquetTable(self.spark, self.spec, (self._staging / name).uri)
            for name in names
        ]

    def days_of(self, df: DataFrame) -> Days:
        """Return the day partitions ``df`` would be written to, or None if the table is unpartitioned."""
        if self.spec.day_column is None:
            return None
        return sorted(
            day
            for (day,) in df.select(utc_day(self.spec.day_column)).distinct().collect()
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. Their keys must not already exist in the table."""
        self._finish_stopped_write()
        df = df.selectExpr(*self.spec.columns)
        if self._folder.exists():
            buckets = self._buckets(is_whole=False)
            self._write(self._laid_out(df, buckets), self._folder, buckets)
        else:
            self.overwrite(self.read().unionByName(df))

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> Days:
        """Overwrite the days in ``incoming_df`` with ``merge_fn(existing_df, incoming_df)`` and return those days."""
        days = self.days_of(incoming_df)
        self.overwrite(merge_fn(self.read(days), incoming_df), days)
        return days

    def upsert(
        self,
        df: DataFrame,
        days: Days,
        derived_cols: Mapping[str, Column] | None = None,
        all_new: bool | None = None,
    ) -> None:
        """Upsert rows into the ``days`` partitions on the table key. Bucketed scans avoid shuffling existing rows.

        If ``all_new`` is true, the rows are only appended. If it is None, a partitioned table scans its existing keys
        once to find out. An interrupted append may leave partial data, which retrying the upsert completes.
        """
        self._finish_stopped_write()
        if days is not None and not days:
            return
        buckets = self._buckets(is_whole=False)
        use_buckets = bool(
            days and buckets and buckets.is_worth_scanning(self._folder, days)
        )
        join_key = buckets.join_key if use_buckets else self.spec.key
        keyed_df = buckets.with_bucket_columns(df) if use_buckets else df
        with (
            buckets.scan(self._folder, days)
            if use_buckets
            else nullcontext(self.read(days))
        ) as existing_df:
            if all_new is None and days and self._folder.exists():
                all_new = existing_df.join(
                    keyed_df, list(join_key), "left_semi"
                ).isEmpty()
            if all_new:
                self.append(
                    upsert(
                        _scan(self.spark, self.spec, []),
                        df,
                        self.spec.key,
                        derived_cols,
                    )
                )
            else:
                self._replace(
                    upsert(existing_df, keyed_df, join_key, derived_cols),
                    days,
                    is_laid_out=use_buckets,
                )

    def overwrite(self, df: DataFrame, days: Days = None) -> None:
        """Overwrite the ``days`` partitions with ``df``, which may be derived from this table."""
        self._replace(df, days, is_laid_out=False)

    def rewrite_series(
        self, transform_fn: Callable[[DataFrame, Sequence[str]], DataFrame]
    ) -> None:
        """Overwrite the table with ``transform_fn(df, partition_cols)``.

        The transform must partition its windows by ``partition_cols`` and location. If every series fits in one
        bucket, the windows and the file layout share a single shuffle. Otherwise ``partition_cols`` is empty.
        """
        df = self.read()
        buckets = self._buckets(is_whole=True)
        if buckets and buckets.can_hold_series(df):
            self._replace(
                transform_fn(buckets.by_series(df), [HOME_BUCKET]),
                None,
                is_laid_out=True,
            )
        else:
            self.overwrite(transform_fn(df, []))

    def with_new_ids(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` and assign each row an id this table has never allocated, without a shuffle."""
        return self.with_new_ids_and_figures(df)[0]

    def with_new_ids_and_figures(
        self, df: DataFrame, *aggregates: Column
    ) -> tuple[DataFrame, list]:
        """Like :meth:`with_new_ids`, but also return ``aggregates`` computed while writing the checkpoint."""
        indexed_df = df.withColumn("_serial", monotonically_increasing_id())
        partition_id = f"shiftright(_serial, {_ROW_BITS})"
        row_index = f"_serial % {2**_ROW_BITS}"
        bounds = [
            F.expr(f"coalesce(max({expr}) + 1, 0)")
            for expr in (partition_id, row_index)
        ]
        checkpoint_df, (stride, max_rows, *metrics) = write_with_metrics(
            indexed_df, checkpoint, *bounds, *aggregates
        )
        new_id = F.expr(
            f"{self.reserve_ids(stride * max_rows)}L + {row_index} * {stride} + {partition_id}"
        )
        return (
            checkpoint_df.withColumn(self.spec.id_column, new_id).drop("_serial"),
            metrics,
        )

    def reserve_ids(self, count: int) -> int:
        """Reserve ``count`` consecutive ids and return the first. As with a database sequence, gaps are possible."""
        last_id = self.last_id()
        self._sequence.write_text(f"{last_id + count}\n")
        return last_id + 1

    def last_id(self) -> int:
        """Return the highest allocated id, scanning the table only if the sequence file is missing or incomplete."""
        sequence_text = self._sequence.read_text() if self._sequence.exists() else ""
        if sequence_text.endswith("\n"):
            return int(sequence_text)
        ids_df = self.read().selectExpr(f"{self.spec.id_column} AS id")
        for used_ids_df in self._ids_in_use():
            ids_df = ids_df.unionByName(used_ids_df)
        max_id = ids_df.selectExpr("coalesce(max(id), 0)").first()[0]
        self._sequence.write_text(f"{max_id}\n")
        return max_id

    def _replace(self, df: DataFrame, days: Days, is_laid_out: bool) -> None:
        if days is not None and not days:
            return
        self._finish_stopped_write()
        is_first_write = not self._folder.exists()
        df = df.selectExpr(*self.spec.columns)
        if is_first_write and days is not None and self._initial_path:
            df = df.unionByName(self.read().filter(~self._is_on(days)))

        staged_dir = TempDirectory(self._staging)
        buckets = self._buckets(is_whole=is_first_write or days is None)
        self._write(
            self._typed(df) if is_laid_out else self._laid_out(df, buckets),
            staged_dir,
            buckets,
            "static",
        )
        if is_first_write:
            staged_dir.move_to(self._folder)
        else:
            marker_file = staged_dir / f"{_READY}.partial"
            marker_file.write_text(
                json.dumps(None if days is None else _partition_dir_names(days))
            )
            marker_file.move_to(staged_dir / _READY)
            self._apply(staged_dir)
            staged_dir.discard()

    def _is_settled(self) -> bool:
        return self._folder.exists() and self._unfinished_write() is None

    def _folders_holding(
        self, days: Days, staged_dir: Location | None
    ) -> list[Location]:
        replaced_partitions = _replaced_partitions(staged_dir) if staged_dir else []
        if replaced_partitions is None:
            root, replaced_partitions = staged_dir, []
        else:
            root = self._folder
        if days is not None:
            names = _partition_dir_names(days)
        elif replaced_partitions:
            names = sorted(
                {
                    *replaced_partitions,
                    *(n for n in root.names() if n.startswith(DAY_PARTITION_COLUMN)),
                }
            )
        else:
            return [root]
        partition_dirs = [
            (staged_dir if name in replaced_partitions else root) / name
            for name in names
        ]
        return [
            partition_dir for partition_dir in partition_dirs if partition_dir.exists()
        ]

    def _unfinished_write(self) -> Location | None:
        """Return the fully staged but unapplied directory. At most one exists, as each write applies it first."""
        staged_dirs = (self._staging / name for name in self._staging.names())
        return next(
            (
                folder
                for folder in staged_dirs
                if folder.has(_READY) and not folder.has(_APPLIED)
            ),
            None,
        )

    def _finish_stopped_write(self) -> None:
        if staged_dir := self._unfinished_write():
            self._apply(staged_dir)
            log.warning(
                "Finished a stopped write to %s; %s can go once this job ends",
                self.path,
                staged_dir.uri,
            )

    def _apply(self, staged_dir: Location) -> None:
        replaced_partitions = _replaced_partitions(staged_dir)
        df = self._typed(_scan(self.spark, self.spec, [staged_dir.uri]))
        is_whole = replaced_partitions is None
        buckets = Buckets.found(
            self.spark, self.spec, staged_dir if is_whole else self._folder
        )
        self._write(df, self._folder, buckets, "static" if is_whole else "dynamic")
        # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
        for partition in replaced_partitions or []:
            if self._folder.has(partition) and not staged_dir.has(partition):
                self.read([]).write.mode("overwrite").parquet(
                    f"{self.path}/{partition}"
                )
        (staged_dir / _READY).move_to(staged_dir / _APPLIED)

    def _is_on(self, days: Sequence[date]) -> Column:
        date_literals = ", ".join(f"DATE '{day}'" for day in days)
        return array_contains(
            F.expr(f"CAST(array({date_literals}) AS array<date>)"),
            utc_day(self.spec.day_column),
        )

    def _buckets(self, is_whole: bool) -> Buckets | None:
        """Return the bucket layout for a write. Only a full-table write may change the existing layout."""
        if not (is_whole and self.spec.bucketed_by):
            return Buckets.found(self.spark, self.spec, self._folder)
        daily_counts_df = self.read().groupBy(utc_day(self.spec.day_column)).count()
        return Buckets.wanted(
            self.spark,
            self.spec,
            max((count for _, count in daily_counts_df.collect()), default=0),
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        """Cast to the declared schema and add the day partition column if the table is partitioned."""
        df = df.selectExpr(
            *[
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.spec.columns.items()
            ]
        )
        return (
            df.withColumn(DAY_PARTITION_COLUMN, utc_day(self.spec.day_column))
            if self.spec.day_column
            else df
        )

    def _laid_out(self, df: DataFrame, buckets: Buckets | None) -> DataFrame:
        """Apply :meth:`_typed` and repartition so each day is written as evenly sized files sorted by key."""
        df = self._typed(df)
        if buckets:
            return buckets.gathered(df)
        if self.spec.day_column:
            return df.hint("rebalance", DAY_PARTITION_COLUMN).sortWithinPartitions(
                DAY_PARTITION_COLUMN, *self.spec.key
            )
        return df

    def _write(
        self,
        df: DataFrame,
        folder: Location,
        buckets: Buckets | None,
        overwrite: str | None = None,
    ) -> None:
        """Append, or ``overwrite`` the whole directory (``static``) or only the partitions in ``df`` (``dynamic``)."""
        if buckets:
            buckets.write(df, folder, overwrite)
        elif overwrite:
            self._writer(df).mode("overwrite").option(
                "partitionOverwriteMode", overwrite
            ).parquet(folder.uri)
        else:
            self._writer(df).mode("append").parquet(folder.uri)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.options(
            **self.spec.parquet_options, **unique_attempt_options()
        )
        return (
            writer.partitionBy(DAY_PARTITION_COLUMN) if self.spec.day_column else writer
        )


def _scan(spark: SparkSession, spec: TableSpec, paths: Sequence[str]) -> DataFrame:
    if paths:
        return spark.read.schema(spec.ddl).parquet(*paths).selectExpr(*spec.columns)
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in spec.columns.items()
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def _partition_dir_names(days: Sequence[date]) -> list[str]:
    return [f"{DAY_PARTITION_COLUMN}={day}" for day in days]


def _replaced_partitions(staged_dir: Location) -> list[str] | None:
    """Return the partition directories a staged write replaces, or None if it replaces the whole table."""
    return json.loads((staged_dir / _READY).read_text())
