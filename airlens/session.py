"""Spark session setup and helpers for materializing intermediate results in a shared directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Performance tuning only; none of these settings affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT_BYTES = 16 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("airlens").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="airlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{get_shared_dir(spark)}/airlens-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def written_out(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpoint`, but as Parquet so Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate. Iterative self-joins square that estimate at every
    step, until computing it takes longer than the job itself.
    """
    scratch_path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


def write_with_metrics[T](
    rows: DataFrame, write: Callable[[DataFrame], T], *aggregates: Column
) -> tuple[T, list]:
    """Call ``write`` on ``rows`` and return its result and the ``aggregates``, observed without an extra job.

    ``write`` must write all rows exactly once and without shuffling them first, because Spark only avoids
    double-counting retried tasks in a job's final stage. Aggregates are merged on the driver, so each must stay small.
    """
    observation = Observation()
    names = [f"figure_{index}" for index in range(len(aggregates))]
    result = write(
        rows.observe(
            observation, *(agg.alias(name) for agg, name in zip(aggregates, names))
        )
    )
    metrics = observation.get
    return result, [metrics[name] for name in names]


@contextmanager
def temporarily(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark SQL setting within the context and restore it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the input split size within the context, for tasks that sort or group all the rows they read.

    Hourly rows take about fifteen times their Parquet size in memory, so a default-sized split expands to gigabytes.
    """
    split_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(_SPLIT_SETTING)
    )
    return temporarily(spark, _SPLIT_SETTING, str(min(split_bytes, _SMALL_SPLIT_BYTES)))


def spread(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a scan or checkpoint ahead of expensive per-row work if it has fewer partitions than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
