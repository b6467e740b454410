"""Landing zone I/O for the provider's API responses, delivered as JSON Lines files by an upstream client."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline

from airlens.schemas import TableSpec
from airlens.session import get_shuffle_partitions
from airlens.sources.files import Location
from airlens.sources.warehouse import Warehouse

# Spark's default format truncates timestamps to milliseconds, which could change the order of responses.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_BYTES_PER_TASK = 256 * 2**20
UNREADABLE_COLUMN = "unreadable_line"
_LINES = TableSpec("lines", {"value": "string"}, key=())


def write_landing_responses(responses: DataFrame, landing_dir: str) -> str:
    """Append archived responses to a landing directory so jobs can replay them."""
    responses.write.mode("append").json(landing_dir, timestampFormat=_TIMESTAMP_FORMAT)
    return landing_dir


def parse_responses(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse each non-blank line in ``value`` with the feed's schema, keeping invalid lines in ``unreadable_line``."""
    parsed = from_json(
        "value",
        f"{spec.ddl}, {UNREADABLE_COLUMN} string",
        {"columnNameOfCorruptRecord": UNREADABLE_COLUMN},
    )
    # The inline generator prevents downstream filters from re-parsing the line for each column they reference.
    responses = lines.filter(col("value").rlike(r"\S")).select(
        "value", inline(array(parsed))
    )
    is_valid = f"{UNREADABLE_COLUMN} IS NULL AND response_id IS NOT NULL AND fetched_at IS NOT NULL"
    return responses.selectExpr(
        *spec.columns, f"if({is_valid}, NULL, value) AS {UNREADABLE_COLUMN}"
    )


def read_landing_responses(
    spark: SparkSession, landing_dir: str, spec: TableSpec
) -> DataFrame:
    """Read a landing directory as a batch and parse it with :func:`parse_responses`."""
    return parse_responses(spark.read.text(landing_dir), spec)


def stream_landing_responses(
    spark: SparkSession,
    landing_dir: str,
    spec: TableSpec,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read a landing directory as a stream and parse it with :func:`parse_responses`."""
    return parse_responses(
        stream_files(spark, landing_dir, _LINES, "text", bytes_per_trigger), spec
    )


def filter_readable_responses(
    warehouse: Warehouse, responses: DataFrame, spec: TableSpec, load_id: str
) -> DataFrame:
    """Return the successfully parsed responses and quarantine any invalid lines under ``unreadable_{feed}``."""
    if UNREADABLE_COLUMN not in responses.columns:
        return responses
    warehouse.quarantine(
        responses.select(UNREADABLE_COLUMN).dropna(), f"unreadable_{spec.name}", load_id
    )
    return responses.filter(col(UNREADABLE_COLUMN).isNull()).drop(UNREADABLE_COLUMN)


def ingest_landing_responses(
    warehouse: Warehouse, landing_dir: str, spec: TableSpec, load_id: str
) -> DataFrame:
    """Read a landing directory and apply :func:`filter_readable_responses`."""
    return filter_readable_responses(
        warehouse,
        read_landing_responses(warehouse.spark, landing_dir, spec),
        spec,
        load_id,
    )


def stream_files(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    file_format: str = "parquet",
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read a directory or a single file as a stream with an explicit schema.

    The default micro-batch size is proportional to the number of shuffle partitions, so it scales with the cluster.
    """
    bytes_per_trigger = bytes_per_trigger or _BYTES_PER_TASK * get_shuffle_partitions(
        spark
    )
    if not Location.at(spark, path).exists():
        raise FileNotFoundError(f"There is nothing to follow at {path}")
    reader = spark.readStream.schema(spec.ddl).format(file_format)
    reader = reader.options(
        maxBytesPerTrigger=bytes_per_trigger, recursiveFileLookup=True
    )
    # The streaming file source requires a directory unless the path is a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.load(f"{parent}{separator}{{{name}}}")
