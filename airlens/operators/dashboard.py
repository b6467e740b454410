"""Dashboard queries: the current snapshot, summary metrics, rankings and time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, desc, explode, expr, lit
from pyspark.sql.types import DecimalType, DoubleType, TimestampType

from airlens.functions.numbers import round_binary
from airlens.functions.text import location_label
from airlens.functions.times import format_iso_timestamp, parse_utc, utc_day
from airlens.operators.selection import (
    top_n_per_key,
    top_n_rows,
    keep_max_per_key,
    keep_min_per_key,
)
from airlens.operators.series import Series, number_rows
from airlens.schemas import DASHBOARD_COLUMNS, DAY_PARTITION_COLUMN
from airlens.session import checkpoint

# The metrics that can be charted and compared.
METRICS = ("aqi", "pm2_5", "pm10", "risk_score")
# Sort order of the location directory, also used as the tie-breaker in every ranking.
DIRECTORY_ORDER = ("city", "country_code", "geo_id")


def filter_valid_ts(df: DataFrame) -> DataFrame:
    """Drop rows without a valid ``ts``, first parsing non-timestamp values as UTC."""
    if not isinstance(df.schema["ts"].dataType, TimestampType):
        df = df.withColumn("ts", col("ts").cast("string")).withColumn(
            "ts", parse_utc("ts")
        )
    return df.filter("ts IS NOT NULL")


def get_latest_rows(gold: DataFrame) -> DataFrame:
    """Return each location's latest row, regardless of age or null values, with the location's ``row_count``."""
    return keep_max_per_key(gold, ["geo_id"], ["ts"], F.count("*").alias("row_count"))


def build_daily_summaries(gold: DataFrame) -> DataFrame:
    """Summarise the dashboard columns per location and UTC day: latest row, ``row_count`` and a ``digest`` of all rows.

    Summaries are mergeable: sum the counts, XOR the digests and keep the latest row.
    """
    # xxhash64 skips nulls, so without the null flags a value could move to another column without changing the hash.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in DASHBOARD_COLUMNS)
    aggregates = F.count("*").alias("row_count"), expr(
        f"bit_xor(xxhash64({hash_inputs})) AS digest"
    )
    dated = gold.select(*DASHBOARD_COLUMNS, utc_day("ts").alias(DAY_PARTITION_COLUMN))
    return keep_max_per_key(
        dated, ["geo_id", DAY_PARTITION_COLUMN], ["ts"], *aggregates
    ).hint("rebalance", DAY_PARTITION_COLUMN)


def get_latest_from_summaries(summaries: DataFrame) -> DataFrame:
    """Derive the result of :func:`get_latest_rows` from the output of :func:`build_daily_summaries`."""
    daily = summaries.select(*DASHBOARD_COLUMNS, col("row_count").alias("day_rows"))
    latest = keep_max_per_key(
        daily, ["geo_id"], ["ts"], F.sum("day_rows").alias("row_count")
    )
    return latest.select(*DASHBOARD_COLUMNS, "row_count")


def directory(latest: DataFrame) -> DataFrame:
    """Add each location's ``label`` and its ``position`` in the directory."""
    return number_rows(latest, DIRECTORY_ORDER).withColumn("label", location_label())


def summarize(latest: DataFrame) -> DataFrame:
    """Aggregate the scored output of :func:`get_latest_rows` into one row of summary metrics.

    ``highest_risk`` and ``worst_pm25`` hold full rows as structs. Nulls rank last, but a location is returned
    even if all values are null.
    """
    struct_fields = ", ".join(name for name in latest.columns if name != "row_count")

    def build_top_row_sql(metric: str) -> str:
        return f"min_by(struct({struct_fields}), struct({metric} IS NULL, -{metric}, {', '.join(DIRECTORY_ORDER)}))"

    return latest.selectExpr(
        "coalesce(sum(row_count), 0) AS row_count",
        "count(*) AS location_count",
        "max(ts) AS latest_ts",
        "avg(aqi) AS average_aqi",
        f"{build_top_row_sql('risk_score')} AS highest_risk",
        f"{build_top_row_sql('pm2_5')} AS worst_pm25",
    )


def ranking_order(metric: str) -> list[Column | str]:
    """Return the sort keys for ranking by ``metric`` in descending order, treating null as 0."""
    return [expr(f"coalesce({metric}, 0)").desc(), *DIRECTORY_ORDER]


def get_top_locations(
    latest: DataFrame, metric: str = "risk_score", count: int = 5
) -> DataFrame:
    """Return the top ``count`` locations by ``metric``."""
    return top_n_rows(latest, ranking_order(metric), count)


def with_rank(latest: DataFrame, metric: str, output_column: str) -> DataFrame:
    """Add each location's unique, 1-based rank by ``metric``."""
    return number_rows(latest, ranking_order(metric), output_column)


def rank_by_metrics(latest: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Unpivot to one row per ``metric`` and location, with its ``value`` and rank (``position``)."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in metrics)
    unpivoted = checkpoint(latest).selectExpr(
        "*", f"stack({len(metrics)}, {stack_args}) AS (metric, value)"
    )
    return number_rows(
        unpivoted.drop(*metrics), ranking_order("value"), within=["metric"]
    )


def select_locations(latest: DataFrame, requested_ids: Sequence[str]) -> DataFrame:
    """Return the latest row for each requested geo_id. Unknown ids fall back to the first directory entry."""
    candidates = latest.withColumn(
        "requested", explode(lit(list(requested_ids)).cast("array<string>"))
    )
    candidates = candidates.withColumn("_is_other", expr("geo_id <> requested"))
    return keep_min_per_key(
        candidates, ["requested"], ["_is_other", *DIRECTORY_ORDER]
    ).drop("_is_other")


def get_trends(gold: DataFrame, requested_ids: Sequence[str]) -> DataFrame:
    """Return the full time series of each requested location, numbered chronologically in ``position``.

    Known locations are read with predicate pushdown. The full directory is only computed when an id is unknown,
    to fall back to its first entry.
    """
    known_ids = [
        geo_id
        for (geo_id,) in filter_by_geo_ids(gold, requested_ids)
        .select("geo_id")
        .distinct()
        .collect()
    ]
    requests_by_geo_id = {geo_id: [geo_id] for geo_id in known_ids}
    if unknown_ids := sorted(set(requested_ids) - set(known_ids)):
        for fallback in (
            get_latest_rows(gold.select("ts", *DIRECTORY_ORDER))
            .orderBy(*DIRECTORY_ORDER)
            .take(1)
        ):
            requests_by_geo_id.setdefault(fallback.geo_id, []).extend(unknown_ids)
    request_map = create_map(
        *(lit(part) for entry in requests_by_geo_id.items() for part in entry)
    )
    requested_id = explode(
        request_map.cast("map<string, array<string>>")[col("geo_id")]
    )
    series = checkpoint(
        filter_by_geo_ids(gold, list(requests_by_geo_id)).withColumn(
            "requested", requested_id
        )
    )
    return number_rows(series, ["ts"], within=["requested"])


def filter_by_geo_ids(gold: DataFrame, geo_ids: Sequence[str]) -> DataFrame:
    """Filter to a small set of locations. Predicate pushdown skips Parquet row groups that contain none of them."""
    return gold.filter(col("geo_id").isin(list(geo_ids)))


def get_recent_rows(gold: DataFrame, count: int = 8) -> DataFrame:
    """Return the latest ``count`` rows per location; ``position`` 1 is the most recent."""
    return top_n_per_key(gold, ["geo_id"], [desc("ts")], count)


def with_page_positions(gold: DataFrame) -> DataFrame:
    """Add a global row number by location and time (``position``) and one per location (``series_position``).

    Only the per-location row counts are sorted globally, not the rows themselves.
    """
    counts = gold.groupBy("geo_id").agg(F.count("*").alias("size"))
    cumulative_counts = (
        Series.of(counts, [], ["geo_id"])
        .running_total("last_position", col("size"))
        .to_frame()
    )
    offsets = cumulative_counts.selectExpr("geo_id", "last_position - size AS _offset")
    numbered = number_rows(gold, ["ts"], "series_position", within=["geo_id"]).join(
        offsets, "geo_id"
    )
    return numbered.withColumn("position", expr("_offset + series_position")).drop(
        "_offset"
    )


def format_serving_columns(df: DataFrame, prefix: str = "") -> list[Column]:
    """Format the columns of ``df`` for the browser: ISO timestamps, and decimals and doubles rounded to three places.

    ``prefix`` is the path of the struct that contains the columns, if they are nested.
    """

    def format_column(name: str, data_type) -> Column:
        if isinstance(data_type, TimestampType):
            return format_iso_timestamp(name)
        return (
            round_binary(name, 3)
            if isinstance(data_type, DecimalType | DoubleType)
            else col(name)
        )

    return [
        format_column(prefix + field.name, field.dataType).alias(field.name)
        for field in df.schema
    ]
