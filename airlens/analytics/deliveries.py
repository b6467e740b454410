"""Audits of delivered data: revisions, point-in-time snapshots, coverage and payload schemas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lag,
    lead,
    struct,
    when,
)

from airlens.functions.payload import is_json_object, json_shape
from airlens.functions.times import utc_day
from airlens.operators.conform import clean_exports
from airlens.operators.selection import union_all
from airlens.operators.series import Series
from airlens.schemas import EXPORT_ORDER, GOLD_KEY, MEASURES, POLLUTANTS
from airlens.session import checkpoint, spread

KNOWN_PATHS = (
    "coord",
    "list",
    "list.dt",
    "list.main",
    "list.main.aqi",
    "list.components",
    *(f"list.components.{name}" for name in POLLUTANTS),
)
# 2^14 HyperLogLog buckets give a standard error below 1% at 16 KiB per sketch.
_HLL_LG_CONFIG_K = 14


def revisions(exports: DataFrame) -> DataFrame:
    """Return the location-hours whose measures changed between exports, with their first and last values."""
    versions = clean_exports(exports).select(*GOLD_KEY, *EXPORT_ORDER, *MEASURES)

    def flag_revision(window):
        measures = struct(*MEASURES)
        return {"is_revision": measures != lag(measures).over(window)}

    series = Series.of(versions.distinct(), GOLD_KEY, EXPORT_ORDER, sized_like=versions)
    agg_exprs = [
        "count(*) AS versions",
        "count_if(is_revision) AS revisions",
        "max(exported_at) FILTER (WHERE is_revision) AS last_revised_at",
        *[
            f"{agg_func}({name}, version) AS {prefix}_{name}"
            for name in ("aqi", "pm2_5")
            for agg_func, prefix in (("min_by", "first"), ("max_by", "last"))
        ],
    ]
    flagged = series.look_back(1, flag_revision).numbered("version").to_frame()
    return flagged.groupBy(*GOLD_KEY).agg(*map(expr, agg_exprs)).filter("revisions > 0")


def build_daily_snapshots(exports: DataFrame) -> DataFrame:
    """Return each location's latest known reading as of the end of every UTC day."""
    updates = clean_exports(exports).groupBy(
        "geo_id", utc_day("exported_at").alias("since")
    )
    updates = checkpoint(
        updates.agg(F.max(struct("ts", *EXPORT_ORDER, "aqi", "pm2_5")).alias("reading"))
    )
    # There is one row per location and day, so the number of days bounds the window partition size.
    by_day = Window.partitionBy("geo_id").orderBy("since")
    valid_until = coalesce(
        lead("since").over(by_day) - 1, updates.agg(F.max("since")).scalar()
    )
    intervals = updates.withColumns(
        {"reading": F.max("reading").over(by_day), "until": valid_until}
    )
    fields = [f"reading.{name}" for name in ("ts", "exported_at", "aqi", "pm2_5")]
    snapshots = intervals.withColumn(
        "day", expr("explode(sequence(unix_date(since), unix_date(until)))")
    )
    return snapshots.selectExpr("date_from_unix_date(day) AS day", "geo_id", *fields)


def estimate_coverage(exports: DataFrame) -> DataFrame:
    """Estimate distinct locations and location-hours per UTC day and overall (``all``), shuffling only sketches."""
    metric_keys = {"locations": "geo_id", "location_hours": "geo_id, ts"}
    sketches = [
        f"hll_sketch_agg(xxhash64({key}), {_HLL_LG_CONFIG_K}) AS {name}"
        for name, key in metric_keys.items()
    ]
    daily_sketches = clean_exports(exports).groupBy(utc_day("ts").alias("day"))
    daily_sketches = checkpoint(
        daily_sketches.agg(count("*").alias("row_count"), *map(expr, sketches))
    )
    daily = daily_sketches.selectExpr(
        "string(day) AS period",
        "row_count",
        *[f"hll_sketch_estimate({name}) AS {name}" for name in metric_keys],
    )
    overall = daily_sketches.selectExpr(
        "'all' AS period",
        "coalesce(sum(row_count), 0) AS row_count",
        *[
            f"hll_sketch_estimate(hll_union_agg({name}, true)) AS {name}"
            for name in metric_keys
        ],
    )
    return daily.unionByName(overall)


def find_heavy_hitters(exports: DataFrame, min_share: float = 0.025) -> DataFrame:
    """Return the locations that account for at least ``min_share`` of the rows.

    The counts are exact: with map-side partial aggregation, a sketch would save little.
    """
    located = exports.filter("geo_id IS NOT NULL")
    counts = located.groupBy("geo_id").agg(count("*").alias("estimated_rows"))
    with_total = counts.withColumn("total_rows", located.agg(count("*")).scalar())
    return with_total.filter(f"estimated_rows >= {min_share}D * total_rows")


def profile_payload_fields(raw_responses: DataFrame) -> DataFrame:
    """Profile every field path and JSON type in the stored payloads, flagging expected paths as ``known``.

    With their values masked, nearly all items in a payload have the same shape. Items are aggregated by
    shape first, so only the few distinct shapes need to be parsed.
    """
    payloads = spread(raw_responses.select("id", "fetched_at", "payload_json"), "id")
    shapes = payloads.select(
        "id", "fetched_at", when(is_json_object(), json_shape()).alias("shape")
    )
    top_level_fields = _explode_object_fields(shapes.selectExpr("*", "'' AS prefix"))
    items_sql = (
        "if(path = 'list' AND shape LIKE '[%', from_json(shape, 'array<string>'), NULL)"
    )
    # Keep items attached to their top-level field, so one pass over the payloads yields both.
    exploded = top_level_fields.selectExpr(
        "id",
        "fetched_at",
        "path",
        "left(shape, 1) AS shape",
        f"posexplode_outer({items_sql}) AS (place, item)",
    )
    counts = exploded.groupBy("id", "fetched_at", "path", "shape", "item").agg(
        expr("count_if(coalesce(place, 0) = 0) AS fields"), count("*").alias("items")
    )
    counts = checkpoint(counts)

    item_fields = _explode_object_fields(
        counts.selectExpr(
            "id", "fetched_at", "items AS fields", "item AS shape", "'list.' AS prefix"
        )
    )
    nested = item_fields.filter("path IN ('list.main', 'list.components')").withColumn(
        "prefix", expr("path || '.'")
    )
    fields = union_all(
        [
            counts.drop("item", "items"),
            item_fields,
            _explode_object_fields(nested.drop("path")),
        ]
    )
    json_type = """CASE left(shape, 1) WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN '' THEN 'string'
                   WHEN '0' THEN 'number' ELSE if(shape IS NULL, 'null', 'boolean') END AS json_type"""
    profile = fields.groupBy("path", expr(json_type)).agg(
        F.sum("fields").alias("occurrences"),
        count_distinct("id").alias("responses"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    return profile.withColumn("known", col("path").isin(*KNOWN_PATHS))


def _explode_object_fields(df: DataFrame) -> DataFrame:
    """Explode each JSON object in ``shape`` into one row per field, with its shape and ``path`` (``prefix`` + key)."""
    passthrough_cols = [name for name in df.columns if name not in ("shape", "prefix")]
    explode_sql = (
        "explode(if(shape LIKE '{%', from_json(shape, 'map<string, string>'), NULL))"
    )
    exploded = df.selectExpr(*passthrough_cols, "prefix", explode_sql)
    return exploded.selectExpr(
        *passthrough_cols, "prefix || key AS path", "value AS shape"
    )
