"""Resolve city coordinates from the cache or from geocoder responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from airlens.functions.numbers import round_coordinate
from airlens.functions.text import geocode_query
from airlens.operators.joins import null_safe_join, left_join_nullable_key
from airlens.operators.selection import keep_max_per_key

PLACE_COLUMNS = (
    "lat",
    "lon",
    "provider_name",
    "provider_state",
    "provider_country",
    "fetched_at",
)


def select_best_candidates(responses: DataFrame) -> DataFrame:
    """Return the first candidate of the latest response per query text, if its coordinates are in range.

    There is no fallback to an older response when the latest one is empty or invalid.
    """
    first_candidates = responses.filter("query_text IS NOT NULL").selectExpr(
        "query_text",
        "fetched_at",
        "response_id",
        "try_element_at(candidates, 1) AS best",
    )
    latest = keep_max_per_key(
        first_candidates, ["query_text"], ["fetched_at", "response_id"]
    )
    return latest.filter("abs(best.lat) <= 90 AND abs(best.lon) <= 180").select(
        "query_text",
        round_coordinate("best.lat").alias("lat"),
        round_coordinate("best.lon").alias("lon"),
        *[
            expr(f"best.{field} AS provider_{field}")
            for field in ("name", "state", "country")
        ],
        "fetched_at",
    )


def deduplicate_cache(cache: DataFrame) -> DataFrame:
    """Keep the latest cache row per ``city_id``, since Parquet does not enforce unique keys."""
    return keep_max_per_key(
        cache.select("id", "city_id", *PLACE_COLUMNS), ["city_id"], ["fetched_at", "id"]
    ).drop("id")


def resolve_coordinates(
    cities: DataFrame, cache: DataFrame, responses: DataFrame
) -> DataFrame:
    """Add ``query_text``, ``outcome`` and the place columns to cities that have a ``city_id``.

    Cache entries take precedence regardless of age (``cached``). Other cities are ``geocoded`` or ``unresolved``.
    """
    cached = deduplicate_cache(cache).select(
        "city_id", struct(*PLACE_COLUMNS).alias("cached")
    )
    geocoded = select_best_candidates(responses).select(
        "query_text", struct(*PLACE_COLUMNS).alias("answered")
    )
    queries = left_join_nullable_key(
        cities.withColumn("query_text", geocode_query()), cached, "city_id"
    )
    outcome = """CASE WHEN cached IS NOT NULL THEN 'cached'
                      WHEN answered IS NOT NULL THEN 'geocoded'
                      ELSE 'unresolved' END AS outcome"""
    place_exprs = [
        f"coalesce(cached, answered).{name} AS {name}" for name in PLACE_COLUMNS
    ]
    joined = null_safe_join(queries, geocoded, ["query_text"], "left")
    return joined.selectExpr(*cities.columns, "query_text", outcome, *place_exprs)


def compute_cache_changes(
    cities: DataFrame, cache: DataFrame, responses: DataFrame
) -> DataFrame:
    """Compute cache upserts for all cities: ``inserted`` if uncached, ``updated`` if the response is strictly newer."""
    queries = cities.select(
        col("id").alias("city_id"), geocode_query().alias("query_text")
    )
    cached = cache.groupBy("city_id").agg(F.max("fetched_at").alias("cached_at"))
    candidates = null_safe_join(
        queries, select_best_candidates(responses), ["query_text"]
    ).join(cached, "city_id", "left")
    return candidates.filter("cached_at IS NULL OR cached_at < fetched_at").selectExpr(
        "city_id",
        "query_text",
        *PLACE_COLUMNS,
        "if(cached_at IS NULL, 'inserted', 'updated') AS action",
    )
