"""Plan history API requests for a run window and match landed responses to cities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from airlens.functions.numbers import round_coordinate
from airlens.functions.payload import is_json_object, record_count
from airlens.functions.text import geo_id
from airlens.functions.times import RunWindow
from airlens.operators.joins import left_join_nullable_key, salted_join
from airlens.operators.selection import keep_min_per_key
from airlens.operators.series import number_rows
from airlens.session import checkpoint

# The provider's API rate limit.
CALLS_PER_MINUTE = 50
# Sort order for attempts at the same request; the first successful attempt is kept.
ATTEMPT_ORDER = ("fetched_at", "response_id")


def is_successful_response() -> Column:
    """Return whether a landed response has status 200 and a complete JSON object body. Never null."""
    return col("status_code").eqNullSafe(200) & is_json_object()


def round_coordinates(responses: DataFrame) -> DataFrame:
    """Round the requested coordinates so they can be compared with stored coordinates."""
    return responses.withColumns(
        {"lat": round_coordinate("lat"), "lon": round_coordinate("lon")}
    )


def filter_responses_by_window(
    raw_responses: DataFrame, window: RunWindow
) -> DataFrame:
    """Return the stored responses that match the window exactly; overlap alone is not a match."""
    return raw_responses.filter(
        (col("request_start_utc") == window.start)
        & (col("request_end_utc") == window.end)
    )


def plan_requests(
    geocoded_cities: DataFrame, raw_responses: DataFrame, window: RunWindow
) -> DataFrame:
    """Add the window bounds and stored ``raw_response_id`` to each city, marking it ``pending`` if it has none."""
    stored = (
        filter_responses_by_window(raw_responses, window)
        .groupBy("city_id")
        .agg(F.min("id").alias("raw_response_id"))
    )
    return geocoded_cities.join(stored, "city_id", "left").selectExpr(
        *geocoded_cities.columns,
        f"{window.start_epoch}L AS start_epoch",
        f"{window.end_epoch}L AS end_epoch",
        "raw_response_id",
        "raw_response_id IS NULL AS pending",
    )


def with_rate_limit_schedule(
    requests: DataFrame, calls_per_minute: int = CALLS_PER_MINUTE
) -> DataFrame:
    """Number pending requests in city order (``call_no``) and assign each a ``call_minute`` within the rate limit."""
    requests = checkpoint(requests)
    calls = number_rows(requests.filter("pending"), ["city_id"], "call_no")
    scheduled = calls.withColumn(
        "call_minute", expr(f"(call_no - 1) div {calls_per_minute}")
    )
    return scheduled.unionByName(
        requests.filter("NOT pending"), allowMissingColumns=True
    )


def reused_responses(
    requests: DataFrame, raw_responses: DataFrame, window: RunWindow
) -> DataFrame:
    """Return the stored responses referenced by the planned requests."""
    reused_ids = requests.filter("NOT pending").selectExpr("raw_response_id AS id")
    return filter_responses_by_window(raw_responses, window).join(
        reused_ids, "id", "left_semi"
    )


def build_fetched_responses(
    requests: DataFrame, responses: DataFrame, window: RunWindow
) -> DataFrame:
    """Build a raw response row for each pending request that has a successful landed response.

    The earliest successful response is used for every city at its coordinates. Row and run ids are not yet assigned.
    """
    window_responses = responses.filter(
        f"start_epoch = {window.start_epoch} AND end_epoch = {window.end_epoch}"
    )
    successful = round_coordinates(
        window_responses.filter(is_successful_response())
    ).drop("start_epoch", "end_epoch")
    earliest = keep_min_per_key(successful, ["lat", "lon"], ATTEMPT_ORDER).withColumn(
        "record_count", record_count()
    )
    pending = requests.filter("pending").select(
        "city_id", "lat", "lon", geo_id().alias("geo_id")
    )
    matched = salted_join(
        pending, earliest.drop("response_id"), ["lat", "lon"], salt_by="city_id"
    )
    return matched.withColumns(
        {
            "request_url": expr("coalesce(request_url, '')"),
            "request_start_utc": lit(window.start),
            "request_end_utc": lit(window.end),
        }
    )


def build_run_batch(reused: DataFrame, fetched: DataFrame) -> DataFrame:
    """Union a run's responses, setting ``outcome`` to ``reused`` or ``fetched``."""
    tagged_reused = reused.withColumn("outcome", lit("reused"))
    return tagged_reused.unionByName(
        fetched.withColumn("outcome", lit("fetched")), allowMissingColumns=True
    )


def get_city_outcomes(geocoded_cities: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the extraction outcome for each city, with its response metadata where available."""
    response_metadata = batch.selectExpr(
        "city_id", "outcome AS served", "geo_id", "record_count", "fetched_at"
    )
    cities = geocoded_cities.select(
        "city_id", "city", "country_code", "state", "outcome"
    )
    outcome_sql = """CASE WHEN city_id IS NULL THEN 'unknown_city'
                      WHEN outcome = 'unresolved' THEN outcome
                      ELSE coalesce(served, 'missing') END"""
    return (
        left_join_nullable_key(cities, response_metadata, "city_id")
        .withColumn("outcome", expr(outcome_sql))
        .drop("served")
    )
