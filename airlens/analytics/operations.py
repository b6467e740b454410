"""Pipeline health metrics: run reliability, API retries and data freshness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, when

from airlens.functions.times import (
    DEFAULT_HISTORY_HOURS,
    hours_between,
    seconds_between,
    utc_day,
)
from airlens.operators.cities import active_cities
from airlens.operators.history import ATTEMPT_ORDER, is_successful_response
from airlens.operators.runs import FAILED, SUCCEEDED, with_state
from airlens.operators.series import exact_median, number_rows
from airlens.schemas import HISTORY_RESPONSES
from airlens.session import checkpoint


def compute_daily_reliability(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Summarize run outcomes, recoveries from failure and successful run durations per UTC day."""
    duration = when(
        col("status") == SUCCEEDED, seconds_between("started_at", "finished_at")
    )
    states = with_state(runs, events).withColumns(
        {"day": utc_day("started_at"), "seconds": duration}
    )
    states = checkpoint(states.select("day", "status", "ever_failed", "seconds"))
    filters = {
        "runs": "true",
        "succeeded": f"status = '{SUCCEEDED}'",
        "failed": f"status = '{FAILED}'",
        "unfinished": f"status NOT IN ('{SUCCEEDED}', '{FAILED}')",
        "recovered": f"status = '{SUCCEEDED}' AND ever_failed",
    }
    daily = states.groupBy("day").agg(
        *[expr(f"count_if({sql}) AS {name}") for name, sql in filters.items()],
        F.max("seconds").alias("max_seconds"),
    )
    report = daily.join(
        exact_median(states, ["day"], "seconds", "median_seconds"), "day", "left"
    )
    return report.select("day", *filters, "median_seconds", "max_seconds")


def summarize_retries(responses: DataFrame) -> DataFrame:
    """Summarize each history request: attempt counts, the first successful attempt and the time to success."""
    request_key = list(HISTORY_RESPONSES.key)
    keyed = responses.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in request_key)
    )
    attempts = keyed.select(
        *request_key,
        *ATTEMPT_ORDER,
        "status_code",
        is_successful_response().alias("is_good"),
    ).distinct()
    agg_exprs = [
        "min_by(response_id, attempt) AS first_response_id",
        "count(*) AS attempts",
        "count_if(status_code = 429) AS throttled",
        "count_if(status_code IS NULL) AS timeouts",
        "min(attempt) FILTER (WHERE is_good) AS good_attempt",
        "min(fetched_at) AS first_at",
        "min(fetched_at) FILTER (WHERE is_good) AS good_at",
    ]
    numbered = number_rows(
        checkpoint(attempts), ATTEMPT_ORDER, "attempt", within=request_key
    )
    report = numbered.groupBy(*request_key).agg(*map(expr, agg_exprs))
    wait = seconds_between("first_at", "good_at").alias("wait_seconds")
    return report.select(
        "first_response_id",
        *request_key,
        "attempts",
        "throttled",
        "timeouts",
        "good_attempt",
        wait,
    )


def compute_freshness(
    cities: DataFrame, gold: DataFrame, stale_after_hours: int = DEFAULT_HISTORY_HOURS
) -> DataFrame:
    """Compute each active city's lag behind the latest gold row, labelled ``fresh``, ``stale`` or ``never`` seen."""
    city_stats = gold.groupBy("city_id").agg(
        count_distinct("geo_id").alias("locations"), F.max("ts").alias("last_ts")
    )
    report = (
        active_cities(cities)
        .drop("state")
        .join(city_stats, "city_id", "left")
        .fillna(0, ["locations"])
    )
    with_lag = report.withColumn("newest", gold.agg(F.max("ts")).scalar())
    with_lag = with_lag.withColumn(
        "hours_behind", hours_between("last_ts", "newest")
    ).drop("newest")
    status = f"""CASE WHEN last_ts IS NULL THEN 'never'
                      WHEN hours_behind > {stale_after_hours} THEN 'stale'
                      ELSE 'fresh' END"""
    return with_lag.withColumn("status", expr(status))
