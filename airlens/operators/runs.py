"""Pipeline run tracking: combine registered runs with their append-only status events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, desc, expr

from airlens.functions.times import (
    DEFAULT_HISTORY_HOURS,
    subtract_hours,
    parse_utc,
    run_id,
)
from airlens.operators.joins import null_safe_join
from airlens.operators.payloads import read_items
from airlens.operators.selection import top_n_rows, keep_min_per_key
from airlens.schemas import RUN_COUNTS
from airlens.session import spread

RUNNING = "running"
SUCCEEDED = "succeeded"
FAILED = "failed"
# A null in any of these event fields leaves the previous value unchanged.
OPTIONAL_FIELDS = (*RUN_COUNTS, "error_message", "finished_at")


def validate_requests(
    requests: DataFrame, default_hours: int = DEFAULT_HISTORY_HOURS
) -> DataFrame:
    """Add each run request's UTC time as ``started_at``, and a rejection ``reason`` if the request is invalid."""
    parsed = requests.withColumn("started_at", parse_utc("requested_at")).fillna(
        {"history_hours": default_hours}
    )
    reason = "CASE WHEN started_at IS NULL THEN 'bad_time' WHEN history_hours < 0 THEN 'negative_hours' END"
    return parsed.withColumn("reason", expr(reason))


def build_requested_runs(validated_requests: DataFrame) -> DataFrame:
    """Build a run for each valid request, with its ID and a history window that ends at its start time."""
    return validated_requests.filter("reason IS NULL").select(
        "request_id",
        run_id("started_at").alias("run_id"),
        "source",
        "history_hours",
        subtract_hours("started_at", "history_hours").alias("window_start_utc"),
        col("started_at").alias("window_end_utc"),
        "started_at",
    )


def find_unregistered_runs(requested_runs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the runs that are not registered yet, keeping the first request for each ``run_id``."""
    first_requests = keep_min_per_key(requested_runs, ["run_id"], ["request_id"]).drop(
        "request_id"
    )
    return first_requests.join(runs, "run_id", "left_anti")


def aggregate_run_events(events: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each run's latest status and latest non-null value of each optional field, ordered by ``seq``.

    Duplicate events affect only ``updates``, which is a row count.
    ``passthrough_cols`` are additional columns to keep, and must be constant across a run's events.
    """
    latest_value_exprs = [
        f"max_by({name}, if({name} IS NULL, NULL, seq)) AS {name}"
        for name in OPTIONAL_FIELDS
    ]
    agg_exprs = [
        "count(*) AS updates",
        "max(seq) AS last_seq",
        "max_by(status, seq) AS status",
        *latest_value_exprs,
        f"bool_or(status = '{FAILED}') AS ever_failed",
    ]
    return events.groupBy("run_id", *passthrough_cols).agg(*map(expr, agg_exprs))


def with_state(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Add each run's current state. Runs without events default to running; unmatched events are ignored."""
    return runs.join(aggregate_run_events(events), "run_id", "left").fillna(
        {"status": RUNNING, "ever_failed": False}
    )


def get_latest_runs(runs: DataFrame, events: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` most recently started runs with ``position`` and state, aggregating only their events."""
    latest_runs = top_n_rows(runs, [desc("started_at"), desc("run_id")], n)
    return with_state(
        latest_runs, events.join(latest_runs.select("run_id"), "run_id", "left_semi")
    )


def compute_run_counts(
    runs: DataFrame, raw_responses: DataFrame, gold: DataFrame
) -> DataFrame:
    """Count each run's cities, responses, batch rows and gold rows from the data currently stored.

    Counts are pre-aggregated per time window, so many reruns of a window cost no more than one run.
    """
    window_cols = ["window_start_utc", "window_end_utc"]
    responses = raw_responses.withColumnsRenamed(
        dict(zip(["request_start_utc", "request_end_utc"], window_cols))
    )
    payloads = spread(
        responses.select("id", *window_cols, "geo_id", "payload_json"), "id"
    )
    items = read_items(payloads, pollutants=(), with_dt=True)
    hour_counts = items.groupBy(*window_cols).agg(
        count_distinct("geo_id", "dt").alias("hours")
    )
    stored_counts = responses.groupBy(*window_cols).agg(
        count_distinct("city_id").alias("cities"), count("*").alias("stored")
    )
    new_counts = responses.groupBy("run_key", *window_cols).agg(count("*").alias("own"))
    gold_counts = gold.groupBy("run_key").agg(count("*").alias("owned"))

    report = runs.selectExpr("id AS run_key", "run_id", *window_cols)
    report = null_safe_join(
        report,
        stored_counts.join(hour_counts, window_cols, "left"),
        window_cols,
        "left",
    )
    report = report.join(new_counts, ["run_key", *window_cols], "left").join(
        gold_counts, "run_key", "left"
    )
    return report.fillna(0).selectExpr(
        "run_id",
        "cities AS city_count",
        "own AS new_responses",
        "stored - own AS reused_responses",
        "hours AS batch_gold_rows",
        "owned AS current_gold_rows",
    )
