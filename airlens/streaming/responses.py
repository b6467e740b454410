"""Stream provider responses into raw, gold and API call metrics tables."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import window

from airlens.functions.payload import record_count
from airlens.functions.text import geo_id
from airlens.functions.times import from_epoch, utc_day
from airlens.operators.cities import active_cities
from airlens.operators.geocoding import deduplicate_cache
from airlens.operators.history import (
    ATTEMPT_ORDER,
    CALLS_PER_MINUTE,
    round_coordinates,
    is_successful_response,
)
from airlens.operators.joins import null_safe_join, salted_join
from airlens.operators.selection import keep_max_per_key, keep_min_per_key
from airlens.operators.transform import (
    LATEST_RESPONSE_ORDER,
    build_gold,
    enrich_responses,
)
from airlens.schemas import (
    GOLD_KEY,
    HISTORY_RESPONSES,
    RAW_RESPONSES,
    SCORED_ROWS,
    TableSpec,
)
from airlens.session import checkpoint, spread
from airlens.sources.landing import filter_readable_responses
from airlens.sources.warehouse import Warehouse
from airlens.streaming.base import Maintained, Pool, maintain, maintain_figures

HEALTH_WINDOW_MINUTES = 5

STREAMED_GOLD = replace(
    SCORED_ROWS,
    name="streamed_gold",
    columns={**SCORED_ROWS.columns, "fetched_at": "timestamp"},
)
STREAMED_RESPONSES = replace(
    RAW_RESPONSES,
    name="streamed_responses",
    columns={
        "response_id": "bigint",
        **{
            col: dtype
            for col, dtype in RAW_RESPONSES.columns.items()
            if col not in ("id", "run_key", "created_at")
        },
    },
)
API_CALLS = TableSpec(
    "api_calls",
    {"response_id": "bigint", "fetched_at": "timestamp", "status_code": "int"},
    key=("response_id",),
    day_column="fetched_at",
)
API_HEALTH = TableSpec(
    "api_health",
    {
        "window_start": "timestamp",
        **dict.fromkeys(["calls", "throttled", "failed"], "bigint"),
        "over_quota": "boolean",
    },
    key=("window_start",),
    day_column="window_start",
)


def streamed_gold(warehouse: Warehouse) -> Pool:
    """Return the state table maintained by :func:`maintain_gold`."""
    return Pool(
        warehouse.table(STREAMED_GOLD),
        lambda df: keep_max_per_key(df, GOLD_KEY, LATEST_RESPONSE_ORDER),
    )


def streamed_responses(warehouse: Warehouse) -> Pool:
    """Return the state table maintained by :func:`maintain_responses`."""
    return Pool(
        warehouse.table(STREAMED_RESPONSES),
        lambda df: keep_min_per_key(df, RAW_RESPONSES.key, ATTEMPT_ORDER),
    )


def maintain_gold(
    warehouse: Warehouse, raw_responses: DataFrame, every: str | None = None
) -> Maintained:
    """Maintain ``streamed_gold``, keeping the row from the latest response for each location and hour.

    Each response is transformed independently, so the result does not depend on micro-batch boundaries.
    """
    state = streamed_gold(warehouse)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        responses_df = enrich_responses(spread(batch_df, "id"), warehouse.cities.read())
        gold_df, rejected_df = build_gold(responses_df, per=["raw_response_id"])
        warehouse.quarantine(rejected_df, "payloads", load_id)
        state.add(gold_df)

    return maintain(raw_responses, state.table, process_batch, state.read, every)


def select_earliest_responses(
    warehouse: Warehouse, batch_df: DataFrame, load_id: str
) -> DataFrame:
    """Return the batch's earliest valid response for each active city and request window.

    Responses that are invalid or match no active city are quarantined under ``answers``.
    """
    coord_cols = ["lat", "lon"]
    window_cols = ["request_start_utc", "request_end_utc"]
    geocodes_df = deduplicate_cache(warehouse.geocoding_cache.read())
    cities_df = active_cities(warehouse.cities.read()).join(geocodes_df, "city_id")
    cities_df = checkpoint(
        cities_df.select(
            "city_id", "city", "country_code", *coord_cols, geo_id().alias("geo_id")
        )
    )

    bounds = {
        "request_start_utc": from_epoch("start_epoch"),
        "request_end_utc": from_epoch("end_epoch"),
    }
    df = round_coordinates(
        filter_readable_responses(warehouse, batch_df, HISTORY_RESPONSES, load_id)
    ).withColumns(bounds)
    is_valid = is_successful_response() & F.expr(
        "coalesce(request_start_utc <= request_end_utc, false)"
    )
    flagged_df = checkpoint(df.withColumn("is_good", is_valid))
    valid_df = flagged_df.filter("is_good")
    unmatched_df = null_safe_join(
        valid_df, cities_df.select(*coord_cols).distinct(), coord_cols, "left_anti"
    )
    rejected_df = flagged_df.filter("NOT is_good").unionByName(unmatched_df)
    rejected_df = rejected_df.selectExpr(
        "response_id", "fetched_at", "if(is_good, 'no_city', 'not_good') AS reason"
    )
    warehouse.quarantine(rejected_df.distinct(), "answers", load_id)

    earliest_df = keep_min_per_key(
        valid_df, [*coord_cols, *window_cols], ATTEMPT_ORDER
    ).withColumn("record_count", record_count())
    return salted_join(cities_df, earliest_df, coord_cols, salt_by="city_id")


def maintain_responses(
    warehouse: Warehouse, answers: DataFrame, every: str | None = None
) -> Maintained:
    """Maintain ``streamed_responses`` with :func:`select_earliest_responses`, keeping the earliest across batches."""
    state = streamed_responses(warehouse)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        state.add(select_earliest_responses(warehouse, batch_df, load_id))

    return maintain(answers, state.table, process_batch, state.read, every)


def aggregate_call_windows(
    calls_df: DataFrame, calls_per_minute: int = CALLS_PER_MINUTE
) -> DataFrame:
    """Count already deduplicated calls in windows that slide by one minute, pre-aggregating per minute."""
    metrics = {
        "calls": "count(*)",
        "throttled": "count_if(status_code = 429)",
        "failed": "count_if(status_code IS NULL OR status_code NOT IN (200, 429))",
    }
    minute = F.expr(
        "timestamp_seconds(floor(unix_seconds(fetched_at) / 60) * 60) AS minute"
    )
    per_minute_df = calls_df.groupBy(minute).agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in metrics.items()]
    )
    sliding_window = window("minute", f"{HEALTH_WINDOW_MINUTES} minutes", "1 minute")
    windows_df = per_minute_df.groupBy(sliding_window).agg(
        *[F.sum(name).alias(name) for name in metrics]
    )
    quota = calls_per_minute * HEALTH_WINDOW_MINUTES
    return windows_df.selectExpr(
        "window.start AS window_start", *metrics, f"calls > {quota} AS over_quota"
    )


def maintain_api_health(
    warehouse: Warehouse, answers: DataFrame, every: str | None = None
) -> Maintained:
    """Maintain ``api_health``: call volume, throttling, failures and quota breaches for the history feed."""
    state = Pool(warehouse.table(API_CALLS), DataFrame.distinct)
    health_table = warehouse.table(API_HEALTH)
    one_day = timedelta(days=1)

    def prepare_batch(df: DataFrame, load_id: str) -> DataFrame:
        return filter_readable_responses(
            warehouse, df, HISTORY_RESPONSES, load_id
        ).filter("fetched_at IS NOT NULL")

    def rebuild_partitions(changed_days: Sequence[date]) -> None:
        # Windows can span midnight, so also rebuild the previous day and read the next day's calls.
        days = sorted({*changed_days, *(day - one_day for day in changed_days)})
        windows_df = aggregate_call_windows(
            state.read(sorted({*days, *(day + one_day for day in days)}))
        )
        health_table.overwrite(
            windows_df.filter(utc_day("window_start").isin(days)), days
        )

    return maintain_figures(
        answers, prepare_batch, state, health_table, rebuild_partitions, every
    )
