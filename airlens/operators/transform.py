"""Transform stage: convert responses to deduplicated hourly rows with rolling mean, AQI category and risk score."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, desc, expr, lit

from airlens.functions.numbers import exact_mean
from airlens.functions.scoring import RISK_WEIGHTS, aqi_category, risk_score
from airlens.operators.payloads import (
    read_items,
    filter_rejected_items,
    filter_valid_items,
)
from airlens.operators.selection import top_n_per_key, keep_max_per_key
from airlens.operators.series import Series
from airlens.schemas import BATCH_COLUMNS, GOLD_KEY, POLLUTANTS
from airlens.session import checkpoint, write_with_metrics

# The "24h" mean uses a row-based window of this size, regardless of time gaps between rows.
ROLLING_ROWS = 24
# When several responses report the same hour, keep the most recently fetched one by default.
LATEST_RESPONSE_ORDER = ("fetched_at", "raw_response_id")


class TransformResult(NamedTuple):
    """A batch's scored ``rows`` and its rejected payloads and items."""

    rows: DataFrame
    rejects: DataFrame


def enrich_responses(raw_responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Build the transform input by adding city name and country to responses, dropping unknown cities.

    Coordinates and ``geo_id`` keep the values stored with the response.
    """
    responses = raw_responses.selectExpr(
        "id AS raw_response_id",
        "run_key",
        "city_id",
        "geo_id",
        "lat",
        "lon",
        "fetched_at",
        "payload_json",
    )
    return responses.join(
        cities.selectExpr("id AS city_id", "city", "country_code"), "city_id"
    )


def deduplicate_items(
    responses: DataFrame,
    precedence: Sequence[str] = LATEST_RESPONSE_ORDER,
    per: Sequence[str] = (),
    pollutants: Sequence[str] = POLLUTANTS,
) -> DataFrame:
    """Keep the last item per location and hour, ordered by ``precedence`` then list position, plus all rejects."""
    # Give each reject its own group, so a single parse produces both the valid and the quarantined rows.
    reject_id = expr(
        "CASE WHEN reason IS NOT NULL THEN struct(raw_response_id, position) END"
    )
    items = read_items(responses, pollutants).withColumn("_reject", reject_id)
    return keep_max_per_key(
        items, [*per, *GOLD_KEY, "_reject"], [*precedence, "position"]
    ).drop("_reject")


def build_gold(
    responses: DataFrame,
    precedence: Sequence[str] = LATEST_RESPONSE_ORDER,
    per: Sequence[str] = (),
) -> TransformResult:
    """Transform the output of :func:`enrich_responses` into scored rows and rejected records.

    All responses form one batch, unless ``per`` names columns that group them into separate batches.
    The rolling mean is computed within each batch. Gold columns come first, followed by other input columns.
    """
    items, (item_count,) = write_with_metrics(
        deduplicate_items(responses, precedence, per), checkpoint, count("*")
    )
    scored = score(filter_valid_items(items), per, largest=item_count)
    extra_cols = [
        name for name in scored.columns if name not in (*BATCH_COLUMNS, "position")
    ]
    return TransformResult(
        scored.select(*BATCH_COLUMNS, *extra_cols), filter_rejected_items(items)
    )


def with_run_key(df: DataFrame, run_key: int) -> DataFrame:
    """Set ``run_key`` to the run that loads the rows, even if an earlier run stored their response."""
    return df.withColumn("run_key", lit(run_key).cast("bigint"))


def score(
    df: DataFrame,
    per: Sequence[str] = (),
    weights: Mapping[str, float] = RISK_WEIGHTS,
    largest: int | None = None,
) -> DataFrame:
    """Add the rolling mean, AQI category and risk score. Rows must be unique per location and hour.

    ``largest`` is an optional upper bound on the row count per location.
    """
    return with_risk(with_rolling_mean(df, per, largest=largest), weights)


def risk_columns(weights: Mapping[str, float] = RISK_WEIGHTS) -> dict[str, Column]:
    """Return the expressions for the derived columns that depend only on the current row."""
    return {"aqi_category": aqi_category(), "risk_score": risk_score(weights)}


def with_risk(df: DataFrame, weights: Mapping[str, float] = RISK_WEIGHTS) -> DataFrame:
    """Add ``aqi_category`` and ``risk_score``."""
    return df.withColumns(risk_columns(weights))


def with_rolling_mean(
    df: DataFrame,
    per: Sequence[str] = (),
    window_size: int = ROLLING_ROWS,
    largest: int | None = None,
) -> DataFrame:
    """Add ``pm2_5_24h_avg``, the trailing row-based mean per location. Nulls count towards ``window_size``."""

    def rolling_mean(window):
        return {
            "pm2_5_24h_avg": exact_mean("pm2_5", window.rowsBetween(1 - window_size, 0))
        }

    # A single response's series is bounded by its payload size, so skip hot-key detection.
    series = Series.of(
        df, (*per, "geo_id"), ["ts"], largest=0 if "raw_response_id" in per else largest
    )
    return series.look_back(window_size - 1, rolling_mean).to_frame()


def score_latest(df: DataFrame, window_size: int = ROLLING_ROWS) -> DataFrame:
    """Return each location's latest row with all derived columns, without scoring its earlier rows."""
    recent = top_n_per_key(df, ["geo_id"], [desc("ts")], window_size, "_age").drop(
        "_age"
    )
    mean = exact_mean("pm2_5").alias("pm2_5_24h_avg")
    return with_risk(keep_max_per_key(recent, ["geo_id"], ["ts"], mean))
