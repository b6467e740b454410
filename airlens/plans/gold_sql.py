"""DuckDB specifications of the queries in :mod:`airlens.plans.gold`."""

from collections.abc import Sequence

from airlens.plans.common_sql import (
    BATCH_SELECT_LIST,
    BUILT_GOLD,
    AQI_CATEGORY_EXPR,
    DASHBOARD_SELECT_LIST,
    IS_CURRENT_EXPORT,
    CLEANED_EXPORTS,
    ENRICHED_RESPONSES,
    POLLUTANT_VALUES,
    READING_SELECT_LIST,
    RISK_SCORE_EXPR,
    RUN_STATES,
    SCORED_OBSERVATIONS,
    WINDOW_END,
    for_each_pollutant,
    gold_rows,
    round_half_up,
    rolling_mean,
    score_rows_sql,
    utc_day,
)
from airlens.plans.responses_sql import GEO_ID
from airlens.schemas import POLLUTANTS


def _round_or_null(column: str, digits: int, limit: str) -> str:
    return f"if(abs({round_half_up(column, digits)}) < {limit}, {round_half_up(column, digits)}, NULL)"


def _conform_exports_sql(pollutants: Sequence[str]) -> str:
    """Build SQL that rounds and deduplicates exported rows and flags each row's first invalid supplied column."""
    coord_exprs = {
        name: _round_or_null(f"b.{name}", 6, "1000") for name in ("lat", "lon")
    }
    measure_exprs = {
        name: _round_or_null(f'b."{name}"', 4, "1e8") for name in pollutants
    }
    required = (
        "run_key",
        "city_id",
        "ts",
        "city",
        "country_code",
        "lat",
        "lon",
        "geo_id",
    )
    checks = [
        f"WHEN {coord_exprs.get(name, name)} IS NULL THEN '{name}'" for name in required
    ]
    for name, expr in measure_exprs.items():
        checks.append(
            f"""WHEN NOT isnan(b."{name}") AND {expr} IS NULL THEN '{name}'"""
        )
    rounded = ", ".join(
        f'{expr} AS "{name}"' for name, expr in (coord_exprs | measure_exprs).items()
    )
    return f"(SELECT DISTINCT * REPLACE ({rounded}), CASE {' '.join(checks)} END AS problem FROM batch_rows b)"


def _latest_valid_exports_sql(pollutants: Sequence[str]) -> str:
    return f"(SELECT * FROM {_conform_exports_sql(pollutants)} WHERE problem IS NULL QUALIFY {IS_CURRENT_EXPORT})"


GOLD_BUILD = f"SELECT {BATCH_SELECT_LIST} FROM {BUILT_GOLD}"

GOLD_REPLAY = f"""
    SELECT {BATCH_SELECT_LIST}
    FROM ({gold_rows(ENRICHED_RESPONSES, per="run_key, geo_id")}) JOIN {RUN_STATES} r ON r.id = run_key
    WHERE status = 'succeeded'
    QUALIFY row_number() OVER (PARTITION BY geo_id, ts ORDER BY started_at DESC, r.id DESC) = 1"""

GOLD_RESCORE = f"""
    SELECT geo_id, ts, aqi, pm2_5::DOUBLE AS pm2_5, pm2_5_24h_avg, aqi_category, risk_score
    FROM {SCORED_OBSERVATIONS}"""

OBSERVATIONS_DEDUP = f"""
    SELECT geo_id, ts, row_id, run_key, city_id, exported_at, aqi, {POLLUTANT_VALUES},
           count(*) OVER (PARTITION BY geo_id, ts) AS versions
    FROM {CLEANED_EXPORTS} QUALIFY {IS_CURRENT_EXPORT}"""

CONFORMED_EXPORTS = _conform_exports_sql(POLLUTANTS)

GOLD_CONFORM = f"""
    SELECT row_id, problem IS NULL AS accepted, problem, geo_id, ts, lat, lon, aqi, {POLLUTANT_VALUES}
    FROM {CONFORMED_EXPORTS}"""

# ``id`` is null in inserted rows because generated ids are arbitrary.
UPSERTED_GOLD_WITHOUT_NEW_IDS = f"""
    WITH batch AS {_latest_valid_exports_sql(POLLUTANTS)}
    SELECT id, run_key, raw_response_id, city_id, {READING_SELECT_LIST}, coalesce(created_at, {WINDOW_END}) AS created_at,
           {WINDOW_END} AS updated_at, if(id IS NULL, 'inserted', 'updated') AS action
    FROM batch LEFT JOIN (SELECT geo_id, ts, id, created_at FROM observations) USING (geo_id, ts)
    UNION ALL
    SELECT id, run_key, raw_response_id, city_id, {READING_SELECT_LIST}, created_at, updated_at, 'kept'
    FROM observations ANTI JOIN batch USING (geo_id, ts)"""

GOLD_PARTIAL_UPSERT = f"""
    WITH batch AS (SELECT geo_id, ts, run_key, aqi, pm2_5, pm10 FROM {_latest_valid_exports_sql(["pm2_5", "pm10"])})
    SELECT geo_id, ts, run_key, aqi, {POLLUTANT_VALUES}, if(id IS NULL, 'inserted', 'updated') AS action
    FROM batch LEFT JOIN (SELECT * EXCLUDE (run_key, aqi, pm2_5, pm10) FROM observations) USING (geo_id, ts)
    UNION ALL
    SELECT geo_id, ts, run_key, aqi, {for_each_pollutant("{p}::DOUBLE")}, 'kept'
    FROM observations ANTI JOIN batch USING (geo_id, ts)"""

GOLD_MERGE_RESCORE = f"""
    SELECT geo_id, ts, aqi, pm2_5, pm2_5_24h_avg, aqi_category, risk_score
    FROM ({score_rows_sql(f"({UPSERTED_GOLD_WITHOUT_NEW_IDS})")})
    QUALIFY bool_or(action <> 'kept') OVER (PARTITION BY {utc_day("ts")})"""

PUBLISH_OUTPUTS = f"""
    WITH batch AS (SELECT geo_id, ts, pm2_5 FROM {BUILT_GOLD}),
    merged AS (FROM batch UNION ALL SELECT geo_id, ts, pm2_5 FROM observations ANTI JOIN batch USING (geo_id, ts))
    SELECT 1 AS position, 'table' AS target, 'air_pollution_gold' AS location,
           (SELECT count(*) FROM batch) AS rows_published, count(*) AS rows_stored,
           count(DISTINCT geo_id) AS locations_stored, sum(pm2_5) AS pm2_5_sum
    FROM merged
    UNION ALL
    SELECT 2, 'parquet', 'air_pollution_gold.parquet', count(*), count(*), count(DISTINCT geo_id), sum(pm2_5)
    FROM batch
    UNION ALL
    SELECT 3, 'object_store', 'exports/air_pollution_gold.parquet', count(*), count(*), count(DISTINCT geo_id),
           sum(pm2_5)
    FROM batch"""

SCORED_DASHBOARD_ROWS = f"SELECT {DASHBOARD_SELECT_LIST} FROM {SCORED_OBSERVATIONS}"

# Omits ``id`` because generated ids are arbitrary.
MERGED_DATABASE_WITHOUT_IDS = f"""
    WITH batch AS (SELECT * EXCLUDE (co, "no", no2, o3, so2, nh3) FROM {_latest_valid_exports_sql(["pm2_5", "pm10"])}),
    unsupplied AS (SELECT geo_id, ts, created_at, co, "no", no2, o3, so2, nh3 FROM observations),
    merged AS (
        SELECT run_key, raw_response_id, city_id, {READING_SELECT_LIST}, coalesce(created_at, {WINDOW_END}) AS created_at,
               {WINDOW_END} AS updated_at
        FROM batch LEFT JOIN unsupplied USING (geo_id, ts)
        UNION ALL
        SELECT run_key, raw_response_id, city_id, {READING_SELECT_LIST}, created_at, updated_at
        FROM observations ANTI JOIN batch USING (geo_id, ts))
    SELECT * EXCLUDE (created_at, updated_at), {AQI_CATEGORY_EXPR} AS aqi_category, {RISK_SCORE_EXPR} AS risk_score, created_at, updated_at
    FROM merged"""

GOLD_LOCATION_REKEY = f"""
    WITH places AS (
        SELECT city_id, city, country_code, lat, lon, {GEO_ID} AS geo_id
        FROM cities c JOIN geocoding_cache ON c.id = city_id),
    former AS (SELECT *, geo_id AS former_geo_id FROM observations),
    moved AS (
        FROM (SELECT * EXCLUDE (city, country_code, lat, lon, geo_id) FROM former) JOIN places USING (city_id)
        UNION ALL BY NAME
        FROM former ANTI JOIN places USING (city_id)),
    staying AS (
        SELECT *, count(*) OVER (PARTITION BY geo_id, ts) AS merged_rows FROM moved
        QUALIFY row_number() OVER (PARTITION BY geo_id, ts ORDER BY updated_at DESC, id DESC) = 1)
    SELECT geo_id, ts, id, city_id, city, country_code, lat::DOUBLE AS lat, lon::DOUBLE AS lon, aqi, {POLLUTANT_VALUES},
           {rolling_mean()} AS pm2_5_24h_avg, nullif(former_geo_id, geo_id) AS previous_geo_id, merged_rows
    FROM staying"""
