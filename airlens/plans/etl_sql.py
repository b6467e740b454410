"""DuckDB reference SQL for the queries in :mod:`airlens.plans.etl`."""

from airlens.plans.cities_sql import (
    ACTIVE_CITIES,
    LISTED_CITIES_WITH_ID,
    VALID_RECORDS,
    resolve_coordinates_sql,
)
from airlens.plans.common_sql import (
    POLLUTANT_VALUES,
    for_each_pollutant,
    gold_rows,
    round_half_up,
)
from airlens.plans.responses_sql import extraction_outcomes_sql


def _build_run_ctes(cities_sql: str) -> str:
    return f"""
        outcomes AS {extraction_outcomes_sql(cities_sql)},
        batch AS ({gold_rows("outcomes", precedence="city_id DESC")}),
        totals AS (
            SELECT count(*) AS cities, count(geo_id) AS responses, count(*) FILTER (outcome = 'fetched') AS fetched,
                   (SELECT count(*) FROM batch) AS batch_rows,
                   (SELECT count(*) FROM batch ANTI JOIN observations USING (geo_id, ts)) AS inserted
            FROM outcomes)"""


def _is_new_run(run_id: str) -> str:
    return f"(NOT EXISTS (FROM etl_runs WHERE run_id = '{run_id}'))::INTEGER"


ETL_RUN = f"""
    WITH {_build_run_ctes(ACTIVE_CITIES)}
    SELECT geo_id, ts, if(id IS NULL, 'inserted', 'updated') AS action, '20250313T063000Z' AS run_id, city_id, city,
           country_code, lat, lon, aqi, {for_each_pollutant(round_half_up("{p}", 4) + " AS {p}")},
           pm2_5_24h_avg, aqi_category, risk_score
    FROM batch LEFT JOIN (SELECT geo_id, ts, id FROM observations) USING (geo_id, ts)
    UNION ALL
    SELECT geo_id, ts, 'kept', run_id, city_id, city, country_code, lat::DOUBLE, lon::DOUBLE, aqi, {POLLUTANT_VALUES},
           NULL, NULL, NULL
    FROM (FROM observations ANTI JOIN batch USING (geo_id, ts)) LEFT JOIN etl_runs r ON r.id = run_key"""

ETL_RUN_FROM_FILES = f"""
    WITH listed AS {LISTED_CITIES_WITH_ID}, {_build_run_ctes("(FROM listed WHERE city_id IS NOT NULL)")}
    SELECT l.city, l.country_code, l.state, l.city_id, coalesce(outcome, 'unknown_city') AS outcome,
           (SELECT count(*) FROM batch b WHERE b.city_id = l.city_id) AS gold_rows
    FROM listed l LEFT JOIN outcomes USING (city_id)"""

ETL_RERUN = f"""
    WITH {_build_run_ctes(ACTIVE_CITIES)},
    growth (table_name, rows_before, first_adds, second_adds, second_run_rows) AS (
        SELECT 'cities', count(*), 0, 0, NULL FROM cities
        UNION ALL
        SELECT 'geocoding_cache', count(*), (SELECT count(*) FROM {resolve_coordinates_sql(ACTIVE_CITIES)} WHERE outcome = 'geocoded'), 0, NULL
        FROM geocoding_cache
        UNION ALL
        SELECT 'etl_runs', count(*), {_is_new_run("20250313T063000Z")}, {_is_new_run("20250313T073000Z")}, NULL
        FROM etl_runs
        UNION ALL
        SELECT 'raw_responses', count(*), (SELECT fetched FROM totals), 0, 0 FROM raw_responses
        UNION ALL
        SELECT 'observations', count(*), (SELECT inserted FROM totals), 0, (SELECT batch_rows FROM totals)
        FROM observations)
    SELECT table_name, rows_before, rows_before + first_adds AS rows_after_first,
           rows_before + first_adds + second_adds AS rows_after_second, second_run_rows
    FROM growth"""

# Excludes ``error_message`` because its exact text is unspecified.
ATTEMPTS_WITHOUT_MESSAGES = f"""
    WITH {_build_run_ctes(ACTIVE_CITIES)},
    sizes AS (
        SELECT *, cities = responses AS is_complete, (SELECT count(*) FROM raw_responses) + fetched AS raw_rows,
               (SELECT count(*) FROM observations) AS gold_before
        FROM totals)
    SELECT '20250313T063000Z' AS run_id, if(is_complete, 'succeeded', 'failed') AS status,
           if(is_complete, cities, NULL) AS city_count, if(is_complete, responses, NULL) AS raw_response_count,
           if(is_complete, batch_rows, NULL) AS gold_row_count, raw_rows AS stored_raw_rows,
           gold_before + if(is_complete, inserted, 0) AS stored_gold_rows
    FROM sizes
    UNION ALL
    SELECT '20250313T073000Z', 'failed', nullif(cities, 0), nullif(responses, 0), NULL, raw_rows,
           gold_before + if(is_complete, inserted, 0)
    FROM sizes
    UNION ALL
    SELECT '20250313T083000Z', 'succeeded', cities, responses, batch_rows, raw_rows, gold_before + inserted
    FROM sizes"""

# The first three CTEs shadow the stored tables with the same names.
FRESH_START_BRINGUP = f"""
    WITH cities AS (
        SELECT row_number() OVER (ORDER BY min((file_name, line_no))) AS id, city, country_code, state,
               true AS is_active
        FROM {VALID_RECORDS} GROUP BY city, country_code, state),
    geocoding_cache AS (FROM main.geocoding_cache LIMIT 0),
    raw_responses AS (FROM main.raw_responses LIMIT 0),
    outcomes AS {extraction_outcomes_sql(ACTIVE_CITIES)},
    latest AS (
        SELECT *, count(*) OVER (PARTITION BY geo_id) AS row_count FROM ({gold_rows("outcomes", "city_id DESC")})
        QUALIFY ts = max(ts) OVER (PARTITION BY geo_id))
    SELECT row_number() OVER (ORDER BY city, country_code, geo_id) AS position, geo_id, row_count, ts, city,
           country_code, lat, lon, aqi, {for_each_pollutant(round_half_up("{p}", 4) + " AS {p}")},
           pm2_5_24h_avg, aqi_category, risk_score
    FROM latest"""
