"""DuckDB reference SQL for the final output tables of the streams in :mod:`airlens.plans.streams`."""

from airlens.plans.cities_sql import ACTIVE_CITIES
from airlens.plans.common_sql import (
    BATCH_SELECT_LIST,
    AQI_CATEGORY_EXPR,
    AGGREGATED_RUN_EVENTS,
    IS_CURRENT_EXPORT,
    CLEANED_EXPORTS,
    ENRICHED_RESPONSES,
    POLLUTANT_VALUES,
    READING_SELECT_LIST,
    RISK_SCORE_EXPR,
    for_each_pollutant,
    gold_rows,
    round_half_up,
    explode_items_sql,
    score_rows_sql,
    utc_day,
)
from airlens.plans.gold_sql import CONFORMED_EXPORTS
from airlens.plans.responses_sql import GEO_ID, SUCCESSFUL_RESPONSES

GOLD_INCREMENTAL_STREAM = f"""
    SELECT {BATCH_SELECT_LIST} FROM ({gold_rows(ENRICHED_RESPONSES, per="raw_response_id")})
    QUALIFY row_number() OVER (PARTITION BY geo_id, ts ORDER BY fetched_at DESC, raw_response_id DESC) = 1"""

RAW_INGEST_STREAM = f"""
    SELECT city_id, to_timestamp(start_epoch) AS request_start_utc, to_timestamp(end_epoch) AS request_end_utc,
           response_id, a.fetched_at, record_count
    FROM {ACTIVE_CITIES} JOIN geocoding_cache g USING (city_id)
    JOIN {SUCCESSFUL_RESPONSES} a ON a.lat = g.lat::DOUBLE AND a.lon = g.lon::DOUBLE AND start_epoch <= end_epoch
    QUALIFY row_number() OVER (PARTITION BY city_id, start_epoch, end_epoch ORDER BY a.fetched_at, response_id) = 1"""

API_HEALTH_STREAM = """
    SELECT to_timestamp((floor(epoch(fetched_at) / 60) - back) * 60) AS window_start, count(*) AS calls,
           count(*) FILTER (status_code = 429) AS throttled,
           count(*) FILTER (coalesce(status_code, 0) NOT IN (200, 429)) AS failed, count(*) > 250 AS over_quota
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS back
          FROM (SELECT DISTINCT response_id, fetched_at, status_code FROM history_responses))
    GROUP BY window_start"""

LATEST_SNAPSHOT_STREAM = f"""
    SELECT geo_id, ts, city, country_code, aqi, pm2_5, pm10, {AQI_CATEGORY_EXPR} AS aqi_category, {RISK_SCORE_EXPR} AS risk_score
    FROM {CLEANED_EXPORTS}
    QUALIFY row_number() OVER (PARTITION BY geo_id ORDER BY ts DESC, exported_at DESC, row_id DESC) = 1"""

COUNTRY_HOURLY_STREAM = f"""
    SELECT country_code, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start,
           count(DISTINCT geo_id) AS locations, count(DISTINCT geo_id) FILTER (aqi IN (4, 5)) AS poor_locations,
           avg(pm2_5) FILTER (pm2_5 >= 0) AS pm2_5_avg, max(pm2_5) FILTER (pm2_5 >= 0) AS pm2_5_max
    FROM (FROM {CLEANED_EXPORTS} WHERE country_code IS NOT NULL QUALIFY {IS_CURRENT_EXPORT}) GROUP BY ALL"""

POOR_AIR_ALERT_STREAM = f"""
    SELECT geo_id, {utc_day("ts")} AS day, min(ts) AS first_poor_ts, min(exported_at) AS first_reported_at,
           count(DISTINCT ts) AS poor_hours, max(aqi) AS worst_aqi
    FROM {CLEANED_EXPORTS} WHERE aqi IN (4, 5) GROUP BY ALL"""

RUN_LEDGER_STREAM = f"SELECT * EXCLUDE (ever_failed) FROM {AGGREGATED_RUN_EVENTS} SEMI JOIN etl_runs USING (run_id)"

LANDING_TO_DASHBOARD_STREAM = f"""
    WITH chosen AS (
        SELECT city_id, city, country_code, lat, lon, {GEO_ID} AS geo_id, response_id, r.fetched_at, payload_json
        FROM (FROM ({RAW_INGEST_STREAM}) ANTI JOIN raw_responses USING (city_id, request_start_utc, request_end_utc)) r
        JOIN {ACTIVE_CITIES} USING (city_id) JOIN geocoding_cache USING (city_id)
        JOIN (SELECT DISTINCT response_id, payload_json FROM history_responses) USING (response_id)),
    streamed AS (
        SELECT * REPLACE ({for_each_pollutant(round_half_up("{p}", 4) + " AS {p}")}) FROM ({explode_items_sql("chosen")})
        WHERE ts IS NOT NULL AND {for_each_pollutant("coalesce(abs({p}) < 99999999.99995, true)", " AND ")}
        QUALIFY row_number() OVER (
            PARTITION BY geo_id, ts ORDER BY fetched_at DESC, response_id DESC, city_id DESC, position DESC) = 1),
    merged AS (
        SELECT 'streamed' AS origin, {READING_SELECT_LIST} FROM streamed
        UNION ALL
        SELECT 'kept', {READING_SELECT_LIST} FROM observations ANTI JOIN streamed USING (geo_id, ts))
    SELECT geo_id, ts, origin, ts = max(ts) OVER (PARTITION BY geo_id) AS is_latest, city, country_code, lat, lon, aqi,
           {POLLUTANT_VALUES}, pm2_5_24h_avg, aqi_category, risk_score
    FROM ({score_rows_sql("merged")})"""

# Excludes ``error_message``, which is free-form text. The full table is rescored after each delivery.
DELIVERY_ATTEMPTS_WITHOUT_MESSAGES = f"""
    WITH deliveries AS (
        SELECT day, row_number() OVER (ORDER BY day) AS step
        FROM (SELECT DISTINCT {utc_day("exported_at")} AS day FROM batch_rows)),
    steps AS (SELECT 0 AS step UNION ALL SELECT step FROM deliveries),
    versions AS (
        SELECT {READING_SELECT_LIST}, 0 AS since, NULL AS exported_at, NULL AS row_id FROM observations
        UNION ALL
        SELECT {READING_SELECT_LIST}, step, exported_at, row_id
        FROM {CONFORMED_EXPORTS} JOIN deliveries ON day = {utc_day("exported_at")} WHERE problem IS NULL),
    merged AS (
        FROM versions JOIN steps ON since <= step
        QUALIFY 1 = row_number() OVER (
            PARTITION BY step, geo_id, ts ORDER BY since DESC, exported_at DESC, row_id DESC)),
    states AS MATERIALIZED (
        SELECT *, [city, country_code] AS place, [lat, lon, aqi, {for_each_pollutant("{p}")}] AS reading
        FROM ({score_rows_sql("merged", "step, geo_id")})),
    compared AS (
        SELECT a.step, a.ts,
               CASE WHEN b.ts IS NULL THEN 'inserted'
                    WHEN a.place <> b.place OR a.reading IS DISTINCT FROM b.reading THEN 'corrected'
                    WHEN a.pm2_5_24h_avg IS DISTINCT FROM b.pm2_5_24h_avg THEN 'rescored' END AS change
        FROM states a LEFT JOIN states b ON a.step = b.step + 1 AND a.geo_id = b.geo_id AND a.ts = b.ts),
    latest AS (
        SELECT *, count(*) OVER (PARTITION BY step, geo_id) AS size
        FROM states QUALIFY ts = max(ts) OVER (PARTITION BY step, geo_id)),
    served AS (
        SELECT step AS shown, coalesce(sum(size), 0)::BIGINT AS row_count, count(geo_id) AS location_count,
               max(ts) AS latest_ts, avg(aqi) AS average_aqi,
               first(geo_id ORDER BY risk_score DESC, city, country_code, geo_id) AS highest_risk_geo_id,
               first(geo_id ORDER BY pm2_5 DESC NULLS LAST, city, country_code, geo_id) AS worst_pm25_geo_id
        FROM steps LEFT JOIN latest USING (step) GROUP BY step),
    attempts AS (
        SELECT day, if(step = max(step) OVER (), 2, 1) AS attempt, 'succeeded' AS status, step, step AS shown
        FROM deliveries
        UNION ALL
        SELECT day, 1, 'failed', NULL, step - 1 FROM deliveries WHERE step = (SELECT max(step) FROM deliveries)),
    counted AS (
        SELECT day, attempt, status, shown, count(*) FILTER (change = 'inserted') AS inserted_rows,
               count(*) FILTER (change = 'corrected') AS corrected_rows,
               count(*) FILTER (change = 'rescored') AS rescored_rows,
               count(DISTINCT {utc_day("ts")}) FILTER (change IS NOT NULL) AS changed_days
        FROM attempts LEFT JOIN compared USING (step) GROUP BY ALL)
    SELECT * EXCLUDE (shown) FROM counted JOIN served USING (shown)"""
