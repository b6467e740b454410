"""DuckDB specifications of the queries in :mod:`airlens.plans.responses`."""

from airlens.plans.cities_sql import ACTIVE_CITIES, resolve_coordinates_sql
from airlens.plans.common_sql import (
    IS_JSON_OBJECT,
    POLLUTANT_VALUES,
    RECORD_COUNT,
    WINDOW_END,
    WINDOW_START,
    round_half_up,
    explode_items_sql,
    utc_day,
)

GEO_ID = "replace(printf('%s,%s:%.4f,%.4f', city, country_code, lat::DOUBLE, lon::DOUBLE), ' ', '_')"

STORED_WINDOW_RESPONSES = f"(FROM raw_responses WHERE request_start_utc = {WINDOW_START} AND request_end_utc = {WINDOW_END})"

SUCCESSFUL_RESPONSES = f"""(
    SELECT * REPLACE ({round_half_up("lat", 6)} AS lat, {round_half_up("lon", 6)} AS lon), {RECORD_COUNT} AS record_count
    FROM history_responses WHERE status_code = 200 AND {IS_JSON_OBJECT})"""


def extraction_outcomes_sql(cities: str) -> str:
    """Build SQL that returns each city's extraction outcome and its response, if any."""
    return f"""(
        WITH places AS {resolve_coordinates_sql(cities)},
        reused AS (
            SELECT city_id, city, country_code, 'reused' AS outcome, geo_id, r.lat::DOUBLE AS lat, r.lon::DOUBLE AS lon,
                   record_count, fetched_at, payload_json
            FROM places p JOIN {STORED_WINDOW_RESPONSES} r USING (city_id) WHERE p.outcome <> 'unresolved'),
        fetched AS (
            SELECT city_id, city, country_code, 'fetched' AS outcome, {GEO_ID} AS geo_id, lat, lon,
                   record_count, fetched_at, payload_json
            FROM (FROM places ANTI JOIN reused USING (city_id)) JOIN {SUCCESSFUL_RESPONSES} USING (lat, lon)
            WHERE start_epoch = epoch({WINDOW_START}) AND end_epoch = epoch({WINDOW_END})
            QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY fetched_at, response_id) = 1),
        served AS (FROM reused UNION ALL FROM fetched)
        FROM served
        UNION ALL BY NAME
        SELECT city_id, city, country_code, if(outcome = 'unresolved', outcome, 'missing') AS outcome
        FROM places ANTI JOIN served USING (city_id))"""


REQUEST_PLAN = f"""
    WITH requests AS (
        SELECT city_id, g.lat::DOUBLE AS lat, g.lon::DOUBLE AS lon, epoch({WINDOW_START})::BIGINT AS start_epoch,
               epoch({WINDOW_END})::BIGINT AS end_epoch, r.id AS raw_response_id, r.id IS NULL AS pending
        FROM {ACTIVE_CITIES} JOIN geocoding_cache g USING (city_id) LEFT JOIN {STORED_WINDOW_RESPONSES} r USING (city_id))
    SELECT *, (call_no - 1) // 50 AS call_minute
    FROM (SELECT *, if(pending, row_number() OVER (PARTITION BY pending ORDER BY city_id), NULL) AS call_no
          FROM requests)"""

HISTORY_EXTRACT = f"SELECT city_id, outcome, geo_id, record_count, fetched_at FROM {extraction_outcomes_sql(ACTIVE_CITIES)}"

OBSERVATIONS_EXPLODE = f"""
    SELECT id AS raw_response_id, position, run_key, city_id, geo_id, ts, aqi, {POLLUTANT_VALUES}
    FROM ({explode_items_sql("raw_responses")}) WHERE ts IS NOT NULL"""

PAYLOAD_REJECTS = f"""
    SELECT id AS raw_response_id, position, geo_id, 'bad_dt' AS reason
    FROM ({explode_items_sql("raw_responses")}) WHERE ts IS NULL
    UNION ALL
    SELECT id, -1, geo_id, 'broken_json' FROM raw_responses WHERE NOT {IS_JSON_OBJECT}"""

RECENT_RAW_RESPONSES = """
    SELECT row_number() OVER (ORDER BY fetched_at DESC, id DESC)::INTEGER AS position,
           id, city_id, request_start_utc, request_end_utc, record_count, fetched_at
    FROM raw_responses QUALIFY position <= 5"""

RAW_RETENTION_ARCHIVE = f"""
    SELECT id,
           if(fetched_at < max(fetched_at) OVER () - INTERVAL 72 HOUR AND gold_rows = 0, 'archived', 'kept') AS action,
           {utc_day("fetched_at")} AS fetch_day, gold_rows, strlen(payload_json) AS payload_bytes,
           sha256(payload_json) AS payload_sha256
    FROM (SELECT *, (SELECT count(*) FROM observations o WHERE o.raw_response_id = r.id) AS gold_rows
          FROM raw_responses r)"""
