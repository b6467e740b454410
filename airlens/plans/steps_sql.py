"""DuckDB reference SQL for the queries in :mod:`airlens.plans.steps`."""

from airlens.plans.cities_sql import (
    ACTIVE_CITIES,
    LISTED_CITIES,
    LISTED_CITIES_WITH_ID,
    QUERY_TEXT,
    VALID_GEOCODER_RESPONSES,
    VALID_RECORDS,
    clean_text,
    resolve_coordinates_sql,
)
from airlens.plans.common_sql import (
    BATCH_SELECT_LIST,
    BUILT_GOLD,
    AQI_CATEGORY_EXPR,
    DASHBOARD_SELECT_LIST,
    LATEST_OBSERVATIONS,
    ENRICHED_RESPONSES,
    READING_SELECT_LIST,
    RECORD_COUNT,
    RISK_SCORE_EXPR,
    WINDOW_END,
    WINDOW_START,
    for_each_pollutant,
    round_half_up,
    explode_items_sql,
    rolling_mean,
)
from airlens.plans.dashboard_sql import _NAME_ORDER, LATEST_BY_LOCATION, LOCATION_TREND
from airlens.plans.responses_sql import (
    GEO_ID,
    STORED_WINDOW_RESPONSES,
    extraction_outcomes_sql,
)
from airlens.plans.runs_sql import REQUESTED_RUNS, PARSED_REQUESTS

_LOCATED_CITIES = (
    f"(FROM {resolve_coordinates_sql(ACTIVE_CITIES)} WHERE outcome <> 'unresolved')"
)

NORMALIZE_TEXT = (
    f"SELECT line_id, {clean_text('line_text')} AS text FROM city_csv_lines"
)
CITIES_VALID = f"SELECT * EXCLUDE (refused) FROM {VALID_RECORDS}"
CITIES_DISTINCT = f"SELECT * FROM {LISTED_CITIES}"
CITIES_NEW = (
    f"SELECT * FROM {LISTED_CITIES} EXCEPT SELECT city, country_code, state FROM cities"
)
CITY_ID_LOOKUP = f"SELECT * FROM {LISTED_CITIES_WITH_ID}"
CITIES_TABLE_SCAN = f"SELECT * FROM {ACTIVE_CITIES}"
CITIES_ACTIVE = (
    f"SELECT *, row_number() OVER (ORDER BY city_id) AS position FROM {ACTIVE_CITIES}"
)

GEOCODE_QUERY_TEXT = f"SELECT id AS city_id, {QUERY_TEXT} AS query_text FROM cities"
GEOCODE_RESPONSE_SCAN = """
    SELECT response_id, query_text, fetched_at, (place - 1)::INTEGER AS position, unnest(candidates[place])
    FROM (SELECT *, unnest(if(len(candidates) > 0, generate_series(1, len(candidates)), [NULL])) AS place
          FROM geocode_responses)"""
GEOCODE_BEST_CANDIDATE = f"SELECT * FROM {VALID_GEOCODER_RESPONSES}"
GEOCODE_RESOLVE = f"SELECT city_id, outcome, lat, lon FROM {_LOCATED_CITIES}"
LOCATION_KEYS = f"SELECT city_id, {GEO_ID} AS geo_id FROM {_LOCATED_CITIES}"

HISTORY_RESPONSE_SCAN = "SELECT * FROM history_responses"
RAW_RESPONSE_REUSE = f"""
    SELECT city_id, epoch({WINDOW_START})::BIGINT AS start_epoch, epoch({WINDOW_END})::BIGINT AS end_epoch,
           id AS raw_response_id, id IS NULL AS pending
    FROM {_LOCATED_CITIES} LEFT JOIN {STORED_WINDOW_RESPONSES} USING (city_id)"""
RAW_RESPONSE_APPEND = f"""
    SELECT city_id, request_start_utc, request_end_utc, geo_id, record_count, fetched_at,
           sha256(payload_json) AS payload_sha256
    FROM raw_responses
    UNION ALL
    SELECT city_id, {WINDOW_START}, {WINDOW_END}, geo_id, record_count, fetched_at, sha256(payload_json)
    FROM {extraction_outcomes_sql(ACTIVE_CITIES)} WHERE outcome = 'fetched'"""
RAW_BATCH_UNION = f"""
    SELECT city_id, outcome, geo_id, lat, lon, record_count, fetched_at
    FROM {extraction_outcomes_sql(ACTIVE_CITIES)} WHERE geo_id IS NOT NULL"""
RAW_RECORD_ENRICH = f"""
    SELECT run_key, raw_response_id, city_id, city, country_code, geo_id, lat::DOUBLE AS lat, lon::DOUBLE AS lon,
           fetched_at
    FROM {ENRICHED_RESPONSES}"""
PAYLOAD_RECORD_COUNT = (
    f"SELECT id, record_count, {RECORD_COUNT} AS payload_records FROM raw_responses"
)

OBSERVATIONS_TYPED = f"""
    SELECT raw_response_id, position, {READING_SELECT_LIST} FROM ({explode_items_sql(ENRICHED_RESPONSES)}) WHERE ts IS NOT NULL"""
PM25_ROLLING_AVG = f"SELECT geo_id, ts, pm2_5::DOUBLE AS pm2_5, {rolling_mean()} AS pm2_5_24h_avg FROM observations"
AQI_CATEGORY = (
    f"SELECT geo_id, ts, aqi, {AQI_CATEGORY_EXPR} AS aqi_category FROM observations"
)
RISK_SCORE = f"SELECT geo_id, ts, {RISK_SCORE_EXPR} AS risk_score FROM observations"
GOLD_LINEAGE_STAMP = f"""
    SELECT geo_id, ts, (SELECT min(id) FROM etl_runs WHERE run_id = '20250313T063000Z') AS run_key,
           raw_response_id, city_id
    FROM {BUILT_GOLD}"""
EXPORTED_BATCH = f"""
    SELECT * REPLACE ({for_each_pollutant(round_half_up("{p}", 4) + " AS {p}")}) FROM (SELECT {BATCH_SELECT_LIST} FROM {BUILT_GOLD})"""

UTC_NORMALIZE = f"""
    SELECT request_id, requested_at, timezone('UTC', t.utc) AS utc, floor(epoch(t.utc))::BIGINT AS epoch_seconds
    FROM {PARSED_REQUESTS} t"""
RUN_ID_FORMAT = f"SELECT request_id, run_id FROM {REQUESTED_RUNS}"
RUNTIME_WINDOW = f"SELECT request_id, history_hours, window_start_utc, window_end_utc FROM {REQUESTED_RUNS}"
TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in ("cities", "raw_responses", "observations")
)

VALID_TIMESTAMPS = "SELECT row_id, geo_id, ts FROM batch_rows WHERE ts IS NOT NULL"
OBSERVATION_COUNT = "SELECT count(*) AS row_count FROM observations"
LOCATION_COUNT = "SELECT count(DISTINCT geo_id) AS location_count FROM observations"
LATEST_TIMESTAMP = "SELECT max(ts) AS latest_ts FROM observations"
AVERAGE_LATEST_AQI = f"SELECT avg(aqi) AS average_aqi FROM {LATEST_OBSERVATIONS}"
HIGHEST_RISK_LOCATION = f"SELECT {DASHBOARD_SELECT_LIST} FROM {LATEST_OBSERVATIONS} ORDER BY risk_score DESC, {_NAME_ORDER} LIMIT 1"
WORST_PM25_LOCATION = f"SELECT {DASHBOARD_SELECT_LIST} FROM {LATEST_OBSERVATIONS} ORDER BY pm2_5 DESC NULLS LAST, {_NAME_ORDER} LIMIT 1"
LOCATION_DIRECTORY = f"SELECT position, label, geo_id FROM ({LATEST_BY_LOCATION})"
SELECTED_LOCATION = f"""
    SELECT requested, geo_id, ts, city, country_code
    FROM (SELECT DISTINCT requested, geo_id FROM ({LOCATION_TREND})) JOIN {LATEST_OBSERVATIONS} USING (geo_id)"""
