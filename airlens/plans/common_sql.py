"""Shared SQL fragments for the DuckDB reference queries."""

from airlens.schemas import POLLUTANTS


def for_each_pollutant(template: str, separator: str = ", ") -> str:
    """Render ``template`` for every pollutant, with ``{p}`` as its quoted column and ``{name}`` as its name."""
    return separator.join(
        template.format(p=f'"{name}"', name=name) for name in POLLUTANTS
    )


def round_half_up(expr: str, scale: int) -> str:
    """Build SQL that rounds a double's decimal representation half up; null on non-finite input or overflow."""
    return f"round(try_cast(({expr})::VARCHAR AS DECIMAL(38, 20)), {scale})::DOUBLE"


def number(expr: str) -> str:
    return f"if(isfinite(try_cast({expr} AS DOUBLE)), try_cast({expr} AS DOUBLE), NULL)"


def utc_day(ts: str) -> str:
    return f"make_timestamp(epoch_us({ts}))::DATE"


def rolling_mean(partition_by: str = "geo_id") -> str:
    """Build SQL for the 24-row rolling mean of PM2.5, using integer arithmetic in units of 1e-12."""
    window = f"OVER (PARTITION BY {partition_by} ORDER BY ts ROWS 23 PRECEDING)"
    total = f"sum((pm2_5::VARCHAR::DECIMAL(24, 12) * 1000000000000::DECIMAL(13, 0))::HUGEINT) {window}"
    divisor = f"(100000000 * count(pm2_5) {window})"
    return f"(sign({total}) * ((2 * abs({total}) + {divisor}) // (2 * {divisor})))::DOUBLE / 1e4"


def score_rows_sql(source_sql: str, partition_by: str = "geo_id") -> str:
    return f"""SELECT *, {rolling_mean(partition_by)} AS pm2_5_24h_avg, {AQI_CATEGORY_EXPR} AS aqi_category, {RISK_SCORE_EXPR} AS risk_score
               FROM {source_sql}"""


def explode_items_sql(responses_sql: str) -> str:
    """Build SQL that explodes valid payloads into one row per list item; ``ts`` is null where ``dt`` is invalid."""
    return f"""
        SELECT * EXCLUDE (item),
               to_timestamp(trunc({number("item ->> '$.dt'")})) AS ts,
               try_cast(trunc({number("item ->> '$.main.aqi'")}) AS INTEGER) AS aqi,
               {for_each_pollutant(number("item ->> '$.components.{name}'") + " AS {p}")}
        FROM (SELECT * EXCLUDE (list), unnest(list) AS item, (generate_subscripts(list, 1) - 1)::INTEGER AS position
              FROM (SELECT * EXCLUDE (payload_json), if({IS_JSON_OBJECT}, payload_json, NULL) -> '$.list[*]' AS list
                    FROM {responses_sql}))"""


def gold_rows(
    responses_sql: str,
    precedence: str = "fetched_at DESC, raw_response_id DESC",
    per: str = "geo_id",
) -> str:
    deduplicated_sql = f"""(SELECT * FROM ({explode_items_sql(responses_sql)}) WHERE ts IS NOT NULL
                   QUALIFY row_number() OVER (PARTITION BY {per}, ts ORDER BY {precedence}, position DESC) = 1)"""
    return score_rows_sql(deduplicated_sql, per)


WINDOW_START = "TIMESTAMPTZ '2025-03-10 06:30:00+00'"
WINDOW_END = "TIMESTAMPTZ '2025-03-13 06:30:00+00'"

AQI_CATEGORY_EXPR = """CASE aqi WHEN 1 THEN 'Good' WHEN 2 THEN 'Fair' WHEN 3 THEN 'Moderate' WHEN 4 THEN 'Poor'
                       WHEN 5 THEN 'Very Poor' ELSE 'Unknown' END"""
RISK_SCORE_EXPR = """(round_even((coalesce(aqi, 0) * 1e1 + coalesce(pm2_5::DOUBLE, 0) * 8e-1 + coalesce(pm10::DOUBLE, 0) * 3e-1
                       + coalesce(o3::DOUBLE, 0) * 5e-2 + coalesce(no2::DOUBLE, 0) * 5e-2) * 1000, 0) / 1000)"""
IS_JSON_OBJECT = "coalesce(json_type(if(json_valid(payload_json), payload_json, NULL)) = 'OBJECT', false)"
RECORD_COUNT = f"coalesce(json_array_length(if({IS_JSON_OBJECT}, payload_json, NULL), '$.list'), 0)::INTEGER"

POLLUTANT_VALUES = for_each_pollutant("{p}::DOUBLE AS {p}")
READING_SELECT_LIST = f"ts, city, country_code, lat::DOUBLE AS lat, lon::DOUBLE AS lon, geo_id, aqi, {POLLUTANT_VALUES}"
DASHBOARD_SELECT_LIST = (
    f"{READING_SELECT_LIST}, pm2_5_24h_avg, aqi_category, risk_score"
)
BATCH_SELECT_LIST = f"run_key, raw_response_id, city_id, {DASHBOARD_SELECT_LIST}"

ENRICHED_RESPONSES = """(SELECT r.id AS raw_response_id, run_key, city_id, geo_id, lat, lon, fetched_at, payload_json,
                             city, country_code
                      FROM raw_responses r JOIN cities c ON c.id = r.city_id)"""
BUILT_GOLD = f"({gold_rows(ENRICHED_RESPONSES)})"
SCORED_OBSERVATIONS = f"({score_rows_sql('observations')})"
LATEST_OBSERVATIONS = f"(SELECT * FROM {SCORED_OBSERVATIONS} QUALIFY ts = max(ts) OVER (PARTITION BY geo_id))"
VALID_READINGS = f"(SELECT * REPLACE ({for_each_pollutant('if({p} >= 0, {p}::DOUBLE, NULL) AS {p}')}) FROM observations)"
CLEANED_EXPORTS = f"""(SELECT DISTINCT * REPLACE ({for_each_pollutant("if(abs({p}) < 1e8, {p}, NULL) AS {p}")})
                     FROM batch_rows WHERE geo_id IS NOT NULL AND ts IS NOT NULL)"""
IS_CURRENT_EXPORT = "row_number() OVER (PARTITION BY geo_id, ts ORDER BY exported_at DESC, row_id DESC) = 1"

AGGREGATED_RUN_EVENTS = """(
    SELECT run_id, count(DISTINCT seq) AS updates, max(seq) AS last_seq, arg_max(status, seq) AS status,
           arg_max(city_count, seq)::INTEGER AS city_count,
           arg_max(raw_response_count, seq)::INTEGER AS raw_response_count,
           arg_max(gold_row_count, seq)::INTEGER AS gold_row_count, arg_max(error_message, seq) AS error_message,
           arg_max(finished_at, seq) AS finished_at, bool_or(status = 'failed') AS ever_failed
    FROM run_status_events GROUP BY run_id)"""
RUN_STATES = f"""(SELECT * REPLACE (coalesce(status, 'running') AS status)
                  FROM etl_runs LEFT JOIN {AGGREGATED_RUN_EVENTS} USING (run_id))"""
