"""DuckDB specifications of the queries in :mod:`airlens.plans.runs`."""

from airlens.plans.common_sql import RUN_STATES, explode_items_sql, utc_day

_ISO_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$"

PARSED_REQUESTS = f"""(
    SELECT request_id, requested_at, source, coalesce(history_hours, 72) AS history_hours,
           try_cast(part.clock AS TIMESTAMP)
           - to_minutes(coalesce(try_cast(part.sign || part.hours AS INTEGER) * 60
                                 + try_cast(part.sign || part.minutes AS INTEGER), 0)) AS utc
    FROM (SELECT DISTINCT *,
                 regexp_extract(trim(requested_at, ' '), '{_ISO_TIMESTAMP_PATTERN}', ['clock', 'sign', 'hours', 'minutes']) AS part
          FROM run_requests))"""

REQUESTED_RUNS = f"""(
    SELECT request_id, strftime(utc, '%Y%m%dT%H%M%SZ') AS run_id, source, history_hours,
           timezone('UTC', utc - to_hours(history_hours)) AS window_start_utc,
           timezone('UTC', utc) AS window_end_utc, timezone('UTC', utc) AS started_at
    FROM {PARSED_REQUESTS} WHERE utc IS NOT NULL AND history_hours >= 0)"""

RUN_REGISTER = f"""
    SELECT * EXCLUDE (id, created_at), false AS created FROM etl_runs
    UNION ALL
    (SELECT * EXCLUDE (request_id), true FROM {REQUESTED_RUNS} ANTI JOIN etl_runs USING (run_id)
     QUALIFY request_id = min(request_id) OVER (PARTITION BY run_id))"""

RUN_STATUS_FOLD = f"""
    SELECT run_id, started_at, status, city_count, raw_response_count, gold_row_count, error_message, finished_at
    FROM {RUN_STATES}"""

RECENT_RUNS = f"""
    SELECT row_number() OVER (ORDER BY started_at DESC, run_id DESC)::INTEGER AS position, run_id, started_at, status,
           city_count, raw_response_count, gold_row_count
    FROM {RUN_STATES} QUALIFY position <= 5"""

_IN_WINDOW = "request_start_utc = window_start_utc AND request_end_utc = window_end_utc"

RUN_METRICS = f"""
    WITH hours AS (
        SELECT DISTINCT request_start_utc, request_end_utc, geo_id, ts
        FROM ({explode_items_sql("raw_responses")}) WHERE ts IS NOT NULL)
    SELECT run_id,
           (SELECT count(DISTINCT city_id) FROM raw_responses WHERE {_IN_WINDOW}) AS city_count,
           (SELECT count(*) FROM raw_responses WHERE {_IN_WINDOW} AND run_key = r.id) AS new_responses,
           (SELECT count(*) FROM raw_responses WHERE {_IN_WINDOW} AND run_key <> r.id) AS reused_responses,
           (SELECT count(*) FROM hours WHERE {_IN_WINDOW}) AS batch_gold_rows,
           (SELECT count(*) FROM observations WHERE run_key = r.id) AS current_gold_rows
    FROM etl_runs r"""

RUN_RELIABILITY_DAILY = f"""
    SELECT {utc_day("started_at")} AS day, count(*) AS runs, count(*) FILTER (status = 'succeeded') AS succeeded,
           count(*) FILTER (status = 'failed') AS failed,
           count(*) FILTER (status NOT IN ('succeeded', 'failed')) AS unfinished,
           count(*) FILTER (status = 'succeeded' AND ever_failed) AS recovered,
           median(took) AS median_seconds, max(took) AS max_seconds
    FROM (SELECT *, if(status = 'succeeded', (epoch_us(finished_at) - epoch_us(started_at)) / 1e6, NULL) AS took
          FROM {RUN_STATES})
    GROUP BY ALL"""
