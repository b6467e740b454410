"""DuckDB specifications of the queries in :mod:`airlens.plans.quality`."""

from airlens.plans.common_sql import (
    IS_CURRENT_EXPORT,
    CLEANED_EXPORTS,
    RUN_STATES,
    for_each_pollutant,
    round_half_up,
    explode_items_sql,
)
from airlens.schemas import POLLUTANTS

_UNIQUE_KEYS = {
    "cities": "city, country_code, state",
    "geocoding_cache": "city_id",
    "etl_runs": "run_id",
    "raw_responses": "city_id, request_start_utc, request_end_utc",
    "observations": "geo_id, ts",
    "batch_rows": "geo_id, ts",
    "history_responses": "lat, lon, start_epoch, end_epoch",
    "geocode_responses": "query_text",
}
_FOREIGN_KEY_TARGETS = {
    "city_id": "id FROM cities",
    "run_key": "id FROM etl_runs",
    "raw_response_id": "id FROM raw_responses",
    "run_id": "run_id FROM etl_runs",
}
_FOREIGN_KEY_COLUMNS = {
    "geocoding_cache": ["city_id"],
    "raw_responses": ["city_id", "run_key"],
    "observations": ["city_id", "run_key", "raw_response_id"],
    "batch_rows": ["city_id", "run_key", "raw_response_id"],
    "run_status_events": ["run_id"],
}
_REQUIRED_COLUMNS = (
    "run_key",
    "city_id",
    "ts",
    "city",
    "country_code",
    "lat",
    "lon",
    "geo_id",
)
_LIMITS = {"lat": "1000", "lon": "1000", **dict.fromkeys(POLLUTANTS, "1e8")}


def _column_counts_sql(name: str) -> str:
    value_expr = f'"{name}"' if name in _LIMITS else "0e0"
    return f"""SELECT '{name}' AS column_name, {name in _REQUIRED_COLUMNS} AS required, count(*) - count("{name}") AS null_rows,
                      count(*) FILTER (isnan({value_expr})) AS nan_rows,
                      count(*) FILTER (NOT isnan({value_expr}) AND abs({value_expr}) >= {_LIMITS.get(name, 1)})
                      AS out_of_range_rows
               FROM batch_rows"""


def _count_duplicates_sql(table: str) -> str:
    return f"(SELECT count(*) - count(DISTINCT ({_UNIQUE_KEYS[table]})) FROM {table})"


CHECK_UNIQUE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
               count(*) FILTER (n > 1) AS duplicate_keys, coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows,
               coalesce(max(n), 0) AS max_rows_per_key
        FROM (SELECT count(*) AS n FROM {table} GROUP BY {key})"""
    for table, key in _UNIQUE_KEYS.items()
)

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS checked_rows,
               count(orphan) AS orphan_rows, count(DISTINCT orphan) AS orphan_keys
        FROM (SELECT {column}, if({column} IN (SELECT {_FOREIGN_KEY_TARGETS[column]}), NULL, {column}) AS orphan FROM {table})"""
    for table, columns in _FOREIGN_KEY_COLUMNS.items()
    for column in columns
)

CHECK_COLUMNS = f"""
    SELECT *, out_of_range_rows + if(required, null_rows + nan_rows, 0) AS violations
    FROM ({" UNION ALL ".join(map(_column_counts_sql, (*_REQUIRED_COLUMNS, "raw_response_id", "aqi", *POLLUTANTS)))})"""

EXPORT_RECONCILE = f"""
    SELECT geo_id, count(*) FILTER (row_id IS NULL) AS only_stored, count(*) FILTER (id IS NULL) AS only_exported,
           count(id + row_id) FILTER (agrees) AS equal_rows, count(id + row_id) FILTER (NOT agrees) AS different_rows,
           min(ts) FILTER (id + row_id IS NOT NULL AND NOT agrees) AS first_different_ts
    FROM (SELECT geo_id, ts, id, row_id,
                 o.aqi IS NOT DISTINCT FROM e.aqi
                 AND {for_each_pollutant("o.{p}::DOUBLE IS NOT DISTINCT FROM " + round_half_up("e.{p}", 4), " AND ")} AS agrees
          FROM observations o FULL JOIN (FROM {CLEANED_EXPORTS} QUALIFY {IS_CURRENT_EXPORT}) e USING (geo_id, ts))
    GROUP BY geo_id"""

CUTOVER_VERIFICATION = f"""
    WITH runs AS {RUN_STATES},
    latest AS (FROM runs ORDER BY started_at DESC, run_id DESC LIMIT 1),
    checks (check_name, value, goal) AS (
        SELECT 'city_rows', count(*), NULL FROM cities
        UNION ALL SELECT 'raw_rows', count(*), NULL FROM raw_responses
        UNION ALL SELECT 'gold_rows', count(*), NULL FROM observations
        UNION ALL SELECT 'active_cities', count(*), NULL FROM cities WHERE is_active
        UNION ALL SELECT 'succeeded_runs', count(*), NULL FROM runs WHERE status = 'succeeded'
        UNION ALL SELECT 'latest_run_succeeded', count(*), 1 FROM latest WHERE status = 'succeeded'
        UNION ALL SELECT 'latest_run_counts', count(city_count) + count(raw_response_count) + count(gold_row_count), 3
                  FROM latest
        UNION ALL SELECT 'raw_duplicates', {_count_duplicates_sql("raw_responses")}, 0
        UNION ALL SELECT 'gold_duplicates', {_count_duplicates_sql("observations")}, 0)
    SELECT check_name, value, coalesce(value = goal, value > 0) AS passed FROM checks"""

CASCADE_DELETE = """
    WITH gone_cities AS (SELECT id FROM cities WHERE id IN (SELECT city_id FROM purge_requests)),
    gone_runs AS (SELECT id FROM etl_runs WHERE id IN (SELECT run_key FROM purge_requests)),
    gone_responses AS (
        SELECT id FROM raw_responses
        WHERE id IN (SELECT raw_response_id FROM purge_requests) OR city_id IN (FROM gone_cities)
           OR run_key IN (FROM gone_runs)),
    gone_rows AS (SELECT id FROM observations WHERE city_id IN (FROM gone_cities) OR run_key IN (FROM gone_runs))
    SELECT 'cities' AS table_name, id, 'deleted' AS action FROM gone_cities
    UNION ALL SELECT 'etl_runs', id, 'deleted' FROM gone_runs
    UNION ALL SELECT 'raw_responses', id, 'deleted' FROM gone_responses
    UNION ALL SELECT 'geocoding_cache', id, 'deleted' FROM geocoding_cache WHERE city_id IN (FROM gone_cities)
    UNION ALL SELECT 'observations', id, 'deleted' FROM gone_rows
    UNION ALL SELECT 'observations', id, 'unlinked' FROM observations
              WHERE raw_response_id IN (FROM gone_responses) AND id NOT IN (FROM gone_rows)"""

GOLD_LINEAGE_AUDIT = f"""
    WITH items AS (
        SELECT id, geo_id, ts, fetched_at, [aqi, {for_each_pollutant(f"coalesce({round_half_up('{p}', 4)}, {{p}})")}] AS measures
        FROM ({explode_items_sql("raw_responses")}) WHERE ts IS NOT NULL
        QUALIFY position = max(position) OVER (PARTITION BY id, ts)),
    newest AS (FROM items QUALIFY row_number() OVER (PARTITION BY geo_id, ts ORDER BY fetched_at DESC, id DESC) = 1),
    gold AS (SELECT *, [aqi, {for_each_pollutant("{p}::DOUBLE")}] AS measures FROM observations)
    SELECT g.geo_id, g.ts, raw_response_id,
           CASE WHEN raw_response_id IS NULL THEN 'unlinked'
                WHEN raw_response_id NOT IN (SELECT id FROM raw_responses) THEN 'dangling'
                WHEN i.id IS NULL THEN 'no_item'
                WHEN i.measures IS NOT DISTINCT FROM g.measures THEN 'verified'
                ELSE 'different' END AS status,
           n.id AS newest_response_id,
           coalesce(n.fetched_at > updated_at AND n.measures IS DISTINCT FROM g.measures, false) AS outdated
    FROM gold g LEFT JOIN items i ON i.id = raw_response_id AND i.geo_id = g.geo_id AND i.ts = g.ts
    LEFT JOIN newest n ON n.geo_id = g.geo_id AND n.ts = g.ts"""
