"""DuckDB reference SQL for the queries in :mod:`airlens.plans.cities`."""

from airlens.plans.common_sql import round_half_up

_WHITESPACE_PATTERN = r"[\pZ\x09-\x0D\x85]"


def clean_text(expr: str) -> str:
    return f"nullif(regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), '')"


def _split_csv_line(line: str) -> str:
    unquoted = """if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)"""
    return f"""[{unquoted} FOR cell IN regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1)]"""


def _extract_field(name: str) -> str:
    return f"if(refused, NULL, {clean_text(f'''cells[list_position(names, '{name}')]''')}) AS {name}"


def city_join_condition(left: str, right: str) -> str:
    join_keys = ("city", "country_code", "state")
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in join_keys
    )


HEADERS = f"""(
    SELECT *, NOT coalesce(list_has_all(names, ['city', 'country_code']), false) AS refused
    FROM (SELECT file_name, {_split_csv_line("header")} AS names
          FROM (SELECT file_name, min(line_text) FILTER (line_no = 1) AS header FROM city_csv_lines GROUP BY ALL)))"""

RECORDS = f"""(
    SELECT file_name, line_no, refused, {_extract_field("city")}, {_extract_field("country_code")}, {_extract_field("state")}
    FROM (SELECT *, {_split_csv_line("line_text")} AS cells FROM city_csv_lines
          WHERE line_no > 1 AND {clean_text("line_text")} IS NOT NULL)
    JOIN {HEADERS} USING (file_name))"""

VALID_RECORDS = (
    f"(SELECT * FROM {RECORDS} WHERE city IS NOT NULL AND country_code IS NOT NULL)"
)
LISTED_CITIES = f"(SELECT DISTINCT city, country_code, state FROM {VALID_RECORDS})"
LISTED_CITIES_WITH_ID = f"(SELECT *, (SELECT min(id) FROM cities c WHERE {city_join_condition('c', 'l')}) AS city_id FROM {LISTED_CITIES} l)"
ACTIVE_CITIES = (
    "(SELECT id AS city_id, city, country_code, state FROM cities WHERE is_active)"
)
QUERY_TEXT = "concat_ws(',', city, nullif(state, ''), country_code)"

VALID_GEOCODER_RESPONSES = f"""(
    SELECT query_text, {round_half_up("best.lat", 6)} AS lat, {round_half_up("best.lon", 6)} AS lon, best.name AS provider_name,
           best.state AS provider_state, best.country AS provider_country, fetched_at
    FROM (SELECT *, candidates[1] AS best FROM geocode_responses WHERE query_text IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY query_text ORDER BY fetched_at DESC, response_id DESC) = 1)
    WHERE best.lat BETWEEN -90 AND 90 AND best.lon BETWEEN -180 AND 180)"""

_PLACE_COLUMNS = "lat::DOUBLE AS lat, lon::DOUBLE AS lon, provider_name, provider_state, provider_country"


def resolve_coordinates_sql(cities_sql: str) -> str:
    return f"""(
        WITH asked AS (SELECT *, {QUERY_TEXT} AS query_text FROM {cities_sql})
        SELECT a.*, 'cached' AS outcome, {_PLACE_COLUMNS} FROM asked a JOIN geocoding_cache USING (city_id)
        UNION ALL
        SELECT a.*, if(lat IS NULL, 'unresolved', 'geocoded'), {_PLACE_COLUMNS}
        FROM (FROM asked ANTI JOIN geocoding_cache USING (city_id)) a LEFT JOIN {VALID_GEOCODER_RESPONSES} USING (query_text))"""


CITIES_CSV_SCAN = f"""
    SELECT file_name, line_no, city, country_code, state,
           CASE WHEN refused THEN 'bad_header'
                WHEN city IS NULL OR country_code IS NULL THEN 'invalid'
                WHEN row_number() OVER (PARTITION BY file_name, city, country_code, state ORDER BY line_no) > 1
                THEN 'duplicate'
                ELSE 'valid' END AS status
    FROM {RECORDS}"""

# Excludes ``id`` because the values assigned to new rows are unspecified.
SEEDED_CITIES_WITHOUT_IDS = f"""
    SELECT city, country_code, state, is_active, false AS inserted FROM cities
    UNION ALL
    SELECT *, true, true FROM ({LISTED_CITIES} EXCEPT SELECT city, country_code, state FROM cities)"""

SEED_COUNTS = f"""
    WITH listed AS (SELECT DISTINCT file_name, city, country_code, state FROM {VALID_RECORDS}),
    compared AS (
        SELECT file_name,
               EXISTS (FROM cities c WHERE {city_join_condition("c", "l")})
               OR EXISTS (FROM listed e WHERE {city_join_condition("e", "l")} AND e.file_name < l.file_name) AS is_stored
        FROM listed l)
    SELECT file_name, refused,
           (SELECT count(*) FROM compared j WHERE j.file_name = h.file_name AND NOT is_stored) AS inserted,
           (SELECT count(*) FROM compared j WHERE j.file_name = h.file_name AND is_stored) AS skipped_existing,
           (SELECT count(*) FROM {RECORDS} r
            WHERE r.file_name = h.file_name AND NOT r.refused AND (city IS NULL OR country_code IS NULL))
           AS skipped_invalid
    FROM {HEADERS} h"""

CITY_ID_LOOKUP_BY_NAME = f"""
    SELECT l.city, l.country_code, l.state, l.city_id, min(c.id) AS name_city_id, count(c.id) AS name_matches
    FROM {LISTED_CITIES_WITH_ID} l LEFT JOIN cities c USING (city, country_code) GROUP BY ALL"""

GEOCODE_CITIES = f"SELECT * EXCLUDE (city, country_code, state) FROM {resolve_coordinates_sql(ACTIVE_CITIES)}"

GEOCODE_CACHE_UPSERT = f"""
    WITH changes AS (
        SELECT c.id AS city_id, a.*, if(g.id IS NULL, 'inserted', 'updated') AS action
        FROM cities c JOIN {VALID_GEOCODER_RESPONSES} a ON a.query_text = {QUERY_TEXT}
        LEFT JOIN geocoding_cache g ON g.city_id = c.id
        WHERE g.id IS NULL OR g.fetched_at < a.fetched_at)
    SELECT * FROM changes
    UNION ALL
    SELECT city_id, query_text, {_PLACE_COLUMNS}, fetched_at, 'kept' FROM geocoding_cache ANTI JOIN changes USING (city_id)"""
