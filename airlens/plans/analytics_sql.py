"""Brute-force DuckDB reference SQL for the exact (non-approximate) queries in :mod:`airlens.plans.analytics`."""

from itertools import combinations

from airlens.plans.common_sql import (
    IS_JSON_OBJECT,
    CLEANED_EXPORTS,
    RISK_SCORE_EXPR,
    VALID_READINGS,
    for_each_pollutant,
    utc_day,
)
from airlens.schemas import POLLUTANTS

_DAY = utc_day("ts")
_HOUR = "floor(epoch(ts) / 3600)::BIGINT"
_NEWEST = "(SELECT * FROM observations QUALIFY ts = max(ts) OVER (PARTITION BY geo_id))"
_KM_FROM_A_TO_B = """(2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(b.lat::DOUBLE - a.lat::DOUBLE) / 2), 2)
    + cos(radians(a.lat::DOUBLE)) * cos(radians(b.lat::DOUBLE))
      * pow(sin(radians(b.lon::DOUBLE - a.lon::DOUBLE) / 2), 2)))))"""

DAILY_LOCATION_STATS = f"""
    SELECT geo_id, {_DAY} AS day, count(*) AS row_count, count(pm2_5) AS pm2_5_count, avg(pm2_5) AS pm2_5_avg,
           max(pm2_5) AS pm2_5_max, avg(pm10) AS pm10_avg, max(o3) AS o3_max,
           max(aqi) FILTER (aqi BETWEEN 1 AND 5) AS worst_aqi, max(risk) AS peak_risk,
           first(ts ORDER BY risk DESC, ts) AS peak_ts
    FROM {VALID_READINGS} JOIN (SELECT id, {RISK_SCORE_EXPR} AS risk FROM observations) USING (id) GROUP BY ALL"""

COUNTRY_DAY_ROLLUP = f"""
    SELECT ['country_day', 'country', 'day', 'total'][grouping(country_code, day) + 1] AS level, country_code, day,
           count(*) AS row_count, count(DISTINCT geo_id) AS locations, avg(pm2_5) AS pm2_5_avg,
           count(*) FILTER (aqi IN (4, 5)) / nullif(count(*) FILTER (aqi BETWEEN 1 AND 5), 0) AS poor_share
    FROM (SELECT *, {_DAY} AS day FROM {VALID_READINGS}) GROUP BY CUBE (country_code, day)"""

CATEGORY_HOURS = """
    SELECT geo_id, count(*) FILTER (aqi = 1) AS good, count(*) FILTER (aqi = 2) AS fair,
           count(*) FILTER (aqi = 3) AS moderate, count(*) FILTER (aqi = 4) AS poor,
           count(*) FILTER (aqi = 5) AS very_poor,
           count(*) FILTER (aqi IS NULL OR aqi NOT BETWEEN 1 AND 5) AS unknown_hours,
           coalesce(['Good', 'Fair', 'Moderate', 'Poor', 'Very Poor']
                    [first(aqi ORDER BY n DESC, aqi DESC) FILTER (aqi BETWEEN 1 AND 5)], 'Unknown') AS usual_category
    FROM (SELECT *, count(*) OVER (PARTITION BY geo_id, aqi) AS n FROM observations) GROUP BY geo_id"""

DIURNAL_PROFILE = f"""
    SELECT country_code, ((({_HOUR} + floor((lon + 7.5) / 15)::BIGINT) % 24 + 24) % 24)::INTEGER AS local_hour,
           count(*) AS row_count, avg(no2) AS no2_avg, avg(o3) AS o3_avg, avg(pm2_5) AS pm2_5_avg,
           median(pm2_5) AS pm2_5_median
    FROM {VALID_READINGS} GROUP BY ALL"""

DAILY_RISK_RANKS = f"""
    WITH ranks AS (
        SELECT *, row_number() OVER (PARTITION BY day ORDER BY peak_risk DESC, geo_id) AS risk_rank
        FROM (SELECT {_DAY} AS day, geo_id, max({RISK_SCORE_EXPR}) AS peak_risk FROM observations GROUP BY ALL))
    SELECT t.*, y.risk_rank AS previous_rank, y.risk_rank - t.risk_rank AS rank_change
    FROM ranks t LEFT JOIN ranks y ON y.geo_id = t.geo_id AND y.day = t.day - 1"""

RISK_DRIVERS = """
    WITH terms AS (
        SELECT geo_id, unnest([1, 2, 3, 4, 5]) AS place, unnest(['aqi', 'pm2_5', 'pm10', 'o3', 'no2']) AS term,
               unnest([10 * greatest(aqi, 0)::BIGINT, 0.8 * greatest(pm2_5, 0), 0.3 * greatest(pm10, 0),
                       0.05 * greatest(o3, 0), 0.05 * greatest(no2, 0)]) AS points
        FROM observations),
    totals AS (SELECT geo_id, place, term, sum(points) AS points, count(*) AS n FROM terms GROUP BY ALL)
    SELECT geo_id, term, points::DOUBLE / n AS mean_points,
           points::DOUBLE / nullif(sum(points) OVER (PARTITION BY geo_id), 0)::DOUBLE AS share,
           row_number() OVER (PARTITION BY geo_id ORDER BY points DESC, place)::INTEGER AS term_rank
    FROM totals"""

POLLUTANT_CORRELATION = f"WITH readings AS {VALID_READINGS} " + " UNION ALL ".join(
    f"""SELECT country_code, '{a}' AS pollutant_a, '{b}' AS pollutant_b, count(x) AS pairs,
               if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
        FROM (SELECT country_code, "{a}" + 0 * "{b}" AS x, "{b}" + 0 * "{a}" AS y FROM readings)
        GROUP BY country_code"""
    for a, b in combinations(POLLUTANTS, 2)
)

PM25_CLOCK_24H_AVG = f"""
    SELECT geo_id, ts, count(pm2_5) OVER clock AS window_values, avg(pm2_5) OVER clock AS clock_avg,
           (epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY geo_id ORDER BY ts ROWS 23 PRECEDING)) / 36e8
           AS row_frame_hours
    FROM {VALID_READINGS}
    WINDOW clock AS (PARTITION BY geo_id ORDER BY epoch_us(ts) RANGE 86399999999 PRECEDING)"""

TREND_72H = f"""
    SELECT geo_id, last_ts, count(pm2_5) FILTER (hours > -72) AS recent_values,
           avg(pm2_5) FILTER (hours > -72) AS recent_avg,
           avg(pm2_5) FILTER (hours > -144 AND hours <= -72) AS previous_avg,
           if(recent_values > 1, regr_slope(pm2_5, hours) FILTER (hours > -72), NULL) AS slope_per_hour
    FROM (SELECT *, max(ts) OVER (PARTITION BY geo_id) AS last_ts, (epoch_us(ts) - epoch_us(last_ts)) / 36e8 AS hours
          FROM {VALID_READINGS})
    GROUP BY geo_id, last_ts"""

POOR_AIR_EPISODES = f"""
    WITH marked AS (
        SELECT *,
               NOT coalesce(lag(aqi) OVER w IN (4, 5) AND epoch_us(ts) - epoch_us(lag(ts) OVER w) <= 36e8, false)
               AS opens
        FROM {VALID_READINGS} WINDOW w AS (PARTITION BY geo_id ORDER BY ts))
    SELECT geo_id, start_ts, max(ts) AS end_ts, count(*) AS row_count, max(aqi) AS worst_aqi, max(pm2_5) AS peak_pm2_5
    FROM (SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY geo_id ORDER BY ts) AS start_ts
          FROM marked WHERE aqi IN (4, 5))
    GROUP BY ALL"""

PM25_SPIKES = """
    SELECT o.geo_id, o.ts, o.pm2_5::DOUBLE AS pm2_5, count(*) AS baseline_values,
           median(b.pm2_5::DECIMAL(18, 6))::DOUBLE AS baseline_median
    FROM observations o
    JOIN observations b ON b.geo_id = o.geo_id AND b.ts >= o.ts - INTERVAL 24 HOUR AND b.ts < o.ts AND b.pm2_5 >= 0
    GROUP BY o.geo_id, o.ts, o.pm2_5
    HAVING count(*) >= 12 AND o.pm2_5 > 3 * median(b.pm2_5::DECIMAL(18, 6))"""

PM25_SMOOTHING = f"""
    SELECT geo_id, ts, pm2_5,
           list_reduce(list(pm2_5) FILTER (pm2_5 IS NOT NULL) OVER (PARTITION BY geo_id ORDER BY ts),
                       lambda level, value: 0.08 * value + 0.92 * level) AS smoothed
    FROM {VALID_READINGS}"""

HOURLY_GAP_FILL = f"""
    WITH hours AS (SELECT geo_id, {_HOUR} AS h, pm2_5 FROM {VALID_READINGS} WHERE epoch_us(ts) % 3600000000 = 0),
    grid AS (SELECT geo_id, unnest(generate_series(min(h), max(h))) AS h FROM hours GROUP BY geo_id),
    framed AS (
        SELECT *, arg_max(pm2_5, h) OVER earlier AS v0, max(h) FILTER (pm2_5 IS NOT NULL) OVER earlier AS h0,
               arg_min(pm2_5, h) OVER later AS v1, min(h) FILTER (pm2_5 IS NOT NULL) OVER later AS h1
        FROM grid LEFT JOIN hours USING (geo_id, h)
        WINDOW earlier AS (PARTITION BY geo_id ORDER BY h), later AS (PARTITION BY geo_id ORDER BY h DESC))
    SELECT geo_id, to_timestamp(h * 3600) AS ts,
           CASE WHEN h1 = h0 THEN v0 WHEN h1 - h0 <= 6 THEN v0 + (v1 - v0) * (h - h0) / (h1 - h0) END AS pm2_5,
           CASE WHEN h1 = h0 THEN 'observed' WHEN h1 - h0 <= 6 THEN 'interpolated' ELSE 'missing' END AS origin
    FROM framed"""

BACKFILL_PLAN = f"""
    WITH hours AS (SELECT geo_id, {_HOUR} AS h FROM observations),
    missing AS (
        SELECT geo_id, unnest(generate_series(min(h), max(h))) AS h FROM hours GROUP BY geo_id EXCEPT FROM hours),
    stretches AS (SELECT *, h - row_number() OVER (PARTITION BY geo_id ORDER BY h) AS stretch FROM missing),
    pieces AS (SELECT *, (h - min(h) OVER (PARTITION BY geo_id, stretch)) // 72 AS piece FROM stretches)
    SELECT geo_id, to_timestamp(min(h) * 3600) AS window_start, to_timestamp(max(h) * 3600) AS window_end,
           count(*)::INTEGER AS missing_hours, lat::DOUBLE AS lat, lon::DOUBLE AS lon
    FROM pieces JOIN {_NEWEST} USING (geo_id) GROUP BY geo_id, stretch, piece, lat, lon"""

NEARBY_PM25_ESTIMATE = f"""
    WITH near AS (
        SELECT a.city_id, b.geo_id, b.pm2_5::DOUBLE AS pm2_5, greatest({_KM_FROM_A_TO_B}, 1) AS km,
               row_number() OVER (PARTITION BY a.city_id ORDER BY {_KM_FROM_A_TO_B}, b.geo_id) AS place
        FROM geocoding_cache a JOIN {_NEWEST} b ON b.city_id <> a.city_id AND b.pm2_5 >= 0 AND {_KM_FROM_A_TO_B} <= 100
        QUALIFY place <= 3)
    SELECT city_id, count(geo_id)::INTEGER AS neighbours, arg_min(geo_id, place) AS nearest_geo_id,
           min(km) AS nearest_km, sum(pm2_5 / km / km) / sum(1 / km / km) AS pm2_5_estimate
    FROM geocoding_cache LEFT JOIN near USING (city_id) GROUP BY city_id"""

HOTSPOT_REGIONS = f"""
    WITH RECURSIVE hot AS (
        SELECT day, geo_id, lat, lon
        FROM (SELECT DISTINCT {_DAY} AS day, geo_id FROM observations WHERE aqi IN (4, 5))
        JOIN {_NEWEST} USING (geo_id)),
    links AS (
        SELECT day, a.geo_id AS one, b.geo_id AS other FROM hot a JOIN hot b USING (day) WHERE {_KM_FROM_A_TO_B} <= 50),
    reach (day, geo_id, reached) AS (
        SELECT day, geo_id, geo_id FROM hot
        UNION
        SELECT r.day, r.geo_id, l.other FROM reach r JOIN links l ON l.day = r.day AND l.one = r.reached)
    SELECT day, geo_id, min(reached) AS region_id, count(*) AS region_size FROM reach GROUP BY ALL"""

LOCATION_IDENTITY_GROUPS = """
    WITH RECURSIVE pairs AS (
        SELECT DISTINCT *
        FROM (SELECT city_id, geo_id FROM observations UNION ALL SELECT city_id, geo_id FROM raw_responses)),
    reach (geo_id, reached) AS (
        SELECT geo_id, geo_id FROM pairs
        UNION
        SELECT r.geo_id, b.geo_id
        FROM reach r JOIN pairs a ON a.geo_id = r.reached JOIN pairs b ON b.city_id = a.city_id)
    SELECT r.geo_id, min(reached) AS group_id, count(DISTINCT reached) AS group_locations,
           count(DISTINCT city_id) AS group_cities
    FROM reach r JOIN pairs p ON p.geo_id = r.reached GROUP BY r.geo_id"""

PROVIDER_REVISIONS = f"""
    WITH compared AS (
        SELECT *, row_number() OVER w AS n, n > 1 AND measures IS DISTINCT FROM lag(measures) OVER w AS is_revision
        FROM (SELECT *, [aqi::DOUBLE, {for_each_pollutant("{p}")}] AS measures FROM {CLEANED_EXPORTS})
        WINDOW w AS (PARTITION BY geo_id, ts ORDER BY exported_at, row_id))
    SELECT geo_id, ts, count(*) AS versions, count(*) FILTER (is_revision) AS revisions,
           max(exported_at) FILTER (is_revision) AS last_revised_at,
           first(aqi ORDER BY n) AS first_aqi, last(aqi ORDER BY n) AS last_aqi,
           first(pm2_5 ORDER BY n) AS first_pm2_5, last(pm2_5 ORDER BY n) AS last_pm2_5
    FROM compared GROUP BY geo_id, ts HAVING revisions > 0"""

SNAPSHOT_HISTORY = f"""
    WITH exports AS (SELECT *, {utc_day("exported_at")} AS export_day FROM {CLEANED_EXPORTS}),
    days AS (SELECT unnest(generate_series(min(export_day), max(export_day), INTERVAL 1 DAY))::DATE AS day FROM exports)
    SELECT day, geo_id, ts, exported_at, aqi, pm2_5 FROM days JOIN exports ON export_day <= day
    QUALIFY row_number() OVER (PARTITION BY day, geo_id ORDER BY ts DESC, exported_at DESC, row_id DESC) = 1"""

PAYLOAD_FIELD_DRIFT = f"""
    WITH bodies AS (SELECT id, fetched_at, if({IS_JSON_OBJECT}, payload_json, NULL)::JSON AS body FROM raw_responses),
    items AS (SELECT id, fetched_at, unnest(body -> '$.list[*]') AS item FROM bodies),
    holders (id, fetched_at, prefix, holder) AS (
        SELECT id, fetched_at, '', body FROM bodies
        UNION ALL SELECT id, fetched_at, 'list.', item FROM items
        UNION ALL SELECT id, fetched_at, 'list.main.', item -> '$.main' FROM items
        UNION ALL SELECT id, fetched_at, 'list.components.', item -> '$.components' FROM items),
    fields AS (
        SELECT id, fetched_at, prefix || unnest(json_keys(holder)) AS path, unnest(json_type(holder, '$.*')) AS kind
        FROM holders WHERE json_type(holder) = 'OBJECT')
    SELECT path,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
                ELSE lower(kind) END AS json_type,
           count(*) AS occurrences, count(DISTINCT id) AS responses, min(fetched_at) AS first_fetched_at,
           path IN ('coord', 'list', 'list.dt', 'list.main', 'list.main.aqi', 'list.components',
                    {for_each_pollutant("'list.components.{name}'")}) AS known
    FROM fields GROUP BY ALL"""

_CITY_LAGS = """
    SELECT *, (epoch_us((SELECT max(ts) FROM observations)) - epoch_us(last_ts)) / 36e8 AS hours_behind
    FROM (SELECT c.id AS city_id, c.city, c.country_code, count(DISTINCT geo_id) AS locations, max(ts) AS last_ts
          FROM cities c LEFT JOIN observations o ON o.city_id = c.id WHERE is_active GROUP BY ALL)"""
CITY_FRESHNESS = f"""
    SELECT *, CASE WHEN locations = 0 THEN 'never' WHEN hours_behind > 72 THEN 'stale' ELSE 'fresh' END AS status
    FROM ({_CITY_LAGS})"""

API_RETRY_REPORT = f"""
    SELECT arg_min(response_id, n) AS first_response_id, lat, lon, start_epoch, end_epoch, count(*) AS attempts,
           count(*) FILTER (status_code = 429) AS throttled, count(*) - count(status_code) AS timeouts,
           min(n) FILTER (is_good) AS good_attempt,
           (epoch_us(min(fetched_at) FILTER (is_good)) - epoch_us(min(fetched_at))) / 1e6 AS wait_seconds
    FROM (SELECT *, status_code = 200 AND {IS_JSON_OBJECT} AS is_good,
                 row_number() OVER (PARTITION BY lat, lon, start_epoch, end_epoch ORDER BY fetched_at, response_id) AS n
          FROM (SELECT DISTINCT * FROM history_responses)
          WHERE lat IS NOT NULL AND lon IS NOT NULL AND start_epoch IS NOT NULL AND end_epoch IS NOT NULL)
    GROUP BY lat, lon, start_epoch, end_epoch"""

# Exact baselines used to validate the approximate queries.
SORTED_POLLUTANT_VALUES = f"""
    SELECT country_code, pollutant, list(level ORDER BY level) AS levels
    FROM (UNPIVOT {VALID_READINGS} ON {for_each_pollutant("{p}")} INTO NAME pollutant VALUE level) GROUP BY ALL"""

EXACT_DAILY_COVERAGE = f"""
    SELECT coalesce(day::VARCHAR, 'all') AS period, count(*) AS row_count, count(DISTINCT geo_id) AS locations,
           count(DISTINCT (geo_id, ts)) AS location_hours
    FROM (SELECT *, {_DAY} AS day FROM batch_rows WHERE geo_id IS NOT NULL AND ts IS NOT NULL) GROUP BY ROLLUP (day)"""

EXACT_HEAVY_HITTERS = """
    SELECT geo_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM batch_rows WHERE geo_id IS NOT NULL GROUP BY geo_id QUALIFY 40 * estimated_rows >= total_rows"""

GUIDELINE_EXCEEDANCES = f"""
    WITH limits (pollutant, guideline) AS (
        VALUES ('pm2_5', 15), ('pm10', 45), ('no2', 25), ('so2', 40), ('co', 4000), ('o3', 100)),
    readings AS (UNPIVOT observations ON pm2_5, pm10, no2, so2, co, o3 INTO NAME pollutant VALUE reading),
    hourly AS (
        SELECT geo_id, pollutant, {_HOUR} AS hour,
               (2 * (sum(reading) * 10000)::HUGEINT + count(*)) // (2 * count(*)) AS units
        FROM readings WHERE reading >= 0 GROUP BY ALL),
    running AS (
        SELECT geo_id, pollutant, hour + later AS last_hour, (2 * sum(units) + count(*)) // (2 * count(*)) AS mean
        FROM hourly, range(8) AS shifts(later) WHERE pollutant = 'o3' GROUP BY ALL HAVING count(*) >= 6),
    levels AS (
        SELECT geo_id, pollutant, floor(hour / 24) AS day, (2 * sum(units) + count(*)) // (2 * count(*)) AS level
        FROM hourly WHERE pollutant <> 'o3' GROUP BY ALL HAVING count(*) >= 18
        UNION ALL
        SELECT geo_id, pollutant, floor(last_hour / 24), max(mean) FROM running GROUP BY ALL HAVING count(*) >= 18)
    SELECT geo_id, pollutant, count(level) AS valid_days, count(*) FILTER (level > guideline * 10000) AS exceeded_days,
           max(level)::DOUBLE / 1e4 AS worst_level,
           DATE '1970-01-01' + first(day ORDER BY level DESC, day)::INTEGER AS worst_day
    FROM (SELECT DISTINCT geo_id FROM observations) CROSS JOIN limits LEFT JOIN levels USING (geo_id, pollutant)
    GROUP BY geo_id, pollutant"""
