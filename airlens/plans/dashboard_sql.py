"""DuckDB reference SQL for the queries in :mod:`airlens.plans.dashboard`."""

from airlens.plans.common_sql import (
    BUILT_GOLD,
    AQI_CATEGORY_EXPR,
    LATEST_OBSERVATIONS,
    POLLUTANT_VALUES,
    SCORED_OBSERVATIONS,
    for_each_pollutant,
)
from airlens.plans.dashboard import DEFAULT_SELECTIONS

_NAME_ORDER = "city, country_code, geo_id"


def _format_serving_column(column: str) -> str:
    return f"printf('%.3f', {column}::DOUBLE)::DOUBLE AS {column}"


def _first_by_metric_desc(column: str, metric: str) -> str:
    return f"first({column} ORDER BY {metric} DESC NULLS LAST, {_NAME_ORDER})"


DASHBOARD_SUMMARY = f"""
    SELECT (SELECT count(*) FROM observations) AS row_count, count(*) AS location_count, max(ts) AS latest_ts,
           avg(aqi) AS average_aqi,
           {_first_by_metric_desc("geo_id", "risk_score")} AS highest_risk_geo_id,
           {_first_by_metric_desc("city", "risk_score")} AS highest_risk_city, max(risk_score) AS highest_risk_score,
           {_first_by_metric_desc("geo_id", "pm2_5")} AS worst_pm25_geo_id,
           {_first_by_metric_desc("city", "pm2_5")} AS worst_pm25_city, max(pm2_5)::DOUBLE AS worst_pm25
    FROM {LATEST_OBSERVATIONS}"""

DASHBOARD_JSON_EXPORT = f"""
    SELECT replace(strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS ts,
           city, country_code, {_format_serving_column("lat")}, {_format_serving_column("lon")}, geo_id, aqi, {for_each_pollutant(_format_serving_column("{p}"))},
           {_format_serving_column("pm2_5_24h_avg")}, aqi_category, {_format_serving_column("risk_score")}
    FROM {SCORED_OBSERVATIONS}"""

GOLD_ORDERED = """
    SELECT row_number() OVER (ORDER BY geo_id, ts) AS position,
           row_number() OVER (PARTITION BY geo_id ORDER BY ts) AS series_position,
           geo_id, ts, aqi, pm2_5::DOUBLE AS pm2_5, pm10::DOUBLE AS pm10
    FROM observations"""

LATEST_BY_LOCATION = f"""
    SELECT row_number() OVER (ORDER BY {_NAME_ORDER}) AS position, city || ', ' || country_code AS label, geo_id, ts, city,
           country_code, lat::DOUBLE AS lat, lon::DOUBLE AS lon, aqi, {POLLUTANT_VALUES},
           pm2_5_24h_avg, aqi_category, risk_score
    FROM {LATEST_OBSERVATIONS}"""

LOCATION_TREND = f"""
    WITH latest AS {LATEST_OBSERVATIONS},
    selections AS (
        SELECT requested, coalesce(geo_id, (SELECT first(geo_id ORDER BY {_NAME_ORDER}) FROM latest)) AS geo_id
        FROM (SELECT unnest({list(DEFAULT_SELECTIONS)}) AS requested) LEFT JOIN latest ON geo_id = requested)
    SELECT requested, row_number() OVER (PARTITION BY requested ORDER BY ts) AS position, geo_id, ts, aqi,
           pm2_5::DOUBLE AS pm2_5, pm10::DOUBLE AS pm10, risk_score
    FROM selections JOIN {SCORED_OBSERVATIONS} USING (geo_id)"""

LOCATION_RANK = f"""
    SELECT geo_id, city, country_code, risk_score, pm10::DOUBLE AS pm10,
           row_number() OVER (ORDER BY risk_score DESC, {_NAME_ORDER}) AS risk_rank,
           row_number() OVER (ORDER BY coalesce(pm10, 0) DESC, {_NAME_ORDER}) AS pm10_rank
    FROM {LATEST_OBSERVATIONS}"""

COMPARE_BY_METRIC = f"""
    SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY coalesce(value, 0) DESC, {_NAME_ORDER}) AS position,
           geo_id, city, country_code, ts, value, aqi_category
    FROM (SELECT *, unnest(['aqi', 'pm2_5', 'pm10', 'risk_score']) AS metric,
                 unnest([aqi::DOUBLE, pm2_5::DOUBLE, pm10::DOUBLE, risk_score]) AS value
          FROM {LATEST_OBSERVATIONS})"""

RECENT_OBSERVATIONS = f"""
    SELECT geo_id, row_number() OVER (PARTITION BY geo_id ORDER BY ts DESC)::INTEGER AS position, ts, aqi, aqi_category,
           pm2_5::DOUBLE AS pm2_5, pm10::DOUBLE AS pm10, risk_score
    FROM {SCORED_OBSERVATIONS} QUALIFY position <= 8"""

TOP_RISK_LOCATIONS = f"""
    SELECT row_number() OVER (ORDER BY risk_score DESC, {_NAME_ORDER})::INTEGER AS position, geo_id, city, country_code, ts,
           aqi_category, pm2_5, pm2_5_24h_avg, risk_score
    FROM (FROM {BUILT_GOLD} QUALIFY ts = max(ts) OVER (PARTITION BY geo_id))
    ORDER BY 1 LIMIT 5"""

NEWEST_GOLD_ROWS = f"""
    SELECT row_number() OVER (ORDER BY ts DESC, geo_id)::INTEGER AS position, geo_id, ts, aqi,
           {AQI_CATEGORY_EXPR} AS aqi_category, run_key
    FROM observations QUALIFY position <= 10"""
