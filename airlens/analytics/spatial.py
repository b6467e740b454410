"""Spatial reports that relate locations by distance or by shared cities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from airlens.functions.scoring import is_poor
from airlens.functions.sphere import AXES, arc_km, chord_km, cartesian_position_km
from airlens.functions.times import utc_day
from airlens.operators.components import with_component
from airlens.operators.joins import null_safe_join
from airlens.operators.neighbours import find_nearest_neighbours
from airlens.operators.proximity import with_region
from airlens.session import checkpoint


def get_latest_locations(gold: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``lat``, ``lon`` and ``extra_cols`` from each location's latest row."""
    return gold.groupBy("geo_id").agg(
        *[expr(f"max_by({name}, ts) AS {name}") for name in ("lat", "lon", *extra_cols)]
    )


def estimate_from_neighbours(
    cache: DataFrame, gold: DataFrame, count: int = 3, max_km: float = 100.0
) -> DataFrame:
    """Estimate each geocoded city's current PM2.5 from the nearest locations in other cities.

    Uses inverse distance weighting with a power of 2. Distances are clamped to a minimum of 1 km.
    """
    cities = cache.withColumns(cartesian_position_km()).selectExpr(
        "id AS query_id", "city_id AS owner", *AXES
    )
    sources = (
        get_latest_locations(gold, "city_id", "pm2_5")
        .filter("pm2_5 >= 0")
        .withColumns(cartesian_position_km())
    )
    sources = sources.selectExpr(
        "geo_id AS point_id", "city_id AS owner", *AXES, "double(pm2_5) AS pm2_5"
    )
    neighbours = find_nearest_neighbours(cities, sources, AXES, count, chord_km(max_km))
    agg_exprs = [
        "int(count(*)) AS neighbours",
        "min_by(point_id, position) AS nearest_geo_id",
        "min(km) AS nearest_km",
        "sum(pm2_5 / (km * km)) / sum(1 / (km * km)) AS pm2_5_estimate",
    ]
    with_distance = neighbours.withColumn("km", greatest(arc_km("distance"), lit(1.0)))
    estimates = with_distance.groupBy(col("query_id").alias("id")).agg(
        *map(expr, agg_exprs)
    )
    return (
        cache.select("id", "city_id")
        .join(estimates, "id", "left")
        .fillna(0, ["neighbours"])
        .drop("id")
    )


def find_poor_air_regions(gold: DataFrame, link_km: float = 50.0) -> DataFrame:
    """Cluster each UTC day's poor-air locations into regions, linking those at most ``link_km`` apart."""
    poor_locations = (
        gold.filter(is_poor()).select(utc_day("ts").alias("day"), "geo_id").distinct()
    )
    points = poor_locations.join(
        get_latest_locations(gold).withColumns(cartesian_position_km()), "geo_id"
    )
    regions = with_region(
        points.selectExpr("day", "geo_id AS point_id", *AXES),
        chord_km(link_km),
        within=["day"],
    )
    return regions.selectExpr("day", "point_id AS geo_id", "region_id", "region_size")


def group_locations_by_shared_city(city_locations: DataFrame) -> DataFrame:
    """Find connected components of locations that share a city, given rows of ``city_id`` and ``geo_id``."""
    pairs = checkpoint(city_locations.select("city_id", "geo_id").distinct())
    # Linking a city's locations to its smallest geo_id connects them all with one edge each.
    cities = pairs.groupBy("city_id").agg(F.min("geo_id").alias("b"))
    edges = checkpoint(
        null_safe_join(pairs, cities, ["city_id"]).selectExpr("geo_id AS a", "b")
    )
    nodes = edges.groupBy(col("a").alias("node")).agg(
        expr("count_if(a = b) AS first_of_cities")
    )
    members = with_component(nodes, edges).selectExpr(
        "node AS geo_id", "component AS group_id", "first_of_cities"
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_locations"),
        F.sum("first_of_cities").alias("group_cities"),
    )
    return null_safe_join(members.drop("first_of_cities"), groups, ["group_id"])
