"""Tests comparing neighbour searches and connected components with brute-force references."""

import math
import random

import numpy as np
import pytest

from airlens.analytics.spatial import (
    estimate_from_neighbours,
    group_locations_by_shared_city,
    find_poor_air_regions,
)
from airlens.operators.components import with_component
from airlens.operators.neighbours import find_nearest_neighbours
from airlens.operators.proximity import with_region
from airlens.schemas import GEOCODING_CACHE
from tests.support import hour, observations, records, table, values


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(("dimensions", "max_distance"), [(3, 0.7), (8, math.inf)])
def test_nearest_neighbours_are_exact_for_clustered_and_duplicate_points(
    spark, dimensions, max_distance
):
    rng = np.random.default_rng(dimensions)
    coords = np.vstack(
        [
            rng.normal(size=(250, dimensions)),
            rng.normal(1, 1e-3, (150, dimensions)),
            np.full((200, dimensions), 0.25),
        ]
    )
    coords[0] = 1000
    owners = np.where(np.arange(len(coords)) % 3 == 0, -1, np.arange(len(coords)))
    axes = [f"a{i}" for i in range(dimensions)]
    rows = [(i, int(owners[i]), *point) for i, point in enumerate(coords.tolist())]
    df = spark.createDataFrame(rows, ["id", "owner", *axes])

    queries_df = df.withColumnRenamed("id", "query_id")
    points_df = df.withColumnRenamed("id", "point_id")
    actual_df = find_nearest_neighbours(
        queries_df, points_df, axes, 4, max_distance, tile_points=12
    )

    expected = []
    for query_id, point in enumerate(coords):
        distances = np.linalg.norm(coords - point, axis=1)
        candidates = np.flatnonzero(
            (owners != owners[query_id]) & (distances <= max_distance)
        )
        nearest = candidates[np.argsort(distances[candidates], kind="stable")][:4]
        expected += [
            (query_id, position, point_id)
            for position, point_id in enumerate(nearest, start=1)
        ]
    assert values(actual_df, "query_id", "position", "point_id") == expected


def test_connected_components_of_chain_star_and_isolated_nodes(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (700, 701),
        (701, 700),
    ]
    nodes = [*range(300), *range(400, 600), 700, 701, 900]
    labelled_df = with_component(
        spark.createDataFrame([(node,) for node in nodes], "node int"),
        spark.createDataFrame(edges, "a int, b int"),
    )
    assert dict(
        values(labelled_df, "node", "component")
    ) == reference_connected_components(nodes, edges)


def test_connected_components_scale_to_long_chains(spark):
    nodes_df = spark.range(10_000).toDF("node")
    labelled_df = with_component(
        nodes_df, nodes_df.selectExpr("node AS a", "node + 1 AS b")
    )
    assert values(labelled_df.groupBy("component").count(), "component", "count") == [
        (0, 10_000)
    ]


@pytest.mark.parametrize("probes", [2, 16])
def test_regions_are_exact_even_when_probes_are_inconclusive(spark, probes):
    rng = np.random.default_rng(7)
    blobs = [
        centre + rng.normal(0, 0.08, (25, 3)) for centre in rng.uniform(-3, 3, (25, 3))
    ]
    coords = np.vstack([*blobs, np.full((60, 3), 8.0)])
    rows = [(i % 2, i, *point) for i, point in enumerate(coords.tolist())]
    points_df = spark.createDataFrame(rows, ["day", "point_id", *"xyz"])
    close_pairs = np.argwhere(
        np.linalg.norm(coords[:, None] - coords, axis=2) <= 1
    ).tolist()
    regions = reference_connected_components(
        range(len(coords)), [(a, b) for a, b in close_pairs if a % 2 == b % 2]
    )
    expected = [
        (point_id, region, list(regions.values()).count(region))
        for point_id, region in regions.items()
    ]
    assert (
        values(
            with_region(points_df, 1.0, ["day"], probes),
            "point_id",
            "region_id",
            "region_size",
        )
        == expected
    )


def test_distances_across_antimeridian_and_pole(spark):
    coords = {
        "east": (0, 179.9),
        "west": (0, -179.9),
        "far": (0, 170),
        "north_a": (89.9, 0),
        "north_b": (89.9, 180),
    }
    rows = [
        {"geo_id": name, "city_id": i, "lat": pt[0], "lon": pt[1]}
        for i, (name, pt) in enumerate(coords.items())
    ]
    gold_df = observations(spark, rows, ts=hour(0), aqi=4, pm2_5=10)
    assert dict(values(find_poor_air_regions(gold_df), "geo_id", "region_id")) == {
        "east": "east",
        "west": "east",
        "far": "far",
        "north_a": "north_a",
        "north_b": "north_a",
    }
    geocoding_df = table(
        spark, GEOCODING_CACHE, [{**row, "id": row["city_id"]} for row in rows]
    )
    east, _, far, *_ = records(
        estimate_from_neighbours(geocoding_df, gold_df), "city_id"
    )
    assert (east["neighbours"], east["nearest_geo_id"]) == (1, "west")
    assert east["nearest_km"] == pytest.approx(6371 * math.radians(0.2))
    assert (far["neighbours"], far["nearest_km"], far["pm2_5_estimate"]) == (
        0,
        None,
        None,
    )


def test_equidistant_neighbours_break_ties_by_geo_id(spark):
    cities = [
        {"id": i, "city_id": i, "lat": 5 * i + 0.123, "lon": 17 * i} for i in range(10)
    ]
    lon_offsets = {"a": 0.25, "b": -0.25}
    rows = [
        {
            "geo_id": f"{prefix}{city['id']}",
            "lat": city["lat"],
            "lon": city["lon"] + offset,
        }
        for city in cities
        for prefix, offset in lon_offsets.items()
    ]
    gold_df = observations(spark, rows, city_id=99, ts=hour(0), pm2_5=1)
    estimates_df = estimate_from_neighbours(
        table(spark, GEOCODING_CACHE, cities), gold_df, count=1
    )
    assert values(estimates_df, "nearest_geo_id") == [f"a{i}" for i in range(10)]


def test_locations_are_grouped_transitively_by_shared_city(spark):
    pairs = [
        (1, "c"),
        (1, "b"),
        (2, "c"),
        (2, "d"),
        (3, "d"),
        (3, "a"),
        (3, "a"),
        (4, "z"),
        (5, "z"),
    ]
    groups_df = group_locations_by_shared_city(
        spark.createDataFrame(pairs, "city_id long, geo_id string")
    )
    assert values(
        groups_df, "geo_id", "group_id", "group_locations", "group_cities"
    ) == [
        *[(name, "a", 4, 3) for name in "abcd"],
        ("z", "z", 1, 2),
    ]
