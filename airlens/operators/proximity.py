"""Single-linkage clustering of points into regions by radius, without enumerating all pairs in dense areas.

Space is partitioned into a grid of cubes small enough that all points in a cube are within the radius of
each other, so each cube is a single graph node. Nearby cubes are connected if any pair of their points is
within the radius. Sampling a few points per cube usually decides this; otherwise both cubes are subdivided
into octants and the check is repeated for the pairs that are still close enough.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, struct, xxhash64

from airlens.functions.sphere import AXES, distance_sql
from airlens.operators.components import with_component
from airlens.operators.joins import null_safe_join
from airlens.operators.selection import top_n_per_key, union_all
from airlens.session import checkpoint

PROBE_POINTS = 16
# A cube's diagonal equals the radius, so a neighbour can be two cubes away. Each pair is checked in one direction only.
_NEIGHBOUR_OFFSETS = [
    offset for offset in itertools.product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]


def with_region(
    points: DataFrame,
    radius: float,
    within: Sequence[str] = (),
    sample_size: int = PROBE_POINTS,
) -> DataFrame:
    """Cluster points by x, y and z, adding ``region_id`` (the region's smallest ``point_id``) and ``region_size``."""
    side_length = radius / math.sqrt(3)
    points = checkpoint(points.withColumn("_cube", expr(_cube(side_length))))
    cubes = points.groupBy(*within, "_cube").agg(
        F.min("point_id").alias("node"), count("*").alias("members")
    )
    unique_points = points.selectExpr(
        *within, "_cube", *[f"round({axis}, 9) AS {axis}" for axis in AXES]
    ).distinct()
    unique_points = checkpoint(
        null_safe_join(unique_points, cubes.drop("members"), [*within, "_cube"])
    )

    cubes = with_component(
        cubes,
        _find_edges(unique_points, radius, side_length, within, sample_size),
        within,
    )
    cubes = cubes.selectExpr(*within, "_cube", "members", "component AS region_id")
    region_sizes = cubes.groupBy(*within, "region_id").agg(
        F.sum("members").alias("region_size")
    )
    regions = null_safe_join(
        cubes.drop("members"), region_sizes, [*within, "region_id"]
    )
    return null_safe_join(points, regions, [*within, "_cube"]).drop("_cube")


def _cube(side_length: float) -> str:
    return (
        "struct("
        + ", ".join(
            f"floor(round({axis}, 9) / {side_length!r}D) AS {axis}" for axis in AXES
        )
        + ")"
    )


def _build_bounding_boxes(
    points: DataFrame, within: Sequence[str], sample_size: int
) -> DataFrame:
    """Build one ``box`` struct per cube with its node id, point count, bounds and sampled points (``probes``)."""
    keys = [*within, "_cube"]
    bounds = [
        f"{agg_func}({axis}) AS {agg_func}_{axis}"
        for axis in AXES
        for agg_func in ("min", "max")
    ]
    summary = points.groupBy(*keys).agg(
        *map(expr, ["min(node) AS node", "count(*) AS spots", *bounds])
    )
    sampled_points = top_n_per_key(points, keys, [xxhash64(*AXES), *AXES], sample_size)
    samples = sampled_points.groupBy(*keys).agg(
        collect_list(struct(*AXES)).alias("probes")
    )
    boxes = summary.join(samples, keys)
    return checkpoint(
        boxes.select(*within, struct(*boxes.columns[len(within) :]).alias("box"))
    )


def _find_edges(
    points: DataFrame,
    radius: float,
    side_length: float,
    within: Sequence[str],
    sample_size: int,
) -> DataFrame:
    """Return the node pairs (``a``, ``b``) whose cubes contain points within ``radius`` of each other."""
    gaps = [
        f"greatest(0D, a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis})"
        for axis in AXES
    ]
    boxes_in_range = f"{distance_sql(gaps, ['0D'] * 3)} <= {radius!r}D"
    sample_distance = distance_sql(
        [f"p.{axis}" for axis in AXES], [f"q.{axis}" for axis in AXES]
    )
    samples_in_range = f"exists(a.probes, p -> exists(b.probes, q -> {sample_distance} <= {radius!r}D))"
    edge_keys = [*within, "a", "b"]

    pairs = _find_adjacent_boxes(
        _build_bounding_boxes(points, within, sample_size), within
    )
    edge_batches = []
    while True:
        checked_pairs = pairs.filter(boxes_in_range).selectExpr(
            *within,
            *[
                f"{endpoint}.{field}"
                for endpoint in "ab"
                for field in (f"node AS {endpoint}", f"_cube AS {endpoint}_cube")
            ],
            f"{samples_in_range} AS linked",
            f"greatest(a.spots, b.spots) > {sample_size} AS has_unprobed",
        )
        checked_pairs = checkpoint(checked_pairs)
        edge_batches.append(
            checked_pairs.filter("linked").select(*edge_keys).distinct()
        )
        unresolved_pairs = checked_pairs.filter("has_unprobed AND NOT linked").join(
            edge_batches[-1], edge_keys, "left_anti"
        )
        if unresolved_pairs.isEmpty():
            return union_all(edge_batches)

        side_length /= 2
        unresolved_cubes = unresolved_pairs.selectExpr(
            *within, "explode(array(a_cube, b_cube)) AS _cube"
        )
        points = points.join(unresolved_cubes, [*within, "_cube"], "left_semi")
        points = checkpoint(points.withColumn("_cube", expr(_cube(side_length))))
        pairs = _subdivide_pairs(
            unresolved_pairs, _build_bounding_boxes(points, within, sample_size), within
        )


def _find_adjacent_boxes(boxes: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return the box pairs (``a``, ``b``) of neighbouring cubes. Only cube keys are exploded, not whole boxes."""
    offsets = ", ".join(
        f"struct({x} AS x, {y} AS y, {z} AS z)" for x, y, z in _NEIGHBOUR_OFFSETS
    )
    shifted = ", ".join(f"a_cube.{axis} + shift.{axis} AS {axis}" for axis in AXES)
    pairs = boxes.selectExpr(
        *within, "box._cube AS a_cube", f"explode(array({offsets})) AS shift"
    )
    pairs = pairs.selectExpr(*within, "a_cube", f"struct({shifted}) AS b_cube")
    for endpoint in "ba":
        endpoint_boxes = boxes.selectExpr(
            *within, f"box._cube AS {endpoint}_cube", f"box AS {endpoint}"
        )
        pairs = pairs.join(endpoint_boxes, [*within, f"{endpoint}_cube"])
    return pairs


def _subdivide_pairs(
    unresolved_pairs: DataFrame, child_boxes: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Expand each unresolved pair of cubes into the pairs of their non-empty octants (at most eight per cube)."""
    parent_cube = ", ".join(
        f"shiftright(box._cube.{axis}, 1) AS {axis}" for axis in AXES
    )
    pairs = unresolved_pairs.select(*within, "a_cube", "b_cube")
    for endpoint in "ab":
        endpoint_boxes = child_boxes.selectExpr(
            *within, f"struct({parent_cube}) AS {endpoint}_cube", f"box AS {endpoint}"
        )
        pairs = pairs.join(endpoint_boxes, [*within, f"{endpoint}_cube"])
    return pairs
