"""k-nearest-neighbour joins in a few dimensions, without comparing everything with everything.

The points are packed into small tiles of equal count by cutting along one axis after the other
(sort-tile-recursive packing; Leutenegger et al., 1997), so a dense cluster only means finer tiles. A
query's own tile gives an upper bound on its k-th distance, and only the tiles within that bound are
searched. Beyond three or four dimensions that bound rules out little, and it pays to get a tighter one
from several of the nearest tiles first.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    expr,
    least,
    lit,
    percentile_approx,
    xxhash64,
)

from airlens.functions.sphere import distance_sql
from airlens.operators.selection import top_n_per_key
from airlens.session import checkpoint, get_shuffle_partitions

TILE_POINTS = 48
_DEFAULT_FANOUT = 4
_MAX_BROADCAST_TILES = 200_000
# Distances this close are equal but for rounding, which must neither break a tie nor hide a tile.
RESOLUTION = 1e-9


class _SplitLevel(NamedTuple):
    """One level of cutting: per ``_tile``, the ``_edges`` between its ``fanout`` slabs along ``axis``.

    After it there are ``tiles`` in all.
    """

    axis: str
    fanout: int
    tiles: int
    edges: DataFrame


def find_nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    axes: Sequence[str],
    k: int,
    max_distance: float = math.inf,
    tile_points: int = TILE_POINTS,
    probes: int | None = None,
    exact: bool = True,
) -> DataFrame:
    """For each query, the ``k`` nearest points within ``max_distance`` that have another ``owner``.

    ``queries`` has ``query_id``, ``owner`` and the axes; ``points`` has ``point_id``, ``owner``, the axes
    and any further columns. The result has ``query_id``, ``point_id``, those further columns, the
    Euclidean ``distance`` and a ``position`` from 1. Ties go to the smaller ``point_id``.

    A query first searches its own tile, or the ``probes`` nearest ones. Unless ``exact`` is turned off, it then
    searches every other tile within the k-th distance found there.
    """
    carried = [name for name in points.columns if name not in ("owner", *axes)]
    queries = checkpoint(
        _with_rotated_coordinates(queries.select("query_id", "owner", *axes), axes)
    )
    tiled, cuts = _build_tile_index(
        checkpoint(
            _with_rotated_coordinates(_prune_colocated_points(points, axes, k), axes)
        ),
        len(axes),
        tile_points,
    )
    tiled = tiled.selectExpr(
        "_tile", *carried, *[f"{name} AS _point_{name}" for name in ("owner", *axes)]
    )
    distance = distance_sql(axes, [f"_point_{name}" for name in axes])

    def route(
        bounded: DataFrame, reach: str, most_tiles: int | None = None
    ) -> DataFrame:
        # Queries are few bytes and much work, so they must not be gathered into tasks by their size.
        routed = bounded.repartition(
            get_shuffle_partitions(bounded.sparkSession), xxhash64("query_id")
        )
        routed = routed.withColumn("_reach", expr(reach))
        for cut in cuts:
            routed = _route_to_child_tiles(routed, cut)
            if most_tiles and cut.tiles > most_tiles:
                routed = top_n_per_key(
                    routed, ["query_id"], ["_away", "_tile"], most_tiles, "_probe"
                ).drop("_probe")
        return routed

    def candidates(routed: DataFrame) -> DataFrame:
        pairs = routed.join(tiled, "_tile").withColumn("distance", expr(distance))
        return pairs.filter("owner <> _point_owner AND distance <= _bound").select(
            "query_id", *carried, "distance"
        )

    def nearest(close: DataFrame) -> DataFrame:
        return select_k_nearest(close, k)

    def route_within(found: DataFrame) -> DataFrame:
        bounds = found.filter(f"position = {k}").selectExpr(
            "query_id", f"distance + {RESOLUTION}D AS _bound"
        )
        bounded = queries.join(bounds, "query_id", "left").withColumn(
            "_bound", least("_bound", lit(max_distance))
        )
        return route(bounded, f"_bound * {1 + RESOLUTION}D + {RESOLUTION}D")

    unbounded = queries.withColumn("_bound", lit(max_distance))
    if not probes:
        at_home = nearest(candidates(route(unbounded, "0D")))
        return nearest(candidates(route_within(at_home))) if exact else at_home
    probed = route(unbounded, f"_bound + {RESOLUTION}D", probes)
    if cuts[-1].tiles <= probes or not exact:
        return nearest(candidates(probed))
    probed = checkpoint(probed.select("query_id", "owner", *axes, "_bound", "_tile"))
    found = checkpoint(nearest(candidates(probed)))
    unprobed = route_within(found).join(probed, ["query_id", "_tile"], "left_anti")
    return nearest(found.drop("position").unionByName(candidates(unprobed)))


def select_k_nearest(pairs: DataFrame, k: int) -> DataFrame:
    """For each ``query_id`` the ``k`` pairs of least ``distance``, then ``point_id``, with their ``position``."""
    return top_n_per_key(
        pairs, ["query_id"], [expr(f"rint(distance / {RESOLUTION}D)"), "point_id"], k
    )


def _prune_colocated_points(
    points: DataFrame, axes: Sequence[str], k: int
) -> DataFrame:
    """Leave out the points that no query can get, because k others at the very same spot come first.

    No cut can part such twins. With k per owner, the first 2k hold k that any given query may use.
    """
    per_owner = top_n_per_key(points, [*axes, "owner"], ["point_id"], k, "_twin").drop(
        "_twin"
    )
    return top_n_per_key(per_owner, axes, ["point_id"], 2 * k, "_twin").drop("_twin")


def _with_rotated_coordinates(rows: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Add coordinates in a fixed oblique frame, in which different points do not share a coordinate."""
    rotation, _ = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(axes), len(axes)))
    )
    turned = [
        " + ".join(f"{weight!r}D * {name}" for weight, name in zip(weights, axes))
        + f" AS _axis{number}"
        for number, weights in enumerate(rotation.tolist())
    ]
    return rows.selectExpr("*", *turned, "0L AS _tile", "0D AS _away")


def _build_tile_index(
    points: DataFrame, dimensions: int, tile_points: int
) -> tuple[DataFrame, list[_SplitLevel]]:
    wanted = max(points.count() / tile_points, 2)
    levels = min(dimensions, math.ceil(math.log(wanted, _DEFAULT_FANOUT)))
    points = points.withColumn("_reach", lit(0.0))
    cuts = []
    tiles = 1
    for number in range(levels):
        fanout = max(2, round((wanted / tiles) ** (1 / (levels - number))))
        tiles *= fanout
        axis = f"_axis{number}"
        shares = [step / fanout for step in range(1, fanout)]
        edges = checkpoint(
            points.groupBy("_tile").agg(
                percentile_approx(axis, shares, 50 * fanout).alias("_edges")
            )
        )
        cuts.append(
            _SplitLevel(
                axis,
                fanout,
                tiles,
                broadcast(edges) if tiles <= _MAX_BROADCAST_TILES else edges,
            )
        )
        points = _route_to_child_tiles(points, cuts[-1])
    return checkpoint(points), cuts


def _route_to_child_tiles(rows: DataFrame, cut: _SplitLevel) -> DataFrame:
    """Send each row to the slabs of its tile within ``_reach``, and move the way there from it to ``_away``."""
    axis = cut.axis

    def slab_of(value: str) -> str:
        return f"size(filter(_edges, edge -> edge < {value}))"

    slabs = f"explode(sequence({slab_of(f'{axis} - _reach')}, {slab_of(f'{axis} + _reach')})) AS _slab"
    gap = f"greatest(0D, get(_edges, _slab - 1) - {axis}, {axis} - get(_edges, _slab))"
    moved = {
        "_tile": expr(f"_tile * {cut.fanout} + _slab"),
        "_away": expr(f"hypot(_away, {gap})"),
        "_reach": expr(f"sqrt(greatest(0D, _reach * _reach - {gap} * {gap}))"),
    }
    return (
        rows.join(cut.edges, "_tile")
        .selectExpr("*", slabs)
        .withColumns(moved)
        .drop("_edges", "_slab")
    )
