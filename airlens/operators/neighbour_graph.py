"""Approximate k-nearest-neighbour graphs at constant cost per point, for dimensions too high for tile pruning.

Neighbour lists are initialised by probing a few tiles, then refined with NN-Descent (Dong et al., 2011): neighbours of
neighbours are likely neighbours, so each round evaluates them and keeps the closest. Recall is measured after every
round against an exact search on a sample. If it stays too low, all points fall back to exact search.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, pmod, when, xxhash64

from airlens.functions.sphere import distance_sql
from airlens.operators.joins import null_safe_join
from airlens.operators.neighbours import (
    RESOLUTION,
    TILE_POINTS,
    select_k_nearest,
    find_nearest_neighbours,
)
from airlens.session import write_with_metrics, get_shuffle_partitions, written_out

log = logging.getLogger(__name__)

PROBED_TILES = 8
MAX_ROUNDS = 6
# Extra neighbours kept beyond k, giving each round more paths to a missing neighbour.
_SPARE_NEIGHBOURS = 7
_SAMPLED_POINTS = 500
# Up to this many tiles, brute-force search costs no more than the refinement rounds.
_EXACT_TILES = 24


def build_knn_graph(
    points: DataFrame, axes: Sequence[str], k: int, min_recall: float = 0.96
) -> DataFrame:
    """Return ``k`` neighbours per point (``query_id``), with their exact ``distance`` and 1-based ``position``.

    On a sample of about 500 points, the fraction of neighbours within the true k-th nearest distance is at least
    ``min_recall``. With a ``min_recall`` of 1 the search is exact, and the cost per point grows with the point count.
    """
    points, (point_count,) = write_with_metrics(
        points.select("point_id", *axes), written_out, count("*")
    )
    query_axes, neighbour_axes = (
        [f"{prefix}_{name}" for name in axes] for prefix in ("own", "their")
    )
    queries = points.selectExpr("point_id AS query_id", "point_id AS owner", *axes)
    candidates = points.withColumns(
        {"owner": col("point_id"), **dict(zip(neighbour_axes, map(col, axes)))}
    )
    output_columns = ("query_id", "point_id", "distance", "position")

    if min_recall < 1 and point_count > _EXACT_TILES * TILE_POINTS:
        sample = queries.filter(
            pmod(xxhash64("query_id"), point_count) < _SAMPLED_POINTS
        )
        ground_truth = find_nearest_neighbours(
            sample, candidates, axes, k, probes=_EXACT_TILES
        )
        bounds = written_out(
            ground_truth.groupBy("query_id").agg(F.max("distance").alias("bound"))
        )
        list_size = k + _SPARE_NEIGHBOURS
        initial_neighbours = find_nearest_neighbours(
            queries, candidates, axes, list_size, probes=PROBED_TILES, exact=False
        )
        graph = written_out(
            initial_neighbours.join(points.toDF("query_id", *query_axes), "query_id")
        )
        for round_number in range(1, MAX_ROUNDS + 1):
            graph = written_out(
                _refine_graph(graph, query_axes, neighbour_axes, list_size)
            )
            top_k = graph.filter(col("position") <= k).select(*output_columns)
            hits = top_k.join(bounds, "query_id").filter(
                col("distance") <= col("bound") + RESOLUTION
            )
            recall = hits.count() / (k * bounds.count())
            log.info(
                "Recall among %d points is %.3f after round %d",
                point_count,
                recall,
                round_number,
            )
            if recall >= min_recall and top_k.count() == k * point_count:
                return top_k
    return find_nearest_neighbours(
        queries, candidates.drop(*neighbour_axes), axes, k, probes=_EXACT_TILES
    ).select(*output_columns)


def _refine_graph(
    graph: DataFrame, own: list[str], neighbour_axes: list[str], list_size: int
) -> DataFrame:
    """Run one NN-Descent round, keeping the ``list_size`` nearest neighbours of each point.

    Each current neighbour contributes up to ``2 * list_size`` candidates from its forward and reverse edges.
    """
    endpoints = [["query_id", *own], ["point_id", *neighbour_axes]]
    edges = graph.select(*endpoints[0], *endpoints[1], "distance")
    adjacency = select_k_nearest(
        edges.union(graph.select(*endpoints[1], *endpoints[0], "distance")).distinct(),
        2 * list_size,
    )

    query_window = Window.partitionBy("query_id")
    bound = when(
        count("*").over(query_window) == list_size, F.max("distance").over(query_window)
    ).otherwise(float("inf"))
    first_hops = graph.select(
        *endpoints[0], col("point_id").alias("via"), bound.alias("bound")
    )
    # Edges are small but expensive to process, so repartition explicitly to stop AQE coalescing them by size.
    first_hops = first_hops.repartition(
        get_shuffle_partitions(graph.sparkSession), "query_id"
    )
    candidates = null_safe_join(
        first_hops,
        adjacency.select(col("query_id").alias("via"), *endpoints[1]),
        ["via"],
    )
    closer = candidates.withColumn(
        "distance", expr(distance_sql(own, neighbour_axes))
    ).filter("distance < bound")
    return select_k_nearest(
        edges.union(
            closer.filter("query_id <> point_id").select(edges.columns)
        ).distinct(),
        list_size,
    )
