"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from airlens.operators.joins import null_safe_join
from airlens.session import written_out


def with_component(
    nodes: DataFrame, links: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``component`` to ``nodes``: the smallest ``node`` reachable through ``links`` (``a``, ``b``).

    Each ``partition_by`` group is a separate graph. The number of iterations grows with the logarithm of a
    component's size, not with its diameter, and no step collects a node's full adjacency list.
    """
    edges = links.filter("a <> b").selectExpr(
        *partition_by, "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    edges = written_out(edges.distinct())
    while not _is_star_forest(edges, partition_by):
        edges = written_out(_small_star(_large_star(edges, partition_by), partition_by))
    labelled = null_safe_join(nodes, edges, [*partition_by, "node"], "left")
    return labelled.withColumn("component", coalesce("parent", "node")).drop("parent")


def _get_min_parents(edges: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    return edges.groupBy(*partition_by, "node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(edges, partition_by).withColumnRenamed(
        "node", "parent"
    )
    joined = null_safe_join(edges, grandparents, [*partition_by, "parent"], "left")
    return joined.selectExpr(
        *partition_by, "node", "coalesce(lowest, parent) AS parent"
    ).distinct()


def _small_star(edges: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that parent."""
    joined = null_safe_join(
        edges, _get_min_parents(edges, partition_by), [*partition_by, "node"]
    )
    return joined.selectExpr(
        *partition_by, "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame, partition_by: Sequence[str]) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.selectExpr(
        *partition_by, "stack(2, node, true, parent, false) AS (vertex, has_parent)"
    )
    vertices = endpoints.groupBy(*partition_by, "vertex").agg(
        expr("bool_or(has_parent) AND count(*) > 1 AS unsettled")
    )
    return vertices.filter("unsettled").isEmpty()
