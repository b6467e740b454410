"""Group near-duplicate documents, generating candidates with circulant MinHash and verifying them on full shingle sets.

An LSH bucket may hold a third of the corpus, so buckets are never collected or expanded into all pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket's best-connected member is its *pivot*. Buckets with the same pivot form a *star*, and every
   member of a star is compared with the pivot. This resolves nearly all edges in linear time.
3. If a star still spans multiple components, a member is pruned when too few of its shingles occur in the
   star's other components. This filters out documents that only share a passage.
4. Remaining candidates are compared exactly, in bounded-size tiles that emit only edges that merge
   components. Every pair that shares a bucket is therefore connected, pruned or compared.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    size,
    when,
)

from airlens.llm.columns import filter_by_doc_ids
from airlens.llm.minhash import MinHash
from airlens.llm.workers import with_computed_columns
from airlens.operators.components import with_component
from airlens.operators.joins import null_safe_join
from airlens.session import written_out

# Approximate number of shingles per block (one side of a tile), including a fixed overhead per document.
BLOCK_SHINGLES = 2**17
_DOCUMENT_OVERHEAD = 128
_MATRIX_CELLS = 2**22
_SPANS_COMPONENTS = "min(component) <> max(component) AS spans_components"


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.

    ``component_id`` is the smallest id in the connected component of similar texts, and that document is kept. Full
    texts are compared with ASCII letters lowercased. Text that is null or has no words matches nothing. The ``n_rows``
    rows that share an id count as one document, which can match on any of their texts. Rows with a null id cannot be
    identified and are excluded. Empty input yields empty output. The similarity threshold is inclusive. Other columns
    are ignored, regardless of name.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    sketches = written_out(_compute_sketches(texts, minhash))
    nonempty_sketches = sketches.filter("n_shingles > 0")
    distinct_sets = nonempty_sketches.groupBy("digest").agg(
        F.min("node").alias("first"), first("buckets").alias("buckets")
    )
    exact_matches = null_safe_join(
        nonempty_sketches.select("digest", "node"),
        distinct_sets.drop("buckets"),
        ["digest"],
    )

    pivot_pairs = written_out(
        _assign_bucket_pivots(distinct_sets.selectExpr("first AS node", "buckets"))
    )
    candidate_texts = filter_by_doc_ids(
        texts, pivot_pairs.selectExpr("explode(array(node, pivot)) AS doc_id")
    )
    shingle_sets = written_out(_build_shingle_sets(candidate_texts.distinct(), minhash))
    pivot_overlaps = written_out(_compare_with_pivots(pivot_pairs, shingle_sets))
    pivot_matches = pivot_overlaps.filter(
        minhash.is_similar(col("in_pivot"), col("size"), col("pivot_size"))
    )

    nodes = sketches.groupBy("node").agg(
        F.max("n_shingles").alias("n_shingles"), count("*").alias("n_rows")
    )
    edges = exact_matches.selectExpr("node AS a", "first AS b").union(
        pivot_matches.select("node", "pivot")
    )
    initial_components = written_out(with_component(nodes, edges))

    remaining_candidates = written_out(
        _find_remaining_candidates(
            pivot_overlaps, initial_components.select("node", "component"), minhash
        )
    )
    additional_edges = _find_edges_within_stars(
        remaining_candidates, shingle_sets, minhash
    )
    merged_components = with_component(
        initial_components.withColumnsRenamed({"node": "doc_id", "component": "node"}),
        additional_edges,
    )
    groups = merged_components.withColumnRenamed("component", "component_id")
    return groups.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id = component_id AS kept",
        "n_rows",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, plus all rows with a null id."""
    duplicates = written_out(
        find_near_duplicate_groups(docs, minhash).filter("NOT kept OR n_rows > 1")
    )
    deduplicated = filter_by_doc_ids(docs, duplicates.filter("kept")).dropDuplicates(
        ["doc_id"]
    )
    return filter_by_doc_ids(docs, duplicates, "left_anti").union(deduplicated)


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> tuple:
        shingle_sets = minhash.shingle_sets(batch)
        return (
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            list(minhash.buckets(shingle_sets)),
        )

    sketches = with_computed_columns(
        texts,
        "text",
        sketch_batch,
        "n_shingles long, digest binary, buckets array<long>",
    )
    return sketches.drop("text").withColumnRenamed("doc_id", "node")


def _build_shingle_sets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def compute_signed_shingles(batch: pa.Array) -> tuple:
        return ([shingles.view(np.int64) for shingles in minhash.shingle_sets(batch)],)

    return with_computed_columns(
        texts, "text", compute_signed_shingles, "shingles array<long>"
    ).selectExpr("doc_id AS node", "shingles")


def _assign_bucket_pivots(sketches: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` of every bucket it shares with other nodes.

    The pivot is the member with the largest total bucket size, which tends to be the original the others derive from.
    """
    memberships = sketches.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        memberships.groupBy("bucket").agg(count("*").alias("fill")).filter("fill > 1")
    )
    shared_memberships = written_out(
        null_safe_join(memberships, shared_buckets, ["bucket"])
    )
    node_scores = shared_memberships.groupBy("node").agg(
        F.sum("fill").alias("standing")
    )
    pivot = expr("min_by(node, struct(-standing, node))").alias("pivot")
    pivots = (
        null_safe_join(shared_memberships, node_scores, ["node"])
        .groupBy("bucket")
        .agg(pivot)
    )
    return (
        null_safe_join(shared_memberships, pivots, ["bucket"])
        .select("pivot", "node")
        .filter("node <> pivot")
        .distinct()
    )


def _compare_with_pivots(pivot_pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Count the shingles each node shares with its pivot (``in_pivot``) and list the rest (``extra``)."""
    joined = null_safe_join(
        null_safe_join(pivot_pairs, shingle_sets, ["node"]),
        shingle_sets.toDF("pivot", "pivot_shingles"),
        ["pivot"],
    )
    return joined.select(
        "pivot",
        "node",
        size("shingles").cast("long").alias("size"),
        size("pivot_shingles").alias("pivot_size"),
        array_except("shingles", "pivot_shingles").alias("extra"),
    ).withColumn("in_pivot", col("size") - size("extra"))


def _find_remaining_candidates(
    pivot_overlaps: DataFrame, components: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the members that could still match a member of the same star in another component.

    The overlap of such a pair is limited to the pivot's shingles plus any extra shingles that also occur in another
    component of the star. ``outside`` flags members that are not connected to the pivot.
    """
    members = null_safe_join(pivot_overlaps, components, ["node"])
    star_stats = members.groupBy("pivot").agg(
        expr(_SPANS_COMPONENTS), F.min("size").alias("smallest")
    )
    unresolved_stars = null_safe_join(
        star_stats.filter("spans_components"),
        components.toDF("pivot", "pivot_component"),
        ["pivot"],
    )
    # Materialize so Spark does not chain both joins on the pivot in one stage, where it cannot split a skewed star.
    members = written_out(
        null_safe_join(members, written_out(unresolved_stars), ["pivot"])
    )

    extra_shingles = members.select(
        "pivot", "node", "component", explode("extra").alias("shingle")
    )
    shared_shingles = (
        extra_shingles.groupBy("pivot", "shingle")
        .agg(expr(_SPANS_COMPONENTS))
        .filter("spans_components")
    )
    shared_counts = (
        null_safe_join(extra_shingles, shared_shingles, ["pivot", "shingle"])
        .groupBy("pivot", "node")
        .agg(count("*").alias("crossing"))
    )
    max_overlap = expr("in_pivot + coalesce(crossing, 0)")
    return (
        null_safe_join(members, shared_counts, ["pivot", "node"], "left")
        .filter(
            minhash.is_similar(
                max_overlap, col("size"), greatest("smallest", max_overlap)
            )
        )
        .selectExpr(
            "pivot",
            "node",
            "component",
            "size",
            "component <> pivot_component AS outside",
        )
    )


def _find_edges_within_stars(
    candidates: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find edges between components by comparing each star's candidates block by block.

    Blocks outside the pivot's component are numbered first, and each is compared with every block in its star.
    """
    block_conditions = {"outer_blocks": col("outside"), "inner_blocks": ~col("outside")}
    block_fraction = (col("size") + _DOCUMENT_OVERHEAD) / BLOCK_SHINGLES
    block_counts = [
        ceil(F.sum(when(condition, block_fraction).otherwise(0))).alias(name)
        for name, condition in block_conditions.items()
    ]
    layouts = (
        candidates.groupBy("pivot")
        .agg(expr(_SPANS_COMPONENTS), *block_counts)
        .filter("spans_components")
    )
    tiles = null_safe_join(
        null_safe_join(candidates, layouts, ["pivot"]), shingle_sets, ["node"]
    ).selectExpr(
        "pivot",
        "component",
        "shingles",
        "if(outside, 0, outer_blocks) + pmod(xxhash64(node), if(outside, outer_blocks, inner_blocks)) AS block",
        "explode(sequence(0, outer_blocks + if(outside, inner_blocks, 0) - 1)) AS partner",
    )
    tiles = tiles.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_edges_in_tile(tile, minhash)

    return tiles.groupBy("pivot", "low", "high").applyInArrow(
        find_edges, "a long, b long"
    )


def _find_edges_in_tile(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return a spanning forest of the components connected by similar pairs across the tile's two blocks."""
    left, right = (
        np.flatnonzero(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = pc.list_value_length(shingle_sets).to_numpy().astype(np.int64)
    components = tile["component"].to_numpy().copy()
    is_match = minhash.is_similar(
        _intersection_sizes(shingle_sets, left, right), sizes[left, None], sizes[right]
    )
    is_match &= components[left, None] != components[right]

    edges = []
    for row in np.flatnonzero(is_match.any(axis=1)):
        component = components[left[row]]
        neighbors = np.setdiff1d(components[right[is_match[row]]], component)
        edges.extend((component, neighbor) for neighbor in neighbors)
        components[np.isin(components, neighbors)] = component
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])


def _intersection_sizes(
    shingle_sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of the shingles found in multiple sets."""
    _, shingle_ids, frequencies = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    row_indices = pc.list_parent_indices(shingle_sets).to_numpy()[
        is_shared[shingle_ids]
    ]
    col_indices = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    num_shared = is_shared.sum()
    chunk_size = max(1, _MATRIX_CELLS // len(shingle_sets))
    for start in range(0, num_shared, chunk_size):
        incidence = np.zeros(
            (len(shingle_sets), min(chunk_size, num_shared - start)), np.float32
        )
        in_chunk = (col_indices >= start) & (col_indices < start + chunk_size)
        incidence[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection_sizes
