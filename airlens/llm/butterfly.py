"""Compute the upper levels of Merkle trees with a butterfly exchange among the partitions that hold their subtrees.

Partition ids are treated as numbers in base ``fanout``. In round r, partitions that differ only in digit r exchange
their nodes. Each computes the same parent hash and records the other nodes as its siblings. After the last round,
every partition has the root and its own proof, so no top-down pass is needed. No group is larger than
``fanout``, and each round shuffles at most two rows per partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    collect_list,
    concat,
    expr,
    get,
    inline,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

# One entry per level, from the leaf up: the concatenated digests of the siblings before and after the node.
PROOF_TYPE = "array<struct<before: string, after: string>>"


def butterfly_exchange(partitions: DataFrame, max_width: int, fanout: int) -> DataFrame:
    """Return the root (as ``node``) and the Merkle ``proof`` for each ``partition`` of each ``tree``.

    A tree has ``width`` partitions, at most ``max_width``, numbered from 0, each with its own input ``node``. If the
    last subtree is incomplete, each round pads it with placeholder rows that have no proof, so that every partition
    has an exchange partner in it.
    """
    state = partitions.select(
        "tree", "width", "partition", "node", array().cast(PROOF_TYPE).alias("proof")
    )
    stride = 1
    while stride < max_width:
        state = _run_exchange_round(state, stride, fanout)
        stride *= fanout
    return state


def fold(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf and its proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def _run_exchange_round(state: DataFrame, stride: int, fanout: int) -> DataFrame:
    """Run one exchange round. Finished trees pass through unchanged, with each partition in its own group."""
    first_partition = expr(
        f"partition - (partition div {stride}L) % {fanout} * {stride}L"
    ).alias("first")
    members = sort_array(collect_list(struct("partition", "node", "proof"))).alias(
        "members"
    )
    groups = state.groupBy("tree", "width", first_partition).agg(members)
    is_unfinished = col("width") > stride
    nodes = col("members.node")

    def build_member_row(digit: Column) -> Column:
        siblings = {
            "before": F.slice(nodes, 1, digit),
            "after": F.slice(nodes, digit + 2, fanout),
        }
        step = struct(
            *(array_join(digests, "").alias(name) for name, digests in siblings.items())
        )
        proof = get("members", digit)["proof"]
        return struct(
            (col("first") + digit.cast("long") * stride).alias("partition"),
            when(is_unfinished, sha2(array_join(nodes, ""), 256))
            .otherwise(get(nodes, digit))
            .alias("node"),
            when(is_unfinished, array_append(proof, step))
            .otherwise(proof)
            .alias("proof"),
        )

    next_state = groups.select(
        "tree",
        "width",
        inline(transform(sequence(lit(0), lit(fanout - 1)), build_member_row)),
    )
    return next_state.filter(f"partition < width OR width > {stride * fanout}L")
