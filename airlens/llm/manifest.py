"""A Merkle manifest of a dataset: a root hash that commits to every row, and an inclusion proof for each row.

Digests are SHA-256 in lowercase hex, and each node hashes the concatenated hex digests of its children. Each group of
rows has its own tree, with leaves sorted by key. The group roots (*subroots*) form the leaves of a top-level tree, so
a group can be verified or replaced independently.

Leaves are split into aligned partitions, each a complete subtree. Each partition hashes its lower levels locally, and
the upper levels come from the exchange in :mod:`airlens.llm.butterfly`. Only keys and digests are shuffled.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from airlens.llm.butterfly import PROOF_TYPE, butterfly_exchange, fold
from airlens.llm.columns import with_struct_fields
from airlens.llm.workers import distribute_package
from airlens.operators.joins import null_safe_join
from airlens.operators.series import number_rows
from airlens.session import written_out

_PARTITION_KEY = ("tree", "partition")


@dataclass(frozen=True)
class MerkleLayout:
    """Tree layout: the ``fields`` hashed per leaf, the maximum ``fanout``, and the ``local_levels`` per partition."""

    key: str = "doc_id"
    group: str = "lang"
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    fanout: int = 8
    local_levels: int = 3

    def __post_init__(self):
        if self.fanout < 2:
            raise ValueError(
                f"A node needs room for two children at least, got {self.fanout}"
            )

    def leaf(self) -> Column:
        """Hash a row's fields, encoding nulls as ``-`` and other values as ``<byte length>:<string value>``."""
        values = [col(name).cast("string") for name in self.fields]
        encoded = [
            coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
            for value in values
        ]
        return sha2(concat(*encoded), 256)


@dataclass(frozen=True)
class Manifest:
    """The Merkle ``root`` (None for empty input) and two materialized tables from which all proofs are derived.

    ``leaves`` stores each row's key, leaf hash and position. ``partitions`` stores the proof suffix shared by all leaves
    in a partition, so the manifest takes about 100 bytes per row instead of the thousands needed for full proofs.
    """

    layout: MerkleLayout
    root: str | None
    leaves: DataFrame
    partitions: DataFrame

    def proofs(self) -> DataFrame:
        """Return each row's key with its ``leaf``, ``subroot``, ``root`` and ``proof``."""
        return self._with_proofs(self.leaves).withColumnRenamed("key", self.layout.key)

    def verify(self, df: DataFrame) -> DataFrame:
        """Return :meth:`proofs` with a ``folded_root`` recomputed from the matching row and a ``verified`` flag.

        If a key is missing from ``df``, ``folded_root`` is null and ``verified`` is false. For duplicate keys, an
        unchanged row is preferred, then the row with the smallest leaf hash. Null keys match each other. Columns
        outside the leaf hash are ignored.
        """
        actual_leaves = written_out(
            df.select(self.layout.key, self.layout.leaf())
            .toDF("key", "leaf")
            .distinct()
        )
        flagged_leaves = null_safe_join(
            self.leaves,
            actual_leaves.withColumn("is_unchanged", lit(True)),
            ["key", "leaf"],
            "left",
        )
        joined = null_safe_join(
            flagged_leaves,
            actual_leaves.groupBy("key").agg(F.min("leaf").alias("found")),
            ["key"],
            "left",
        )
        joined = joined.withColumn("found", expr("if(is_unchanged, leaf, found)")).drop(
            "is_unchanged"
        )
        folded_root = struct(fold(col("found"), col("proof")).alias("folded_root"))
        recomputed = with_struct_fields(self._with_proofs(joined), folded_root).drop(
            "found"
        )
        return recomputed.withColumn(
            "verified", expr("folded_root <=> root")
        ).withColumnRenamed("key", self.layout.key)

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return the key and ``leaf`` of rows missing from the manifest: new rows, changed rows and extra duplicates."""
        actual_leaves = df.select(self.layout.key, self.layout.leaf().alias("leaf"))
        return actual_leaves.exceptAll(self.leaves.select("key", "leaf"))

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        fanout = self.layout.fanout
        proof_type = to_arrow_type(DataType.fromDDL(PROOF_TYPE))
        passthrough_schema = leaves.drop(*_PARTITION_KEY, "position", "size").schema

        def build_proofs(leaf_rows: pa.Table, partition: pa.Table) -> pa.Table:
            leaf_rows, (partition_row,) = (
                leaf_rows.sort_by("position"),
                partition.to_pylist(),
            )
            proofs = [partition_row["proof"]]
            for nodes in reversed(
                _build_tree_levels(
                    leaf_rows["leaf"].to_pylist(), partition_row["height"], fanout
                )[:-1]
            ):
                proofs = [
                    [
                        {
                            "before": "".join(siblings[:i]),
                            "after": "".join(siblings[i + 1 :]),
                        },
                        *parent_proof,
                    ]
                    for siblings, parent_proof in zip(batched(nodes, fanout), proofs)
                    for i in range(len(siblings))
                ]
            roots = {
                name: pa.repeat(partition_row[name], len(leaf_rows))
                for name in ("subroot", "root")
            }
            columns = {name: leaf_rows[name] for name in passthrough_schema.names}
            return pa.table({**columns, **roots, "proof": pa.array(proofs, proof_type)})

        schema = StructType(
            [
                *passthrough_schema,
                *StructType.fromDDL(f"subroot string, root string, proof {PROOF_TYPE}"),
            ]
        )
        return (
            leaves.groupBy(*_PARTITION_KEY)
            .cogroup(self.partitions.groupBy(*_PARTITION_KEY))
            .applyInArrow(build_proofs, schema)
        )


def build_manifest(df: DataFrame, layout: MerkleLayout = MerkleLayout()) -> Manifest:
    """Hash each full row once and build the Merkle trees.

    Nodes are hashed in batches of ``fanout``, including a trailing batch of one, until one node remains. A single leaf
    is its own root. Groups and keys sort nulls first, strings sort bytewise, and the leaf hash breaks ties on the key.
    Each duplicate row gets its own leaf. Null differs from an empty string, and columns outside the layout are ignored.
    """
    distribute_package(df.sparkSession)
    fanout = layout.fanout
    partition_size = layout.fanout**layout.local_levels
    leaf_cols = (
        col(layout.group).alias("group"),
        col(layout.key).alias("key"),
        layout.leaf().alias("leaf"),
    )
    hashed = written_out(
        df.select(*leaf_cols, monotonically_increasing_id().alias("serial"))
    )

    # Number rows globally over evenly sized ranges so that a large group does not cause skew.
    numbered = written_out(number_rows(hashed, hashed.columns).drop("serial"))
    group_ranges = numbered.groupBy("group").agg(
        F.min("position").alias("first"), count("*").alias("size")
    )
    groups = written_out(number_rows(group_ranges, ["first"], "tree"))
    rows_with_tree = null_safe_join(numbered, groups, ["group"])
    leaves = rows_with_tree.selectExpr(
        "key",
        "leaf",
        "tree",
        f"(position - first) div {partition_size} AS partition",
        "position",
        "size",
    )
    leaves = written_out(leaves)
    num_trees, max_group_size = groups.agg(
        count("*"), coalesce(F.max("size"), lit(0))
    ).first()

    def compute_subtree_root(leaf_rows: pa.Table) -> pa.Table:
        first_row = leaf_rows[:1].to_pylist()[0]
        height = sum(
            fanout**level < first_row["size"] for level in range(layout.local_levels)
        )
        (node,) = _build_tree_levels(
            leaf_rows.sort_by("position")["leaf"].to_pylist(), height, fanout
        )[-1]
        num_partitions = -(-first_row["size"] // partition_size)
        return pa.table(
            {
                "tree": [first_row["tree"]],
                "width": [num_partitions],
                "partition": [first_row["partition"]],
                "node": [node],
            }
        )

    subtrees = leaves.groupBy(*_PARTITION_KEY).applyInArrow(
        compute_subtree_root, "tree long, width long, partition long, node string"
    )
    group_proofs = written_out(
        butterfly_exchange(subtrees, -(-max_group_size // partition_size), fanout)
    )

    # The first partition of each tree represents that tree in the top-level exchange.
    subroots = group_proofs.filter("partition = 0")
    subroots = subroots.selectExpr(
        "0 AS tree", f"{num_trees} AS width", "tree - 1 AS partition", "node"
    )
    upper_proofs = butterfly_exchange(subroots, num_trees, fanout).selectExpr(
        "partition + 1 AS tree", "node AS root", "proof AS upper_proof"
    )
    height = sum(
        (
            (col("size") > fanout**level).cast("int")
            for level in range(layout.local_levels)
        ),
        lit(0),
    )
    tree_metadata = written_out(
        upper_proofs.join(groups.select("tree", height.alias("height")), "tree")
    )
    partitions = null_safe_join(group_proofs, tree_metadata, ["tree"]).selectExpr(
        *_PARTITION_KEY,
        "height",
        "node AS subroot",
        "root",
        "concat(proof, upper_proof) AS proof",
    )
    return Manifest(
        layout,
        tree_metadata.agg(F.min("root")).first()[0],
        leaves,
        written_out(partitions),
    )


def _build_tree_levels(leaves: list[str], height: int, fanout: int) -> list[list[str]]:
    """Return a partition's leaves followed by the ``height`` levels of nodes above them."""
    levels = [leaves]
    for _ in range(height):
        levels.append(
            [
                hashlib.sha256("".join(siblings).encode()).hexdigest()
                for siblings in batched(levels[-1], fanout)
            ]
        )
    return levels
