"""Sample a corpus to target mixture weights by allocating a token budget hierarchically, using only Spark SQL.

The tree has one level per attribute, such as domain, language and source. Each node splits its budget among its
children by weight. A child's capacity is its token count across all allowed epochs, and any excess is redistributed
to its siblings. A shortfall propagates to the level above only when all siblings are at capacity. A single task sorts
a node's children, one row per child; documents are never collected.

Each leaf fills its budget by taking documents epoch by epoch, in a seeded order within each epoch.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from airlens.llm.columns import nested_literal, uniform, unique_column_name, words
from airlens.operators.joins import null_safe_join
from airlens.session import written_out


@dataclass(frozen=True)
class MixLevel:
    """One level of the tree: a document attribute and the relative weights of its values.

    Unlisted values and nulls use the ``default`` weight. A weight of zero excludes the branch.
    """

    attribute: Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("Weights must be finite and not negative")

    def weight_of(self, value: Column) -> Column:
        return coalesce(
            nested_literal(dict(self.weights), "map<string, double>")[value],
            lit(float(self.default)),
        )


@dataclass(frozen=True)
class MixConfig:
    """Mixture settings. The budget is ``total_tokens`` if set, otherwise ``share`` times the corpus token count."""

    levels: Sequence[MixLevel]
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if (
            not self.levels
            or self.max_epochs < 1
            or self.share < 0
            or (self.total_tokens or 0) < 0
        ):
            raise ValueError(
                "A recipe needs a level, an epoch, and a budget that is not negative"
            )


def mix_documents(
    docs: DataFrame, config: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Return the sampled documents, with one row for each zero-based ``epoch`` in which a document is used.

    ``tokens`` is the document size and defaults to the word count. Documents are never split, so a leaf may exceed its
    budget by less than the size of its last document. Documents with no tokens, such as null or empty text, are never
    sampled. The order depends only on the seed, epoch and ``doc_id``; rows in a leaf with the same id, including null,
    are sampled together. If the budget exceeds the corpus capacity, the entire corpus is used. Empty input yields empty
    output. A null attribute forms its own branch. Other columns are preserved, except an existing ``epoch`` column.
    """
    tokens = _token_count(tokens)
    token_counts = _compute_token_counts(docs, config, tokens)
    cutoffs = written_out(
        _compute_cutoffs(
            token_counts,
            written_out(_compute_leaf_budgets(token_counts, config)),
            config,
        )
    )

    leaf_col = unique_column_name(docs, "leaf")
    cutoff_col = unique_column_name(docs, "cut")
    cutoff_structs = cutoffs.select(struct("*").alias(cutoff_col))
    docs_with_cutoffs = docs.withColumn(leaf_col, _leaf_key(config)).join(
        cutoff_structs, col(leaf_col) == col(cutoff_col)["leaf"]
    )
    full_epochs = col(cutoff_col)["full_epochs"]
    is_within_cutoff = _position(config, full_epochs) <= col(cutoff_col)["last"]
    num_epochs = when(tokens > 0, full_epochs + when(is_within_cutoff, 1).otherwise(0))
    epochs = transform(
        array_repeat(lit(0), num_epochs.cast("int")), lambda _, epoch: epoch
    )
    return docs_with_cutoffs.withColumn("epoch", explode(epochs)).drop(
        leaf_col, cutoff_col
    )


def plan_budgets(
    docs: DataFrame, config: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Return the :func:`mix_documents` plan: ``documents``, ``tokens`` and ``budget`` per positively weighted ``leaf``."""
    return _compute_leaf_budgets(
        _compute_token_counts(docs, config, _token_count(tokens)), config
    )


def _token_count(tokens: Column | None) -> Column:
    return (size(words("text")) if tokens is None else tokens).cast("long")


def _leaf_key(config: MixConfig) -> Column:
    return array(*(level.attribute.cast("string") for level in config.levels))


def _position(config: MixConfig, epoch: Column) -> Column:
    return struct(
        uniform(lit(config.seed), epoch, "doc_id").alias("draw"),
        col("doc_id").alias("id"),
    )


def _compute_token_counts(
    docs: DataFrame, config: MixConfig, tokens: Column
) -> DataFrame:
    return written_out(
        docs.select(_leaf_key(config).alias("leaf"), "doc_id", tokens.alias("tokens"))
    ).filter("tokens > 0")


def _compute_leaf_budgets(token_counts: DataFrame, config: MixConfig) -> DataFrame:
    leaves = written_out(
        token_counts.groupBy("leaf").agg(
            count("*").alias("documents"), F.sum("tokens").alias("tokens")
        )
    )
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = round(
            config.share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
        )
    for depth, level in enumerate(config.levels):
        leaves = leaves.filter(level.weight_of(col("leaf")[depth]) > 0)

    budgets = leaves.select(
        F.slice("leaf", 1, 0).alias("node"),
        lit(total_budget).cast("long").alias("budget"),
    ).distinct()
    for depth, level in enumerate(config.levels):
        capacity = (F.sum("tokens") * config.max_epochs).alias("capacity")
        children = leaves.groupBy(F.slice("leaf", 1, depth + 1).alias("node")).agg(
            capacity
        )
        weight = level.weight_of(col("node")[depth])
        children = children.withColumns(
            {"parent": F.slice("node", 1, depth), "weight": weight}
        )
        budgets = _allocate_sibling_budgets(
            children.join(budgets.toDF("parent", "parent_budget"), "parent")
        )
    return leaves.join(budgets.toDF("leaf", "budget"), "leaf")


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Allocate integer token budgets to siblings by water-filling, so that they sum to the parent's budget.

    Children are ordered by capacity per unit weight. A child is saturated if its share of the budget left by preceding
    siblings reaches its capacity. Unsaturated children split the remainder by weight.
    """
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(col("capacity") / col("weight"), "node")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_budget = col("parent_budget") - coalesce(
        F.sum("capacity").over(preceding_window), lit(0)
    )
    remaining_weight = F.sum("weight").over(sibling_window) - coalesce(
        F.sum("weight").over(preceding_window), lit(0)
    )
    flagged_children = children.withColumn(
        "is_full",
        col("capacity") * remaining_weight <= remaining_budget * col("weight"),
    )

    unsaturated_budget = col("parent_budget") - F.sum(
        expr("if(is_full, capacity, 0)")
    ).over(sibling_window)
    unsaturated_weight = F.sum(expr("if(is_full, 0, weight)"))
    cumulative_budget = F.round(
        unsaturated_budget
        * try_divide(
            unsaturated_weight.over(ordered_window),
            unsaturated_weight.over(sibling_window),
        )
    ).cast("long")
    share = col("so_far") - lag("so_far", 1, 0).over(ordered_window)
    budget = when(col("is_full"), col("capacity")).otherwise(
        least(share, col("capacity"))
    )
    return flagged_children.withColumn("so_far", cumulative_budget).select(
        "node", budget.alias("budget")
    )


def _compute_cutoffs(
    token_counts: DataFrame, budgets: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each leaf's ``full_epochs`` and the ``last`` position sampled in the following partial epoch.

    To avoid sorting all n documents in a leaf, the sampling order is split into about sqrt(n) range buckets. A
    cumulative sum over bucket totals finds the bucket where the budget runs out, and only that bucket is searched.
    """
    plans = budgets.selectExpr(
        "leaf",
        "budget div tokens AS full_epochs",
        "budget % tokens AS wanted",
        "ceil(sqrt(documents)) AS stretches",
    )
    bucketed = (
        null_safe_join(token_counts, plans.filter("wanted > 0"), ["leaf"])
        .withColumn("position", _position(config, col("full_epochs")))
        .withColumn("stretch", floor(col("position.draw") * col("stretches")))
    )
    boundary_buckets = _find_budget_boundary(bucketed, "stretch")
    cutoff_positions = _find_budget_boundary(
        null_safe_join(bucketed.drop("wanted"), boundary_buckets, ["leaf", "stretch"]),
        "position",
    )
    return plans.join(cutoff_positions, "leaf", "left").selectExpr(
        "leaf", "full_epochs", "position AS last"
    )


def _find_budget_boundary(df: DataFrame, order_col: str) -> DataFrame:
    """Find the first ``order_col`` value in each leaf at which the cumulative token count reaches ``wanted``.

    The returned ``wanted`` is the number of tokens still needed from rows with that value.
    """
    totals = df.groupBy("leaf", "wanted", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - col("tokens")
    remaining = totals.withColumn("wanted", col("wanted") - preceding_tokens)
    return remaining.filter("wanted > 0 AND wanted <= tokens").select(
        "leaf", order_col, "wanted"
    )
