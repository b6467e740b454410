import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, explode, lit

from airlens.llm import recipe
from airlens.llm.columns import uniform
from airlens.llm.mixing import MixLevel, MixConfig, mix_documents, plan_budgets
from airlens.llm.queries import mixed_documents
from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    split_words,
    with_clashing_columns,
)
from tests.support import records, values

TOKEN_COUNT_COLUMN = "n_chars"


def leaf(lang: str | None, source: str | None, *token_counts: int | None) -> list[dict]:
    return [
        {"lang": lang, "source": source, TOKEN_COUNT_COLUMN: count}
        for count in token_counts
    ]


def tree(**language_weights: float) -> list[MixLevel]:
    return [MixLevel(col("lang"), language_weights), MixLevel(col("source"))]


@pytest.mark.parametrize(
    "total, expected",
    [
        pytest.param(200, [10, 90, 50, 50], id="a sibling makes up the shortage"),
        pytest.param(
            401, [10, 100, 146, 145], id="the shortage of a full branch moves up"
        ),
        pytest.param(10**13, [10, 100, 1000, 1000], id="everything is used"),
    ],
)
def test_redistributes_shortfall_to_siblings_before_ancestors(spark, total, expected):
    rows = [
        *leaf("de", "a", 10),
        *leaf("de", "b", 100),
        *leaf("en", "a", 1000),
        *leaf("en", "b", 1000),
    ]
    rows += leaf("xx", "a", 9)
    budgets_df = plan_budgets(
        documents(spark, rows), MixConfig(tree(xx=0), total), col(TOKEN_COUNT_COLUMN)
    )
    assert [row["budget"] for row in records(budgets_df, "leaf")] == expected


def reference_leaf_budgets(
    budget: float, caps: dict[tuple, int], weights: dict, depth: int = 0
) -> dict[tuple, float]:
    """Compute leaf budgets by weighted water-filling, redistributing the excess until no branch exceeds its cap."""
    if depth == len(next(iter(caps))):
        return dict.fromkeys(caps, budget)
    branches = {
        key[depth]: {other: caps[other] for other in caps if other[depth] == key[depth]}
        for key in caps
    }
    active_caps, allocations = {
        name: sum(branch.values()) for name, branch in branches.items()
    }, {}
    while active_caps:
        rate = (budget - sum(allocations.values())) / sum(
            weights.get(name, 1) for name in active_caps
        )
        targets = {name: rate * weights.get(name, 1) for name in active_caps}
        allocations |= {
            name: active_caps[name]
            for name in active_caps
            if active_caps[name] <= targets[name]
        } or targets
        active_caps = {
            name: cap for name, cap in active_caps.items() if name not in allocations
        }
    child_budgets = (
        reference_leaf_budgets(allocations[name], branch, weights, depth + 1)
        for name, branch in branches.items()
    )
    return {
        key: allocation
        for budgets in child_budgets
        for key, allocation in budgets.items()
    }


@pytest.mark.parametrize("share, epochs", [(0.4, 1), (1.7, 2)])
def test_three_level_budgets_match_reference(spark, share, epochs):
    rng = random.Random(epochs)
    level_values = (["web", "books", "code"], ["de", "en", None], ["a", "b", "c"])
    sizes = {
        key: round(10 ** rng.uniform(1, 5))
        for key in product(*level_values)
        if rng.random() < 0.8
    }
    weights = {
        name: rng.uniform(0.2, 5) for level in level_values for name in level if name
    }
    rows = [(doc_id, *key, size) for doc_id, (key, size) in enumerate(sizes.items())]
    docs = spark.createDataFrame(
        rows, "doc_id long, domain string, lang string, source string, size long"
    )
    levels = [MixLevel(col(column), weights) for column in ("domain", "lang", "source")]

    budgets_df = plan_budgets(
        docs, MixConfig(levels, share=share, max_epochs=epochs), col("size")
    )
    budgets = {tuple(row["leaf"]): row["budget"] for row in records(budgets_df)}
    total = round(share * sum(sizes.values()))
    caps = {key: epochs * size for key, size in sizes.items()}
    assert budgets == pytest.approx(
        reference_leaf_budgets(total, caps, weights), abs=len(levels)
    )
    assert sum(budgets.values()) == total
    assert 0 < sum(budgets[key] == caps[key] for key in caps) < len(caps)


def test_each_leaf_selects_shortest_prefix_across_epochs_that_fills_budget(spark):
    rows = [
        *leaf("en", "hot", *(1 + number % 17 for number in range(3000))),
        *leaf("de", "small", *range(1, 40)),
    ]
    docs = documents(spark, rows)
    mixed_df = mix_documents(
        docs,
        MixConfig(tree(en=4, de=1), total_tokens=10_000, max_epochs=3, seed=7),
        col(TOKEN_COUNT_COLUMN),
    )
    assert_no_python_udfs(mixed_df)

    candidates_df = docs.withColumn(
        "epoch", explode(lit([0, 1, 2]).cast("array<long>"))
    )
    remaining_budget = {"en": 8000, "de": 2000}
    expected = []
    for row in records(
        candidates_df.withColumn("draw", uniform(lit(7), "epoch", "doc_id")),
        "epoch",
        "draw",
    ):
        if remaining_budget[row["lang"]] > 0:
            remaining_budget[row["lang"]] -= row[TOKEN_COUNT_COLUMN]
            expected.append((row["doc_id"], row["epoch"]))
    assert values(mixed_df, "doc_id", "epoch") == sorted(expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2}


def test_handles_edge_case_rows(spark):
    duplicate = {"doc_id": 9, "text": "a b", "lang": "en"}
    rows = [
        None,
        "",
        " ",
        "word " * 300_000,
        {"doc_id": None, "text": "a", "source": "s"},
        duplicate,
        duplicate,
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "leaf", "cut", "tokens", "epoch", "position"
    )
    mixed_df = mix_documents(docs, MixConfig(tree(), total_tokens=4))
    assert mixed_df.columns == docs.columns
    assert values(mixed_df, "doc_id", "epoch", "leaf") == [
        (doc_id, 0, "leaf") for doc_id in (None, 3, 9, 9)
    ]


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert (
        values(mix_documents(documents(spark, []), MixConfig(tree())), "doc_id") == []
    )
    with pytest.raises(ValueError):
        tree(en=-1)
    with pytest.raises(ValueError):
        MixConfig(tree(), max_epochs=0)


def test_query_token_shares_match_domain_weights(spark, corpus_dir, corpus):
    tokens_by_domain = Counter()
    for row in records(mixed_documents(spark, corpus_dir)):
        assert row["n_tokens"] == len(split_words(corpus[row["doc_id"]]["text"]))
        tokens_by_domain[row["domain"]] += row["n_tokens"]
    shares = {
        domain: n_tokens / tokens_by_domain.total()
        for domain, n_tokens in tokens_by_domain.items()
    }
    assert shares == pytest.approx(recipe.DOMAIN_WEIGHTS, abs=0.06)
