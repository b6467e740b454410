import random

import pytest

import corpus_pipeline
from airlens.session import written_out
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.llm.test_near_duplicates import brute_force_groups
from tests.support import records, values


def test_each_stage_consumes_previous_stage_output(
    spark, corpus_dir, corpus, monkeypatch
):
    results = []
    monkeypatch.setattr(
        corpus_pipeline,
        "written_out",
        lambda df: results.append(written_out(df)) or results[-1],
    )
    assert corpus_pipeline.run(spark, corpus_dir) is results[-1]
    assert all(df.columns == corpus_pipeline.COLUMNS for df in results[:-1])
    filtered, deduplicated, pseudonymised = (
        dict(values(df, "doc_id", "text")) for df in results[:3]
    )
    mixed = values(results[3], "doc_id", "text")
    encoded = records(results[4], "doc_id")

    assert len(corpus) > len(filtered) > len(deduplicated) > 0.6 * len(corpus)
    assert not [doc_id for doc_id in filtered if corpus[doc_id]["quality"] == 0]
    assert list(deduplicated) == [
        doc_id for doc_id, _, _, kept in brute_force_groups(filtered, 5) if kept
    ]
    assert pseudonymised.keys() == deduplicated.keys()
    assert all(
        pseudonymised[doc_id] != text
        for doc_id, text in deduplicated.items()
        if "@" in text
    )
    assert set(mixed) < set(pseudonymised.items()) and len(set(mixed)) < len(mixed)
    assert [row["doc_id"] for row in encoded] == [doc_id for doc_id, _ in mixed]
    assert all(row["n_tokens"] == len(row["token_ids"]) >= 50 for row in encoded)


@pytest.mark.parametrize("edits", [0, 3], ids=["exact", "near"])
def test_large_clean_unlabelled_group_passes_quality_filter_and_deduplicates_to_one_row(
    spark, tmp_path, edits
):
    original = generate_prose(1000, 200).split()
    rng = random.Random(0)

    def make_duplicate(seed: int) -> str:
        replacements = dict(
            zip(
                rng.sample(range(len(original)), edits),
                generate_prose(seed, edits).split(),
            )
        )
        return " ".join(replacements.get(i, word) for i, word in enumerate(original))

    # Synthetic low-quality text: clean words with symbols appended.
    low_quality = [
        generate_prose(seed, 200).replace(" ", "@@ ") for seed in range(180, 200)
    ]
    duplicates = [" ".join(original), *map(make_duplicate, range(99))]
    docs = documents(
        spark,
        [
            *(generate_prose(seed, 200) for seed in range(180)),
            *low_quality,
            *duplicates,
        ],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(60).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")

    filtered_df = written_out(
        corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path))
    )
    assert filtered_df.filter("doc_id >= 200").count() == len(duplicates)
    assert values(
        corpus_pipeline.keep_one_of_each(spark, filtered_df, str(tmp_path)), "doc_id"
    ) == [*range(180), 200]


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, stage):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS[:3], {"doc_id": None, "text": "again and " * 50_000}]
    )
    docs = with_clashing_columns(
        docs.union(docs), "kept", "epoch", "n_tokens", "pii_spans", "node"
    )
    expected_counts = {
        "quality_rules": 0,
        "near_dedup": 5,
        "pii": 8,
        "mixing": 2,
        "bpe": 8,
    }
    assert len(records(stage(spark, docs, corpus_dir))) == expected_counts[name]
    assert records(stage(spark, documents(spark, []), corpus_dir)) == []
