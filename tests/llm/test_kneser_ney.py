import json
import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from airlens.llm import hash_arrays, kneser_ney, queries_sql, workers
from airlens.llm.hash_arrays import HashArrays, hash_keys
from airlens.llm.kneser_ney import LanguageModel, score_texts, train_language_model
from airlens.llm.queries import document_perplexities
from airlens.sources.files import Location
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    remote_shared_folder,
    run_sql,
    split_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, physical_plan, records, values

START, END = object(), object()


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney, following the textbook definition."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.vocabulary = {ngram[-1] for ngram in counts}
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            estimates = {
                k: k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            }
            self.discounts[length] = [
                0,
                *(
                    estimate if estimate > 0 else k / 2
                    for k, estimate in estimates.items()
                ),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [START] * (self.order - 1) + split_words(text, lower=True) + [END]
        return zip(*(tokens[offset:] for offset in range(self.order)))

    def probability(self, ngram):
        backoff_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.vocabulary) + 1)
        )
        if not (successor_counts := self.followers.get(ngram[:-1])):
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = successor_counts.get(ngram[-1], 0)
        discounted_mass = sum(discounts[min(c, 3)] for c in successor_counts.values())
        return (
            count - discounts[min(count, 3)] + discounted_mass * backoff_prob
        ) / sum(successor_counts.values())

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


@pytest.mark.parametrize(
    "order, is_mapped_whole", [(1, True), (2, True), (3, True), (4, True), (3, False)]
)
def test_scores_match_reference_model(spark, monkeypatch, order, is_mapped_whole):
    if not is_mapped_whole:
        monkeypatch.setattr(hash_arrays, "MAPPED_FILES", 0)
        monkeypatch.setattr(workers, "SLICE_SIZE", 1000)
    train_texts = [
        *(
            generate_prose(seed, 150, vocabulary=3000 if order < 3 else 150)
            for seed in range(40)
        ),
        *EDGE_CASE_TEXTS,
        "x",
    ]
    test_texts = [
        *EDGE_CASE_TEXTS,
        train_texts[0],
        train_texts[0].upper(),
        generate_prose(99, 80),
        "never seen words",
    ]
    reference = ReferenceKneserNey(train_texts, order)
    context = next(iter(reference.grams(train_texts[1])))[:-1]
    assert sum(
        reference.probability((*context, word))
        for word in [*reference.vocabulary, "unknown"]
    ) == pytest.approx(1)

    model = train_language_model(
        with_clashing_columns(documents(spark, train_texts), "shard", "keys"), order
    )
    rows = records(
        score_texts(
            with_clashing_columns(documents(spark, test_texts), "score", "serial"),
            model,
        ),
        "doc_id",
    )
    assert {row["serial"] for row in rows} == {"serial"}
    assert model.distinct_tokens == len(reference.vocabulary)
    assert [row["score"] for row in rows] == pytest.approx(
        [reference.score(text) for text in test_texts]
    )
    assert (rows[-1]["n_tokens"], rows[-1]["n_known"]) == (4, 1)
    assert rows[-1]["perplexity"] == pytest.approx(10 ** (-rows[-1]["score"] / 4))


def test_model_is_independent_of_sharding_and_partitioning(spark, monkeypatch):
    train_texts = [
        *(generate_prose(seed, 150, vocabulary=150) for seed in range(40)),
        *EDGE_CASE_TEXTS,
        "x",
    ]
    monkeypatch.setattr(
        kneser_ney,
        "SHARD_TEXT_BYTES",
        sum(len(text or "") for text in train_texts) // 10 - 1,
    )
    model = train_language_model(documents(spark, train_texts).repartition(5, "doc_id"))
    assert model.arrays.shards == 11
    reference = ReferenceKneserNey(train_texts, 3)
    test_texts = [train_texts[0], generate_prose(99, 80)]
    rows = records(score_texts(documents(spark, test_texts), model), "doc_id")
    assert [row["score"] for row in rows] == pytest.approx(
        [reference.score(text) for text in test_texts]
    )


def test_extra_ngram_order_adds_one_shuffle_per_half_of_the_shards(spark, monkeypatch):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(physical_plan(df))
        original_init(writer, df)

    def count_shuffles(order):
        plans.clear()
        train_language_model(
            documents(spark, [generate_prose(seed, 50) for seed in range(4)]), order
        )
        return sum(plan.count("Exchange") for plan in plans)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    assert count_shuffles(3) - count_shuffles(2) == 2


def test_loads_model_saved_without_first_rare_number(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(kneser_ney, "FREQUENT_WORDS", 10**6)
    train_texts = [generate_prose(seed, 150, vocabulary=3000) for seed in range(40)]
    test_text = generate_prose(99, 80)
    train_language_model(documents(spark, train_texts), 2, str(tmp_path / "model"))
    metadata_file = Location.at(spark, str(tmp_path / "model" / "model.json"))
    metadata = json.loads(metadata_file.read_text())
    del metadata["first_rare_number"]
    metadata_file.write_text(json.dumps(metadata))
    scored_df = score_texts(
        documents(spark, [test_text]),
        LanguageModel.load(spark, str(tmp_path / "model")),
    )
    assert values(scored_df, "score") == pytest.approx(
        [ReferenceKneserNey(train_texts, 2).score(test_text)]
    )


def test_numpy_key_hashes_match_spark_xxhash64(spark):
    keys = [(0, 1), (-1, 2**63 - 1), (-(2**63), 12345)]
    first, second = np.array(keys).T
    expected = [
        row[0]
        for row in spark.createDataFrame(keys, "a long, b long")
        .selectExpr("xxhash64(a, b)")
        .collect()
    ]
    assert (
        hash_keys(second, before=hash_keys(first)).view(np.int64).tolist() == expected
    )


def test_saved_model_scores_long_repetitive_text(spark, tmp_path):
    docs = documents(spark, ["again and " * 600_000, "and again"])
    model_dir = str(tmp_path / "a model")
    model = train_language_model(docs, 2, model_dir)
    assert LanguageModel.load(spark, model_dir) == model and model.tokens == 1_200_004
    long_row, short_row = records(
        score_texts(docs, LanguageModel.load(spark, model_dir)).drop("text"), "doc_id"
    )
    assert (
        long_row["n_known"] == 1_200_001
        and 1 < long_row["perplexity"] < 1.01 < short_row["perplexity"]
    )
    with pytest.raises(FileExistsError):
        train_language_model(docs, 2, model_dir)


@pytest.mark.parametrize("copied_bytes", [0, hash_arrays.COPIED_BYTES])
def test_scores_with_model_on_remote_file_system(
    spark, monkeypatch, tmp_path, copied_bytes
):
    monkeypatch.setattr(hash_arrays, "COPIED_BYTES", copied_bytes)
    train_texts = [generate_prose(seed, 150, vocabulary=3000) for seed in range(40)]
    test_text = generate_prose(99, 80)
    with remote_shared_folder(spark, tmp_path):
        model = train_language_model(documents(spark, train_texts), 2)
        scored_df = score_texts(documents(spark, [test_text]), model)
        assert model.arrays.folder.startswith("viewfs:") and (
            "Join" in physical_plan(scored_df)
        ) == (copied_bytes == 0)
        assert values(scored_df, "score") == pytest.approx(
            [ReferenceKneserNey(train_texts, 2).score(test_text)]
        )


@pytest.mark.parametrize("mapped_files", [0, hash_arrays.MAPPED_FILES])
def test_handles_empty_input(spark, monkeypatch, mapped_files):
    monkeypatch.setattr(hash_arrays, "MAPPED_FILES", mapped_files)
    model = train_language_model(documents(spark, []))
    assert values(
        score_texts(documents(spark, ["a b"]), model), "n_tokens", "n_known", "score"
    ) == [(3, 0, 0.0)]
    assert score_texts(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("key_type", [np.uint32, np.uint64])
@pytest.mark.parametrize(
    "size, shards", [(1, 3), (60_000, 3), (300, 200), (20_000, 311)]
)
def test_hash_array_lookup_finds_only_stored_keys(
    spark, tmp_path, key_type, size, shards
):
    stored_keys, missing_keys = np.arange(2 * size).reshape(2, size)
    df = spark.range(size).selectExpr(
        "id", "id % 7 + 1 AS small", "shiftleft(id, 30) AS large"
    )
    arrays = HashArrays(f"file:{tmp_path}", shards, {}).with_table(
        "table", df, ["id"], key_type
    )
    lookup = arrays.shared_lookup(spark)
    assert np.array_equal(
        lookup("table", hash_keys(stored_keys)),
        [stored_keys % 7 + 1, stored_keys << 30],
    )
    assert not lookup("table", hash_keys(missing_keys)).any()
    assert lookup("table", hash_keys(missing_keys[:0])).shape == (2, 0)
    with pytest.raises(FileNotFoundError):
        replace(arrays, folder=f"file:{tmp_path}/not shared").shared_lookup(spark)(
            "table", hash_keys(stored_keys)
        )


def test_query_matches_sql_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, corpus_dir
):
    scored_df = document_perplexities(spark, corpus_dir)
    assert_same_rows(
        scored_df.drop("score", "perplexity"),
        run_sql(queries_sql.UNIGRAM_SCORES_SQL, corpus_dir),
    )
    assert (
        scored_df.filter("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )
