import math
import re
import struct
from collections import Counter

import numpy as np
import pytest
import xxhash

from airlens.llm import columns, copy_weights, queries_sql
from airlens.llm.quality_rules import LogRatios, apply_quality_rules, fit_log_ratios
from airlens.llm.queries import document_rule_verdicts
from airlens.session import written_out
from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    corrupt_text,
    generate_prose,
    run_sql,
    split_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, physical_plan, records, settings, values

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
NEUTRAL_LOG_RATIOS = LogRatios([0.0] * 4, 0.0)


def distinct_words(count: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{number}" for number in range(count))


def murmur3_hash(text: str) -> int:
    """Compute Spark's MurmurHash3 variant for strings: seed 42, with each tail byte mixed as a signed block."""

    def rotate_left(value: int, bits: int) -> int:
        return (value % 2**32 << bits | value % 2**32 >> 32 - bits) % 2**32

    data, state = text.encode(), 42
    for block in struct.unpack(f"<{len(data) // 4}i{len(data) % 4}b", data):
        state = (
            rotate_left(state ^ rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593, 13)
            * 5
            + 0xE6546B64
        ) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state


def reference_log_ratios(
    raw: list[str], trusted: list[str], n_buckets: int = 2**15
) -> tuple[list[float], float]:
    """Return the mean log ratio of each raw text and the expected log ratio of unseen trusted text."""

    def xxhash64(*parts: str) -> int:
        state = 42
        for part in parts:
            state = xxhash.xxh64_intdigest(part.encode(), state)
        return state - 2**64 * (state >= 2**63)

    def hash_ngrams(text: str) -> list[int]:
        words = split_words(text)
        bigrams = [
            xxhash64(*words[i : i + 2]) % 2**64 * n_buckets >> 64
            for i in range(len(words))
        ]
        return bigrams + [
            n_buckets + (murmur3_hash(word[-3:]) * n_buckets >> 32) for word in words
        ]

    def count_weighted_ngrams(texts: list[str]) -> np.ndarray:
        sketches = [
            sorted(
                set(
                    map(
                        xxhash64,
                        [text, *re.findall(copy_weights.SHINGLE_PATTERN, text)],
                    )
                )
            )[:16]
            for text in texts
        ]
        bucket_loads = Counter(h % 2**16 for sketch in sketches for h in sketch)
        counts = np.zeros(2 * n_buckets)
        for text, sketch in zip(texts, sketches):
            median = sorted(bucket_loads[h % 2**16] for h in sketch)[len(sketch) // 2]
            np.add.at(
                counts,
                hash_ngrams(text),
                min(1, (1 + sum(map(len, sketches)) / 2**16) / median),
            )
        return counts.reshape(2, n_buckets)

    target = count_weighted_ngrams(trusted)
    background = count_weighted_ngrams(raw)
    unpenalised = np.log(
        (target + 4) / (background * target.sum() / background.sum() + 4)
    )
    is_unseen, is_unseen_if_held_out = (
        target - held_out <= target.mean() / 32 for held_out in (0, 1)
    )
    unseen_rate = (target * is_unseen_if_held_out).sum(axis=1, keepdims=True) / target[
        0
    ].sum()
    penalised = np.minimum(unpenalised, np.log(unseen_rate.clip(0.01)))
    ratios = np.where(is_unseen, penalised, unpenalised).ravel()
    means = [
        ratios[hash_ngrams(text)].mean() if split_words(text) else 0.0 for text in raw
    ]
    return means, np.average(
        np.where(is_unseen_if_held_out, penalised, unpenalised), weights=target
    )


def test_metrics_for_edge_case_texts(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        "": (0, 0, 0, 0, 0),
        " \n \n\n": (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b c A b c": (10, 10, 0, 0, 6),
        "<\U0001f600> 5%\na\xa0b\na\xa0b\na\xa0b \n<\U0001f600> 5%": (7, 19, 6, 2, 0),
        "x y " * 150_000 + "z": (300_001, 300_001, 0, 0, 300_000),
    }
    docs = with_clashing_columns(
        documents(spark, expected), "kept", "N_WORDS", "bucket"
    )
    scored_df = apply_quality_rules(docs.union(docs), NEUTRAL_LOG_RATIOS)
    assert_no_python_udfs(scored_df)
    rows = records(scored_df.drop("text"), "doc_id")
    assert rows[::2] == rows[1::2]
    assert [tuple(row[name] for name in MEASURES) for row in rows[::2]] == list(
        expected.values()
    )
    assert {(row["base_failed"], row["kept"], row["bucket"]) for row in rows} == {
        (True, False, "bucket")
    }


def test_thresholds_are_inclusive(spark):
    repeated = distinct_words(25, "r")
    texts = [
        distinct_words(50),
        distinct_words(49),
        *(f"{repeated} {distinct_words(n)} {repeated}" for n in (50, 49)),
    ]
    scored_df = apply_quality_rules(
        documents(spark, texts), LogRatios([-0.25] * 4, 0.25), max_shortfall=0.5
    )
    assert [row["kept"] for row in records(scored_df, "doc_id")] == [
        True,
        False,
        True,
        False,
    ]


def test_log_ratios_use_scaled_smoothed_counts_and_penalise_unseen_ngrams(spark):
    raw = ["good " * 11, "fair " * 19, None]
    trusted = ["good " * 7, "fair " * 3]
    ratios = fit_log_ratios(
        documents(spark, raw), documents(spark, trusted), smoothing=1
    )
    rows = records(
        apply_quality_rules(documents(spark, ["good", "fair", "new"]), ratios), "doc_id"
    )
    # Two of the ten trusted bigrams are singletons (the final bigram of each text); no word suffix is a singleton.
    final_ratio = 2 / (1 / 3 + 1)
    unseen_ratio = 0.2 * 0.01
    expected = [
        math.log(ratio) / 2
        for ratio in (
            final_ratio * 8 / (11 / 3 + 1),
            final_ratio * 4 / (19 / 3 + 1),
            unseen_ratio,
        )
    ]
    assert [row["log_ratio"] for row in rows] == pytest.approx(expected, abs=1e-6)


def test_rejects_unique_and_duplicated_gibberish_but_keeps_heavily_duplicated_clean_text(
    spark, corpus
):
    clean = [
        row["text"]
        for row in corpus.values()
        if row["quality"] == 1 and 100 < len(split_words(row["text"])) < 900
    ]
    corrupted = [
        *(corrupt_text(text, seed) for seed, text in enumerate(clean[:50])),
        *[corrupt_text(clean[50], 0)] * 200,
    ]
    texts = [
        *corrupted,
        *[clean[0]] * (len(corpus) * 2 // 3),
        *(row["text"] for row in corpus.values()),
    ]
    docs = documents(spark, texts)
    scored_df = apply_quality_rules(
        docs, fit_log_ratios(docs, documents(spark, clean[1:]))
    )
    kept_flags = [kept for _, kept in values(scored_df, "doc_id", "kept")]
    assert not any(kept_flags[: len(corrupted)]) and all(
        kept_flags[len(corrupted) : -len(corpus)]
    )


def test_rejects_document_with_low_quality_tail(spark):
    clean = [generate_prose(seed, 200) for seed in range(60)]
    # Synthetic low-quality text: clean words with symbols appended.
    low_quality = [
        generate_prose(seed, 200).replace(" ", "@@ ") for seed in range(60, 70)
    ]
    docs = documents(
        spark, [*clean, *low_quality, f"{generate_prose(70, 300)} {low_quality[0]}"]
    )
    scored_df = apply_quality_rules(
        docs, fit_log_ratios(docs, documents(spark, clean[:20]))
    )
    assert values(scored_df.filter("kept"), "doc_id") == list(range(60))


def test_dominant_spam_pattern_does_not_mask_other_low_quality_text(spark):
    clean = [generate_prose(seed, 200) for seed in range(60)]
    # Synthetic low-quality text: clean words with symbols appended, and one phrase making up two thirds of the corpus.
    low_quality = [
        *(generate_prose(seed, 200).replace(" ", "@@ ") for seed in range(60, 70)),
        *["buy now " * 100] * 160,
    ]
    docs = documents(spark, [*clean, *low_quality])
    scored_df = apply_quality_rules(
        docs, fit_log_ratios(docs, documents(spark, clean[:20]))
    )
    assert values(scored_df.filter("kept"), "doc_id") == list(range(60))


def test_handles_empty_inputs(spark):
    empty_df = documents(spark, [])
    non_empty_df = documents(spark, ["some text"])
    assert (
        fit_log_ratios(empty_df, non_empty_df, 1)
        == fit_log_ratios(non_empty_df, empty_df, 1)
        == NEUTRAL_LOG_RATIOS
    )
    assert apply_quality_rules(empty_df, NEUTRAL_LOG_RATIOS).isEmpty()


@pytest.mark.parametrize("most_ids, is_broadcast", [(2, True), (1, False)])
def test_ids_are_broadcast_only_up_to_threshold(
    spark, monkeypatch, most_ids, is_broadcast
):
    monkeypatch.setattr(columns, "BROADCAST_IDS", most_ids)
    docs = documents(spark, "abc")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        matched_df = columns.filter_by_doc_ids(docs, docs.filter("doc_id > 0"))
        assert (
            "Broadcast" in physical_plan(matched_df),
            values(matched_df, "text"),
        ) == (is_broadcast, ["b", "c"])


def test_query_matches_reference_metrics_and_agrees_with_labels(
    spark, corpus_dir, corpus
):
    scored_df = written_out(document_rule_verdicts(spark, corpus_dir))
    assert_same_rows(
        scored_df.drop("kept", "log_ratio"),
        run_sql(queries_sql.TEXT_METRICS_SQL, corpus_dir),
    )
    predictions = [
        (corpus[row["doc_id"]]["quality"], row["kept"])
        for row in records(scored_df.filter("NOT base_failed"))
    ]
    assert np.mean([kept for quality, kept in predictions if quality == 1]) > 0.99
    assert np.mean([kept for quality, kept in predictions if quality == 0]) < 0.05

    rows = records(scored_df, "doc_id")
    trusted = [
        doc["text"] or ""
        for doc in corpus.values()
        if doc["quality"] == 1 and doc["toxic"] != 1
    ]
    ratios, trusted_mean = reference_log_ratios(
        [corpus[row["doc_id"]]["text"] or "" for row in rows], trusted
    )
    assert [row["log_ratio"] for row in rows] == pytest.approx(ratios, abs=1e-5)
    for row, ratio in zip(rows, ratios):
        assert row["kept"] == (not row["base_failed"] and ratio >= trusted_mean - 0.35)
