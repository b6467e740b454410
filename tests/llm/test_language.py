import math
import random

import numpy as np
import pytest

from airlens.llm.language import fit_language_samples, identify_languages
from airlens.llm.queries import document_languages
from airlens.llm.suffix_automaton import PhraseParser
from tests.llm.support import documents, generate_prose, with_clashing_columns
from tests.support import records, values

ALPHABETS = {"aa": "aeiklmnst", "bb": "aeioklmrt", "el": "αβγδεηικλμ"}


def greedy_phrase_starts(sample: bytes, data: bytes) -> list[int]:
    starts, start = [], 0
    while start < len(data):
        starts.append(start)
        end = start + 1
        while end < len(data) and data[start : end + 1] in sample:
            end += 1
        start = end
    return starts


@pytest.mark.parametrize("seed", range(6))
def test_vectorized_parse_matches_sequential_parse(seed):
    rng = random.Random(seed)
    sample = bytes(
        rng.choices(b"abc", k=rng.choice([0, 1, 40, 900]))
    ) + b"xy" * rng.randrange(7)
    data = (
        bytes(rng.choices(b"abcd\xff", [9, 9, 9, 1, 1], k=1500)) + sample + b"xy" * 700
    )
    start_mask = PhraseParser(sample).phrase_starts(np.frombuffer(data, np.uint8))
    assert np.flatnonzero(start_mask).tolist() == greedy_phrase_starts(sample, data)


def test_parses_long_periodic_text_in_linear_time():
    start_mask = PhraseParser(b"aaa").phrase_starts(
        np.full(3_000_000, ord("a"), np.uint8)
    )
    assert np.array_equal(np.flatnonzero(start_mask), np.arange(0, 3_000_000, 3))


@pytest.fixture(scope="module")
def samples(spark):
    rows = [
        {"text": generate_prose(seed, 300, ALPHABETS[lang]), "lang": lang}
        for lang in ALPHABETS
        for seed in range(9)
    ]
    invalid_rows = [
        {"text": "unlabelled"},
        {"text": None, "lang": "xx"},
        {"text": "12 34", "lang": "yy"},
    ]
    return fit_language_samples(
        documents(spark, [*rows, *invalid_rows, {"text": "a ke", "lang": "tiny"}]),
        sample_chars=4096,
    )


def test_samples_are_size_limited_and_require_labeled_text_with_letters(samples):
    assert set(samples) == {*ALPHABETS, "tiny"}
    assert all(3000 < len(samples[lang].decode()) < 4200 for lang in ALPHABETS)


def test_predicts_from_full_text_and_marks_texts_without_letters_undetermined(
    spark, samples
):
    lang_by_text = {
        generate_prose(100, 30, ALPHABETS["aa"]).upper(): "aa",
        generate_prose(101, 30, ALPHABETS["el"]): "el",
        generate_prose(102, 20_000, ALPHABETS["aa"])
        + " "
        + generate_prose(103, 200_000, ALPHABETS["bb"]): "bb",
        **dict.fromkeys([None, "", " \n", "12 + 3 = 15!"], "und"),
    }
    docs = with_clashing_columns(
        documents(spark, lang_by_text, lang="aa"), "score", "letters"
    )
    rows = records(identify_languages(docs.union(docs), samples).drop("text"), "doc_id")
    assert rows[::2] == rows[1::2]
    assert [row["lang_pred"] for row in rows[::2]] == list(lang_by_text.values())
    assert [round(row["score"]) for row in rows[::2]] == [1, 1, 1, 0, 0, 0, 0]
    assert {(row["letters"], row["a.b"]) for row in rows} == {("letters", "a.b")}


def test_breaks_ties_alphabetically_by_label(spark):
    result_df = identify_languages(
        documents(spark, ["same"]), {"b": b"same text", "a": b"same text"}
    )
    assert values(result_df, "lang_pred", "score") == [("a", 0.5)]


def test_handles_empty_input(spark, samples):
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, samples).isEmpty()
    assert values(
        identify_languages(documents(spark, ["text"]), fit_language_samples(empty_df)),
        "lang_pred",
    ) == ["und"]


def test_predictions_match_reference_parse(spark, samples):
    texts = [
        generate_prose(seed, seed, alphabet)
        for seed in (1, 3, 40)
        for alphabet in [*ALPHABETS.values(), "aeiouklmrstxyz"]
    ]
    for text, row in zip(
        texts, records(identify_languages(documents(spark, texts), samples), "doc_id")
    ):
        data = text.encode()
        n_phrases = {
            lang: len(greedy_phrase_starts(sample, data))
            for lang, sample in samples.items()
        }
        rates = {
            lang: n_phrases[lang] * math.log2(len(samples[lang]) + 256) / len(data)
            for lang in sorted(samples)
        }
        best = min(rates, key=rates.get)
        score = 1 / sum(
            2 ** ((rates[best] - rate) * min(len(data), 4)) for rate in rates.values()
        )
        assert (row["lang_pred"], [row["bits_per_byte"], row["score"]]) == (
            best,
            pytest.approx([rates[best], score]),
        )


def test_total_sample_budget_is_split_across_labels(spark):
    rows = [
        {
            "text": generate_prose(0, 200, f"abcdefghij{'k' * number}", 30),
            "lang": f"l{number}",
        }
        for number in range(200)
    ]
    lang_samples = fit_language_samples(documents(spark, rows), total_chars=200 * 512)
    assert (
        len(lang_samples) == 200 and sum(map(len, lang_samples.values())) <= 200 * 516
    )
    predictions = values(
        identify_languages(documents(spark, rows), lang_samples), "lang", "lang_pred"
    )
    assert (
        np.mean(
            [lang == lang_pred for lang, lang_pred in predictions if int(lang[1:]) < 10]
        )
        == 1
    )


def test_held_out_accuracy(spark, corpus_dir, corpus):
    rows = records(document_languages(spark, corpus_dir))
    assert len(rows) == len(corpus) and all(0 <= row["score"] <= 1 for row in rows)
    held_out = [
        (row["lang_pred"], corpus[row["doc_id"]]) for row in rows if row["held_out"]
    ]
    assert (
        np.mean(
            [
                lang_pred == doc["lang"]
                for lang_pred, doc in held_out
                if doc["text"] and doc["lang"]
            ]
        )
        > 0.98
    )
