import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from airlens.llm import minhash, near_duplicates
from airlens.llm.minhash import MinHash
from airlens.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from airlens.llm.queries import document_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    split_words,
    with_clashing_columns,
)
from tests.support import settings, values


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_groups(texts: dict[int, str | None], width: int) -> list[tuple]:
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    labels = {doc_id: doc_id for doc_id in sets}
    for left_id, right_id in combinations(sets, 2):
        min_size, max_size = sorted((len(sets[left_id]), len(sets[right_id])))
        if (
            min_size
            and 5 * min_size >= 4 * max_size
            and 9 * len(sets[left_id] & sets[right_id]) >= 4 * (min_size + max_size)
        ):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(sets[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    )


def found(groups) -> list[tuple]:
    return values(groups, "doc_id", "n_shingles", "component_id", "kept")


def numbered(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def edited(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["one", "two"])
    return " ".join(words)


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_set_sizes_match_reference(width):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b a b A B",
        "one two three four five six",
        generate_prose(1, 500),
    ]
    sets = MinHash(shingle_words=width).shingle_sets(pa.array(texts))
    assert [len(shingle_set) for shingle_set in sets] == [
        len(shingles(text, width)) for text in texts
    ]


def test_signature_uses_circular_shifts_of_one_permutation_and_estimates_jaccard_similarity():
    hasher = MinHash(shingle_words=1)
    left, right = hasher.shingle_sets(
        pa.array([numbered("w", 0, 3000), numbered("w", 1000, 4000)])
    )
    first_perm, shifts = minhash._build_permutations(hasher.seed, 200)
    second_perm = shifts[:, 0]
    assert np.array_equal(np.sort(second_perm), np.arange(minhash.UNIVERSE_SIZE))
    for shift in (0, 1, 199):
        assert (
            hasher.signature(left)[shift]
            == np.roll(second_perm, -shift)[
                first_perm[left % minhash.UNIVERSE_SIZE]
            ].min()
        )
    assert np.mean(hasher.signature(left) == hasher.signature(right)) == pytest.approx(
        0.5, abs=0.12
    )


def test_groups_match_brute_force_with_skewed_buckets(spark, monkeypatch):
    rng = random.Random(1)
    original = numbered("o", 0, 36)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(edited(original, rng.randint(2, 4), rng) for _ in range(250)),
        *(
            numbered("p", 0, 40) + " " + numbered(f"own{doc}-", 0, rng.randint(1, 30))
            for doc in range(120)
        ),
        *(numbered("chain", start, start + 46) for start in range(0, 60, 5)),
        *(numbered("gap", start, start + 45) for start in (0, 5)),
        *["many copies of one text"] * 200,
        *(generate_prose(2, 100_000) + suffix for suffix in ("", " and more")),
    ]
    rng.shuffle(texts)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 5000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        groups = found(
            find_near_duplicate_groups(
                documents(spark, texts), MinHash(shingle_words=2)
            )
        )
    assert groups == brute_force_groups(dict(enumerate(texts)), 2)


def test_tile_edges_form_spanning_forest():
    sets = [[*range(100), -i] for i in range(1, 51)]
    tile = pa.table(
        {
            "component": range(50),
            "shingles": sets,
            **dict.fromkeys(["block", "low", "high"], [0] * 50),
        }
    )
    assert near_duplicates._find_edges_in_tile(tile, MinHash()).num_rows == 49


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_prose(3, 200)
    rows = [
        (5, text + " more"),
        (7, text),
        (5, text + " more"),
        (8, None),
        (9, None),
        (None, text),
        (1, generate_prose(4, 200)),
    ]
    docs = documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    docs = with_clashing_columns(docs, "kept", "node", "component_id")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "kept") for doc_id in (None, 1, 5, 8, 9)
    ]


def test_empty_input_returns_no_groups(spark):
    assert found(find_near_duplicate_groups(documents(spark, []))) == []


def test_document_groups_query_matches_brute_force(spark, corpus_dir, corpus):
    texts = {doc_id: doc["text"] for doc_id, doc in corpus.items()}
    assert found(document_groups(spark, corpus_dir)) == brute_force_groups(texts, 2)
