from collections import Counter

import numpy as np
import pyarrow as pa

from airlens.llm import gram_counts
from airlens.llm.gram_counts import (
    CountTable,
    Grams,
    NgramPartitioner,
    aggregate_ngrams,
)
from airlens.llm.hash_arrays import argsort_hashes

PLACEMENT = NgramPartitioner(shards=7, first_rare_number=30)


def counts(ngrams: Grams) -> list[tuple]:
    return sorted(zip(*(column.tolist() for column in ngrams.columns().values())))


def test_ngram_is_colocated_with_suffix_unless_all_suffix_words_are_frequent():
    first_tokens = np.arange(2, 7002)

    def get_shards(*tokens):
        columns = np.broadcast_arrays(first_tokens, *tokens)[1:]
        return PLACEMENT.shards_of(Grams.of([columns], len(columns), PLACEMENT).hashes)

    for suffix in [(5, 100), (100, 5), (100, 101)]:
        assert np.array_equal(get_shards(first_tokens, *suffix), get_shards(*suffix))
    assert (
        np.bincount(get_shards(first_tokens, 5, 6)).max()
        < 1.1 * len(first_tokens) / PLACEMENT.shards
    )


def test_boundary_hashes_are_remapped_to_target_shards():
    hashes = np.array([-(2**63), -1, 0, 2**63 - 1]).repeat(7).view(np.uint64)
    shard_ids = np.tile(np.arange(7), 4)
    assert np.array_equal(
        PLACEMENT.shards_of(PLACEMENT.moved(hashes, shard_ids)), shard_ids
    )


def test_incremental_aggregation_gives_exact_counts(monkeypatch):
    monkeypatch.setattr(gram_counts, "ROWS_AT_ONCE", 150)
    first_tokens, second_tokens = np.random.default_rng(0).integers(25, 35, (2, 1000))
    input_counts = 2 ** (np.arange(1000) // 25)
    expected = Counter()
    for *ngram, count in zip(
        first_tokens.tolist(), second_tokens.tolist(), input_counts.tolist()
    ):
        expected[*ngram] += count
    batches = pa.table(
        {"token_0": first_tokens, "token_1": second_tokens, "count": input_counts}
    ).to_batches(100)
    assert counts(aggregate_ngrams(batches, 2, PLACEMENT)) == sorted(
        (*ngram, total) for ngram, total in expected.items()
    )


def test_hash_collisions_do_not_merge_distinct_ngrams():
    ngrams = Grams(
        np.zeros(4, np.uint64), [np.array([5, 6, 5, 6])], [np.array([1, 2, 4, 8])]
    )
    assert counts(ngrams.summed()) == [(5, 5), (6, 10)]


def test_sorts_hashes_that_differ_only_in_low_bits():
    hashes = np.array([2**64 - 1, 3, 2**64 - 2, 2, 2**63, 1, 3], np.uint64)
    assert hashes[argsort_hashes(hashes)].tolist() == sorted(hashes.tolist())


def test_count_table_preserves_large_binary_values(spark):
    content = np.random.default_rng(0).bytes(60_000)
    assert (
        CountTable.of(
            spark.createDataFrame([(content,)], "content binary")
        ).rows.first()[0]
        == content
    )
