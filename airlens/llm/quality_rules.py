"""Quality rules: hard limits on length and repetition, and a likelihood ratio against trusted text.

Each word yields two n-grams: the word bigram it starts and its three-character suffix. These are hashed into buckets as
in importance resampling for data selection (Xie et al., 2023). A multinomial over the buckets is fitted to both the
trusted and the raw corpus. A document's mean log ratio drops as more of its n-grams are missing from trusted text.
Bigrams quickly saturate the buckets, but a language has few suffixes, so gibberish is detectable at any corpus size.

Both multinomials downweight exact and near duplicates. Otherwise a heavily duplicated clean text would make its own
n-grams overrepresented in the raw corpus and be rejected along with all its duplicates.

The implementation is pure Spark SQL and shuffles no text.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    call_function,
    col,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_replace,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from airlens.llm.columns import (
    bind,
    nested_literal,
    count_characters,
    collect_dense_list,
    null_to_empty,
    unique_column_name,
    with_struct_fields,
    non_blank_lines,
)
from airlens.llm.copy_weights import compute_duplicate_weights

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_SUFFIX_CHARS = 3
# A bucket is considered missing from trusted text if its count is at most this fraction of the mean bucket count.
_MISSING_SHARE = 1 / 32
# Minimum rate of unseen n-grams assumed for new good text, however well trusted text covers the buckets.
_MIN_NOVELTY = 0.01
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1


class LogRatios(NamedTuple):
    """Per-bucket log ratios (bigram buckets, then suffix buckets) and their expected mean on unseen trusted text."""

    by_bucket: list[float]
    trusted_mean: float


def fit_log_ratios(
    raw_df: DataFrame,
    trusted_df: DataFrame,
    bucket_bits: int = 15,
    smoothing: float = 4.0,
) -> LogRatios:
    """Estimate the trusted-to-raw log frequency ratio for each of the ``2^bucket_bits`` buckets per n-gram type.

    All texts are counted, with duplicates downweighted within each DataFrame. Raw counts are scaled to the trusted
    total before ``smoothing`` is added to both, so sparse buckets stay near zero. For a bucket missing from trusted
    text, the ratio is capped at the Good-Turing estimate of the probability that new trusted text hits such a bucket.
    If either DataFrame has no words, all log ratios are zero.
    """
    half = 2**bucket_bits
    trusted_counts = _collect_weighted_counts(trusted_df, half)
    raw_counts = _collect_weighted_counts(raw_df, half)
    trusted_total = math.fsum(trusted_counts[:half])
    raw_total = math.fsum(raw_counts[:half])
    if not trusted_total or not raw_total:
        return LogRatios([0.0] * 2 * half, 0.0)

    ratios = []
    weighted_sum = 0.0
    missing_threshold = _MISSING_SHARE * trusted_total / half
    for bucket_slice in (slice(half), slice(half, None)):
        unseen_mass = (
            math.fsum(
                count
                for count in trusted_counts[bucket_slice]
                if count - 1 <= missing_threshold
            )
            / trusted_total
        )
        penalty = math.log(max(unseen_mass, _MIN_NOVELTY))
        for count, raw_count in zip(
            trusted_counts[bucket_slice], raw_counts[bucket_slice]
        ):
            ratio = math.log(
                (count + smoothing)
                / (raw_count * trusted_total / raw_total + smoothing)
            )
            ratios.append(min(ratio, penalty) if count <= missing_threshold else ratio)
            weighted_sum += count * (
                min(ratio, penalty) if count - 1 <= missing_threshold else ratio
            )
    return LogRatios(ratios, weighted_sum / (2 * trusted_total))


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: LogRatios,
    max_shortfall: float = 0.35,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics computed over each full text, and a ``kept`` flag.

    - ``n_words``, ``word_chars`` and ``n_symbols``: counts of words, code points in words, and ``#*$%&|<>`` characters.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a three-word window that repeats in the text, compared by 64-bit hash.
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them repeated.
    - ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams.

    A text is kept unless ``base_failed`` is true or its log ratio is more than ``max_shortfall`` below the trusted
    mean; values exactly at a threshold pass. All metrics are zero for null or empty text. Rows are evaluated
    independently, so duplicates get identical results and empty input gives empty output. Other columns are preserved
    unless they share an output column's name.
    """
    temp_cols = [
        unique_column_name(docs, name)
        for name in ("of_words", "hashes", "windows", "suspects", "measures")
    ]
    text, (word_stats, hashes, windows, candidates, metrics) = col("text"), map(
        col, temp_cols
    )

    def build_word_stats(tokens: Column, all_words: Column, bigrams: Column) -> Column:
        return struct(
            size(all_words).alias("count"),
            (length(null_to_empty(text)) + 1 - size(tokens)).alias("chars"),
            _mean_log_ratio(all_words, bigrams, log_ratios.by_bucket).alias(
                "log_ratio"
            ),
            bigrams.alias("bigrams"),
        )

    def summarise_tokens(tokens: Column) -> Column:
        return bind(
            array_remove(tokens, ""),
            lambda words: bind(
                _hash_adjacent_pairs(words), partial(build_word_stats, tokens, words)
            ),
        )

    counts = {
        "n_words": word_stats["count"],
        "word_chars": word_stats["chars"],
        "n_symbols": count_characters(text, _SYMBOL_PATTERN),
        "n_dup_lines": bind(
            non_blank_lines(text),
            lambda lines: size(lines) - size(array_distinct(lines)),
        ),
        "n_repeat_words": _count_repeated_words(hashes, candidates),
    }
    fields = [count.cast("long").alias(name) for name, count in counts.items()]
    # Use a separate projection per step, since Spark only applies codegen to sorts and slices outside a lambda.
    projections = [
        explode(array(bind(_split_on_whitespace(text), summarise_tokens))),
        _hash_adjacent_pairs(word_stats["bigrams"]),
        _sorted_window_hashes(hashes),
        _find_adjacent_duplicates(
            windows,
            lambda window, next_window: next_window <= window.bitwiseOR(_POSITION_MASK),
        ),
        struct(*fields, word_stats["log_ratio"].alias("log_ratio")),
    ]
    for name, projection in zip(temp_cols, projections):
        docs = docs.withColumn(name, projection)

    n_words = metrics["n_words"]
    base_failed = (n_words < min_words) | (
        100 * metrics["n_repeat_words"] > max_repeat_percent * n_words
    )
    passes_rules = ~base_failed & (
        metrics["log_ratio"] >= log_ratios.trusted_mean - max_shortfall
    )
    return with_struct_fields(
        docs,
        metrics.withField("base_failed", base_failed).withField("kept", passes_rules),
    ).drop(*temp_cols)


def _split_on_whitespace(text: Column) -> Column:
    """Split on each whitespace character, keeping empty tokens. This is twice as fast as regex-matching each word."""
    return split(regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " "), " ")


def _drop_first(items: Column) -> Column:
    return F.slice(items, 2, size(items))


def _hash_adjacent_pairs(items: Column) -> Column:
    """Hash each item together with the next. The last item is hashed alone."""
    return zip_with(
        items, _drop_first(items), lambda item, next_item: xxhash64(item, next_item)
    )


def _bigram_bucket(digest: Column, half: int) -> Column:
    return shiftrightunsigned(digest, 65 - half.bit_length()).cast("int")


def _suffix_bucket(word: Column, half: int) -> Column:
    return shiftrightunsigned(
        F.hash(substr(word, lit(-_SUFFIX_CHARS))), 33 - half.bit_length()
    )


def _collect_weighted_counts(docs: DataFrame, half: int) -> list[float]:
    weighted_df = with_struct_fields(
        docs.select("text"), struct(compute_duplicate_weights(docs).alias("weight"))
    )
    # With a plain column instead of explode(array(...)), the optimizer infers a filter that splits each text twice more.
    tokenized_df = weighted_df.withColumn(
        "words", explode(array(array_remove(_split_on_whitespace(col("text")), "")))
    )
    exploded_df = tokenized_df.select(
        "weight", "words", posexplode("words").alias("place", "word")
    )
    bigram_bucket = _bigram_bucket(
        xxhash64("word", get("words", col("place") + 1)), half
    )
    buckets = explode(array(bigram_bucket, _suffix_bucket(col("word"), half) + half))
    bucket_counts = (
        exploded_df.select("weight", buckets.alias("bucket"))
        .groupBy("bucket")
        .sum("weight")
    )
    return collect_dense_list(bucket_counts, 2 * half)


def _mean_log_ratio(
    all_words: Column, bigrams: Column, log_ratios: Sequence[float]
) -> Column:
    half = len(log_ratios) // 2

    def sum_log_ratios(
        items: Column,
        bucket_fn: Callable[[Column, int], Column],
        bucket_ratios: Sequence[float],
    ) -> Column:
        ratios = nested_literal(list(bucket_ratios), "array<double>")
        return aggregate(
            items, lit(0.0), lambda acc, item: ratios[bucket_fn(item, half)] + acc
        )

    total = sum_log_ratios(bigrams, _bigram_bucket, log_ratios[:half]) + sum_log_ratios(
        all_words, _suffix_bucket, log_ratios[half:]
    )
    return total / greatest(2 * size(all_words), lit(1))


def _sorted_window_hashes(hashes: Column) -> Column:
    """Pack each window into a long, with 32 hash bits in the high half and its position in the low half, and sort."""
    return sort_array(
        transform(
            hashes,
            lambda digest, index: shiftleft(digest, _POSITION_BITS).bitwiseOR(index),
        )
    )


def _count_repeated_words(hashes: Column, candidates: Column) -> Column:
    """Count words covered by repeated windows. The few candidates matching on 32 hash bits are re-sorted by all 64."""

    def with_full_hash(window: Column) -> Column:
        index = window.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(hashes[index].alias("hash"), index.alias("place"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, increment: acc + increment)

    sorted_candidates = sort_array(
        transform(array_distinct(candidates), with_full_hash)
    )
    duplicates = bind(
        sorted_candidates,
        lambda windows: _find_adjacent_duplicates(
            windows, lambda a, b: a["hash"] == b["hash"]
        ),
    )
    return when(
        size(candidates) > 0,
        bind(sort_array(array_distinct(duplicates["place"])), count_covered_words),
    ).otherwise(0)


def _find_adjacent_duplicates(
    items: Column, are_equal: Callable[[Column, Column], Column]
) -> Column:
    """Return both items of every adjacent pair that satisfies ``are_equal``."""

    def emit_pair_if_equal(item: Column, next_item: Column) -> Column:
        return call_function(
            "if", are_equal(item, next_item), array(item, next_item), array()
        )

    return flatten(zip_with(items, _drop_first(items), emit_pair_if_equal))
