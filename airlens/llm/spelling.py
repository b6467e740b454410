"""Spelling-based quality signal that compares hashed byte trigram frequencies in high- and low-quality texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from airlens.llm.workers import distribute_package, iter_slices

_BUCKET_BITS = 16
BUCKETS = 2**_BUCKET_BITS
# Uniform smoothing weight per class. It is higher for bad texts, which can have defects the labels do not cover.
_NOISE = {"good": 0.01, "bad": 0.5}


def fit_trigram_model(training_df: DataFrame) -> np.ndarray:
    """Fit per-bucket log-likelihood ratios from the full ``text`` and a ``quality`` between 0 (bad) and 1 (good).

    Counts are discounted by one so that an example gains little from trigrams that are unique to it.
    """
    distribute_package(training_df.sparkSession)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good_counts, total_counts = np.zeros((2, BUCKETS))
        for batch in batches:
            quality_scores = batch["quality"].to_numpy()
            for chunk in iter_slices(batch["text"]):
                buckets, row_indices = _hash_trigrams(chunk)
                good_counts += np.bincount(
                    buckets, quality_scores[row_indices], BUCKETS
                )
                total_counts += np.bincount(buckets, minlength=BUCKETS)
                quality_scores = quality_scores[len(chunk) :]
        yield pa.record_batch(
            {"good": [good_counts], "bad": [total_counts - good_counts]}
        )

    partial_counts = (
        training_df.select("text", "quality")
        .mapInArrow(count_trigrams, "good array<double>, bad array<double>")
        .toArrow()
    )

    def compute_log_probs(label: str) -> np.ndarray:
        counts = (
            partial_counts[label]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, BUCKETS)
            .sum(axis=0)
            - 1
        ).clip(0)
        smoothing = _NOISE[label] if counts.any() else 1
        return np.log(
            (1 - smoothing) * counts / (counts.sum() or 1) + smoothing / BUCKETS
        )

    return compute_log_probs("good") - compute_log_probs("bad")


def score_spelling(text: Column, log_ratios: np.ndarray) -> Column:
    """Return the mean log-likelihood ratio over all trigrams in the text, or zero for null or empty text."""

    @arrow_udf("double")
    def mean_log_ratio_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in (chunk for batch in batches for chunk in iter_slices(batch)):
            buckets, row_indices = _hash_trigrams(chunk)
            sums = np.bincount(row_indices, log_ratios[buckets], len(chunk))
            counts = np.bincount(row_indices, None, len(chunk))
            yield pa.array(sums / counts.clip(1))

    return mean_log_ratio_udf(text)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and row index of the trigram ending at each byte. Texts are left-padded with two spaces."""
    encoded = texts.fill_null("").cast(pa.binary())
    lengths = pc.binary_length(encoded).to_numpy()
    data = np.frombuffer(b"  ".join([b"", *encoded.to_pylist(), b""]), np.uint8).astype(
        np.uint32
    )
    # Multiplicative (Fibonacci) hashing: the multiplier is 2^32 divided by the golden ratio.
    buckets = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(
        0x9E3779B1
    ) >> 32 - _BUCKET_BITS
    end_offsets = np.cumsum(lengths + 2)
    return np.delete(buckets, [end_offsets - 2, end_offsets - 1]), np.repeat(
        np.arange(len(texts), dtype=np.int32), lengths
    )
