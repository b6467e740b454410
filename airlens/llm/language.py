"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is split into the longest phrases that occur in a language's sample. A more similar language gives
longer matches and fewer phrases. Phrase counts are weighted by the cost of encoding a phrase, the logarithm
of the sample length, to avoid a bias toward languages with larger samples.
"""

import functools
import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    col,
    collect_list,
    explode,
    lit,
    lower,
    regexp_replace,
    row_number,
    sequence,
    sort_array,
    substring,
    when,
    xxhash64,
)

from airlens.llm.columns import nested_literal, uniform, unique_column_name
from airlens.llm.suffix_automaton import SEPARATOR, PhraseParser
from airlens.llm.workers import with_computed_columns

UNDETERMINED = "und"
_PASSAGE_CHARS = 128
_OVERSAMPLING = 4
# Scale log-likelihoods to this many bytes when scoring. At full length, any long text would score close to 1.
_SCORED_BYTES = 4


def fit_language_samples(
    docs: DataFrame, sample_chars: int = 32_768, total_chars: int = 2**22
) -> dict[str, bytes]:
    """Build a reference text for each ``lang`` by sampling passages uniformly from its documents.

    ``sample_chars`` limits each sample. With many labels, ``total_chars`` is split evenly among them instead, with a
    minimum of one passage each. Rows with a null label or no letters are ignored, and duplicate texts count once.
    Sampling is deterministic and depends only on the texts.
    """
    starts = sequence(lit(1), F.length("text"), lit(_PASSAGE_CHARS))
    passages_df = (
        docs.filter(col("lang").isNotNull() & _has_letter(col("text")))
        .select("lang", "text", xxhash64("text").alias("digest"))
        .select("*", explode(starts).alias("start"))
        .withColumn("draw", uniform("digest", "start"))
    )
    passage_counts = (
        passages_df.groupBy("lang").agg(approx_count_distinct("draw")).collect()
    )
    max_passages = math.ceil(
        min(sample_chars, total_chars / max(len(passage_counts), 1)) / _PASSAGE_CHARS
    )
    fractions = nested_literal(
        {lang: _OVERSAMPLING * max_passages / count for lang, count in passage_counts},
        "map<string, double>",
    )
    samples_df = (
        passages_df.filter(col("draw") < fractions[col("lang")])
        .select(
            "lang",
            "draw",
            _normalize_letters(substring("text", col("start"), _PASSAGE_CHARS)).alias(
                "passage"
            ),
        )
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("place") <= max_passages)
        .groupBy("lang")
        .agg(array_join(sort_array(collect_list("passage")), " "))
    )
    return {lang: sample.encode() for lang, sample in samples_df.collect()}


def identify_languages(docs: DataFrame, samples: Mapping[str, bytes]) -> DataFrame:
    """Add the predicted language ``lang_pred``, its cross-entropy ``bits_per_byte`` and a confidence ``score``.

    The score is the posterior probability given four average bytes of the text. Each row is classified independently
    on its full text, ignoring case, digits and punctuation. Ties go to the label that sorts first. Null texts and texts
    without letters get ``und``, score 0 and null entropy, as do all texts if ``samples`` is empty. Empty input gives
    empty output. Input columns are preserved unless their names collide with an output column.
    """
    labels = sorted(samples)
    broadcast_samples = docs.sparkSession.sparkContext.broadcast(
        tuple(samples[label] for label in labels)
    )

    def predict_batch(texts: pa.Array) -> tuple:
        lengths = pc.binary_length(texts).to_numpy()
        if not labels:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                pa.nulls(len(texts)),
            )
        bits = _compute_code_lengths(texts, broadcast_samples.value)
        best_indices = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)
        posterior = 1 / np.exp2(
            (min_bits - bits) * _SCORED_BYTES / np.maximum(lengths, _SCORED_BYTES)
        ).sum(axis=0)
        return (
            [
                labels[index] if length else UNDETERMINED
                for index, length in zip(best_indices, lengths)
            ],
            np.where(lengths > 0, posterior, 0.0),
            pa.array(min_bits / np.maximum(lengths, 1), mask=lengths == 0),
        )

    letters_col = unique_column_name(docs, "letters")
    normalized_df = docs.withColumn(
        letters_col,
        when(_has_letter(col("text")), _normalize_letters(col("text"))).otherwise(""),
    )
    schema = "lang_pred string, score double, bits_per_byte double"
    return with_computed_columns(
        normalized_df, letters_col, predict_batch, schema
    ).drop(letters_col)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalize_letters(text: Column) -> Column:
    """Lowercase ``text`` and replace each run of characters other than letters and combining marks with one space."""
    return regexp_replace(lower(text), r"[^\p{L}\p{M}]{2,}|[^\p{L}\p{M} ]", " ")


def _compute_code_lengths(texts: pa.Array, samples: tuple[bytes, ...]) -> np.ndarray:
    """Return the code length in bits per sample and text. A phrase is a sample offset or one of 256 literal bytes."""
    encoded = texts.cast(pa.binary()).to_pylist()
    data = np.frombuffer(SEPARATOR.join([b"", *encoded]), np.uint8)
    offsets = np.cumsum([0, *(len(text) + 1 for text in encoded[:-1])])
    phrase_counts = [
        np.add.reduceat(parser.phrase_starts(data), offsets, dtype=np.int32) - 1
        for parser in _build_parsers(samples)
    ]
    return np.array(phrase_counts) * np.log2(
        [[len(sample) + 256] for sample in samples]
    )


@functools.lru_cache(maxsize=1)
def _build_parsers(samples: tuple[bytes, ...]) -> list[PhraseParser]:
    """Build and cache the suffix automata on each worker, since they are far larger than the broadcast samples."""
    return [PhraseParser(sample) for sample in samples]
