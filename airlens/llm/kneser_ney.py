"""An unpruned n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Each text is tokenized into words, with A to Z lowercased, followed by one end token. The contexts of the first
tokens are padded with start symbols. The model is stored as a folder of sorted hash arrays:

- ``words`` holds each token's count and ID.
- ``grams{k}`` holds each k-gram's count: the raw count at the highest order, and the continuation count (number of
  distinct preceding tokens) at lower orders. Lower orders also hold statistics for the k-gram as a context: the sum
  of its successors' counts, and the number of successors with a count of one, two, and three or more.

Spark aggregates the word counts and shuffles each order's n-grams once, by shard; see :mod:`airlens.llm.gram_counts`.
Scoring needs no shuffle because every worker memory-maps the model. Models too large for that fall back to
:mod:`airlens.llm.excerpts`, which gives the same results.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, octet_length, struct

from airlens.llm.columns import unique_column_name, with_struct_fields
from airlens.llm.excerpts import Excerpts
from airlens.llm.gram_counts import (
    CONTEXT_FIGURES,
    FIRST_WORD_NUMBER,
    FREQUENT_WORDS,
    PARTS,
    START_NUMBER,
    CountTable,
    Grams,
    NgramPartitioner,
    build_count_tables,
    counting_settings,
    build_ngram_batch,
    ngram_schema,
    resolve_home_shards,
    spectrum,
)
from airlens.llm.hash_arrays import HashArrays, Lookup, ShardedTable, hash_keys
from airlens.llm.workers import (
    hash_words,
    narrowed,
    distribute_package,
    iter_slices,
    with_computed_columns,
)
from airlens.session import new_scratch_path, written_out
from airlens.sources.files import Location

# Approximate bytes of input text per shard. This bounds task memory regardless of corpus size.
SHARD_TEXT_BYTES = 10 * 2**20

# Sentinel hashes for the end and start symbols, which never occur in a text.
_SYMBOL_HASHES = np.array([0, 1], np.uint64)
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too repetitive to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_DESCRIPTION = "model.json"
_SCORES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
    "perplexity": "double",
}


@dataclass(frozen=True)
class LanguageModel:
    """A trained Kneser-Ney model.

    ``discounts`` has three values per order, lowest order first; ``root`` holds the statistics of the empty context.
    In models saved without ``first_rare_number``, every n-gram is sharded by its own hash.
    """

    arrays: HashArrays
    order: int
    tokens: int
    distinct_tokens: int
    discounts: list[list[float]]
    root: list[int]
    first_rare_number: int = 2**63 - 1

    @property
    def placement(self) -> NgramPartitioner:
        return NgramPartitioner(self.arrays.shards, self.first_rare_number)

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a trained model from ``folder``."""
        model_dir = Location.at(spark, folder).qualified()
        metadata = json.loads((model_dir / _DESCRIPTION).read_text())
        tables = {
            name: ShardedTable(*table)
            for name, table in metadata["arrays"]["tables"].items()
        }
        return LanguageModel(
            **{
                **metadata,
                "arrays": HashArrays(
                    model_dir.uri, metadata["arrays"]["shards"], tables
                ),
            }
        )


def train_language_model(
    docs: DataFrame, order: int = 3, folder: str | None = None
) -> LanguageModel:
    """Train an n-gram model and save it to a new ``folder``, which defaults to a scratch path in the shared folder.

    Null texts are treated as empty and contribute only an end token. Rows are not deduplicated.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    spark = docs.sparkSession
    model_dir = Location.at(spark, folder or new_scratch_path(spark)).qualified()
    if model_dir.exists():
        raise FileExistsError(f"{model_dir.uri} exists already")
    texts = docs.select("text")
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(text_bytes / SHARD_TEXT_BYTES)
    )

    distribute_package(spark)
    with counting_settings(spark, num_shards):
        model = _train_model(texts, order, HashArrays(model_dir.uri, num_shards, {}))
    (model_dir / _DESCRIPTION).write_text(json.dumps(asdict(model)))
    return model


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``score``, the log10 probability of each full text, and its per-token ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the log10 probability under an
    add-one smoothed unigram baseline. Out-of-vocabulary words map to a single unknown token. A null or empty text is
    scored on its end token, duplicate rows get the same score, and empty input gives empty output. A model trained on
    an empty corpus has only the unknown token and gives every text probability 1. Input columns are preserved unless
    their names collide with an output column.
    """
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _SCORES.items())
    if model.arrays.can_be_mapped_whole():
        mmap_lookup = model.arrays.shared_lookup(docs.sparkSession)
        return with_computed_columns(
            docs, "text", lambda texts: _score_batch(model, texts, mmap_lookup), schema
        )

    def get_ngram_lookup_keys(texts: pa.Array, lookup: Lookup) -> Iterator[np.ndarray]:
        stream = _TokenStream(texts, model.order)
        _, token_ids = stream.counts_and_numbers(lookup)
        return stream.gram_hashes(token_ids, model.order, model.placement)

    def compute_scores(batch: pa.Table, lookup: Lookup) -> pa.Table:
        scores = _score_batch(model, batch["text"].combine_chunks(), lookup)
        return pa.table([batch["serial"], *scores], ["serial", *_SCORES])

    distribute_package(docs.sparkSession)
    id_col = unique_column_name(docs, "serial")
    scores_col = unique_column_name(docs, "found")
    indexed_df = written_out(docs.withColumn(id_col, monotonically_increasing_id()))
    excerpts = Excerpts.of(
        indexed_df.select("text", col(id_col).alias("serial")), model.arrays
    )
    ngram_tables = [f"grams{length}" for length in range(1, model.order + 1)]
    excerpts = excerpts.fetch(["words"], _get_word_lookup_keys).fetch(
        ngram_tables, get_ngram_lookup_keys
    )
    scored_df = excerpts.apply(compute_scores, f"serial long, {schema}")
    joined_df = indexed_df.join(
        scored_df.select(
            col("serial").alias(id_col), struct(*_SCORES).alias(scores_col)
        ),
        id_col,
    )
    return with_struct_fields(joined_df, col(scores_col)).drop(id_col, scores_col)


class _TokenStream:
    """Concatenated texts, each encoded as start symbols, words and an end token. ``codes`` index into ``hashes``."""

    def __init__(self, texts: pa.Array, order: int):
        words = hash_words(texts)
        self.hashes = np.concatenate([words.hashes, _SYMBOL_HASHES])
        end_code = len(words.hashes)
        start_code = len(words.hashes) + 1
        self.n_tokens = words.counts + 1
        self.codes = np.full(len(words.codes) + order * len(texts), start_code)
        text_indices = np.repeat(np.arange(len(texts)), words.counts)
        self.codes[np.arange(len(words.codes)) + order * text_indices + order - 1] = (
            words.codes
        )
        self.codes[np.cumsum(words.counts + order) - 1] = end_code
        self.is_token = self.codes != start_code

    def counts_and_numbers(self, lookup: Lookup) -> tuple[np.ndarray, np.ndarray]:
        """Look up the count and token ID for each of ``hashes`` in the ``words`` table."""
        counts, token_ids = lookup("words", hash_keys(self.hashes))
        token_ids[-1] = START_NUMBER
        return counts, token_ids

    def grams(
        self,
        token_ids: np.ndarray,
        length: int,
        partitioner: NgramPartitioner,
        part: int,
    ) -> pa.RecordBatch:
        """Build count rows for the n-grams ending at each token, limited to this ``part`` of the shards.

        Only n-grams without a rare word can be frequent, so only those are pre-aggregated here.
        """
        stream = narrowed(token_ids).take(self.codes)
        word_shards = partitioner.homes(token_ids).take(self.codes)
        shard_ids = word_shards
        for _ in range(1, length):
            shard_ids = resolve_home_shards(word_shards, before=np.roll(shard_ids, 1))

        def extract_ngrams(mask: np.ndarray) -> list[np.ndarray]:
            ends = np.flatnonzero(self.is_token & mask)
            tokens = [stream.take(ends - offset) for offset in reversed(range(length))]
            return [shard_ids.take(ends), *tokens, np.ones(len(ends), np.int8)]

        _, *frequent = extract_ngrams(shard_ids < 0)
        sums = (
            Grams.of([frequent], length, partitioner)
            .in_part(part, partitioner)
            .summed()
        )
        rare_shards, *rare = extract_ngrams(
            (shard_ids >= 0) & (shard_ids % PARTS == part)
        )
        return pa.concat_batches(
            [
                sums.rows(partitioner),
                build_ngram_batch(rare_shards, dict(zip(sums.columns(), rare))),
            ]
        )

    def gram_hashes(
        self, token_ids: np.ndarray, order: int, partitioner: NgramPartitioner
    ) -> Iterator[np.ndarray]:
        """Yield n-gram hashes in ascending order of length.

        Unigrams have one hash per entry in ``hashes``; longer n-grams have one per stream position.
        """
        hashes, shard_ids = hash_keys(token_ids), partitioner.homes(token_ids)
        yield partitioner.moved(hashes, shard_ids)
        stream, hashes, word_shards = (
            column.take(self.codes) for column in (token_ids, hashes, shard_ids)
        )
        shard_ids = word_shards
        for _ in range(1, order):
            hashes = hash_keys(stream, before=np.roll(hashes, 1))
            shard_ids = resolve_home_shards(word_shards, before=np.roll(shard_ids, 1))
            yield partitioner.moved(hashes, shard_ids)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values[self.is_token], np.cumsum(self.n_tokens) - self.n_tokens
        )


def _get_word_lookup_keys(texts: pa.Array, _lookup: Lookup) -> list[np.ndarray]:
    return [hash_keys(_TokenStream(texts, 1).hashes)]


def _train_model(texts: DataFrame, order: int, arrays: HashArrays) -> LanguageModel:
    """Count words, count the highest-order n-grams by token ID, then derive each lower order from the one above."""
    num_shards = arrays.shards

    def assign_token_ids(shard_id: int, counts: np.ndarray) -> np.ndarray:
        """Assign lower IDs to more frequent words, since small values compress well."""
        return (
            FIRST_WORD_NUMBER
            + np.argsort(np.argsort(counts, kind="stable")[::-1]) * num_shards
            + shard_id
        )

    word_counts = CountTable.of(
        _words(texts).groupBy("word").agg(F.sum("count").alias("count"))
    )
    arrays = arrays.with_table(
        "words", word_counts.rows, ["word"], np.uint64, derived=[assign_token_ids]
    )
    num_tokens, vocab_size = word_counts.rows.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    word_counts.folder.discard()

    partitioner = NgramPartitioner(
        num_shards, FIRST_WORD_NUMBER + FREQUENT_WORDS * num_shards
    )
    spectra = []
    for length, table in enumerate(
        build_count_tables(
            _count_highest_order_ngrams(texts, order, arrays, partitioner),
            order,
            partitioner,
        ),
        1,
    ):
        width = 1 if length == order else 1 + len(CONTEXT_FIGURES)
        arrays = arrays.with_shards(f"grams{length}", table.rows, width)
        spectra.append(spectrum(table.rows))
        table.folder.discard()

    total, (n1, n2, *n3_plus) = spectra[0]
    discounts = [
        _estimate_discounts(counts_of_counts[:4]) for _, counts_of_counts in spectra
    ]
    root = [total, n1, n2, sum(n3_plus)]
    return LanguageModel(
        arrays,
        order,
        num_tokens,
        vocab_size,
        discounts,
        root,
        partitioner.first_rare_number,
    )


def _map_text_slices(
    texts: DataFrame, func: Callable[[pa.Array], pa.RecordBatch], schema: str
) -> DataFrame:
    return texts.mapInArrow(
        lambda batches: (
            func(chunk) for batch in batches for chunk in iter_slices(batch["text"])
        ),
        schema,
    )


def _words(texts: DataFrame) -> DataFrame:
    """Return token hashes with their partial ``count`` for each slice of the texts."""

    def count_tokens(text_slice: pa.Array) -> pa.RecordBatch:
        stream = _TokenStream(text_slice, 1)
        counts = np.bincount(stream.codes, minlength=len(stream.hashes))
        return pa.record_batch(
            {"word": stream.hashes.view(np.int64), "count": counts}
        ).filter(counts > 0)

    return _map_text_slices(texts, count_tokens, "word long, count long")


def _count_highest_order_ngrams(
    texts: DataFrame, order: int, vocab: HashArrays, partitioner: NgramPartitioner
) -> list[DataFrame]:
    """Count the highest-order n-grams in each slice of the texts, returning one DataFrame for each of ``PARTS``."""
    schema = ngram_schema(order)

    def count_ngrams(part: int, lookup: Lookup, text_slice: pa.Array) -> pa.RecordBatch:
        stream = _TokenStream(text_slice, order)
        _, token_ids = stream.counts_and_numbers(lookup)
        return stream.grams(token_ids, order, partitioner, part)

    def make_batch_counter(part: int) -> Callable[[pa.Table, Lookup], pa.Table]:
        return lambda batch, lookup: pa.table(
            count_ngrams(part, lookup, batch["text"].combine_chunks())
        )

    if vocab.can_be_mapped_whole():
        mmap_lookup = vocab.shared_lookup(texts.sparkSession)
        return [
            _map_text_slices(texts, partial(count_ngrams, part, mmap_lookup), schema)
            for part in range(PARTS)
        ]
    indexed_df = written_out(texts.withColumn("serial", monotonically_increasing_id()))
    excerpts = Excerpts.of(indexed_df, vocab).fetch(["words"], _get_word_lookup_keys)
    return [excerpts.apply(make_batch_counter(part), schema) for part in range(PARTS)]


def _estimate_discounts(entries: list[int]) -> list[float]:
    """Estimate discounts from the counts of counts: the number of n-grams with each count from one to four."""
    if not all(entries):
        return list(_FALLBACK_DISCOUNTS)
    scale = entries[0] / (entries[0] + 2 * entries[1])
    estimates = [
        count - (count + 1) * scale * entries[count] / entries[count - 1]
        for count in (1, 2, 3)
    ]
    return [
        estimate if estimate > 0 else fallback
        for estimate, fallback in zip(estimates, _FALLBACK_DISCOUNTS)
    ]


def _score_batch(model: LanguageModel, texts: pa.Array, lookup: Lookup) -> tuple:
    stream = _TokenStream(texts, model.order)
    word_counts, token_ids = stream.counts_and_numbers(lookup)

    probabilities = np.full(len(stream.hashes), 1 / (model.distinct_tokens + 1))
    context_stats = np.array(model.root)[:, None]
    hashes_by_order = stream.gram_hashes(token_ids, model.order, model.placement)
    for length, (discounts, hashes) in enumerate(
        zip(model.discounts, hashes_by_order), 1
    ):
        entries = lookup(f"grams{length}", hashes)
        totals = context_stats[0]
        backoff_mass = sum(
            discount * n for discount, n in zip(discounts, context_stats[1:])
        )
        # Unigram statistics are computed once per distinct token, so expand them to stream positions.
        if length == 2:
            totals = totals.take(stream.codes)
            backoff_mass = backoff_mass.take(stream.codes)
        # A token's context is the (n-1)-gram ending at the previous position.
        totals = np.roll(totals, 1)
        backoff_mass = np.roll(backoff_mass, 1)
        discounted = entries[0] - np.array([0, *discounts]).take(
            entries[0].view(np.int64), mode="clip"
        )
        np.divide(
            discounted + backoff_mass * probabilities,
            totals,
            out=probabilities,
            where=totals > 0,
        )
        if length == 1:
            probabilities = probabilities.take(stream.codes)
        context_stats = entries[1:]

    scores = stream.sum_by_text(np.log10(probabilities))
    baseline = np.log10((word_counts + 1) / (model.tokens + model.distinct_tokens + 1))
    n_known = stream.sum_by_text((word_counts > 0).astype(np.int64)[stream.codes])
    return (
        stream.n_tokens,
        n_known,
        stream.sum_by_text(baseline[stream.codes]),
        scores,
        10 ** (-scores / stream.n_tokens),
    )
