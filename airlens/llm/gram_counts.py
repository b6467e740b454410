"""Compute n-gram counts for a Kneser-Ney model, with one shuffle per order.

An n-gram is a row of token ids, ``token_0`` onwards, and rows are partitioned by shard. Each shard's task must sort
its rows to build the hash array anyway, so it also aggregates duplicates: most n-grams occur once, and a separate
group-by would shuffle nearly all of them twice. To avoid skew, frequent words never determine the shard, and n-grams
made of such words are pre-aggregated before the shuffle, so no frequent word or context overloads a task.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airlens.llm.hash_arrays import SEED, argsort_hashes, hash_keys, serialize_shard
from airlens.llm.shard_files import (
    SHARD_CONTENT_SCHEMA,
    serialize_arrays,
    deserialize_arrays,
)
from airlens.llm.workers import narrowed
from airlens.session import get_shared_dir, temporarily
from airlens.sources.files import Location, TempDirectory

# Token id 0 is reserved for unknown words.
START_NUMBER, FIRST_WORD_NUMBER = 1, 2
# Number of top words per vocabulary shard that are treated as frequent. All others are rare.
FREQUENT_WORDS = 4
# Stats of an n-gram as a context: the total count of its continuations, and how many have a count of 1, 2 and 3+.
CONTEXT_FIGURES = ["total", "once", "twice", "more"]
# A corpus has nearly as many distinct n-grams as words, and their shuffle data is three times its size. Shards are
# therefore aggregated in this many sequential parts, so that only one part is on executor disks at a time.
PARTS = 2
# A task aggregates its buffer each time this many new rows arrive. Only very frequent n-grams trigger this.
ROWS_AT_ONCE = 3 * 2**20
_FIGURES = ["count", *CONTEXT_FIGURES]
_SUMMED_SHARDS = (
    f"{SHARD_CONTENT_SCHEMA}, spectrum array<long>, kept binary, sent binary"
)
# Hashes and serialized arrays gain nothing from dictionaries or compression. Writer v2 corrupts long binary values.
_PARQUET_OPTIONS = {
    "parquet.writer.version": "v1",
    "parquet.enable.dictionary": "false",
    "compression": "none",
}


class NgramPartitioner(NamedTuple):
    """Assigns an n-gram to the shard of its last rare word, or by its own hash if it has no rare word.

    This co-locates most n-grams with their suffix, whose predecessors can then be counted within the shard.
    """

    shards: int
    first_rare_number: int

    def homes(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the home shard of each rare word, and -1 for all other tokens."""
        token_ids = token_ids.astype(np.uint64 if token_ids.itemsize > 4 else np.uint32)
        remainders = (token_ids - token_ids // self.shards * self.shards).astype(
            np.int32
        )
        return (remainders + 1) * (token_ids >= self.first_rare_number) - 1

    def moved(self, hashes: np.ndarray, home_shards: np.ndarray) -> np.ndarray:
        """Adjust each hash to a nearby value that maps to its home shard, if it has one."""
        signed = hashes.view(np.int64)
        clipped = signed.clip(self.shards - 2**63, 2**63 - 1 - self.shards)
        return np.where(
            home_shards < 0, signed, clipped // self.shards * self.shards + home_shards
        ).view(np.uint64)

    def shards_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes.view(np.int64) % self.shards).astype(np.int32)


class Grams(NamedTuple):
    """A batch of n-grams in a task. ``figures`` holds their counts and, for lower orders, ``CONTEXT_FIGURES``."""

    hashes: np.ndarray
    tokens: Sequence[np.ndarray]
    figures: Sequence[np.ndarray]

    @staticmethod
    def of(
        chunks: Iterable[Iterable[np.ndarray]], length: int, placement: NgramPartitioner
    ) -> "Grams":
        """Build a batch by concatenating chunks with the same columns. The first ``length`` columns are token ids."""
        columns = [np.concatenate(column) for column in zip(*chunks)]
        hashes = SEED
        home_shards = -1
        for token_ids in columns[:length]:
            hashes = hash_keys(token_ids, hashes)
            home_shards = resolve_home_shards(placement.homes(token_ids), home_shards)
        return Grams(
            placement.moved(hashes, home_shards), columns[:length], columns[length:]
        )

    def columns(self) -> dict[str, np.ndarray]:
        return dict(
            zip(
                [*token_columns(len(self.tokens)), *_FIGURES],
                [*self.tokens, *self.figures],
            )
        )

    def rows(self, placement: NgramPartitioner) -> pa.RecordBatch:
        return build_ngram_batch(placement.shards_of(self.hashes), self.columns())

    def take(self, indices: np.ndarray) -> "Grams":
        tokens, stats = (
            [column.take(indices) for column in columns]
            for columns in (self.tokens, self.figures)
        )
        return Grams(self.hashes.take(indices), tokens, stats)

    def in_part(self, part: int, placement: NgramPartitioner) -> "Grams":
        return self.take(
            np.flatnonzero(placement.shards_of(self.hashes) % PARTS == part)
        )

    def summed(self) -> "Grams":
        """Aggregate duplicate n-grams and sort by hash. Distinct n-grams with colliding hashes are kept separate."""
        sorted_ngrams = self.take(argsort_hashes(self.hashes))
        run_ends = _run_ends(sorted_ngrams.tokens)
        if (np.diff(sorted_ngrams.hashes.take(run_ends)) == 0).any():
            sorted_ngrams = self.take(np.lexsort([*self.tokens, self.hashes]))
            run_ends = _run_ends(sorted_ngrams.tokens)
        totals = (
            np.diff(column.cumsum(dtype=np.int64).take(run_ends), prepend=0)
            for column in sorted_ngrams.figures
        )
        return (
            sorted_ngrams._replace(figures=[])
            .take(run_ends)
            ._replace(figures=list(map(_downcast_integers, totals)))
        )

    def shorter(self, placement: NgramPartitioner) -> "Grams":
        """Return these distinct n-grams' contributions to the counts and ``CONTEXT_FIGURES`` of the next lower order.

        Each n-gram adds one predecessor to its suffix and one continuation to its prefix. At the highest order, which
        uses raw counts, half of those rows can be skipped, because a context is continued exactly as often as it
        occurs. Each suffix occurrence is then assumed to have a unique continuation, and only the few repeated n-grams
        emit a correction for their prefix. A context of only start tokens is never a suffix, so gets no assumed count.
        """
        counts = self.figures[0]
        if not counts.all():
            return self.take(np.flatnonzero(counts)).shorter(placement)
        zeros = np.zeros(len(counts), np.int8)
        assumed_counts = counts if len(self.figures) == 1 else zeros
        already_counted = assumed_counts * (self.tokens[-2] != START_NUMBER)
        suffixes = [
            *self.tokens[1:],
            zeros + 1,
            assumed_counts,
            assumed_counts,
            zeros,
            zeros,
        ]
        prefixes = [
            *self.tokens[:-1],
            zeros,
            counts - already_counted,
            (counts == 1) - already_counted,
            counts == 2,
            counts > 2,
        ]
        prefix_indices = np.flatnonzero(already_counted != 1)
        return Grams.of(
            [suffixes, [column.take(prefix_indices) for column in prefixes]],
            len(self.tokens) - 1,
            placement,
        )


class CountTable(NamedTuple):
    """Count rows staged in the shared directory until the model has consumed them."""

    rows: DataFrame
    folder: TempDirectory

    @staticmethod
    def of(*parts: DataFrame) -> "CountTable":
        """Compute the parts sequentially and write them to a temporary Parquet directory."""
        spark = parts[0].sparkSession
        temp_dir = TempDirectory(Location.at(spark, get_shared_dir(spark)))
        for part in parts:
            part.write.options(**_PARQUET_OPTIONS).parquet(temp_dir.uri, mode="append")
        return CountTable(
            spark.read.schema(parts[0].schema).parquet(temp_dir.uri), temp_dir
        )


def token_columns(length: int) -> list[str]:
    return [f"token_{index}" for index in range(length)]


def ngram_schema(length: int, figures: Sequence[str] = ("count",)) -> str:
    return ", ".join(
        ["shard int", *(f"{name} long" for name in [*token_columns(length), *figures])]
    )


def build_ngram_batch(
    shards: np.ndarray, columns: dict[str, np.ndarray]
) -> pa.RecordBatch:
    return pa.record_batch(
        {"shard": shards}
        | {name: column.astype(np.int64) for name, column in columns.items()}
    )


def resolve_home_shards(
    last_token_shards: np.ndarray, before: np.ndarray | int
) -> np.ndarray:
    """Return each n-gram's home shard: that of its last token, falling back to that of its prefix (``before``)."""
    return last_token_shards + (last_token_shards < 0) * (before + 1)


@contextmanager
def counting_settings(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Use ``tasks`` shuffle partitions so groups fit in memory, and delete shuffle files once results are written.

    Rows are pre-aggregated per slice, so the two-level aggregate hash map would only add an extra lookup.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(tasks),
        "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(temporarily(spark, name, value))
        yield


def build_count_tables(
    parts: Sequence[DataFrame], order: int, placement: NgramPartitioner
) -> list[CountTable]:
    """Build one count table per order, lowest first, from the highest-order n-gram rows in each of the ``PARTS``.

    Each row holds one shard (``SHARD_CONTENT_SCHEMA``), its ``spectrum``, and its contributions to the next lower
    order: ``kept`` for the same shard and ``sent`` for other shards.
    """
    num_partitions = math.ceil(placement.shards / PARTS)
    partition_id = (col("shard") / PARTS).cast("int")
    tables = []
    for length in range(order, 0, -1):
        if tables:
            parts = [
                _derive_lower_order_rows(tables[-1].rows, length, placement, part)
                for part in range(PARTS)
            ]
        by_shard = (
            df.repartitionById(num_partitions, partition_id).drop("shard")
            for df in parts
        )
        aggregated = (
            df.mapInArrow(partial(_aggregate_shard, length, placement), _SUMMED_SHARDS)
            for df in by_shard
        )
        tables.append(CountTable.of(*aggregated))
    return tables[::-1]


def spectrum(shards: DataFrame) -> tuple[int, list[int]]:
    """Return an order's total count and its counts of counts: how many n-grams have a count of 1, 2, 3, 4 and 5+."""
    sums = shards.agg(*(F.sum(col("spectrum")[index]) for index in range(6))).first()
    total, *counts_of_counts = (value or 0 for value in sums)
    return total, counts_of_counts


def aggregate_ngrams(
    batches: Iterable[pa.RecordBatch], length: int, placement: NgramPartitioner
) -> Grams | None:
    """Sum the statistics per n-gram over the rows and their ``kept`` arrays. Return None if there are no batches."""
    chunks, pending_rows = [], 0
    for batch in batches:
        if pending_rows >= ROWS_AT_ONCE:
            chunks = [Grams.of(chunks, length, placement).summed().columns().values()]
            pending_rows = 0
        if "kept" in batch.column_names:
            chunks += [
                deserialize_arrays(content.as_buffer()).values()
                for content in batch["kept"].drop_null()
            ]
            batch = batch.drop_columns("kept").drop_null()
        chunks.append(
            [_downcast_integers(column.to_numpy()) for column in batch.columns]
        )
        pending_rows += len(batch)
    return Grams.of(chunks, length, placement).summed() if chunks else None


def _aggregate_shard(
    length: int, placement: NgramPartitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ngrams = aggregate_ngrams(batches, length, placement)
    if ngrams is None or not len(ngrams.hashes):
        return
    counts = ngrams.figures[0]
    shard = placement.shards_of(ngrams.hashes[:1])
    row = {
        "shard": shard,
        "content": [
            serialize_shard(ngrams.hashes, list(map(narrowed, ngrams.figures)))
        ],
        "spectrum": [
            [counts.sum(), *np.bincount(np.minimum(counts, 5), minlength=6)[1:]]
        ],
        "kept": [b""],
        "sent": [b""],
    }
    if length > 1:
        ngrams = ngrams.shorter(placement)
        is_local = placement.shards_of(ngrams.hashes) == shard
        for name, mask in (("kept", is_local), ("sent", ~is_local)):
            row[name] = [
                serialize_arrays(
                    ngrams.take(np.flatnonzero(mask)).summed().columns(),
                    compression="zstd",
                )
            ]
    yield pa.record_batch(row)


def _derive_lower_order_rows(
    shards: DataFrame, length: int, placement: NgramPartitioner, part: int
) -> DataFrame:
    """Return the rows that ``shards`` contribute to one ``part`` of the next lower order (n-grams of ``length``)."""

    def deserialize_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["sent"]):
            ngrams = Grams.of(
                [deserialize_arrays(content.as_buffer()).values()], length, placement
            )
            yield ngrams.in_part(part, placement).rows(placement)

    cross_shard_df = shards.select("sent").mapInArrow(
        deserialize_rows, ngram_schema(length, _FIGURES)
    )
    same_shard_df = shards.select("shard", "kept").filter(col("shard") % PARTS == part)
    return cross_shard_df.unionByName(same_shard_df, allowMissingColumns=True)


def _run_ends(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the last index of each run of equal rows."""
    is_last = np.ones(len(columns[0]), bool)
    is_last[:-1] = reduce(
        np.logical_or, (column[1:] != column[:-1] for column in columns)
    )
    return np.flatnonzero(is_last)


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest signed integer type that fits both the values and their negations."""
    max_abs = max(int(values.max(initial=0)), -int(values.min(initial=0)))
    return values.astype(np.min_scalar_type(-max_abs - 1))
