"""A document frequency index over the lines of a corpus, using about six bytes per distinct line.

A line is identified by a 128-bit hash of its *key*: the line with ASCII whitespace trimmed and ASCII letters
lowercased. Distinct hashes are partitioned into shards, and each shard maps its hashes to slots with a minimal perfect
hash. The hashes themselves are not stored. Each slot holds a count and a fingerprint used to reject unindexed lines.
The few lines that occur in multiple documents also store a *keeper*, the largest id among those documents.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline, pmod

from airlens.llm.perfect_hash import PerfectHash
from airlens.llm.shard_files import (
    SHARD_CONTENT_SCHEMA,
    Arrays,
    ShardFiles,
    serialize_arrays,
)
from airlens.llm.workers import narrowed, find_run_starts, with_computed_columns
from airlens.session import written_out

# Sentinel for a null id; sorts below all other ids.
NO_ID = -(2**63)
LINES_PER_SHARD = 2**21
# Split even a small index into this many shards so it builds in parallel, subject to a minimum shard size in lines.
_FEWEST_SHARDS, _FEWEST_LINES = 32, 2**12
_HASHED_LINES_SCHEMA = (
    "hashed array<struct<line: int, high: long, low: long, is_first: boolean>>"
)
# Maximum value of a slot's one-byte counter. Any overflow is stored alongside the keeper id.
_BYTE_LIMIT = 255


class Lines(NamedTuple):
    """Texts split into ``lines``, with hashes for the lines that meet the minimum length.

    For each hashed line, ``places`` holds its index in the flattened lines and ``owners`` the index of its text.
    """

    lines: pa.ListArray
    places: np.ndarray
    owners: np.ndarray
    high: np.ndarray
    low: np.ndarray

    @staticmethod
    def of(texts: pa.Array, min_chars: int) -> "Lines":
        lines = split_lines(texts)
        keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), " \t\n\v\f\r"))
        line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                keys.take(line_indices).cast(pa.binary()).to_pylist(),
            )
        )
        high, low = np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()
        return Lines(
            lines,
            line_indices,
            pc.list_parent_indices(lines).to_numpy()[line_indices],
            high,
            low,
        )


class LineOccurrences(NamedTuple):
    """The document count for each line and, for lines in multiple documents, the largest document id."""

    counts: np.ndarray
    keepers: np.ndarray


@dataclass(frozen=True)
class LineIndex:
    """A sharded index of ``distinct_lines`` keys, each at least ``min_chars`` code points long."""

    files: ShardFiles
    shards: int
    distinct_lines: int
    min_chars: int

    def holders(self, high: np.ndarray, low: np.ndarray) -> LineOccurrences:
        """Look up the occurrences of each hash in its memory-mapped shard."""
        occurrences = _empty_occurrences(len(high))
        shard_ids = high.view(np.int64) % self.shards
        order = np.argsort(shard_ids, kind="stable")
        for start, end in pairwise([*find_run_starts(shard_ids[order]), len(order)]):
            indices = order[start:end]
            if shard := self.files.mapped(int(shard_ids[indices[0]])):
                occurrences.counts[indices], occurrences.keepers[indices] = probe_shard(
                    shard, high[indices], low[indices]
                )
        return occurrences


def build_line_index(
    docs: DataFrame, min_chars: int = 40, lines_per_shard: int = LINES_PER_SHARD
) -> LineIndex:
    """Index the line keys of at least ``min_chars`` code points in the full text of every document.

    Every row, including a duplicate, is a document and counts at most once per key. Null or empty text counts as one
    empty line, and empty input yields an empty index. Only ``doc_id`` and ``text`` are read. Hashes are aggregated
    map-side before the shuffle, so very common lines do not cause shard skew.
    """
    line_hashes = (
        explode_line_hashes(docs.select("doc_id", "text"), min_chars)
        .filter("is_first")
        .fillna(NO_ID, ["doc_id"])
    )
    line_counts = written_out(
        line_hashes.groupBy("high", "low").agg(
            count("*").alias("count"), F.max("doc_id").alias("keeper")
        )
    )
    distinct_lines = line_counts.count()
    num_shards = max(
        math.ceil(distinct_lines / lines_per_shard),
        min(distinct_lines // _FEWEST_LINES + 1, _FEWEST_SHARDS),
    )
    partitioned = line_counts.withColumn(
        "shard", pmod("high", num_shards).cast("int")
    ).repartitionById(num_shards, "shard")
    files = ShardFiles.write(
        partitioned.groupBy("shard").applyInArrow(_build_shard, SHARD_CONTENT_SCHEMA)
    )
    return LineIndex(files, num_shards, distinct_lines, min_chars)


def explode_line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Replace ``text`` with one row per line that meets the minimum length.

    Each row has the line number, the hash, and ``is_first``, which marks the key's first occurrence in that text.
    """

    def hash_lines(texts: pa.Array) -> list[pa.Array]:
        lines, line_indices, doc_indices, high, low = Lines.of(texts, min_chars)
        is_first = np.zeros(len(line_indices), bool)
        keys = np.column_stack([doc_indices.astype(np.uint64), high, low])
        is_first[
            np.unique(keys.view(f"V{keys.itemsize * 3}").ravel(), return_index=True)[1]
        ] = True
        line_numbers = (line_indices - lines.offsets.to_numpy()[doc_indices]).astype(
            np.int32
        )
        fields = {
            "line": line_numbers,
            "high": high.view(np.int64),
            "low": low.view(np.int64),
            "is_first": is_first,
        }
        entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return [
            pa.ListArray.from_arrays(
                np.searchsorted(doc_indices, np.arange(len(texts) + 1)), entries
            )
        ]

    passthrough_cols = [name for name in docs.columns if name != "text"]
    return with_computed_columns(docs, "text", hash_lines, _HASHED_LINES_SCHEMA).select(
        *passthrough_cols, inline("hashed")
    )


def split_lines(texts: pa.Array) -> pa.ListArray:
    return pc.split_pattern(texts.fill_null(""), "\n")


def probe_shard(shard: Arrays, high: np.ndarray, low: np.ndarray) -> LineOccurrences:
    """Look up line hashes in a single shard.

    Results are exact for indexed lines. Other lines get a count of zero, with a false positive rate of about one in
    four billion.
    """
    occurrences = _empty_occurrences(len(high))
    slots = PerfectHash(*(shard[name] for name in PerfectHash._fields)).slots(high, low)
    is_indexed = (slots >= 0) & (shard["fingerprints"][slots] == low.astype(np.uint32))
    occurrences.counts[is_indexed] = shard["counts"][slots[is_indexed]]
    is_shared = occurrences.counts > 1
    shared_indices = np.searchsorted(
        shard["shared_slots"], slots[is_shared].astype(shard["shared_slots"].dtype)
    )
    occurrences.counts[is_shared] += shard["further_counts"][shared_indices].astype(
        np.int64
    )
    occurrences.keepers[is_shared] = shard["keepers"][shared_indices]
    return occurrences


def _build_shard(counted: pa.Table) -> pa.Table:
    high, low = (counted[name].to_numpy().view(np.uint64) for name in ("high", "low"))
    perfect_hash = PerfectHash.of(high, low)
    slot_order = np.argsort(perfect_hash.slots(high, low))
    counts, keeper_ids = (
        counted[name].to_numpy()[slot_order] for name in ("count", "keeper")
    )
    shared_slots = np.flatnonzero(counts > 1)
    arrays = {
        **perfect_hash._asdict(),
        "fingerprints": low[slot_order].astype(np.uint32),
        "counts": counts.clip(max=_BYTE_LIMIT).astype(np.uint8),
        "shared_slots": narrowed(shared_slots),
        "further_counts": narrowed((counts[shared_slots] - _BYTE_LIMIT).clip(min=0)),
        "keepers": keeper_ids[shared_slots].astype(np.int64),
    }
    return pa.table(
        {"shard": counted["shard"][:1], "content": [serialize_arrays(arrays)]}
    )


def _empty_occurrences(num_lines: int) -> LineOccurrences:
    return LineOccurrences(np.zeros(num_lines, np.int64), np.full(num_lines, NO_ID))
