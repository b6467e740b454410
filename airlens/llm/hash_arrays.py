"""Count tables keyed by 64-bit hash, stored as sorted arrays in Arrow files that workers memory-map.

Keys are hashed with Spark's ``xxhash64`` and sharded by hash modulo the number of shards. Each shard has a bucket
directory that maps a hash prefix to its start offset, so only the bits after the prefix are stored. Count rows are
highly repetitive, so they are dictionary-encoded.
"""

import functools
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from airlens.llm.shard_files import (
    SHARD_CONTENT_SCHEMA,
    MAPPED_FILES,
    Arrays,
    ShardFiles,
    serialize_arrays,
)
from airlens.llm.workers import hash_rows, narrowed, find_run_starts, distribute_package

# Maximum bytes each executor copies to local disk when the arrays are not on a mounted file system.
COPIED_BYTES = 8 * 2**30
_BUCKET_KEYS = 16
# Search batch size, small enough to keep the buckets in the CPU cache between binary search steps.
_SEARCHES_AT_ONCE = 2**13
# Hash batch size, small enough to keep the hash state in the CPU cache between mixing steps.
_HASHES_AT_ONCE = 2**13
# The five XXH64 primes and the seed Spark uses.
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
SEED = 42

# Takes a table name and hashes, and returns the table's count columns, with zeros for missing hashes.
Lookup = Callable[[str, np.ndarray], np.ndarray]


def hash_keys(column: np.ndarray, before: np.ndarray | int = SEED) -> np.ndarray:
    """Compute Spark's ``xxhash64`` of a long ``column``, seeded with the preceding columns' hashes in ``before``."""

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> 64 - bits

    hashes = np.full(len(column), before, np.uint64)
    for start in range(0, len(column), _HASHES_AT_ONCE):
        state = hashes[start : start + _HASHES_AT_ONCE]
        state += _PRIMES[4] + 8
        state ^= (
            rotate_left(
                column[start : start + len(state)].astype(np.uint64) * _PRIMES[1], 31
            )
            * _PRIMES[0]
        )
        np.add(rotate_left(state, 27) * _PRIMES[0], _PRIMES[3], out=state)
        state ^= state >> 33
        state *= _PRIMES[1]
        state ^= state >> 29
        state *= _PRIMES[2]
        state ^= state >> 32
    return hashes


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``hashes``.

    NumPy's ``sort`` is several times faster than ``argsort``, so the hashes are first sorted with their indices packed
    into the low bits. The exact ``argsort`` then runs on nearly sorted input.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    approx_order = packed.view(np.int64)
    return approx_order.take(np.argsort(hashes.take(approx_order), kind="stable"))


class ShardedTable(NamedTuple):
    """Table metadata: its ``subfolder``, its ``size`` in bytes and its number of count columns (``width``)."""

    subfolder: str
    size: int
    width: int


@dataclass(frozen=True)
class HashArrays:
    """Named ``tables`` stored in one folder on any file system Spark can access. Empty shards have no file."""

    folder: str
    shards: int
    tables: Mapping[str, ShardedTable]

    def with_table(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        key_type: type = np.uint32,
        derived: Sequence[Callable[..., np.ndarray]] = (),
    ) -> "HashArrays":
        """Write ``rows`` as a table. ``keys`` must be unique, the other columns are counts, and all must be longs.

        Each function in ``derived`` computes an extra column from a shard's ID and counts. With 32-bit keys, the false
        positive rate is below one in 250 million lookups; 64-bit keys are exact.
        """
        num_shards = self.shards

        def serialize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batch_list := list(batches):
                signed_hashes, *counts = (
                    column.to_numpy()
                    for column in pa.Table.from_batches(batch_list).columns
                )
                shard_id = int(signed_hashes[0]) % num_shards
                hashes = signed_hashes.view(np.uint64)
                order = argsort_hashes(hashes)
                counts = [narrowed(column)[order] for column in counts]
                counts += [narrowed(derive(shard_id, *counts)) for derive in derived]
                content = serialize_shard(hashes[order], counts, key_type)
                yield pa.record_batch(
                    {"shard": pa.array([shard_id], pa.int32()), "content": [content]}
                )

        distribute_package(rows.sparkSession)
        hashed_df = rows.select(
            xxhash64(*keys).alias("hash"), *rows.drop(*keys).columns
        )
        shards_df = hashed_df.repartitionById(
            num_shards, pmod("hash", num_shards).cast("int")
        ).mapInArrow(serialize_partition, SHARD_CONTENT_SCHEMA)
        return self.with_shards(
            name, shards_df, len(rows.columns) - len(keys) + len(derived)
        )

    def with_shards(self, name: str, shards_df: DataFrame, width: int) -> "HashArrays":
        """Write ``SHARD_CONTENT_SCHEMA`` rows built by :func:`serialize_shard` from ``width`` count columns."""
        subfolder = f"{name}-{uuid.uuid4().hex}"
        size = ShardFiles.write(shards_df, path=f"{self.folder}/{subfolder}").size
        return replace(
            self, tables={**self.tables, name: ShardedTable(subfolder, size, width)}
        )

    def files(self, table: str) -> ShardFiles:
        return ShardFiles(
            f"{self.folder}/{self.tables[table].subfolder}", self.tables[table].size
        )

    def can_be_mapped_whole(self) -> bool:
        bytes_to_copy = sum(
            files.size for files in map(self.files, self.tables) if not files.is_mounted
        )
        return (
            bytes_to_copy <= COPIED_BYTES
            and self.shards * len(self.tables) <= MAPPED_FILES
        )

    def shared_lookup(self, spark: SparkSession) -> Lookup:
        """Return a lookup function that any task can call. It memory-maps only the shards it queries."""
        for table in self.tables:
            self.files(table).share(spark)
        return self._lookup

    def homes(self, hashes: np.ndarray) -> np.ndarray:
        return narrowed(hashes.view(np.int64) % self.shards)

    def _lookup(self, table: str, hashes: np.ndarray) -> np.ndarray:
        # Upcast columns only as far as their counts require, so they stay in the CPU cache while being filled.
        counts = [
            np.zeros(len(hashes), np.uint8) for _ in range(self.tables[table].width)
        ]
        files = self.files(table)
        shard_ids = self.homes(hashes)
        order = np.argsort(shard_ids, kind="stable")
        runs = [
            order[start:end]
            for start, end in pairwise([*find_run_starts(shard_ids[order]), len(order)])
        ]
        shard_runs = (
            (shard, run)
            for run in runs
            if (shard := _mmap_shard(files, int(shard_ids[run[0]])))
        )
        for batch in batched(
            shard_runs, 1 + _SEARCHES_AT_ONCE * len(runs) // max(len(hashes), 1)
        ):
            shards, batch_runs = zip(*batch)
            indices = np.concatenate(batch_runs)
            for i, column in enumerate(
                _search_shards(shards, list(map(len, batch_runs)), hashes.take(indices))
            ):
                dtype = np.promote_types(counts[i].dtype, column.dtype)
                counts[i] = counts[i].astype(dtype, copy=False)
                counts[i][indices] = column.astype(dtype, copy=False)
        return np.stack(counts, dtype=np.uint64)


class Shard(NamedTuple):
    """The arrays of one shard file. When memory-mapped, pages load on demand and are shared by a host's workers."""

    directory: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    counts: list[np.ndarray]

    @staticmethod
    def of(arrays: Arrays) -> "Shard":
        directory, keys, codes, *counts = arrays.values()
        return Shard(directory, keys, codes, counts)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the count columns for hashes that belong to this shard."""
        return np.array(_search_shards([self], [len(hashes)], hashes), np.uint64)


def serialize_shard(
    hashes: np.ndarray, counts: Sequence[np.ndarray], key_type: type = np.uint32
) -> bytes:
    """Serialize sorted hashes and their counts to the shard file format."""
    prefix_bits = max(1, (len(hashes) // _BUCKET_KEYS).bit_length())
    buckets, keys = _split(hashes, prefix_bits, np.dtype(key_type))
    encoded = pa.array(hash_rows(counts)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_by_code = np.empty(len(encoded.dictionary), np.intp)
    row_by_code[codes] = np.arange(len(codes))
    directory = narrowed(np.searchsorted(buckets, np.arange(2**prefix_bits + 1)))
    arrays = {"directory": directory, "keys": keys, "codes": narrowed(codes)}
    return serialize_arrays(
        arrays | {f"counts_{i}": column[row_by_code] for i, column in enumerate(counts)}
    )


def _search_shards(
    shards: Sequence[Shard], sizes: Sequence[int], hashes: np.ndarray
) -> list[np.ndarray]:
    """Look up the count columns for ``hashes``, which are grouped by shard into runs of the given ``sizes``.

    The binary search is vectorized across shards, and only the array reads are per shard. A large model with a few
    lookups in each shard therefore costs little more than a small one.
    """
    slices = [slice(*bounds) for bounds in pairwise(accumulate(sizes, initial=0))]

    def gather(arrays: Sequence[np.ndarray], indices: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                array.take(indices[span], mode="clip")
                for array, span in zip(arrays, slices)
            ]
        )

    directories, stored_keys, codes, counts = zip(*shards)
    prefix_bits = np.array(
        [len(directory).bit_length() - 1 for directory in directories], np.uint64
    )
    buckets, keys = _split(hashes, prefix_bits.repeat(sizes), stored_keys[0].dtype)
    positions, ends = (
        gather(directories, buckets + offset).astype(np.intp) for offset in (0, 1)
    )
    is_nonempty = positions < ends
    last_positions = ends - 1
    for power in reversed(range(int((ends - positions).max()).bit_length())):
        probes = np.minimum(positions + 2**power, last_positions)
        positions += (probes - positions) * (gather(stored_keys, probes) <= keys)
    is_found = is_nonempty & (gather(stored_keys, positions) == keys)
    row_indices = gather(codes, positions).astype(np.intp)
    return [gather(column, row_indices) * is_found for column in zip(*counts)]


@functools.lru_cache(MAPPED_FILES)
def _mmap_shard(files: ShardFiles, number: int) -> Shard | None:
    arrays = files.mapped(number)
    return Shard.of(arrays) if arrays else None


def _split(
    hashes: np.ndarray, prefix_bits: int | np.ndarray, key_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    keys = (hashes << prefix_bits) >> (64 - 8 * key_type.itemsize)
    return (hashes >> (64 - prefix_bits)).astype(np.intp), keys.astype(key_type)
