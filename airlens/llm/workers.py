"""Utilities for running numpy and Arrow code on executors, in slices of a few megabytes of text."""

import ctypes
import sys
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airlens.llm.columns import with_struct_fields

# Target slice size, in bytes of text or list elements. A single larger value is never split.
SLICE_SIZE = 4 * 2**20
# For row-by-row processing, which does not benefit from larger slices.
SMALL_SLICE_SIZE = 2**19


def distribute_package(spark: SparkSession) -> None:
    """Zip this package and register it with Spark once, so that current and future executors can import it."""
    package_dir = Path(__file__).resolve().parents[1]
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-library.zip"
    )
    if archive_path.exists() or not package_dir.is_dir():
        return
    archive_path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(archive_path, "w") as zip_file:
        for source_path in package_dir.rglob("*.py"):
            zip_file.write(source_path, source_path.relative_to(package_dir.parent))
    spark.sparkContext.addPyFile(str(archive_path))


def with_computed_columns(
    rows: DataFrame,
    column: str,
    compute_fn: Callable[..., Sequence],
    schema: str,
    beside: Sequence[str] = (),
    slice_size: int | None = None,
) -> DataFrame:
    """Add the columns in ``schema``, which ``compute_fn`` must return in schema order for each slice of ``column``.

    Matching slices of the ``beside`` columns are passed as extra arguments. No other columns are sent to Python.
    """
    distribute_package(rows.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    @arrow_udf(result_type)
    def compute_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            (values, *extra_arrays), offset = batch if beside else [batch], 0
            for chunk in iter_slices(values, slice_size):
                results = compute_fn(
                    chunk, *(array.slice(offset, len(chunk)) for array in extra_arrays)
                )
                result_arrays = [
                    pa.array(result, field.type)
                    for result, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(result_arrays, fields=fields)
                offset += len(chunk)

    return with_struct_fields(rows, compute_udf(column, *beside))


def iter_slices(values: pa.Array, size: int | None = None) -> Iterator[pa.Array]:
    """Split a string or list array into non-empty slices of about ``size`` bytes or items (default ``SLICE_SIZE``)."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // (
        size or SLICE_SIZE
    )
    for start, end in pairwise([*find_run_starts(slice_ids), len(values)]):
        yield values[start:end]
    _release_memory()


def _release_memory() -> None:
    """Return freed memory to the OS. Otherwise Arrow's pool and libc each retain it on top of the next task's usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


class HashedWords(NamedTuple):
    """Dictionary-encoded word hashes. ``hashes[codes]`` lists them in order; text ``i`` has ``counts[i]`` words."""

    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def hash_words(texts: pa.Array) -> HashedWords:
    """Lowercase ASCII letters, split the texts into words and compute a 64-bit hash of each distinct word."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    codes = encoded.indices.to_numpy()
    is_word = pc.binary_length(vocabulary).to_numpy()[codes] > 0
    row_indices = pc.list_parent_indices(tokens).to_numpy()
    return HashedWords(
        hashes, codes[is_word], np.bincount(row_indices[is_word], minlength=len(texts))
    )


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash of each row across unsigned integer columns, using the SplitMix64 constants."""
    state = np.full(columns[0].shape, 0x9E3779B97F4A7C15, np.uint64)
    for column in columns:
        state += column
        state ^= state >> 30
        state *= 0xBF58476D1CE4E5B9
        state ^= state >> 27
        state *= 0x94D049BB133111EB
        state ^= state >> 31
    return state


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))
