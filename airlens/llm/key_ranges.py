"""Range partitioning of an ordered key space into roughly equal-sized ranges, using sampled boundaries."""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    get,
    greatest,
    lit,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from airlens.llm.columns import nested_literal, uniform
from airlens.session import get_shuffle_partitions, written_out

# Bounds driver memory: the driver holds one row and ``_SAMPLES_PER_RANGE`` sampled keys per range.
MAX_RANGES = 2**18
_SAMPLES_PER_RANGE = 8
_MAX_SKEW_FACTOR = 3


class KeyRange(NamedTuple):
    """Exact statistics for a non-empty range. ``first`` and ``last`` are its minimum and maximum keys."""

    rows: int
    size: int
    largest_row: int
    first: dict
    last: dict


@dataclass(frozen=True)
class KeyRanges:
    """Consecutive ranges of a struct key. Key fields are integers or strings, and nulls sort first."""

    key_type: DataType
    ranges: list[KeyRange]

    @staticmethod
    def fit(
        df: DataFrame, key: Column, size: Column, min_ranges: int = 1
    ) -> "KeyRanges":
        """Compute balanced key ranges, targeting at least ``min_ranges`` and several per shuffle partition.

        Keys are sampled with probability proportional to ``size``, and the sample quantiles become range
        boundaries. Exact statistics are then computed, and oversized ranges are resampled and split again.
        Rows with the same key always stay in the same range.
        """
        sizes_df = written_out(
            df.select(key.alias("key"), size.cast("long").alias("size"))
        )
        key_type = sizes_df.schema["key"].dataType
        fitted = KeyRanges(key_type, _compute_range_stats(sizes_df, []))
        num_ranges = min(
            MAX_RANGES, max(min_ranges, 8 * get_shuffle_partitions(df.sparkSession))
        )
        target_size = sum(key_range.size for key_range in fitted.ranges) / num_ranges
        while len(start_keys := fitted._subdivided(sizes_df, target_size)) > len(
            fitted.ranges
        ):
            fitted = KeyRanges(key_type, _compute_range_stats(sizes_df, start_keys[1:]))
        return fitted

    def index_of(self, key: Column) -> Column:
        """Return the index in ``ranges`` of the range that contains ``key``."""
        return _find_range_index(
            key, [key_range.first for key_range in self.ranges[1:]], self.key_type
        )

    def joined(self, labels: Sequence) -> "KeyRanges":
        """Merge adjacent ranges that have equal ``labels``."""
        runs = (
            [key_range for _, key_range in run]
            for _, run in groupby(zip(labels, self.ranges), lambda pair: pair[0])
        )
        columns = (zip(*run) for run in runs)
        ranges = [
            KeyRange(sum(rows), sum(size), max(largest), first[0], last[-1])
            for rows, size, largest, first, last in columns
        ]
        return KeyRanges(self.key_type, ranges)

    def _subdivided(self, sizes_df: DataFrame, target_size: float) -> list[dict]:
        """Return the start key of every range after splitting oversized ranges to about ``target_size``."""
        is_oversized = [
            stats.size - stats.largest_row > _MAX_SKEW_FACTOR * target_size
            and stats.first != stats.last
            for stats in self.ranges
        ]
        samples = (
            self._sample(sizes_df, is_oversized, target_size / _SAMPLES_PER_RANGE)
            if any(is_oversized)
            else {}
        )
        start_keys = []
        for index, key_range in enumerate(self.ranges):
            start_keys.append(key_range.first)
            cumulative_weight, split_index = 0.0, 0
            for key, weight in samples.get(index, []):
                if math.floor(cumulative_weight / target_size) > split_index:
                    split_index = math.floor(cumulative_weight / target_size)
                    start_keys.append(key)
                cumulative_weight += weight
        return start_keys

    def _sample(
        self, sizes_df: DataFrame, is_selected: list[bool], interval: float
    ) -> dict[int, list[tuple[dict, float]]]:
        """Sample about one key per ``interval`` of size from each selected range.

        Returns sorted ``(key, weight)`` pairs by range index, where the weight is the size that the key represents.
        """
        sampled_df = (
            sizes_df.filter(
                uniform("key", lit(len(self.ranges))) * interval < col("size")
            )
            .withColumn("index", self.index_of(col("key")))
            .filter(get(nested_literal(is_selected, "array<boolean>"), col("index")))
            .groupBy("index", "key")
            .agg(F.sum(greatest("size", lit(interval))).alias("weight"))
            .orderBy("key")
        )
        samples = defaultdict(list)
        for index, key, weight in sampled_df.select(
            "index", to_json("key"), "weight"
        ).collect():
            samples[index].append((json.loads(key), weight))
        return samples


def _compute_range_stats(sizes_df: DataFrame, boundaries: list[dict]) -> list[KeyRange]:
    index = _find_range_index(col("key"), boundaries, sizes_df.schema["key"].dataType)
    min_max_cols = [to_json(agg_fn("key")) for agg_fn in (F.min, F.max)]
    stats_rows = (
        sizes_df.groupBy(index.alias("index"))
        .agg(count("*"), F.sum("size"), F.max("size"), *min_max_cols)
        .collect()
    )
    return [
        KeyRange(*stats, json.loads(first), json.loads(last))
        for _, *stats, first, last in sorted(stats_rows)
    ]


def _find_range_index(
    key: Column, boundaries: list[dict], key_type: DataType
) -> Column:
    """Count the sorted ``boundaries`` that are less than or equal to ``key``, using binary search."""
    boundaries_col = nested_literal(boundaries, ArrayType(key_type))
    steps = nested_literal(
        [2**power for power in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundaries_col, index + step - 1) <= key, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)
