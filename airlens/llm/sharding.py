"""Range-partition documents into shards of near-equal byte size using sampled boundaries, in pure Spark SQL."""

from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, get, octet_length, row_number, struct, xxhash64

from airlens.llm.columns import (
    nested_literal,
    null_to_empty,
    unique_column_name,
    with_struct_fields,
)
from airlens.llm.key_ranges import KeyRanges, KeyRange
from airlens.session import get_shuffle_partitions

# Approximate number of key ranges per shard. Keeps each shard within about 1% or one document of its target size.
_RANGES_PER_SHARD = 256
# Fraction by which a shard may exceed its target size to keep rows with the same key together.
_GROUP_SHARE = 0.02
_PARTS_PER_TASK = 8


def assign_shards(
    docs: DataFrame, num_shards: int, key: Column | None = None
) -> DataFrame:
    """Add ``size`` (UTF-8 text length plus one separator byte), ``shard`` and a contiguous zero-based ``slot``.

    Shards and slots are ordered by ``key`` (an integer or string), then by ``doc_id``, with nulls first. The default
    key is a hash of the text, which shuffles the corpus and keeps identical texts adjacent. Skewed keys are split by
    id like any other oversized range. Slots are numbered within sub-partitions of a shard, several per shuffle
    partition, so a low shard count does not limit parallelism.

    Null text is treated as empty, and a text larger than a shard is never split. Duplicate rows get consecutive
    slots. Some shards stay empty if there are too few rows, and empty input gives empty output. Other columns are
    preserved unless their names collide with an output column.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    key = xxhash64(null_to_empty("text")) if key is None else key
    order_col = unique_column_name(docs, "order")
    index_col = unique_column_name(docs, "index")
    size = octet_length(null_to_empty("text")).cast("long") + 1
    keyed_df = docs.withColumns(
        {order_col: struct(key.alias("key"), col("doc_id").alias("id")), "size": size}
    )

    key_ranges = KeyRanges.fit(
        keyed_df, col(order_col), col("size"), num_shards * _RANGES_PER_SHARD
    )
    assignments = _assign_ranges(
        key_ranges.ranges,
        num_shards,
        _PARTS_PER_TASK * get_shuffle_partitions(docs.sparkSession),
    )
    partitions = key_ranges.joined(assignments)
    shard_ids = [shard_id for (shard_id, _), _ in groupby(assignments)]
    shard = get(nested_literal(shard_ids, "array<int>"), col(index_col))
    slot_offset = get(
        nested_literal(
            _compute_slot_offsets(partitions.ranges, shard_ids), "array<long>"
        ),
        col(index_col),
    )
    slot = (
        slot_offset
        + row_number().over(Window.partitionBy(index_col).orderBy(order_col))
        - 1
    )
    indexed_df = with_struct_fields(
        keyed_df, struct(partitions.index_of(col(order_col)).alias(index_col))
    )
    return indexed_df.withColumns({"shard": shard, "slot": slot}).drop(
        order_col, index_col
    )


def write_shards(
    docs: DataFrame, output_dir: str, num_shards: int, key: Column | None = None
) -> None:
    """Write :func:`assign_shards` output to a new directory as ``shard=N`` Parquet files, each sorted by slot."""
    assign_shards(docs, num_shards, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)


def _assign_ranges(
    ranges: list[KeyRange], num_shards: int, num_partitions: int
) -> list[tuple[int, int]]:
    """Assign each range a (shard, partition) by its byte midpoint. Small key groups stay in their first shard."""
    total_size = sum(key_range.size for key_range in ranges)
    end_offsets = list(accumulate(key_range.size for key_range in ranges))
    group_ends = {
        key_range.first.get("key"): end for key_range, end in zip(ranges, end_offsets)
    }
    assignments, shard_id, prev_range = [], 0, None
    for key_range, end in zip(ranges, end_offsets):
        midpoint = (end - key_range.size / 2) / total_size
        key = key_range.first.get("key")
        continues_group = prev_range is not None and prev_range.last.get("key") == key
        if (
            not continues_group
            or group_ends[key] / total_size * num_shards > shard_id + 1 + _GROUP_SHARE
        ):
            shard_id = int(midpoint * num_shards)
        assignments.append((shard_id, int(midpoint * num_partitions)))
        prev_range = key_range
    return assignments


def _compute_slot_offsets(ranges: list[KeyRange], shard_ids: list[int]) -> list[int]:
    rows_per_shard = dict.fromkeys(shard_ids, 0)
    offsets = []
    for key_range, shard_id in zip(ranges, shard_ids):
        offsets.append(rows_per_shard[shard_id])
        rows_per_shard[shard_id] += key_range.rows
    return offsets
