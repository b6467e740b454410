"""Downweight duplicated texts so they do not dominate counts, without pairwise comparisons or shuffling the texts.

A text's bottom-k *sketch* holds its lowest shingle hashes, so exact and near duplicates share most of them. A
fixed-size table counts the sketch hashes in each bucket. A typical text's buckets have about the mean count,
while most buckets of a text in a large duplicate cluster have about that cluster's size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    transform,
    xxhash64,
)

from airlens.llm.columns import bind, nested_literal, collect_dense_list, null_to_empty

# Shingles are anchored at short words, so their boundaries realign soon after an edit.
SHINGLE_PATTERN = r"(?s) [^ ]{1,4} .{24}"
SKETCH_SHINGLES = 16
SKETCH_BUCKETS = 2**16


def compute_duplicate_weights(docs: DataFrame) -> Column:
    """Return a weight of at most 1 for each ``text``. Triggers one pass over ``docs``.

    The weights of a duplicate cluster of any size sum to about 1 plus 1/4,096 of the row count.
    """
    buckets = _sketch_buckets(col("text"))
    bucket_counts = collect_dense_list(
        docs.select(explode(buckets).alias("cell")).groupBy("cell").count(),
        SKETCH_BUCKETS,
    )
    sorted_counts = sort_array(
        transform(
            buckets,
            lambda bucket: get(nested_literal(bucket_counts, "array<long>"), bucket),
        )
    )
    median = bind(
        sorted_counts, lambda counts: get(counts, shiftright(size(counts), 1))
    )
    return least(
        (1 + sum(bucket_counts) / SKETCH_BUCKETS) / greatest(median, lit(1)), lit(1.0)
    )


def _sketch_buckets(text: Column) -> Column:
    """Return the sketch's bucket indices. The full text also counts as a shingle, so the sketch is never empty."""
    shingles = array_append(
        regexp_extract_all(null_to_empty(text), lit(SHINGLE_PATTERN), 0),
        null_to_empty(text),
    )
    digests = sort_array(
        array_distinct(transform(shingles, lambda shingle: xxhash64(shingle)))
    )
    return transform(
        F.slice(digests, 1, SKETCH_SHINGLES),
        lambda digest: pmod(digest, SKETCH_BUCKETS).cast("int"),
    )
