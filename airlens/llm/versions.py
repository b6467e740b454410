"""Compare each document's fingerprint with those of its other versions and of the next document in the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    get,
    lead,
    lit,
    posexplode,
    struct,
    when,
)

from airlens.llm.columns import nested_literal, with_struct_fields
from airlens.llm.fingerprints import compare_sketches, sketch
from airlens.llm.key_ranges import KeyRanges
from airlens.session import get_shuffle_partitions


def compare_versions(docs: DataFrame, versions: Sequence[str]) -> DataFrame:
    """Add sketches of ``text`` (``own``) and each ``{version}_text`` (``{version}``), and the diff ``to_{version}``.

    Texts are compared in full, and null text is treated as empty. Rows are processed independently, so duplicates get
    identical results and empty input gives empty output. Other columns are preserved unless their names collide with
    an output column.
    """
    text_cols = {"own": "text"} | {version: f"{version}_text" for version in versions}
    sketched_df = with_struct_fields(
        docs,
        struct(
            *(sketch(col(text_col)).alias(name) for name, text_col in text_cols.items())
        ),
    )
    differences = (
        compare_sketches(col("own"), col(version)).alias(f"to_{version}")
        for version in versions
    )
    return with_struct_fields(sketched_df, struct(*differences))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add the text of the next document in descending id order, wrapping around from the last to the first.

    Ids are range-partitioned. The document with the highest id in each range is replicated to the next higher range
    as a boundary row (the highest range wraps to the lowest), so no window partition is larger than a range.
    """
    key = struct(col("doc_id").alias("id"))
    key_ranges = KeyRanges.fit(docs, key, lit(1))
    max_ids = nested_literal(
        [key_range.last.get("id") for key_range in key_ranges.ranges], "array<long>"
    )
    range_id = col("home")
    next_range_id = (col("home") + 1) % max(len(key_ranges.ranges), 1)
    target_ranges = when(
        col("doc_id").eqNullSafe(get(max_ids, range_id)), array(range_id, next_range_id)
    ).otherwise(array(range_id))
    desc_window = Window.partitionBy("range").orderBy(
        "is_guest", desc("doc_id"), "text"
    )
    return (
        docs.withColumn("home", key_ranges.index_of(key))
        .select("doc_id", "text", posexplode(target_ranges).alias("is_guest", "range"))
        .repartition(get_shuffle_partitions(docs.sparkSession), "range")
        .withColumn("next_text", lead("text").over(desc_window))
        .filter("is_guest = 0")
        .select("doc_id", "text", "next_text")
    )
