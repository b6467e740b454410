"""Deduplicate lines shared by many documents, such as notices and menus, keeping them in one document only.

Each document looks up its own lines in a :class:`LineIndex`, which avoids joining on lines or shuffling text. If the
index is too large to memory-map on every machine, line hashes are shuffled to the index shards instead.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, collect_set, count, pmod, struct, xxhash64

from airlens.llm.columns import unique_column_name
from airlens.llm.line_index import (
    NO_ID,
    LineOccurrences,
    LineIndex,
    Lines,
    explode_line_hashes,
    probe_shard,
    split_lines,
)
from airlens.llm.shard_files import deserialize_arrays
from airlens.llm.workers import with_computed_columns
from airlens.operators.joins import null_safe_join
from airlens.session import written_out

# An index of this size holds about 1.4 billion distinct lines.
MAX_MAPPED_BYTES = 8 * 2**30
PROBES_PER_TASK = 2**22
_RESULT = "text string, n_lines long, n_dropped long"


def drop_duplicate_lines(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int = 5,
    max_mapped_bytes: int = MAX_MAPPED_BYTES,
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` indexed documents from each full ``text``.

    Among those documents, the one with the largest id keeps all its copies of the line, as do all rows with that id.
    Null ids sort lowest. The remaining lines are joined with newlines. Adds ``n_lines`` (counted before removal) and
    ``n_dropped``. Null or empty text counts as one empty line and is returned empty, as is text with every line
    removed. Empty input yields empty output. Other columns are preserved unless they share a result column's name.

    The index may come from another corpus, in which case that corpus's duplicate lines are removed from ``docs``.
    """
    if min_documents < 2:
        raise ValueError(
            f"A line is shared by two documents at least, got {min_documents}"
        )
    if index.files.size > max_mapped_bytes:
        return _drop_lines_by_shuffle(docs, index, min_documents)
    index.files.share(docs.sparkSession)

    def drop_lines(texts: pa.Array, ids: pa.Array) -> list:
        lines, line_indices, doc_indices, high, low = Lines.of(texts, index.min_chars)
        return _remove_lines(
            lines,
            line_indices[
                _should_drop(
                    index.holders(high, low), _ids(ids)[doc_indices], min_documents
                )
            ],
        )

    return with_computed_columns(docs, "text", drop_lines, _RESULT, beside=["doc_id"])


def _drop_lines_by_shuffle(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Drop duplicate lines by shuffling their hashes to the index shards.

    Each shard is replicated across tasks in proportion to its probe count. Only the line numbers to drop are joined
    back to the documents.
    """
    texts = docs.selectExpr(
        "doc_id",
        "xxhash64(text) AS digest",
        "monotonically_increasing_id() AS row",
        "text",
    )
    line_hashes = explode_line_hashes(texts, index.min_chars)
    probes = written_out(
        line_hashes.withColumn("shard", pmod("high", index.shards).cast("int"))
    )
    partition_counts = written_out(
        probes.groupBy("shard").agg(ceil(count("*") / PROBES_PER_TASK).alias("parts"))
    )
    salted_probes = null_safe_join(probes, partition_counts, ["shard"]).withColumn(
        "part", pmod(xxhash64("row", "line"), "parts")
    )
    shards = index.files.read(docs.sparkSession).join(partition_counts, "shard")
    shard_replicas = shards.selectExpr(
        "shard", "explode(sequence(0L, parts - 1)) AS part", "content"
    )

    def find_lines_to_drop(lines: pa.Table, shard: pa.Table) -> pa.Table:
        line_refs = lines.select(["doc_id", "digest", "line"])
        if not len(shard):
            return line_refs[:0]
        high, low = (lines[name].to_numpy().view(np.uint64) for name in ("high", "low"))
        occurrences = probe_shard(
            deserialize_arrays(shard["content"][0].as_py()), high, low
        )
        return line_refs.filter(
            _should_drop(occurrences, _ids(lines["doc_id"]), min_documents)
        )

    cogrouped = salted_probes.groupBy("shard", "part").cogroup(
        shard_replicas.groupBy("shard", "part")
    )
    lines_to_drop = cogrouped.applyInArrow(
        find_lines_to_drop, probes.select("doc_id", "digest", "line").schema
    )
    key_col = unique_column_name(docs, "document")
    dropped_lines_col = unique_column_name(docs, "dropped_lines")
    drops_by_doc = lines_to_drop.groupBy(struct("doc_id", "digest").alias(key_col)).agg(
        collect_set("line").alias(dropped_lines_col)
    )
    keyed_docs = docs.withColumn(
        key_col, struct("doc_id", xxhash64("text").alias("digest"))
    )

    def drop_lines(texts: pa.Array, line_numbers: pa.Array) -> list:
        lines = split_lines(texts)
        doc_offsets = np.repeat(
            lines.offsets.to_numpy()[:-1],
            pc.list_value_length(line_numbers).fill_null(0).to_numpy(),
        )
        return _remove_lines(lines, doc_offsets + line_numbers.flatten().to_numpy())

    docs_with_drops = keyed_docs.join(written_out(drops_by_doc), key_col, "left")
    return with_computed_columns(
        docs_with_drops, "text", drop_lines, _RESULT, beside=[dropped_lines_col]
    ).drop(key_col, dropped_lines_col)


def _should_drop(
    occurrences: LineOccurrences, ids: np.ndarray, min_documents: int
) -> np.ndarray:
    return (occurrences.counts >= min_documents) & (occurrences.keepers != ids)


def _ids(ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return ids.cast(pa.int64()).fill_null(NO_ID).to_numpy()


def _remove_lines(lines: pa.ListArray, drop_indices: np.ndarray) -> list:
    """Remove the lines at ``drop_indices`` in the flattened array and return the ``_RESULT`` columns."""
    flat_lines = lines.flatten()
    offsets = lines.offsets.to_numpy()
    keep_mask = np.ones(len(flat_lines), bool)
    keep_mask[drop_indices] = False
    retained_offsets = np.concatenate([[0], np.cumsum(keep_mask)])[offsets]
    retained_lines = pa.ListArray.from_arrays(
        retained_offsets, flat_lines.filter(keep_mask)
    )
    separator = pa.scalar("\n", flat_lines.type)
    return [
        pc.binary_join(retained_lines, separator),
        np.diff(offsets),
        np.diff(offsets - retained_offsets),
    ]
