"""Subtractable document fingerprints based on invertible Bloom lookup tables (Eppstein et al., 2011).

A document is represented as the set of 64-bit digests of its paragraphs. A paragraph is a non-blank line. Long
lines are split at sentence boundaries, so that one edit does not mark the whole line as changed.

Each digest is inserted into one cell in each of three subtables. A cell stores a count, the XOR of its digests and
the XOR of their checksums. Subtracting two tables cancels all paragraphs that the versions share. The rest is decoded
by peeling: a pure cell holds a single digest, and removing that digest makes other cells pure, until all are recovered.

A table is stored as an array of its non-empty cells, and every step is a row-level Spark SQL expression.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    least,
    lit,
    log,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from airlens.llm.columns import WORD, bind, null_to_empty, with_struct_fields

# Cells per subtable. A fingerprint can decode about twice this many differing paragraphs.
DEFAULT_WIDTH = 16
# A paragraph ends at the first sentence boundary after 200 characters, or else at the end of its line.
PARAGRAPH_PATTERN = r"[^\n]{200,}?[.!?] |[^\n]+"

_NUM_SUBTABLES = 3
_GROWTH_FACTOR = 4
_MAX_WIDTH = 2**29
_PEELING_ROUNDS = 48
_CELL_TYPE = "struct<cell: int, count: int, digests: long, checksums: int>"
_PEELING_STATE_TYPE = f"struct<cells: array<{_CELL_TYPE}>, removed: array<long>, added: array<long>, stuck: boolean>"
_DIFFERENCE_TYPE = (
    "struct<removed: array<long>, added: array<long>, likeness: double, width: int>"
)


def with_fingerprints(docs: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add the fields of :func:`sketch` as columns, computed over each row's full ``text``.

    Rows are processed independently, so duplicates get identical fingerprints and empty input gives empty output.
    Existing columns are preserved unless an output column has the same name.
    """
    return with_struct_fields(docs, sketch(col("text"), width))


def sketch(text: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Return a struct of the text's ``fingerprint`` and the digests of its ``paragraphs``.

    The fingerprint is a string of at most ``3 * width`` cells, regardless of text length. Paragraph order and
    duplicate paragraphs do not affect it. Null, empty and blank texts all get the fingerprint of the empty set.
    """

    def build_sketch(digests: Column) -> Column:
        cells = transform(
            _sum_cell_updates(_build_cell_updates(digests, 1, lit(width))),
            lambda cell: concat_ws(
                ":", cell["cell"], cell["count"], cell["digests"], cell["checksums"]
            ),
        )
        return struct(
            concat_ws(";", lit(width), cells).alias("fingerprint"),
            digests.alias("paragraphs"),
        )

    paragraphs = F.filter(
        regexp_extract_all(null_to_empty(text), lit(PARAGRAPH_PATTERN), 0),
        lambda paragraph: paragraph.rlike(WORD),
    )
    return bind(
        array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph))),
        build_sketch,
    )


def subtract_fingerprints(old: Column, new: Column) -> Column:
    """Diff two fingerprints, returning the ``removed`` and ``added`` digests, ``likeness`` and the ``width`` used.

    ``likeness`` is the Jaccard similarity of the two paragraph sets, or 1 if both are empty. The result is null
    if the difference is too large to decode, the widths differ, or either fingerprint is null.
    """

    def diff_tables(tables: Column) -> Column:
        old_size = (
            aggregate(tables["old"], lit(0), lambda acc, cell: acc + cell["count"])
            / _NUM_SUBTABLES
        )
        return _decode_difference(
            concat(tables["old"], tables["new"]), old_size, tables["width"]
        )

    parsed = struct(
        _parse_cells(old, 1).alias("old"),
        _parse_cells(new, -1).alias("new"),
        _width(old).alias("width"),
    )
    return when(_width(old) == _width(new), bind(parsed, diff_tables))


def compare_sketches(old: Column, new: Column) -> Column:
    """Diff two sketches with :func:`subtract_fingerprints`, retrying with larger tables until decoding succeeds."""

    def retry(result: Column, attempt: Column) -> Column:
        def decode_at_width(width: Column) -> Column:
            updates = concat(
                _build_cell_updates(old["paragraphs"], 1, width),
                _build_cell_updates(new["paragraphs"], -1, width),
            )
            return _decode_difference(updates, size(old["paragraphs"]), width)

        retry_width = least(
            _width(old["fingerprint"]) * F.pow(_GROWTH_FACTOR, attempt), lit(_MAX_WIDTH)
        ).cast("int")
        return coalesce(result, bind(retry_width, decode_at_width))

    attempts = sequence(lit(1), ceil(log(float(_GROWTH_FACTOR), lit(_MAX_WIDTH))))
    return aggregate(
        attempts, subtract_fingerprints(old["fingerprint"], new["fingerprint"]), retry
    )


def _width(fingerprint: Column) -> Column:
    return substring_index(fingerprint, ";", 1).cast("int")


def _parse_cells(fingerprint: Column, sign: int) -> Column:
    def parse_cell(fields: Column) -> Column:
        return struct(
            fields[0], sign * fields[1].cast("int"), fields[2], fields[3]
        ).cast(_CELL_TYPE)

    serialized_cells = F.filter(split(fingerprint, ";"), lambda _, index: index > 0)
    return transform(
        transform(serialized_cells, lambda text: split(text, ":")), parse_cell
    )


def _build_cell_updates(digests: Column, sign: int, width: Column) -> Column:
    """Build the cell updates that insert (``sign=1``) or delete (``sign=-1``) the digests."""

    def build_update(digest: Column, subtable: int) -> Column:
        cell_index = subtable * width + pmod(xxhash64(digest, lit(subtable)), width)
        return struct(cell_index, lit(sign), digest, F.hash(digest)).cast(_CELL_TYPE)

    return flatten(
        transform(
            digests,
            lambda digest: array(
                *(build_update(digest, subtable) for subtable in range(_NUM_SUBTABLES))
            ),
        )
    )


def _sum_cell_updates(updates: Column) -> Column:
    """Aggregate updates into a table of non-empty cells. Sorting groups the updates by cell."""

    def aggregate_sorted(sorted_updates: Column) -> Column:
        def apply_update(acc: Column, index: Column) -> Column:
            update = get(sorted_updates, index)
            xor_sums = [
                acc[name].bitwiseXOR(update[name]) for name in ("digests", "checksums")
            ]
            return struct(
                update["cell"], acc["count"] + update["count"], *xor_sums
            ).cast(_CELL_TYPE)

        def aggregate_runs(boundaries: Column) -> Column:
            empty_cell = struct(*[lit(0)] * 4).cast(_CELL_TYPE)
            run_ends = F.filter(boundaries, lambda boundary: boundary > 0)
            runs = transform(
                run_ends,
                lambda end, run_index: sequence(get(boundaries, run_index), end - 1),
            )
            return transform(
                runs, lambda indices: aggregate(indices, empty_cell, apply_update)
            )

        def is_boundary(index: Column) -> Column:
            return ~get(sorted_updates, index)["cell"].eqNullSafe(
                get(sorted_updates, index - 1)["cell"]
            )

        return bind(
            F.filter(sequence(lit(0), size(sorted_updates)), is_boundary),
            aggregate_runs,
        )

    cells = bind(sort_array(updates), aggregate_sorted)
    return F.filter(cells, lambda cell: (cell["count"] != 0) | (cell["digests"] != 0))


def _decode_difference(updates: Column, old_size: Column, width: Column) -> Column:
    """Decode the set difference by peeling the table built from ``updates``. Return null if any cells remain."""

    def peel(state: Column, _: Column) -> Column:
        def remove_digests(digests: Column) -> Column:
            removed, added = digests[0], digests[1]
            cells = _sum_cell_updates(
                concat(
                    state["cells"],
                    _build_cell_updates(removed, -1, width),
                    _build_cell_updates(added, 1, width),
                )
            )
            recovered = [
                concat(state["removed"], removed),
                concat(state["added"], added),
            ]
            next_state = struct(cells, *recovered, lit(False)).cast(_PEELING_STATE_TYPE)
            return when(size(removed) + size(added) > 0, next_state).otherwise(
                state.withField("stuck", lit(True))
            )

        pure_digests = array(
            _pure_cell_digests(state["cells"], 1),
            _pure_cell_digests(state["cells"], -1),
        )
        return when(state["stuck"], state).otherwise(bind(pure_digests, remove_digests))

    def build_result(state: Column) -> Column:
        removed = sort_array(state["removed"])
        added = sort_array(state["added"])
        similarity = try_divide(
            old_size - size(state["removed"]), old_size + size(state["added"])
        )
        difference = struct(removed, added, coalesce(similarity, lit(1.0)), width).cast(
            _DIFFERENCE_TYPE
        )
        return when(size(state["cells"]) == 0, difference)

    initial_state = struct(
        _sum_cell_updates(updates), array(), array(), lit(False)
    ).cast(_PEELING_STATE_TYPE)
    return aggregate(
        sequence(lit(1), lit(_PEELING_ROUNDS)), initial_state, peel, build_result
    )


def _pure_cell_digests(cells: Column, sign: int) -> Column:
    pure_cells = F.filter(
        cells,
        lambda cell: (cell["count"] == sign)
        & (cell["checksums"] == F.hash(cell["digests"])),
    )
    return array_distinct(pure_cells["digests"])
