"""Exact medians over a sliding time window containing any number of rows.

Each series is partitioned into blocks one window long, and each block is also replicated into the next as lookback rows
(``_lent``). Sparse blocks sort each window frame in the JVM. Dense blocks use the pandas rolling median, whose skip
list costs O(log n) per row.

A block too large for one task is split by row count into time slices. All frames in a slice share a *core* of rows from
the other slices, and differ only in rows from the slice itself. Their medians therefore lie near the median of the
core, so only its central values are needed, along with counts of the rest.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, expr, sort_array

from airlens.functions.times import MICROS_PER_HOUR
from airlens.operators.joins import null_safe_join
from airlens.operators.series import get_hot_key_threshold, number_rows
from airlens.session import write_with_metrics, written_out

_DENSE_BLOCK_ROWS = 400


def with_sliding_median(
    rows: DataFrame, keys: Sequence[str], value: str, hours: int
) -> DataFrame:
    """Return ``keys``, ``ts`` and the integer column ``value``, with its trailing ``count`` and ``median``.

    The window frame is ``[ts - hours, ts)``. Rows must be unique on ``(*keys, ts)``.
    """
    span = hours * MICROS_PER_HOUR
    block = [*keys, "_block"]
    offset_sql = f"pmod(unix_micros(ts), {span})"
    blocks = rows.selectExpr(
        *keys, "ts", value, "explode(array(0, 1)) AS _lent"
    ).selectExpr(
        *keys,
        value,
        f"unix_micros(ts) - {offset_sql} + _lent * {span} AS _block",
        f"{offset_sql} - _lent * {span} AS _offset",
    )
    max_block_rows = max(get_hot_key_threshold(rows), _DENSE_BLOCK_ROWS)
    block_sizes = blocks.groupBy(*block).agg(count("*").alias("_size"))
    oversized, (oversized_count,) = write_with_metrics(
        block_sizes.filter(col("_size") > max_block_rows), written_out, count("*")
    )

    time_window = Window.partitionBy(*block).orderBy("_offset")
    block_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    regular_blocks = (
        null_safe_join(blocks, oversized, block, "left_anti")
        if oversized_count
        else blocks
    )
    regular_blocks = regular_blocks.withColumn(
        "_is_dense", count("*").over(block_window) > _DENSE_BLOCK_ROWS
    )
    sorted_frame = sort_array(
        collect_list(value).over(time_window.rangeBetween(-span, -1))
    )
    sparse = (
        regular_blocks.filter("NOT _is_dense")
        .withColumn("_frame", sorted_frame)
        .filter("_offset >= 0")
    )
    middle_sum_sql = (
        "get(_frame, (size(_frame) - 1) >> 1) + get(_frame, size(_frame) >> 1)"
    )
    sparse = sparse.selectExpr(
        *blocks.columns,
        "bigint(size(_frame)) AS count",
        f"({middle_sum_sql}) / 2 AS median",
    )
    output_columns = sparse.columns

    def compute_block_medians(block_pdf: pd.DataFrame) -> pd.DataFrame:
        return _compute_sliding_medians(block_pdf, value, span, np.empty(0), 0)[
            output_columns
        ]

    def compute_slice_medians(
        slice_pdf: pd.DataFrame, core_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        below, above = (
            int(core_pdf[side].min()) if len(core_pdf) else 0
            for side in ("_below", "_above")
        )
        # Omitted values below and above cancel in pairs. Any left over are clamped to the min or max central value.
        padding = np.full(
            abs(below - above),
            core_pdf[value].min() if below > above else core_pdf[value].max(),
        )
        return _compute_sliding_medians(
            slice_pdf,
            value,
            span,
            np.append(core_pdf[value], padding),
            2 * min(below, above),
        )[output_columns]

    medians = sparse.union(
        regular_blocks.filter("_is_dense")
        .groupBy(*block)
        .applyInPandas(compute_block_medians, sparse.schema)
    )
    if oversized_count:
        slice_rows, central_values = _sliced(
            null_safe_join(blocks, oversized, block), block, value, span, max_block_rows
        )
        slices = slice_rows.groupBy(*block, "_stretch").cogroup(
            central_values.groupBy(*block, "_stretch")
        )
        medians = medians.union(
            slices.applyInPandas(compute_slice_medians, sparse.schema)
        )
    return medians.selectExpr(
        *keys, "timestamp_micros(_block + _offset) AS ts", value, "count", "median"
    )


def _sliced(
    rows: DataFrame, block: list[str], value: str, span: int, most_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows tagged with their time slice (``_stretch``), and the central values of each slice's core.

    Values are bucketed by rank into bands with as many rows as a slice. Counting each core by band identifies the bands
    that hold its central values, and how many values lie ``_below`` and ``_above`` them. The slice size is at least the
    square root of the block size, so there are no more (slice, band) counts than rows.
    """
    # A row enters the frame just after its offset; a lookback row leaves just after its offset in the original block.
    timed = written_out(
        rows.selectExpr(
            "*", f"pmod(_offset, {span}) AS _time", "_offset < 0 AS _is_lent"
        )
    )
    timed = written_out(number_rows(timed, ["_time", "_is_lent"], "_by_time", block))
    slice_size = f"greatest({most_rows}, ceil(sqrt(_size)))"
    bucket_exprs = (
        f"(_by_time - 1) div {slice_size} AS _stretch",
        f"(_by_value - 1) div {slice_size} AS _band",
    )
    ranked = number_rows(timed, [value, "_offset"], "_by_value", block)
    slice_rows = written_out(
        ranked.selectExpr(*block, value, "_offset", "_is_lent", "_size", *bucket_exprs)
    )

    bands = slice_rows.select(*block, "_size", "_band").distinct()
    grid = bands.withColumn(
        "_stretch", expr(f"explode(sequence(0L, (_size - 1) div {slice_size}))")
    )
    cells = slice_rows.unionByName(grid, allowMissingColumns=True).groupBy(grid.columns)
    cells = cells.agg(
        expr("count_if(NOT _is_lent) AS _entering"),
        expr("count_if(_is_lent) AS _leaving"),
    )
    band_window = Window.partitionBy(*block, "_band")
    slice_window = Window.partitionBy(*block, "_stretch")
    entered_count = F.sum("_entering").over(band_window.orderBy("_stretch")) - col(
        "_entering"
    )
    remaining_count = F.sum("_leaving").over(
        band_window.orderBy(desc("_stretch"))
    ) - col("_leaving")
    side_windows = {
        "_below": slice_window.orderBy("_band"),
        "_above": slice_window.orderBy(desc("_band")),
    }
    core_counts = cells.withColumn("_core", entered_count + remaining_count).filter(
        "_core > 0"
    )
    core_counts = core_counts.withColumns(
        {
            side: F.sum("_core").over(window) - col("_core")
            for side, window in side_windows.items()
        }
    )

    central_bands = core_counts.filter(
        f"abs(_below - _above) <= _core + {slice_size} + 2"
    )
    central_bands = central_bands.selectExpr(
        *block, "_band", "_stretch AS _asker", *side_windows
    )
    central_values = null_safe_join(
        slice_rows, central_bands, [*block, "_band"]
    ).filter("if(_is_lent, _stretch > _asker, _stretch < _asker)")
    return slice_rows, written_out(
        central_values.selectExpr(*block, "_asker AS _stretch", value, *side_windows)
    )


def _compute_sliding_medians(
    pdf: pd.DataFrame,
    value: str,
    span: int,
    core_values: np.ndarray,
    omitted_count: int,
) -> pd.DataFrame:
    """Return the non-lookback rows of ``pdf`` with their rolling ``count`` and ``median``.

    Every frame also includes ``core_values``, plus ``omitted_count`` values that affect only the count.
    """
    pdf = pdf.sort_values("_offset")
    # This offset falls within every output row's frame and does not precede any lookback row.
    core_offset = (pdf["_offset"] % span).min() - 1
    insert_indices = np.full(len(core_values), (pdf["_offset"] < 0).sum())
    time_index = pd.to_timedelta(
        np.insert(pdf["_offset"].to_numpy(), insert_indices, core_offset), "us"
    )
    series = pd.Series(
        np.insert(pdf[value].to_numpy(float), insert_indices, core_values), time_index
    )
    frames = series.rolling(pd.Timedelta(span, "us"), closed="left")
    output_pdf = pdf[pdf["_offset"] >= 0]
    counts, medians = (
        stat.to_numpy()[len(series) - len(output_pdf) :]
        for stat in (frames.count(), frames.median())
    )
    return output_pdf.assign(
        count=np.nan_to_num(counts).astype("int64") + omitted_count, median=medians
    )
