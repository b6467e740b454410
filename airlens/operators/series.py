"""Window computations that stay parallel on skewed data.

A window partitioned by a key sends all rows of that key to one task, so :class:`Series` first counts the
rows per key. Non-skewed keys use regular windows. A hot key, or a whole table that has no key, is
range-partitioned into equally sized slices. Each slice is computed independently, using only the minimal
state carried over from the preceding slices.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    inline,
    lag,
    last,
    lit,
    map_from_arrays,
    map_from_entries,
    max_by,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from airlens.functions.times import MICROS_PER_HOUR, utc_day
from airlens.operators.joins import null_safe_join
from airlens.operators.selection import top_n_per_key
from airlens.session import checkpoint, get_shuffle_partitions

# A key is hot if its row count exceeds both this setting and half the average rows per shuffle partition.
HOT_KEY_ROWS_SETTING = "spark.airlens.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
TIME_BUCKET_COLUMN = "stretch"

_SLICE_COLUMN = "_slice"
_SLICES_PER_TASK = 4
# Weights within one decay epoch span this many orders of magnitude, well within the range of a double.
_EPOCH_DECADES = 200

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


@dataclass(frozen=True)
class Series:
    """Rows grouped by ``keys`` and ordered by ``order``, which must have no ties within a key."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[Column | str, ...]
    is_sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        sized_like: DataFrame | None = None,
        largest: int | None = None,
    ) -> "Series":
        """Create a series from ``df``, running one Spark job to count the rows per key.

        If ``df`` is expensive to compute, checkpoint it, or pass a cheaper DataFrame with at least as many
        rows per key as ``sized_like``. ``largest`` is an upper bound on the rows per key; the count is
        skipped if that bound does not exceed the hot-key threshold.
        """
        keys, order_by = tuple(keys), tuple(order_by)
        if not keys:
            return cls(
                _assign_slice_ids(df.repartitionByRange(*order_by)),
                keys,
                order_by,
                is_sliced=True,
            )
        may_be_hot = largest is None or largest > get_hot_key_threshold(df)
        hot_keys = (
            _find_hot_keys(df if sized_like is None else sized_like, keys)
            if may_be_hot
            else None
        )
        if hot_keys is None:
            return cls(df, keys, order_by, is_sliced=False)
        hot_df, regular_df = (
            null_safe_join(df, broadcast(hot_keys), keys, how)
            for how in ("left_semi", "left_anti")
        )
        slices = hot_df.repartitionByRange(
            _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), *keys, *order_by
        )
        return cls(
            _assign_slice_ids(slices).unionByName(regular_df, allowMissingColumns=True),
            keys,
            order_by,
            is_sliced=True,
        )

    def to_frame(self) -> DataFrame:
        return self.rows.drop(_SLICE_COLUMN)

    def look_back(self, n: int, build_columns: WindowColumns) -> "Series":
        """Add window columns that read at most ``n`` preceding rows. ``order`` must contain only column names."""
        if not self.is_sliced:
            return replace(
                self, rows=self.rows.withColumns(build_columns(self._within_piece))
            )
        original = self.rows.withColumn("_own", lit(True))
        padded = original.unionByName(
            self._rows_before_each_piece(n).withColumn("_own", lit(False))
        )
        return replace(
            self,
            rows=padded.withColumns(build_columns(self._within_piece))
            .filter("_own")
            .drop("_own"),
        )

    def running_total(self, output_col: str, amount: Column) -> "Series":
        """Add the cumulative sum of ``amount``, including the current row. ``amount`` must not be null."""
        df = self.rows.withColumn(
            output_col, F.sum(amount).over(_cumulative_window(self._within_piece))
        )
        if self.is_sliced:
            totals = (
                _filter_sliced_rows(self.rows)
                .groupBy(*self._piece)
                .agg(F.sum(amount).alias("_total"))
            )
            df = self._with_earlier_total(df, totals).withColumn(
                output_col, expr(f"{output_col} + coalesce(_carry, 0)")
            )
        return replace(self, rows=df.drop("_carry"))

    def numbered(self, output_col: str) -> "Series":
        """Add a 1-based row number within each key."""
        return self.running_total(output_col, lit(1))

    def decayed_total(self, output_col: str, amount: Column, decay: float) -> "Series":
        """Add the exponentially decayed sum ``total = decay * total + amount``, skipping null amounts."""
        steps = count(amount).over(_cumulative_window(self._within_piece))
        df = self.rows.withColumns({"_amount": amount, "_step": steps})
        df = _with_decayed_sum(df, self._piece, self.order, output_col, decay)
        if self.is_sliced:
            totals = (
                _filter_sliced_rows(df)
                .groupBy(*self._piece)
                .agg(
                    F.max("_step").alias("_steps"),
                    max_by(output_col, "_step").alias("_amount"),
                )
            )
            totals = totals.withColumn(
                "_step", F.sum("_steps").over(_cumulative_window(self._across_pieces))
            )
            df = self._with_carry(
                df,
                _with_decayed_sum(
                    totals, self.keys, [_SLICE_COLUMN], "_reached", decay
                ),
            )
            df = df.withColumn(
                output_col,
                expr(f"{output_col} + coalesce(_carry, 0) * pow({decay}D, _step)"),
            )
        return replace(self, rows=df.drop("_amount", "_step", "_carry"))

    @property
    def _piece(self) -> tuple[str, ...]:
        """The window partition columns. A piece is one such partition: the rows of one key within one slice."""
        return (*self.keys, _SLICE_COLUMN) if self.is_sliced else self.keys

    @property
    def _within_piece(self) -> WindowSpec:
        return Window.partitionBy(*self._piece).orderBy(*self.order)

    @property
    def _across_pieces(self) -> WindowSpec:
        """The window over a key's slices, for aggregates with at most one row per key and slice."""
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)

    def _with_earlier_total(self, df: DataFrame, totals: DataFrame) -> DataFrame:
        """Add ``_carry``, the sum of ``_total`` over the key's preceding slices."""
        if self.keys:
            cumulative_total = F.sum("_total").over(
                _cumulative_window(self._across_pieces)
            )
            return self._with_carry(df, totals.withColumn("_reached", cumulative_total))
        # Without a key there is one offset per slice, which is cheaper to inline than to join.
        slice_totals = dict(totals.collect())
        offsets = accumulate(
            (slice_totals.get(i, 0) for i in range(max(slice_totals, default=0))),
            initial=0,
        )
        return df.withColumn(
            "_carry", expr(f"array({', '.join(map(str, offsets))})[{_SLICE_COLUMN}]")
        )

    def _with_carry(self, df: DataFrame, totals: DataFrame) -> DataFrame:
        """Add ``_carry``, the cumulative value (``_reached``) at the end of the key's previous slice."""
        offsets = totals.select(
            *self._piece, lag("_reached").over(self._across_pieces).alias("_carry")
        )
        # Only a slice's first key can start in an earlier slice, so the broadcast has at most one row per slice.
        return null_safe_join(
            df, broadcast(offsets.filter("_carry IS NOT NULL")), self._piece, "left"
        )

    def _rows_before_each_piece(self, n: int) -> DataFrame:
        value_cols = [
            name
            for name in self.rows.columns
            if name not in (*self._piece, *self.order)
        ]
        desc_order = [desc(name) for name in self.order]
        last_rows = top_n_per_key(
            _filter_sliced_rows(self.rows), self._piece, desc_order, n, "_from_end"
        )
        tails = last_rows.groupBy(*self._piece).agg(
            collect_list(struct(*self.order, *value_cols)).alias("_tail")
        )
        # Every piece has at least one row, so looking back ``n`` pieces is always enough.
        preceding_rows = flatten(
            collect_list("_tail").over(self._across_pieces.rowsBetween(-n, -1))
        )
        overlap = tails.select(
            *self._piece,
            F.slice(sort_array(preceding_rows, asc=False), 1, n).alias("_rows"),
        )
        return overlap.select(*self._piece, inline("_rows"))


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "position",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number ordered by ``order_by``, globally or ``within`` groups of any size."""
    return Series.of(df, within, order_by).numbered(output_col).to_frame()


def with_lagged_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, Column],
    lag_hours: Sequence[int],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``totals``, mapping each of ``lag_hours`` to the key's cumulative ``amounts`` as of ``ts`` minus that lag.

    The sum over any time range is the difference of two such totals, so its cost does not depend on how many
    rows it spans. Rows must be unique by ``keys`` and ``ts``. Null amounts count as zero.
    """
    amounts = {name: coalesce(amount, lit(0)) for name, amount in amounts.items()}
    time_window = Window.partitionBy(*keys).orderBy("_micros")

    def totals_at_lag(hours: int) -> Column:
        frame = time_window.rangeBetween(
            Window.unboundedPreceding, -hours * MICROS_PER_HOUR
        )
        return struct(
            *[
                coalesce(F.sum(col).over(frame), lit(0)).alias(name)
                for name, col in amounts.items()
            ]
        )

    def with_window_totals(regular_df: DataFrame) -> DataFrame:
        micros_df = regular_df.withColumn("_micros", unix_micros("ts"))
        totals = map_from_arrays(
            lit(list(lag_hours)), array(*map(totals_at_lag, lag_hours))
        )
        return micros_df.withColumn("totals", totals).drop("_micros")

    hot_keys = _find_hot_keys(df if sized_like is None else sized_like, keys)
    if hot_keys is None:
        return with_window_totals(df)
    hot_df, regular_df = (
        null_safe_join(df, broadcast(hot_keys), keys, how)
        for how in ("left_semi", "left_anti")
    )
    return with_window_totals(regular_df).unionByName(
        _compute_totals_with_probes(checkpoint(hot_df), keys, amounts, lag_hours)
    )


def total_between(name: str, start_hours_ago: int, end_hours_ago: int) -> Column:
    """Return the sum over a time range (start exclusive, end inclusive) from :func:`with_lagged_running_totals`."""
    return expr(f"totals[{end_hours_ago}].{name} - totals[{start_hours_ago}].{name}")


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of ``value_col`` per key, averaging the middle two values for an even count.

    Nulls are ignored, and keys with only nulls are omitted. Spark's built-in ``median`` holds every distinct
    value of a group in one task's memory. This uses a cumulative histogram instead, which is sliced like any
    other series if it is large.
    """
    value_counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_weight"))
    )
    histogram = checkpoint(value_counts)
    cumulative = (
        Series.of(histogram, keys, [value_col])
        .running_total("_upto", F.col("_weight"))
        .to_frame()
    )
    key_counts = histogram.groupBy(*keys).agg(F.sum("_weight").alias("_size"))
    median_rows = null_safe_join(cumulative, key_counts, keys).filter(
        "2 * _upto >= _size AND 2 * (_upto - _weight) <= _size"
    )
    return median_rows.groupBy(*keys).agg(avg(value_col).alias(output_col))


def with_time_bucket(df: DataFrame) -> DataFrame:
    """Add the time bucket column ``stretch``, a hash of the location, UTC day and offset within the hour.

    A bucket has at most 24 timestamps, however dense the series. Partitioning by bucket colocates these
    related rows, so the shuffle compresses to about half the size of one by location and timestamp.
    """
    return df.withColumn(
        TIME_BUCKET_COLUMN,
        xxhash64("geo_id", utc_day("ts"), pmod(unix_micros("ts"), MICROS_PER_HOUR)),
    )


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the session's configured row count that a key must exceed to be considered hot."""
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def _compute_totals_with_probes(
    df: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, Column],
    lag_hours: Sequence[int],
) -> DataFrame:
    """Compute ``totals`` by inserting a probe row at each lagged timestamp and reading its sliced running totals."""
    increments = df.select(
        *keys, "ts", *[amount.alias(name) for name, amount in amounts.items()]
    )
    probes = df.select(*keys, "ts", explode(lit(list(lag_hours))).alias("_ago"))
    timeline = increments.unionByName(probes, allowMissingColumns=True).fillna(
        0, list(amounts)
    )
    timeline = timeline.withColumn(
        "_micros", expr(f"unix_micros(ts) - coalesce(_ago, 0) * {MICROS_PER_HOUR}")
    )
    # Increments have a null ``_ago``, so they sort before probes with the same timestamp.
    series = Series.of(timeline, keys, ["_micros", "_ago"], sized_like=df)
    for name in amounts:
        series = series.running_total(f"_total_{name}", F.col(name))
    entry = struct(
        "_ago", struct(*[F.col(f"_total_{name}").alias(name) for name in amounts])
    )
    grouped_probes = series.to_frame().filter("_ago IS NOT NULL").groupBy(*keys, "ts")
    return null_safe_join(
        df,
        grouped_probes.agg(map_from_entries(collect_list(entry)).alias("totals")),
        [*keys, "ts"],
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys, or None. By definition there are fewer than twice as many as shuffle partitions."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("_size"))
    max_count, total_count = key_counts.selectExpr(
        "coalesce(max(_size), 0)", "coalesce(sum(_size), 0)"
    ).first()
    threshold = max(
        get_hot_key_threshold(df),
        total_count // (2 * get_shuffle_partitions(df.sparkSession)),
    )
    return (
        checkpoint(key_counts.filter(f"_size > {threshold}").drop("_size"))
        if max_count > threshold
        else None
    )


def _assign_slice_ids(partitioned_df: DataFrame) -> DataFrame:
    # Range bounds are sampled, so checkpoint to keep the slices stable across later passes.
    return checkpoint(partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id()))


def _filter_sliced_rows(df: DataFrame) -> DataFrame:
    return df.filter(f"{_SLICE_COLUMN} IS NOT NULL")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _with_decayed_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    decay: float,
) -> DataFrame:
    """Add the running sum of ``_amount``, with each value multiplied by ``decay`` once per subsequent ``_step``.

    This is computed as a rescaled running sum of ``amount / decay^step``. To avoid overflow, the step count
    resets in epochs, and each epoch carries over the previous epoch's total. Older values are negligible,
    having decayed by 200 orders of magnitude.
    """
    epoch_length = max(1, int(_EPOCH_DECADES / -math.log10(decay)))
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    epoch_window = Window.partitionBy(*keys, "_epoch").orderBy(*order_by)
    df = df.selectExpr(
        "*",
        f"_step div {epoch_length} AS _epoch",
        f"pow({decay}D, _step % {epoch_length}) AS _scale",
    )
    df = df.withColumn(
        "_sum",
        F.sum(expr("coalesce(_amount, 0D) / _scale")).over(
            _cumulative_window(epoch_window)
        ),
    )
    epochs_elapsed = F.col("_epoch") - lag("_epoch").over(key_window)
    carry = when(
        epochs_elapsed > 0,
        lag("_sum").over(key_window) * F.pow(decay**epoch_length, epochs_elapsed),
    )
    df = df.withColumn("_inherited", carry)
    df = df.withColumn(
        "_inherited",
        last("_inherited", ignorenulls=True).over(_cumulative_window(key_window)),
    )
    total = expr("(_sum + coalesce(_inherited, 0D)) * _scale")
    return df.withColumn(output_col, total).drop(
        "_epoch", "_scale", "_sum", "_inherited"
    )
