"""Deduplication and top-N selection. Each task reduces its rows before the shuffle to avoid hot-key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import max_by, min_by, row_number, struct


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the largest ``order_by`` value per key, plus the aggregates in ``extra_aggs``."""
    return _keep_one_per_key(max_by, df, keys, order_by, extra_aggs)


def keep_min_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the smallest ``order_by`` value per key, plus the aggregates in ``extra_aggs``."""
    return _keep_one_per_key(min_by, df, keys, order_by, extra_aggs)


def _keep_one_per_key(
    agg_fn,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[Column],
):
    value_cols = [name for name in df.columns if name not in keys]
    sort_key = struct(*order_by) if len(order_by) > 1 else order_by[0]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(struct(*value_cols), sort_key).alias("_row"), *extra_aggs
    )
    return deduplicated.select("*", "_row.*").drop("_row")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``output_col``.

    Spark plans this as a ``WindowGroupLimit`` on both sides of the shuffle.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, position).filter(f"{output_col} <= {n}")


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows overall, with a 1-based ``position`` as the first column."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)
