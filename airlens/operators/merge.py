"""Upserts implemented as a pure function of the target and source DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, struct, when

IDENTITY_COLUMNS = ("id", "created_at")
WITHDRAWN_COLUMN = "is_withdrawn"


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    derived_columns: Mapping[str, Column] | None = None,
    gathered_by: str | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` and return the result. ``source`` must be unique on ``keys``.

    Every column in ``source`` overwrites the target value, even with null. Columns missing from ``source``
    are unchanged, and existing rows keep their ``id`` and ``created_at``. For inserted and updated rows,
    ``derived_columns`` are then computed from the merged values.
    If ``source`` has an ``is_withdrawn`` column, a row where it is true is a tombstone that deletes its key.

    If ``gathered_by`` is set to a key column without skew, the single shuffle partitions by that column alone, so a
    downstream window over it needs no further shuffle. Keys must be non-null in that case.
    """
    if WITHDRAWN_COLUMN in source.columns and WITHDRAWN_COLUMN not in target.columns:
        flagged = upsert(
            target.withColumn(WITHDRAWN_COLUMN, lit(False)),
            source,
            keys,
            derived_columns,
            gathered_by,
        )
        return flagged.filter(f"{WITHDRAWN_COLUMN} IS NOT TRUE").drop(WITHDRAWN_COLUMN)
    update_columns = [
        name for name in target.columns if name in source.columns and name not in keys
    ]

    def build_merge_expr(name: str) -> str:
        if name not in update_columns:
            return name
        if name in IDENTITY_COLUMNS:
            return f"coalesce({name}, _new.{name}) AS {name}"
        return f"if(_new IS NULL, {name}, _new.{name}) AS {name}"

    updates = source.select(*keys, struct(*update_columns).alias("_new"))
    if gathered_by:
        joined = _full_outer_join_partitioned(gathered_by, target, updates, keys)
    else:
        joined = target.join(updates, list(keys), "full_outer")
    merged = joined.selectExpr(
        *map(build_merge_expr, target.columns), "_new IS NOT NULL AS _touched"
    )
    recomputed = {
        name: when(col("_touched"), expr).otherwise(col(name))
        for name, expr in (derived_columns or {}).items()
    }
    return merged.withColumns(recomputed).drop("_touched")


def _full_outer_join_partitioned(
    partition_column: str, target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Emulate a full outer join with a union and a window, preserving the output partitioning that a join loses."""
    key_window = Window.partitionBy(*keys)
    combined = target.unionByName(updates, allowMissingColumns=True).repartition(
        partition_column
    )
    is_target_row = col("_new").isNull()
    paired = combined.select(
        *target.columns,
        first("_new", ignorenulls=True).over(key_window).alias("_new"),
        (is_target_row == F.max(is_target_row).over(key_window)).alias("_stays"),
    )
    return paired.filter("_stays").drop("_stays")
