"""Skew-tolerant joins against a lookup table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, pmod, xxhash64

from airlens.session import get_shuffle_partitions


def null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality.

    Spark broadcasts ``lookup`` if it is small enough. Otherwise each side gets its own shuffle, which
    adaptive query execution (AQE) needs to split a skewed partition. A plain equi-join would reuse the
    partitioning of an aggregated side, preventing that split.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def left_join_nullable_key(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join on ``key``. Null keys bypass the join, since they never match and would all go to one partition."""
    joined = null_safe_join(rows.filter(col(key).isNotNull()), lookup, [key], "left")
    return joined.unionByName(rows.filter(col(key).isNull()), allowMissingColumns=True)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner join on salted keys, for a ``lookup`` table with wide rows.

    AQE does not detect skew when many narrow ``rows`` share a key, yet a single task would produce all
    of that key's output. Salting on ``salt_by`` spreads those rows across partitions, and each lookup
    row is replicated only for the salt values that occur with its key.
    """
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(salt_by), get_shuffle_partitions(rows.sparkSession))
    )
    replicated_lookup = lookup.join(
        salted.select(*keys, "_salt").distinct(), list(keys)
    )
    return salted.join(replicated_lookup, [*keys, "_salt"]).drop("_salt")
