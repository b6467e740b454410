"""Look up rows by id, using predicate pushdown for small id sets and a join for large ones."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from airlens.operators.joins import null_safe_join

MAX_LISTED_IDS = 1000


@dataclass(frozen=True)
class IdSet:
    """A set of distinct integer ids, held in the ``id`` column of ``rows``.

    ``listed`` is a copy of the ids on the driver, or ``None`` if there are more than ``MAX_LISTED_IDS``.
    """

    rows: DataFrame
    listed: list[int] | None

    @staticmethod
    def of(rows: DataFrame, column: str = "id") -> "IdSet":
        ids = rows.select(col(column).alias("id")).dropna().distinct()
        collected_ids = [id_value for (id_value,) in ids.take(MAX_LISTED_IDS + 1)]
        return IdSet(
            ids, sorted(collected_ids) if len(collected_ids) <= MAX_LISTED_IDS else None
        )

    def may_hold(self, column: str) -> Column:
        """Return a pushdown predicate that matches every id in the set, with false positives for large sets.

        Parquet checks an IN list against each row group's min/max statistics, dictionary and Bloom filter, and skips
        row groups that cannot match.
        """
        if self.listed is None:
            return col(column).isNotNull()
        return expr(
            f"{column} IN ({', '.join(f'{id_value}L' for id_value in self.listed)})"
            if self.listed
            else "false"
        )

    def mark(self, rows: DataFrame, column: str, flag_column: str) -> DataFrame:
        """Add ``flag_column``, which is true if and only if the value of ``column`` is in the set."""
        if self.listed is not None:
            return rows.withColumn(flag_column, self.may_hold(column))
        return null_safe_join(
            rows,
            self.rows.selectExpr(f"id AS {column}", f"true AS {flag_column}"),
            [column],
            "left",
        )

    def select(self, rows: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` value is in the set."""
        return (
            self.mark(rows.filter(self.may_hold(column)), column, "_is_hit")
            .filter("_is_hit")
            .drop("_is_hit")
        )
