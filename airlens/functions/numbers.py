"""Rounding and validation expressions for numeric columns."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from airlens.schemas import COORDINATE_TYPE

# The smallest magnitudes that overflow the gold table's decimal types.
COORDINATE_LIMIT = 1e3
MEASURE_LIMIT = 1e8

# Multiplying by 2^27 + 1 splits a double into two halves whose products are exact (Dekker, 1971).
_VELTKAMP_FACTOR = 2**27 + 1


def null_if_negative(col_name: str) -> Column:
    """Replace negative values with null. The provider uses a negative sentinel for failed readings."""
    return expr(f"CASE WHEN {col_name} >= 0 THEN {col_name} END")


def null_if_out_of_range(col_name: str) -> Column:
    """Replace NaN and values too large for the gold table with null."""
    return expr(f"CASE WHEN abs({col_name}) < {MEASURE_LIMIT}D THEN {col_name} END")


def null_if_not_finite(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"CASE WHEN abs({col_name}) < double('inf') THEN {col_name} END")


def round_coordinate(col_name: str) -> Column:
    """Round degrees half-up to six decimals, returning null if they do not fit the coordinate type."""
    return expr(f"try_cast({col_name} AS {COORDINATE_TYPE})")


def fixed_point_sql(col_name: str) -> str:
    """Return SQL that converts a measure to whole ten-thousandths, which sum exactly and quickly as doubles."""
    return f"rint(double({col_name}) * 1e4D)"


def exact_mean(col_name: str, window: WindowSpec | None = None) -> Column:
    """Compute the mean of the values' decimal representations, rounded half-up to four decimals.

    A floating-point mean can fall on the wrong side of a rounding tie. To avoid this, each value is split into
    its :func:`fixed_point_sql` value and a six-digit remainder, so that only whole numbers are summed.
    """
    fixed_point = fixed_point_sql(col_name)
    remainder = f"if({fixed_point} / 1e4D = double({col_name}), 0D, rint((double({col_name}) * 1e4D - {fixed_point}) * 1e6D))"
    aggregates = [F.sum(expr(fixed_point)), F.sum(expr(remainder)), F.count(col_name)]
    fixed_point_sum, remainder_sum, count = (
        aggregates if window is None else [agg.over(window) for agg in aggregates]
    )
    return F.round((fixed_point_sum + remainder_sum / 1e6) / count) / 1e4


def round_binary(col_name: str, digits: int) -> Column:
    """Round a double half to even using its exact binary value, matching Python's ``round``.

    Spark's ``round`` and ``bround`` use the shortest decimal representation instead, so they treat 1.0005 as a
    tie even though the double is slightly smaller. When the scaled value is exactly halfway, the sign of
    the multiplication's rounding error determines the rounding direction.
    """
    value = f"double({col_name})"
    scale = f"{10**digits}D"
    scaled = f"({value} * {scale})"
    high = (
        f"({value} * {_VELTKAMP_FACTOR}D - ({value} * {_VELTKAMP_FACTOR}D - {value}))"
    )
    error = f"(({high} * {scale} - {scaled}) + ({value} - {high}) * {scale})"
    is_tie = f"abs({scaled} - rint({scaled})) = 0.5D"
    return expr(
        f"rint(if({is_tie}, {scaled} + signum({error}) * 0.25D, {scaled})) / {scale}"
    )
