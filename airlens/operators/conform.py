"""Validate incoming rows and conform them to the gold table schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr

from airlens.functions.numbers import null_if_out_of_range, null_if_negative
from airlens.operators.selection import keep_max_per_key
from airlens.schemas import (
    COORDINATE_TYPE,
    EXPORT_ORDER,
    GOLD,
    GOLD_KEY,
    MEASURE_TYPE,
    POLLUTANTS,
    SCORE_TYPE,
)

NOT_NULL_COLUMNS = (
    "run_key",
    "city_id",
    "ts",
    "city",
    "country_code",
    "lat",
    "lon",
    "geo_id",
)
REQUIRED_COLUMNS = (*NOT_NULL_COLUMNS, "raw_response_id")

# For each decimal type, the smallest magnitude that exceeds the range allowed on load after half-up rounding.
_OVERFLOW_THRESHOLDS = {
    COORDINATE_TYPE: "999.9999995D",
    MEASURE_TYPE: "99999999.99995D",
    SCORE_TYPE: "99999999.99995D",
}


def require_columns(
    batch: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> None:
    """Raise ``ValueError`` if a required column is missing, even if the batch is empty."""
    missing = [name for name in required if name not in batch.columns]
    if missing:
        raise ValueError(f"The batch lacks required columns: {', '.join(missing)}")


def with_validation_error(batch: DataFrame) -> DataFrame:
    """Add ``problem``: the first column that fails gold table validation, or null if the row is valid.

    A column fails if its value overflows its type, or is null or NaN where a value is required.
    """
    require_columns(batch)
    when_clauses = []
    for name, data_type in GOLD.columns.items():
        if name not in batch.columns:
            continue
        is_decimal = data_type in _OVERFLOW_THRESHOLDS
        value = f"nanvl(double({name}), NULL)" if is_decimal else name
        if name in NOT_NULL_COLUMNS:
            when_clauses.append(f"WHEN {value} IS NULL THEN '{name}'")
        if is_decimal:
            when_clauses.append(
                f"WHEN abs({value}) >= {_OVERFLOW_THRESHOLDS[data_type]} THEN '{name}'"
            )
    return batch.withColumn("problem", expr(f"CASE {' '.join(when_clauses)} END"))


def filter_accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the rows from :func:`with_validation_error` that passed validation."""
    return validated.filter("problem IS NULL").drop("problem")


def filter_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows from :func:`with_validation_error` that failed validation."""
    return validated.filter("problem IS NOT NULL")


def to_gold_types(batch: DataFrame) -> DataFrame:
    """Cast to the gold table's types, rounding decimals half-up; NaN and out-of-range values become null."""
    return batch.selectExpr(
        *[
            (
                f"try_cast({name} AS {GOLD.columns[name]}) AS {name}"
                if name in GOLD.columns
                else name
            )
            for name in batch.columns
        ]
    )


def to_export_types(batch: DataFrame) -> DataFrame:
    """Round like :func:`to_gold_types`, but return doubles so that values too large for gold are preserved."""
    decimals = {
        name: dtype
        for name, dtype in GOLD.columns.items()
        if dtype in _OVERFLOW_THRESHOLDS and name in batch.columns
    }
    round_template = "coalesce(double(try_cast({0} AS {1})), nanvl(double({0}), NULL))"
    return batch.withColumns(
        {
            name: expr(round_template.format(name, dtype))
            for name, dtype in decimals.items()
        }
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, reversing the decimal casts of :func:`to_gold_types`."""
    decimals = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns({name: expr(f"double({name})") for name in decimals})


def nullify_failed_readings(
    df: DataFrame, pollutants: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Cast pollutants to double and replace negative values, which mark failed readings, with null."""
    return df.withColumns(
        {name: null_if_negative(f"double({name})") for name in pollutants}
    )


def clean_exports(exports: DataFrame) -> DataFrame:
    """Drop exported rows with a null ``geo_id`` or ``ts``, and set NaN or out-of-range pollutants to null."""
    cleaned = {
        name: null_if_out_of_range(name)
        for name in POLLUTANTS
        if name in exports.columns
    }
    return exports.filter("geo_id IS NOT NULL AND ts IS NOT NULL").withColumns(cleaned)


def current_exports(exports: DataFrame) -> DataFrame:
    """Return the latest full row per location and hour, by export order rather than arrival order."""
    return keep_max_per_key(exports, GOLD_KEY, EXPORT_ORDER)


def get_current_exports_with_version_count(exports: DataFrame) -> DataFrame:
    """Return :func:`current_exports` with ``versions``: the count of distinct exported rows per location and hour."""
    versions = count_distinct("row_id").alias("versions")
    return keep_max_per_key(exports, GOLD_KEY, EXPORT_ORDER, versions).select(
        *exports.columns, "versions"
    )
