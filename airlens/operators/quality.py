"""Data quality reports for constraints that a database would enforce but Parquet does not."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from airlens.functions.numbers import COORDINATE_LIMIT, MEASURE_LIMIT
from airlens.operators.conform import NOT_NULL_COLUMNS, current_exports, clean_exports
from airlens.operators.joins import left_join_nullable_key
from airlens.operators.payloads import read_items, filter_valid_items
from airlens.operators.runs import SUCCEEDED, with_state
from airlens.operators.selection import keep_max_per_key, union_all
from airlens.schemas import (
    COORDINATE_TYPE,
    EXPORT_ORDER,
    GOLD,
    GOLD_KEY,
    MEASURE_TYPE,
    MEASURES,
    POLLUTANTS,
    RAW_RESPONSES,
    RUN_COUNTS,
)
from airlens.session import checkpoint, spread

_LIMITS = {COORDINATE_TYPE: COORDINATE_LIMIT, MEASURE_TYPE: MEASURE_LIMIT}


def check_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row report of uniqueness violations on ``keys``. Nulls are treated as equal."""
    return (
        rows.groupBy(*keys)
        .agg(count("*").alias("held"))
        .selectExpr(
            "coalesce(sum(held), 0) AS row_count",
            "count_if(held > 1) AS duplicate_keys",
            "coalesce(sum(held - 1), 0) AS surplus_rows",
            "coalesce(max(held), 0) AS max_rows_per_key",
        )
    )


def check_reference(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return a one-row report of orphaned foreign keys. Child rows are aggregated by key before the join."""
    key_counts = (
        child.filter(f"{foreign_key} IS NOT NULL")
        .groupBy(col(foreign_key).alias("value"))
        .count()
    )
    parent_keys = parent.selectExpr(
        f"{parent_column} AS value", "true AS is_known"
    ).distinct()
    return key_counts.join(parent_keys, "value", "left").selectExpr(
        "coalesce(sum(count), 0) AS checked_rows",
        "coalesce(sum(count) FILTER (WHERE is_known IS NULL), 0) AS orphan_rows",
        "count_if(is_known IS NULL) AS orphan_keys",
    )


def check_columns(batch: DataFrame) -> DataFrame:
    """Count nulls, NaNs and out-of-range values for each gold column in the batch, in a single scan."""
    gold_columns = [name for name in batch.columns if name in GOLD.columns]

    def build_count_exprs(name: str) -> str:
        limit = _LIMITS.get(GOLD.columns[name])
        nan_count = f"count_if(isnan({name}))" if limit else "0L"
        out_of_range_count = (
            f"count_if(abs({name}) >= {limit}D AND NOT isnan({name}))"
            if limit
            else "0L"
        )
        return f"'{name}', {name in NOT_NULL_COLUMNS}, count_if({name} IS NULL), {nan_count}, {out_of_range_count}"

    report_columns = "column_name, required, null_rows, nan_rows, out_of_range_rows"
    report = batch.selectExpr(
        f"stack({len(gold_columns)}, {', '.join(map(build_count_exprs, gold_columns))}) AS ({report_columns})"
    )
    return report.withColumn(
        "violations", expr("out_of_range_rows + if(required, null_rows + nan_rows, 0)")
    )


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``."""
    return union_all(
        rows.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, rows in tables.items()
    )


def reconcile(exports: DataFrame, gold: DataFrame) -> DataFrame:
    """Count, per location, the hourly rows that match, differ, or exist only in gold or only in the exports."""
    latest_exports = current_exports(
        clean_exports(exports.select(*GOLD_KEY, *EXPORT_ORDER, *MEASURES))
    )
    # Use one more digit of precision than gold's type, since a value just below its limit can round up and overflow.
    measures = expr(
        f"struct(aqi, {', '.join(f'CAST({name} AS decimal(13,4))' for name in POLLUTANTS)})"
    )
    exported = latest_exports.select(*GOLD_KEY, measures.alias("exported"))
    stored = gold.select(*GOLD_KEY, measures.alias("stored"))
    agg_exprs = [
        "count_if(exported IS NULL) AS only_stored",
        "count_if(stored IS NULL) AS only_exported",
        "count_if(stored = exported) AS equal_rows",
        "count_if(stored <> exported) AS different_rows",
        "min(ts) FILTER (WHERE stored <> exported) AS first_different_ts",
    ]
    return (
        stored.join(exported, list(GOLD_KEY), "full_outer")
        .groupBy("geo_id")
        .agg(*map(expr, agg_exprs))
    )


def audit_lineage(gold: DataFrame, raw_responses: DataFrame) -> DataFrame:
    """Check each gold row against the response it references and the latest response containing its hour.

    ``status`` is ``unlinked``, ``dangling``, ``no_item``, ``verified`` or ``different``. A row is ``outdated`` if
    the latest response was fetched after the row was last loaded and has different values.
    """
    # A value that overflows gold's decimal type becomes (null, true), so it never equals a stored value.
    cast_exprs = (
        f"try_cast({name} AS {MEASURE_TYPE}), {name} IS NOT NULL" for name in POLLUTANTS
    )
    measures = expr(f"struct(aqi, {', '.join(cast_exprs)})").alias("measures")
    payloads = spread(
        raw_responses.selectExpr("id", "geo_id", "fetched_at", "payload_json"), "id"
    )
    items = filter_valid_items(read_items(payloads)).select(
        *GOLD_KEY, "id", "fetched_at", "position", measures
    )
    items = checkpoint(keep_max_per_key(items, [*GOLD_KEY, "id"], ["position"]))
    source_items = items.selectExpr(
        *GOLD_KEY, "id AS raw_response_id", "measures AS named"
    )
    latest_items = keep_max_per_key(items, GOLD_KEY, ["fetched_at", "id"])
    latest_items = latest_items.selectExpr(
        *GOLD_KEY, "id AS newest_response_id", "fetched_at", "measures AS newest"
    )

    stored_ids = raw_responses.selectExpr("id AS raw_response_id", "true AS is_stored")
    gold_rows = gold.select(*GOLD_KEY, "raw_response_id", "updated_at", measures)
    gold_rows = left_join_nullable_key(gold_rows, stored_ids, "raw_response_id")
    status_sql = """CASE WHEN raw_response_id IS NULL THEN 'unlinked'
                     WHEN is_stored IS NULL THEN 'dangling'
                     WHEN named IS NULL THEN 'no_item'
                     WHEN named = measures THEN 'verified'
                     ELSE 'different' END AS status"""
    outdated_sql = (
        "coalesce(fetched_at > updated_at AND newest <> measures, false) AS outdated"
    )
    joined = gold_rows.join(source_items, [*GOLD_KEY, "raw_response_id"], "left").join(
        latest_items, list(GOLD_KEY), "left"
    )
    return joined.selectExpr(
        *GOLD_KEY, "raw_response_id", status_sql, "newest_response_id", outdated_sql
    )


def verify_cutover(
    cities: DataFrame,
    runs: DataFrame,
    events: DataFrame,
    raw_responses: DataFrame,
    gold: DataFrame,
) -> DataFrame:
    """Run the cutover checks: tables are populated, the latest run succeeded and reruns left no duplicates."""
    reported_counts_sql = " + ".join(f"int({name} IS NOT NULL)" for name in RUN_COUNTS)

    def build_latest_run_expr(metric: str) -> str:
        return f"coalesce(max_by({metric}, struct(started_at, run_id)), 0)"

    def evaluate_checks(rows: DataFrame, **rules: tuple[str, str]) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', bigint({metric}), {metric} {condition}"
            for name, (metric, condition) in rules.items()
        )
        return rows.selectExpr(
            f"stack({len(rules)}, {stack_args}) AS (check_name, value, passed)"
        )

    non_empty = ("row_count", "> 0")
    unique = ("surplus_rows", "= 0")
    return union_all(
        [
            evaluate_checks(
                cities,
                city_rows=("count(*)", "> 0"),
                active_cities=("count_if(is_active)", "> 0"),
            ),
            evaluate_checks(
                with_state(runs, events),
                succeeded_runs=(f"count_if(status = '{SUCCEEDED}')", "> 0"),
                latest_run_succeeded=(
                    build_latest_run_expr(f"int(status = '{SUCCEEDED}')"),
                    "= 1",
                ),
                latest_run_counts=(
                    build_latest_run_expr(reported_counts_sql),
                    f"= {len(RUN_COUNTS)}",
                ),
            ),
            evaluate_checks(
                check_key(raw_responses, RAW_RESPONSES.key),
                raw_rows=non_empty,
                raw_duplicates=unique,
            ),
            evaluate_checks(
                check_key(gold, GOLD_KEY), gold_rows=non_empty, gold_duplicates=unique
            ),
        ]
    )
