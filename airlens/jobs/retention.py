"""Retention and table maintenance: on-demand purges, archiving of old payloads, and compaction."""

import operator
import re
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, sha2, unix_micros, when

from airlens.functions.times import DEFAULT_HISTORY_HOURS, utc_day
from airlens.jobs.location_days import refresh_location_days
from airlens.jobs.rebuild import REPLAYED_GOLD
from airlens.operators.id_sets import IdSet
from airlens.operators.selection import union_all
from airlens.schemas import DAY_PARTITION_COLUMN, RAW_RESPONSES
from airlens.session import checkpoint
from airlens.sources.files import Location
from airlens.sources.tables import ParquetTable
from airlens.sources.warehouse import Warehouse
from airlens.streaming.responses import (
    STREAMED_GOLD,
    STREAMED_RESPONSES,
    streamed_gold,
    streamed_responses,
)
from airlens.streaming.serving import DISPLACED_GOLD, LANDED_CHOICES, LANDED_ITEMS

RAW_ARCHIVE = replace(
    RAW_RESPONSES,
    name="raw_archive",
    columns={**RAW_RESPONSES.columns, "payload_sha256": "string"},
    day_column="fetched_at",
)
# All files from one Spark write have the same UUID in their names.
_WRITE_ID = re.compile(r"part-\d+-([0-9a-f-]{36})")


def purge(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Delete the requested cities, runs and responses, cascading to dependent rows, including archived ones.

    Deleting a response only nulls the reference to it in gold. Returns one row per change, with
    ``table_name``, ``id`` and ``action`` (``deleted`` or ``unlinked``). Copies of raw and gold rows created
    by streams, replays, summaries and interrupted writes are also purged, but not reported.

    Small id sets are applied as filters, which skip row groups that contain no matching id.
    """
    archive = warehouse.table(RAW_ARCHIVE)
    city_rule = _PurgeRule({"id": IdSet.of(requests, "city_id")})
    run_rule = _PurgeRule({"id": IdSet.of(requests, "run_key")})
    city_changes_df = city_rule.changes(warehouse.cities)
    run_changes_df = run_rule.changes(warehouse.runs)
    parent_ids = {
        "city_id": IdSet.of(city_changes_df),
        "run_key": IdSet.of(run_changes_df),
    }
    response_rule = _PurgeRule(
        {"id": IdSet.of(requests, "raw_response_id"), **parent_ids}
    )
    response_changes_df = response_rule.changes(warehouse.raw_responses)
    gold_rule = _PurgeRule(
        parent_ids, unlink={"raw_response_id": IdSet.of(response_changes_df)}
    )
    city_cascade_rule = _PurgeRule({"city_id": parent_ids["city_id"]})

    # Compact first, or deleting a row would make the version it superseded visible again.
    for streamed_table in (streamed_gold(warehouse), streamed_responses(warehouse)):
        streamed_table.fold()
    derived_table_rules = [
        *((spec, gold_rule) for spec in (STREAMED_GOLD, REPLAYED_GOLD, DISPLACED_GOLD)),
        *((spec, _PurgeRule(parent_ids)) for spec in (LANDED_ITEMS, LANDED_CHOICES)),
        (STREAMED_RESPONSES, city_cascade_rule),
    ]
    for table, rule in (
        (warehouse.table(spec), rule) for spec, rule in derived_table_rules
    ):
        if table.exists():
            rule.apply(table, rule.changes(table))

    # Purge dependent rows first, so that a rerun after an interruption can still find their parents.
    steps = [
        (warehouse.gold, gold_rule, gold_rule.changes(warehouse.gold)),
        (
            warehouse.geocoding_cache,
            city_cascade_rule,
            city_cascade_rule.changes(warehouse.geocoding_cache),
        ),
        (archive, response_rule, response_rule.changes(archive)),
        (warehouse.raw_responses, response_rule, response_changes_df),
        (warehouse.runs, run_rule, run_changes_df),
        (warehouse.cities, city_rule, city_changes_df),
    ]
    for table, rule, changes_df in steps:
        rule.apply(table, changes_df)
    refresh_location_days(warehouse)
    return union_all(
        changes_df.selectExpr(f"'{table.spec.name}' AS table_name", "id", "action")
        for table, _, changes_df in steps
    )


@dataclass(frozen=True)
class _PurgeRule:
    """Ids to match per column: a ``delete`` match removes the row, and an ``unlink`` match sets the column to null."""

    delete: dict[str, IdSet]
    unlink: dict[str, IdSet] = field(default_factory=dict)

    def changes(self, table: ParquetTable) -> DataFrame:
        """Return the ``action`` for each matching row, with its id and timestamp if the table has those columns."""
        output_cols = [
            name for name in ("id", table.spec.day_column) if name in table.spec.columns
        ]
        filters = (
            ids.may_hold(column) for column, ids in (self.delete | self.unlink).items()
        )
        candidates_df = table.read().filter(reduce(operator.or_, filters))
        return checkpoint(
            self._with_action(candidates_df)
            .select(*output_cols, "action")
            .filter("action IS NOT NULL")
        )

    def apply(self, table: ParquetTable, changes: DataFrame) -> None:
        """Rewrite the day partitions affected by ``changes``, and purge any data left by interrupted writes."""
        for leftover in table.leftovers():
            self.apply(leftover, self.changes(leftover))
        days = table.days_of(changes)
        unlink_exprs = {
            column: expr(f"if(action IS NULL, {column}, NULL)")
            for column in self.unlink
        }
        flagged_df = self._with_action(table.read(days)).withColumns(unlink_exprs)
        table.overwrite(flagged_df.filter("action IS DISTINCT FROM 'deleted'"), days)

    def _with_action(self, rows: DataFrame) -> DataFrame:
        action_sql = "CASE"
        for action, ids_by_column in (
            ("deleted", self.delete),
            ("unlinked", self.unlink),
        ):
            for column, ids in ids_by_column.items():
                rows = ids.mark(rows, column, f"{column}_goes")
                action_sql += f" WHEN {column}_goes THEN '{action}'"
        return rows.withColumn("action", expr(f"{action_sql} END"))


def archive_responses(
    warehouse: Warehouse,
    retention_period: timedelta = timedelta(hours=DEFAULT_HISTORY_HOURS),
) -> DataFrame:
    """Move old responses that no gold row references into ``raw_archive``, adding a checksum to each.

    Age is measured from the latest response. The archive is written first and skips ids it already has, so
    an interruption causes no data loss or duplicates. Returns each live response's ``id``, ``action``
    (``archived`` or ``kept``), ``fetch_day`` and ``gold_rows``.
    """
    live_table = warehouse.raw_responses
    archive = warehouse.table(RAW_ARCHIVE)
    responses_df = live_table.read()
    cutoff = responses_df.selectExpr(
        f"max(unix_micros(fetched_at)) - {retention_period // timedelta(microseconds=1)}"
    ).scalar()
    references_df = warehouse.gold.read().filter("raw_response_id IS NOT NULL")
    reference_counts_df = references_df.groupBy(col("raw_response_id").alias("id")).agg(
        count("*").alias("gold_rows")
    )
    with_counts_df = (
        responses_df.select("id", "fetched_at", "request_end_utc")
        .join(reference_counts_df, "id", "left")
        .fillna(0)
    )
    should_archive = (unix_micros("fetched_at") < cutoff) & (col("gold_rows") == 0)
    actions_df = checkpoint(
        with_counts_df.withColumn(
            "action", when(should_archive, "archived").otherwise("kept")
        )
    )

    expired_df = actions_df.filter("action = 'archived'")
    affected_days = live_table.days_of(expired_df)
    unarchived_df = expired_df.join(
        archive.read(archive.days_of(expired_df)), "id", "left_anti"
    )
    to_archive_df = live_table.read(affected_days).join(
        unarchived_df, "id", "left_semi"
    )
    archive.append(
        to_archive_df.withColumn("payload_sha256", sha2("payload_json", 256))
    )
    live_table.overwrite(
        live_table.read(affected_days).join(expired_df, "id", "left_anti"),
        affected_days,
    )
    return actions_df.select(
        "id", "action", utc_day("fetched_at").alias("fetch_day"), "gold_rows"
    )


def compact(warehouse: Warehouse) -> None:
    """Compact the small files that runs append to the run history tables, the dimension tables and gold.

    For gold, only day partitions containing files from multiple writes are read and rewritten.
    """
    for table in (
        warehouse.cities,
        warehouse.geocoding_cache,
        warehouse.runs,
        warehouse.run_events,
    ):
        table.overwrite(table.read().hint("rebalance", table.spec.id_column))
    gold = warehouse.gold
    gold_dir = Location.at(warehouse.spark, warehouse.gold.path)
    partition_listings = (
        (day, " ".join((gold_dir / f"{DAY_PARTITION_COLUMN}={day}").names()))
        for day in gold.stored_days()
    )
    days_to_compact = [
        day
        for day, file_names in partition_listings
        if len(set(_WRITE_ID.findall(file_names))) > 1
    ]
    gold.overwrite(gold.read(days_to_compact), days_to_compact)
