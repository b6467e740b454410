"""Stream landed API responses through the warehouse's raw and gold tables to the dashboard.

Each city and window uses its earliest valid response, which may arrive after a later one has been loaded.
The stream must then retract the rows loaded from the later response. To support this, it tracks the landed
response behind each of its raw responses, all of their items, and the gold rows that those items displaced.

A load reads the day partitions of its own windows and items. It rewrites and exports only those with changed rows.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, count_distinct, lit

from airlens.functions.times import as_utc, utc_day
from airlens.jobs.ledger import record_status, standing_run
from airlens.jobs.rebuild import merge_and_rescore
from airlens.jobs.serving import refresh_dashboard
from airlens.operators import conform
from airlens.operators.history import ATTEMPT_ORDER
from airlens.operators.id_sets import IdSet
from airlens.operators.joins import null_safe_join
from airlens.operators.merge import WITHDRAWN_COLUMN
from airlens.operators.payloads import (
    read_items,
    filter_rejected_items,
    filter_valid_items,
)
from airlens.operators.runs import FAILED, RUNNING, SUCCEEDED
from airlens.operators.selection import keep_max_per_key, keep_min_per_key
from airlens.schemas import (
    GOLD,
    GOLD_KEY,
    LINEAGE_COLUMNS,
    OBSERVATIONS,
    RAW_RESPONSES,
    READING_COLUMNS,
    TableSpec,
)
from airlens.session import checkpoint, write_with_metrics, spread
from airlens.sources.warehouse import Warehouse
from airlens.streaming.base import ChangedDays, Dependent, Maintained, Pool, maintain
from airlens.streaming.responses import select_earliest_responses

# Source name in the run ledger. Everything this stream loads is attributed to a single run.
STREAM_SOURCE = "landing_stream"

_RESPONSE_COLUMNS = {"fetched_at": "timestamp", "response_id": "bigint"}
LANDED_CHOICES = replace(
    RAW_RESPONSES,
    name="landed_choices",
    columns={
        name: RAW_RESPONSES.columns[name]
        for name in ("id", "run_key", *RAW_RESPONSES.key)
    }
    | _RESPONSE_COLUMNS,
)
LANDED_ITEMS = TableSpec(
    "landed_items",
    {
        **{name: GOLD.columns[name] for name in LINEAGE_COLUMNS + READING_COLUMNS},
        **_RESPONSE_COLUMNS,
        "request_end_utc": "timestamp",
        "position": "int",
    },
    key=(*GOLD_KEY, "raw_response_id"),
    day_column="ts",
)
DISPLACED_GOLD = replace(GOLD, name="displaced_gold", bucketed_by=None)


def maintain_dashboard(
    warehouse: Warehouse,
    answers: DataFrame,
    every: str | None = None,
    compression: str = "gzip",
) -> Maintained:
    """Load landed history responses into the raw and gold tables, and export the dashboard to ``dashboard``.

    A response stored by a batch run for the same city and window takes precedence. Among the stream's items for a
    location and hour, the one from the latest response is kept. Each load's counts and any failure are recorded in
    the run ledger. This stream writes to the same tables as the batch jobs, so they must not run concurrently with it.

    ``compression`` is the codec for the exported rows, or ``none``. A day is re-exported whenever a load changes it.
    """
    loader = _MicroBatchLoader(warehouse, compression, after_every_batch=bool(every))
    return maintain(
        answers,
        loader.choices.table,
        loader.take,
        loader.finish,
        every,
        on_failure=loader.fail,
    )


class _MicroBatchLoader:
    def __init__(self, warehouse: Warehouse, compression: str, after_every_batch: bool):
        self.warehouse = warehouse
        self.compression = compression
        self.run = standing_run(warehouse, STREAM_SOURCE)
        self.is_own = col("run_key") == self.run.key
        self.choices = Pool(warehouse.table(LANDED_CHOICES), _keep_earliest_responses)
        self.changed_windows = ChangedDays(self.choices.table)
        self.items = Pool(warehouse.table(LANDED_ITEMS), _deduplicate_items)
        self.displaced = Pool(warehouse.table(DISPLACED_GOLD), _keep_last_updated)
        self.served = Dependent(self.items, self._publish, after_every_batch)

    def take(self, batch: DataFrame, load_id: str) -> None:
        """Ingest a micro-batch, append-only. A replayed batch gets new ids that supersede its first attempt's rows."""
        warehouse = self.warehouse
        raw = self.warehouse.raw_responses
        responses = raw.with_new_ids(
            select_earliest_responses(warehouse, batch, load_id)
        )
        responses = responses.withColumns(
            {"run_key": lit(self.run.key), "created_at": lit(as_utc())}
        )

        passthrough_columns = (
            "run_key",
            "city_id",
            "city",
            "country_code",
            "lat",
            "lon",
            "geo_id",
            "request_end_utc",
        )
        payloads = spread(responses, "id").selectExpr(
            "id AS raw_response_id",
            *passthrough_columns,
            *ATTEMPT_ORDER,
            "payload_json",
        )
        items = checkpoint(read_items(payloads))
        validated = conform.with_validation_error(filter_valid_items(items))
        warehouse.quarantine(filter_rejected_items(items), "payloads", load_id)
        warehouse.quarantine(
            conform.filter_rejected_rows(validated), "landed_items", load_id
        )

        def store_responses() -> None:
            self.changed_windows.add(responses)
            self.choices.add(responses)
            raw.append(responses)

        self.served.add(
            conform.to_gold_types(conform.filter_accepted_rows(validated)),
            then=store_responses,
        )

    def finish(self) -> DataFrame:
        try:
            self.served.refresh()
        except Exception as error:
            self.fail(f"{type(error).__name__}: {error}")
            raise
        return self.warehouse.gold.read()

    def fail(self, message: str) -> None:
        record_status(
            self.warehouse,
            self.run.id,
            FAILED,
            error_message=message,
            finished_at=as_utc(),
        )

    def _publish(self, item_days: Sequence[date]) -> None:
        """Merge changes into gold, delete superseded raw responses and refresh the dashboard.

        Superseded responses are deleted only after the merge, so that a retry can still find their gold rows.
        """
        warehouse = self.warehouse
        raw = self.warehouse.raw_responses
        gold = self.warehouse.gold
        record_status(warehouse, self.run.id, RUNNING)
        window_days = self.changed_windows.read() or []
        selected = self._chosen(window_days)
        superseded = (
            raw.read(window_days).filter(self.is_own).select("id", raw.spec.day_column)
        )
        superseded, (raw_days,) = write_with_metrics(
            superseded.join(selected, "id", "left_anti"),
            checkpoint,
            collect_set(utc_day(raw.spec.day_column)),
        )
        stale_days = (
            gold.days_of(IdSet.of(superseded).select(gold.read(), "raw_response_id"))
            if raw_days
            else []
        )

        changes = merge_and_rescore(
            warehouse, self._gold_changes(sorted({*item_days, *stale_days}))
        )
        raw.overwrite(raw.read(raw_days).join(superseded, "id", "left_anti"), raw_days)
        refresh_dashboard(warehouse, warehouse.folder("dashboard"), self.compression)

        city_count, response_count = selected.agg(
            count_distinct("city_id"), count("*")
        ).first()
        counts = {
            "city_count": city_count,
            "raw_response_count": response_count,
            "gold_row_count": changes.loaded,
        }
        record_status(warehouse, self.run.id, SUCCEEDED, finished_at=as_utc(), **counts)
        self.changed_windows.clear()

    def _chosen(self, window_days: Sequence[date]) -> DataFrame:
        """Return the selected response for each window ending on the given days.

        ``link`` is the ``raw_response_id`` to set on its gold rows. A response that has since been purged or
        archived still supplies rows, but its ``link`` is null.
        """
        stored = self.warehouse.raw_responses.read(window_days)
        stream_only = self.choices.read(window_days).join(
            stored.filter(~self.is_own), [*RAW_RESPONSES.key], "left_anti"
        )
        links = stored.filter(self.is_own).selectExpr("id", "id AS link")
        return checkpoint(stream_only.select("id", "city_id").join(links, "id", "left"))

    def _gold_changes(self, days: Sequence[date]) -> DataFrame:
        """Return the gold changes for the given days: upserts, displaced rows to restore, and deletes."""
        gold = self.warehouse.gold
        join_keys = list(GOLD_KEY)
        items = self.items.table.read(days)
        selected = self._chosen(self.choices.table.days_of(items)).selectExpr(
            "id AS raw_response_id", "link"
        )
        candidates = null_safe_join(items, selected, ["raw_response_id"]).withColumn(
            "raw_response_id", col("link")
        )
        latest = gold.with_new_ids(
            keep_max_per_key(candidates, GOLD_KEY, [*ATTEMPT_ORDER, "city_id"])
        )
        latest = latest.withColumns(
            dict.fromkeys(["created_at", "updated_at"], lit(as_utc()))
        )
        stored = gold.read(days)
        self.displaced.add(
            stored.filter(~self.is_own).join(latest, join_keys, "left_semi")
        )

        loaded = stored.filter(self.is_own).select(*join_keys, "raw_response_id")
        upserts = latest.join(loaded, loaded.columns, "left_anti").withColumn(
            WITHDRAWN_COLUMN, lit(False)
        )
        stale = (
            loaded.select(*join_keys)
            .join(latest, join_keys, "left_anti")
            .join(self.displaced.read(days), join_keys, "left")
        )
        retractions = stale.withColumn(WITHDRAWN_COLUMN, col("run_key").isNull())
        columns = [*OBSERVATIONS.columns, WITHDRAWN_COLUMN]
        return checkpoint(upserts.select(columns).union(retractions.select(columns)))


def _keep_earliest_responses(choices: DataFrame) -> DataFrame:
    """Keep the earliest response per city and window. If it was stored more than once, keep the latest copy."""
    ranked = choices.withColumn("_age", -col("id"))
    return keep_min_per_key(ranked, LANDED_CHOICES.key, [*ATTEMPT_ORDER, "_age"]).drop(
        "_age"
    )


def _deduplicate_items(items: DataFrame) -> DataFrame:
    """Keep the last item per location and hour within each response.

    Repartitions by response because each has few items, and their shared values compress well in the shuffle.
    """
    return keep_max_per_key(
        items.repartition("raw_response_id"), LANDED_ITEMS.key, ["position"]
    )


def _keep_last_updated(gold: DataFrame) -> DataFrame:
    return keep_max_per_key(gold, GOLD_KEY, ["updated_at"])
