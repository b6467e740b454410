"""Maintain the run ledger from a stream of status events."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.operators.joins import null_safe_join
from airlens.operators.runs import OPTIONAL_FIELDS, aggregate_run_events
from airlens.schemas import RUN_STATUS_EVENTS, TableSpec
from airlens.sources.warehouse import Warehouse
from airlens.streaming.base import Maintained, Pool, maintain_figures

# Both tables are partitioned by run start date, so all events for a run share a partition.
SEEN_EVENTS = TableSpec(
    "seen_run_events",
    {**RUN_STATUS_EVENTS.columns, "started_at": "timestamp"},
    ("seq",),
    day_column="started_at",
)
STREAMED_LEDGER = TableSpec(
    "streamed_ledger",
    {
        "run_id": "string",
        "updates": "bigint",
        "last_seq": "bigint",
        **{
            name: RUN_STATUS_EVENTS.columns[name]
            for name in ("status", *OPTIONAL_FIELDS)
        },
        "started_at": "timestamp",
    },
    key=("run_id",),
    day_column="started_at",
)


def maintain_ledger(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> Maintained:
    """Maintain ``streamed_ledger`` from events that may be duplicated or out of order.

    Runs are registered before they emit events, so events for unknown runs are ignored.
    """
    state = Pool(warehouse.table(SEEN_EVENTS), DataFrame.distinct)
    ledger_table = warehouse.table(STREAMED_LEDGER)

    def prepare_batch(batch_df: DataFrame, _load_id: str) -> DataFrame:
        run_starts_df = (
            warehouse.runs.read()
            .groupBy("run_id")
            .agg(F.min("started_at").alias("started_at"))
        )
        return null_safe_join(batch_df, run_starts_df, ["run_id"])

    def rebuild_partitions(days: Sequence[date]) -> None:
        ledger_table.overwrite(
            aggregate_run_events(state.read(days), "started_at"), days
        )

    return maintain_figures(
        events, prepare_batch, state, ledger_table, rebuild_partitions, every
    )
