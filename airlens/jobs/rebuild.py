"""Full and incremental rebuilds of the gold table, from raw payloads or from its existing measures."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from airlens.functions.scoring import RISK_WEIGHTS
from airlens.functions.text import geo_id
from airlens.functions.times import utc_day
from airlens.jobs.location_days import location_days
from airlens.operators.conform import to_gold_types
from airlens.operators.dashboard import get_recent_rows
from airlens.operators.geocoding import deduplicate_cache
from airlens.operators.joins import null_safe_join
from airlens.operators.rescoring import CHANGES, days_in_reach, scored_changes
from airlens.operators.runs import SUCCEEDED, with_state
from airlens.operators.selection import keep_max_per_key
from airlens.operators.series import TIME_BUCKET_COLUMN, with_time_bucket
from airlens.operators.transform import (
    ROLLING_ROWS,
    build_gold,
    enrich_responses,
    score,
)
from airlens.schemas import DAY_PARTITION_COLUMN, GOLD_KEY, SCORED_ROWS
from airlens.session import checkpoint, write_with_metrics, spread, written_out
from airlens.sources.warehouse import Warehouse

REPLAYED_GOLD = replace(SCORED_ROWS, name="replayed_gold")


class MergeChanges(NamedTuple):
    """A merge's row counts by change type, and the ``days`` that had changes other than reloads."""

    inserted: int = 0
    corrected: int = 0
    rescored: int = 0
    reloaded: int = 0
    withdrawn: int = 0
    days: Sequence[date] = ()

    @property
    def loaded(self) -> int:
        """The number of rows written with new values or new lineage."""
        return self.inserted + self.corrected + self.rescored + self.reloaded


def replay_runs(warehouse: Warehouse) -> DataFrame:
    """Rebuild gold from the payloads of all successful runs, into the table ``replayed_gold``.

    The result is the same as loading the runs sequentially, but all are transformed at once. Each run is
    treated as a separate batch, then the row from the latest-started run is kept for each location and hour.
    """
    runs_df = with_state(warehouse.runs.read(), warehouse.run_events.read())
    successful_runs_df = runs_df.filter(f"status = '{SUCCEEDED}'").selectExpr(
        "id AS run_key", "started_at"
    )
    raw_df = spread(warehouse.raw_responses.read(), "id")
    responses_df = null_safe_join(
        enrich_responses(raw_df, warehouse.cities.read()),
        successful_runs_df,
        ["run_key"],
    )
    batches = build_gold(responses_df, per=["run_key"])
    warehouse.quarantine(batches.rejects, "payloads", "replay")
    table = warehouse.table(REPLAYED_GOLD)
    table.overwrite(keep_max_per_key(batches.rows, GOLD_KEY, ["started_at", "run_key"]))
    return table.read()


def rescore_gold(
    warehouse: Warehouse,
    since: date | None = None,
    weights: Mapping[str, float] = RISK_WEIGHTS,
) -> None:
    """Recompute derived columns from the full history, for all rows or those on or after the UTC date ``since``.

    A run's rolling mean covers only that run's rows, so overlapping runs leave means over truncated windows,
    and merged exports carry no scores at all. Partitions before ``since`` are not rewritten; they only supply
    each location's latest readings as lookback for the rolling means.
    """
    gold = warehouse.gold
    if since is None:
        # Skip hot key detection when the series fit in their buckets.
        gold.rewrite_series(
            lambda df, partition_cols: to_gold_types(
                score(
                    df, partition_cols, weights, largest=0 if partition_cols else None
                )
            )
        )
        return
    stored_days = gold.stored_days()
    earlier_days = [day for day in stored_days if day < since]
    target_days = [day for day in stored_days if day >= since]
    lookback_df = get_recent_rows(
        gold.read(earlier_days).select(*GOLD_KEY, "pm2_5"), ROLLING_ROWS - 1
    ).drop("position")
    target_df = gold.read(target_days).withColumn("is_due", lit(True))
    scored_df = score(
        target_df.unionByName(checkpoint(lookback_df), allowMissingColumns=True),
        weights=weights,
    )
    gold.overwrite(to_gold_types(scored_df.filter("is_due")), target_days)


def merge_and_rescore(warehouse: Warehouse, incoming_df: DataFrame) -> MergeChanges:
    """Upsert materialized rows that have gold's types, rescoring them and the rows whose rolling means they affect.

    Scores that were consistent with the full history remain so. Only day partitions within 23 rows of an incoming key
    are read, and only those with a changed row are rewritten, in a single write. Rows that only append to their series
    cause no rewrite. The only other cost is one narrow scan of the :func:`location_days` summaries.
    """
    gold, day = warehouse.gold, utc_day("ts")
    scan_range_df = days_in_reach(incoming_df, location_days(warehouse))
    scan_range_df, (days_to_read, max_location_rows) = write_with_metrics(
        scan_range_df,
        written_out,
        collect_set(DAY_PARTITION_COLUMN),
        F.max("location_rows"),
    )
    if not days_to_read:
        return MergeChanges()
    changes_df, (days_to_write, changed_days, *counts) = write_with_metrics(
        scored_changes(
            gold.read(sorted(days_to_read)),
            incoming_df,
            scan_range_df,
            max_location_rows,
        ),
        checkpoint,
        collect_set(day),
        collect_set(when(col("change") != "reloaded", day)),
        *(count_if(col("change") == change_type) for change_type in CHANGES),
    )
    result = MergeChanges(*counts, days=sorted(changed_days))
    gold.upsert(
        changes_df, sorted(days_to_write), all_new=result.inserted == sum(counts)
    )
    return result


def rekey_locations(warehouse: Warehouse) -> DataFrame:
    """Rekey each city's history to its current name and coordinates, then rescore the combined series.

    Rows that then share a location and hour are deduplicated to the most recently updated. Returns the ``id`` and key
    of each row that was rekeyed or replaced duplicates, with its ``previous_geo_id`` and ``merged_rows`` count.
    """
    cities_df = warehouse.cities.read().selectExpr(
        "id AS city_id", "city", "country_code"
    )
    locations_df = cities_df.join(
        deduplicate_cache(warehouse.geocoding_cache.read()), "city_id"
    ).withColumn("geo_id", geo_id())
    location_cols = ("city", "country_code", "lat", "lon", "geo_id")
    current_locations_df = locations_df.select(
        "city_id", struct(*location_cols).alias("now")
    )
    joined_df = null_safe_join(
        warehouse.gold.read(), current_locations_df, ["city_id"], "left"
    )
    update_exprs = {
        name: expr(f"coalesce(now.{name}, {name})") for name in location_cols
    }
    rekeyed_df = joined_df.withColumns(
        {
            **update_exprs,
            "previous_geo_id": expr("if(now.geo_id <> geo_id, geo_id, NULL)"),
        }
    )
    merged_row_count = count("*").alias("merged_rows")
    bucketed_df = with_time_bucket(rekeyed_df.drop("now")).repartition(
        TIME_BUCKET_COLUMN
    )
    deduplicated_df = keep_max_per_key(
        bucketed_df,
        [TIME_BUCKET_COLUMN, *GOLD_KEY],
        ["updated_at", "id"],
        merged_row_count,
    )
    materialized_df = written_out(deduplicated_df.drop(TIME_BUCKET_COLUMN))
    warehouse.gold.overwrite(to_gold_types(score(materialized_df)))
    changed_df = materialized_df.filter(
        "previous_geo_id IS NOT NULL OR merged_rows > 1"
    )
    return changed_df.select("id", *GOLD_KEY, "previous_geo_id", "merged_rows")
