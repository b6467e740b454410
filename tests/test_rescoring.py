"""Tests for incremental merging and rescoring, which precede the dashboard export."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import expr
from airlens.jobs.load import merge_exports
from airlens.jobs.rebuild import MergeChanges, merge_and_rescore
from airlens.operators.conform import to_gold_types
from airlens.operators.merge import WITHDRAWN_COLUMN
from airlens.operators.transform import score
from airlens.schemas import PURGE_REQUESTS
from tests.support import (
    assert_same_rows,
    day,
    exports,
    hour,
    observations,
    rewritten_days,
    table,
    values,
)


def load(warehouse, hours, **overrides) -> MergeChanges:
    rows = [{"ts": hour(offset), "pm2_5": offset % 7, **overrides} for offset in hours]
    return merge_exports(
        warehouse, exports(warehouse.spark, *rows), rescore=True
    ).changes


def assert_fully_scored(warehouse) -> None:
    assert_same_rows(warehouse.gold.read(), to_gold_types(score(warehouse.gold.read())))


def test_rescore_spans_time_gaps_and_rewrites_only_affected_partitions(warehouse):
    load(warehouse, range(0, 24 * 12, 12), geo_id="steady")
    load(warehouse, [0, *range(24 * 5, 24 * 5 + 22), 24 * 9, 24 * 11])
    with rewritten_days(warehouse.gold.path) as rewritten:
        assert load(warehouse, [30], pm2_5=99).rescored == 23
    assert rewritten == [day(1), day(5), day(9)]
    assert_fully_scored(warehouse)


def test_random_upserts_and_deletes_match_full_rescore(spark, warehouse, either_layout):
    rng, expected = random.Random(3), {}
    for batch_size in (250, 6, 6):
        keys = {
            (rng.choice("aaaabbc"), hour(rng.randrange(24 * 8 * 2) / 2))
            for _ in range(batch_size)
        }
        upserts = {key: rng.choice([None, 1.5, 7, 30.0001]) for key in sorted(keys)}
        deletes = dict.fromkeys(rng.sample(sorted(expected), min(len(expected), 3)), -1)
        rows = [
            {"geo_id": geo_id, "ts": ts, "pm2_5": level}
            for (geo_id, ts), level in (upserts | deletes).items()
        ]
        changes = merge_and_rescore(
            warehouse,
            observations(spark, rows).withColumn(WITHDRAWN_COLUMN, expr("pm2_5 < 0")),
        )
        expected = {
            key: level
            for key, level in (expected | upserts).items()
            if key not in deletes
        }
        assert changes.withdrawn == len(deletes) and values(
            warehouse.gold.read(), "geo_id", "ts"
        ) == sorted(expected)
        assert_fully_scored(warehouse)
