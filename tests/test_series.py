"""Tests comparing window computations with plain Python references, with and without hot-key slicing."""

import itertools
import random
import statistics

import pytest
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from airlens.operators import medians
from airlens.operators.medians import with_sliding_median
from airlens.operators.series import (
    HOT_KEY_ROWS_SETTING,
    Series,
    exact_median,
    number_rows,
    total_between,
    with_lagged_running_totals,
)
from tests.support import hour, physical_plan, settings, values

_rng = random.Random(5)
SIZES = {"hot": 900, "one": 1, "short": 5, "usual": 60, None: 30}
LEVELS = {
    key: [_rng.choice([None, *range(1, 9)]) for _ in range(size)]
    for key, size in SIZES.items()
}


@pytest.fixture
def series(spark, either_layout):
    rows = [
        (key, step, level)
        for key, levels in LEVELS.items()
        for step, level in enumerate(levels)
    ]
    unordered_df = spark.createDataFrame(
        random.Random(1).sample(rows, len(rows)), "key string, step int, level int"
    )
    keyed_series = Series.of(unordered_df, ["key"], ["step"])
    assert keyed_series.is_sliced == either_layout
    return keyed_series


def collect_by_key(series: Series, column: str) -> dict:
    sorted_rows = values(series.to_frame(), "key", "step", column)
    return {
        key: [row[2] for row in rows]
        for key, rows in itertools.groupby(sorted_rows, lambda row: row[0])
    }


@pytest.mark.parametrize("reach", [1, 300])
def test_look_back_spans_multiple_slices(series, reach):
    result = series.look_back(
        reach,
        lambda window: {"seen": count("level").over(window.rowsBetween(-reach, -1))},
    )
    assert collect_by_key(result, "seen") == {
        key: [
            sum(level is not None for level in levels[max(0, i - reach) : i])
            for i in range(len(levels))
        ]
        for key, levels in LEVELS.items()
    }


def test_running_totals(series):
    totals = collect_by_key(
        series.running_total("total", expr("coalesce(level, 0)")), "total"
    )
    assert totals == {
        key: list(itertools.accumulate(level or 0 for level in levels))
        for key, levels in LEVELS.items()
    }


@pytest.mark.parametrize("decay", [0.999, 0.92, 1e-4])
def test_decayed_totals_match_recurrence(series, decay):
    def step(total, level):
        return total if level is None else decay * total + level

    totals = collect_by_key(series.decayed_total("total", col("level"), decay), "total")
    for key, levels in LEVELS.items():
        assert totals[key] == pytest.approx(
            list(itertools.accumulate(levels, step, initial=0.0))[1:], rel=1e-11
        )


def test_hot_key_slice_size_is_bounded(series):
    if series.is_sliced:
        assert (
            max(values(series.rows.groupBy("_slice").count(), "count"))
            < SIZES["hot"] / 3
        )


def test_global_row_numbering_orders_by_code_point(spark, either_layout):
    names = [prefix + digit for prefix in "aBéZ中😀￮" for digit in "0123456789"]
    numbered_df = number_rows(
        spark.createDataFrame([(name,) for name in names], "name string"),
        [desc("name")],
    )
    assert values(numbered_df, "position", "name") == list(
        enumerate(sorted(names, reverse=True), start=1)
    )


def test_exact_median(spark, either_layout):
    squares = [n * n % 1013 for n in range(800)]
    groups = {
        "long": squares,
        "pair": [1, 4],
        "odd": [5, 1, 1],
        "flat": [2] * 6,
        "none": [None],
    }
    df = spark.createDataFrame(
        [(key, x) for key, xs in groups.items() for x in xs], "key string, x int"
    )
    actual = dict(values(exact_median(df, ["key"], "x", "median"), "key", "median"))
    assert actual == {
        key: statistics.median(xs) for key, xs in groups.items() if key != "none"
    }


def test_time_range_totals_handle_hot_keys(spark, either_layout):
    times = {
        "hot": sorted(random.Random(2).sample(range(400), 250)),
        "other": [3, 4, 10],
    }
    readings = [
        (key, hour(t / 2), t % 7 or None)
        for key, offsets in times.items()
        for t in offsets
    ]
    df = spark.createDataFrame(readings, "key string, ts timestamp, level int")
    totals_df = with_lagged_running_totals(
        df, ["key"], {"seen": lit(1), "levels": col("level")}, [0, 1, 3]
    )
    assert ("_slice" in physical_plan(totals_df)) == either_layout

    actual_df = totals_df.withColumns(
        {"seen": total_between("seen", 3, 0), "levels": total_between("levels", 3, 1)}
    )
    assert values(actual_df, "key", "ts", "seen", "levels") == [
        (
            key,
            hour(t / 2),
            sum(t - 6 < x <= t for x in offsets),
            sum(x % 7 for x in offsets if t - 6 < x <= t - 2),
        )
        for key, offsets in times.items()
        for t in offsets
    ]


def test_dense_hour_is_sliced_by_row_count_with_exact_medians(spark, monkeypatch):
    rng = random.Random(4)
    captured_dfs = []
    original_sliced = medians._sliced
    seconds = {"hot": [*range(0, 7200), 9000, 30_000], "usual": range(0, 7200, 60)}
    levels = {
        key: {t: rng.choice([7, t // 3, rng.randrange(3000)]) for t in times}
        for key, times in seconds.items()
    }
    rows = [
        (key, t, level) for key, series in levels.items() for t, level in series.items()
    ]
    readings_df = spark.createDataFrame(rows, "key string, at long, level long")
    readings_df = readings_df.withColumn("ts", timestamp_seconds("at"))
    monkeypatch.setattr(
        medians,
        "_sliced",
        lambda *args: captured_dfs.extend(original_sliced(*args)) or captured_dfs,
    )
    with settings(spark, {HOT_KEY_ROWS_SETTING: 0}):
        actual_df = with_sliding_median(readings_df, ["key"], "level", 1).withColumn(
            "at", unix_seconds("ts")
        )

    frames = (
        [levels[key][other] for other in range(t - 3600, t) if other in levels[key]]
        for key, t, _ in rows
    )
    expected = [
        (*row, len(frame), statistics.median(frame) if frame else None)
        for row, frame in zip(rows, frames)
    ]
    assert values(actual_df, "key", "at", "level", "count", "median") == expected
    max_members, max_candidates = (
        max(values(df.groupBy("_block", "_stretch").count(), "count"))
        for df in captured_dfs
    )
    assert max_members == 400 and max_candidates < 1300


def test_sliding_median_handles_sparse_and_dense_intervals(spark):
    rng = random.Random(3)
    seconds = sorted(
        {*range(-7200, 0, 900), *rng.sample(range(7200), 1500), 3600, 9000, 30_000}
    )
    levels = {t: rng.randrange(1000) for t in seconds}
    df = spark.createDataFrame(list(levels.items()), "at long, level long")
    df = df.selectExpr("'a' AS key", "timestamp_seconds(at) AS ts", "level")
    actual_df = with_sliding_median(df, ["key"], "level", 1)
    frames = {
        t: [level for other, level in levels.items() if t - 3600 <= other < t]
        for t in seconds
    }
    assert values(
        actual_df.withColumn("at", unix_seconds("ts")), "at", "level", "count", "median"
    ) == [
        (t, levels[t], len(frame), statistics.median(frame) if frame else None)
        for t, frame in frames.items()
    ]
