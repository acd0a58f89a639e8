"""Test that time-sliced series operators match an unsliced scan of each series at any slice length."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lag, lit, timestamp_seconds

from tests.brute_force import apply_cooldown
from tests.support import assert_same_rows, collect_values
from vanecast.operators.cooldown import firing_events
from vanecast.operators.keyed import filter_near_minimum, with_tie_rank
from vanecast.operators.series import (
    with_island_id,
    asof_join_bidirectional,
    with_position,
    with_time_slice,
    with_trailing_windows,
)


@pytest.fixture(params=[(1, 1), (50, 1), (10**6, 1), (50, 35), (50, 10_000)], ids=str)
def slice_seconds(request, monkeypatch) -> int:
    """Return a slice length and set the hot-key threshold so that all, some or none of the series are sliced."""
    seconds, hot_key_threshold = request.param
    monkeypatch.setattr("vanecast.operators.series.BUSY_ROWS", hot_key_threshold)
    return seconds


def make_series(seed: int) -> dict[str, list[int]]:
    """Generate epoch seconds for four keys: dense, sparse, mostly pre-epoch and single-row."""
    sample = random.Random(seed).sample
    return {
        "dense": sample(range(600), 400),
        "sparse": sample(range(100_000), 30),
        "early": sample(range(-200, 20), 40),
        f"single {seed}": [7],
    }


def make_series_df(spark, series: dict[str, list[int]]):
    rows = [(key, second) for key, seconds in series.items() for second in seconds]
    return spark.createDataFrame(rows, "key string, second long").withColumn(
        "time", timestamp_seconds("second")
    )


def test_trailing_windows(spark, slice_seconds):
    def build_window_columns(window):
        return {
            "lagged": lag("second", 4).over(window),
            "summed": F.sum("second").over(window.rowsBetween(-4, 0)),
        }

    df = make_series_df(spark, make_series(1))
    expected_df = df.withColumns(
        build_window_columns(Window.partitionBy("key").orderBy("time"))
    )
    assert_same_rows(
        with_trailing_windows(
            df, ["key"], "time", 4, build_window_columns, slice_seconds
        ),
        expected_df,
    )


@pytest.mark.parametrize("sized_by_other_rows", [False, True])
def test_with_position_adds_row_number_and_total(
    spark, slice_seconds, sized_by_other_rows
):
    series = make_series(2)
    sizing_df = (
        make_series_df(spark, series).union(make_series_df(spark, make_series(3)))
        if sized_by_other_rows
        else None
    )
    numbered_df = with_position(
        make_series_df(spark, series), ["key"], ["time"], slice_seconds, sizing_df
    )
    assert collect_values(numbered_df, "key", "second", "position", "total") == sorted(
        (key, second, position, len(seconds))
        for key, seconds in series.items()
        for position, second in enumerate(sorted(seconds), 1)
    )


def test_asof_join_bidirectional(spark, slice_seconds):
    left_series = make_series(3)
    right_series = make_series(4)
    left_series["dense"] += left_series["dense"][:5]
    joined_df = asof_join_bidirectional(
        make_series_df(spark, left_series),
        make_series_df(spark, right_series),
        ["key"],
        "time",
        "time",
        slice_seconds,
    )
    assert collect_values(
        joined_df, "key", "second", "before.second AS b", "after.second AS a"
    ) == sorted(
        (
            key,
            second,
            max(
                (
                    candidate
                    for candidate in right_series.get(key, [])
                    if candidate <= second
                ),
                default=None,
            ),
            min(
                (
                    candidate
                    for candidate in right_series.get(key, [])
                    if candidate >= second
                ),
                default=None,
            ),
        )
        for key, seconds in left_series.items()
        for second in seconds
    )


def test_dense_series_is_split_into_equal_slices_shorter_than_requested(spark):
    df = make_series_df(
        spark, {"dense": list(range(12_800)), "quiet": list(range(0, 12_800, 100))}
    )
    slice_counts_df = (
        with_time_slice(df, ["key"], "time", 10**6).groupBy("key", "_slice").count()
    )
    assert collect_values(slice_counts_df, "key", "count") == [("dense", 640)] * 20 + [
        ("quiet", 128)
    ]


def test_series_is_repartitioned_by_slice_when_already_partitioned_by_key(
    spark, monkeypatch
):
    monkeypatch.setattr("vanecast.operators.series.BUSY_ROWS", 100)
    df = make_series_df(spark, make_series(1)).repartition("key")
    numbered_df = with_position(df, ["key"], ["time"], 50)
    plan = numbered_df._jdf.queryExecution().executedPlan().toString()
    window_subplan = plan[plan.index("row_number()") :]
    assert "_slice" in next(
        line for line in window_subplan.splitlines() if "Exchange" in line
    )


@pytest.mark.parametrize(
    "fold_limit", [10_000, 35], ids=["folded", "long series chased"]
)
def test_cooldown(spark, fold_limit):
    series = make_series(5)
    series["dense"] += series["dense"][:50]
    fired_df = firing_events(
        make_series_df(spark, series), ["key"], "time", 30, fold_limit=fold_limit
    )
    assert collect_values(fired_df, "key", "unix_seconds(time)") == sorted(
        (key, second)
        for key, seconds in series.items()
        for second in apply_cooldown(seconds, 30)
    )


@pytest.mark.parametrize(
    "fold_limit", [10_000, 35], ids=["folded", "long series chased"]
)
def test_cooldown_respects_prior_firings(spark, fold_limit):
    series = make_series(6)
    prior_firings = {
        "dense": [-10, 100, 100, 131, series["dense"][0]],
        "sparse": series["sparse"][:3],
        "idle": [1],
    }
    fired_df = firing_events(
        make_series_df(spark, series),
        ["key"],
        "time",
        30,
        make_series_df(spark, prior_firings),
        fold_limit,
    )
    assert collect_values(fired_df, "key", "second") == sorted(
        (key, second)
        for key in series
        for second in apply_cooldown(series[key], 30, prior_firings.get(key, []))
    )


@pytest.mark.parametrize("fold_limit", [10_000, 1], ids=["folded", "chased"])
def test_cooldown_breaks_timestamp_ties_by_smallest_row(spark, fold_limit):
    events_df = make_series_df(spark, {"k": [0, 40]}).withColumn(
        "number", explode(lit([3, 1, 2]))
    )
    fired_df = firing_events(events_df, ["key"], "time", 30, fold_limit=fold_limit)
    assert collect_values(fired_df, "second", "number") == [(0, 1), (40, 1)]


def test_cooldown_folds_entire_series_when_every_event_fires(spark):
    seconds = list(range(0, 30 * 10_000, 30))
    assert (
        collect_values(
            firing_events(make_series_df(spark, {"k": seconds}), ["key"], "time", 30),
            "second",
        )
        == seconds
    )


def test_cooldown_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        firing_events(make_series_df(spark, {"k": [0]}), ["key"], "time", 0)


def test_cooldown_fires_at_boundary_and_is_not_reset_by_suppressed_events(spark):
    fired_df = firing_events(
        make_series_df(spark, {"k": [0, 29, 30, 59, 61, 90, 91]}), ["key"], "time", 30
    )
    assert collect_values(fired_df, "unix_seconds(time)") == [0, 30, 61, 91]


def test_islands_merge_nested_intervals_and_intervals_at_max_gap(spark):
    rows = [("k", 0, 100), ("k", 10, 20), ("k", 110, 110), ("k", 121, 130)]
    bounds_df = spark.createDataFrame(rows, "key string, a long, b long")
    intervals_df = bounds_df.withColumns(
        {"start": timestamp_seconds("a"), "end": timestamp_seconds("b")}
    )
    islands_df = with_island_id(intervals_df, ["key"], "start", "end", 10)
    assert collect_values(islands_df, "a", "island") == [
        (0, 0),
        (10, 0),
        (110, 0),
        (121, 1),
    ]


@pytest.fixture
def scores(spark):
    rows = [
        ("k", "a", 1.0 + 5e-10),
        ("k", "b", 1.0),
        ("k", "c", 1.0 + 1e-8),
        ("k", "d", None),
        ("k", "e", None),
    ]
    rows += [("none", "f", None), ("none", "g", None)]
    return spark.createDataFrame(rows, "key string, name string, mae double")


def test_scores_within_tolerance_tie_for_minimum(scores):
    assert collect_values(filter_near_minimum(scores, ["key"], "mae"), "name") == [
        "a",
        "b",
        "f",
        "g",
    ]


def test_scores_within_tolerance_share_rank_with_nulls_last(scores):
    ranks = dict(
        collect_values(with_tie_rank(scores, ["key"], "mae", "rank"), "name", "rank")
    )
    assert ranks == {"a": 0, "b": 0, "c": 1, "d": 2, "e": 2, "f": 0, "g": 0}


def test_only_hot_keys_are_sliced_and_all_rows_are_preserved(spark):
    df = make_series_df(spark, make_series(1))
    sliced_df = with_time_slice(df, ["key"], "time", 50, busy_rows=40)
    assert collect_values(
        sliced_df.filter("_slice IS NOT NULL").select("key").distinct(), "key"
    ) == ["dense", "early"]
    assert_same_rows(sliced_df.drop("_slice"), df)


def test_only_skewed_keys_are_sliced_when_many_keys_exceed_threshold(spark):
    df = make_series_df(
        spark, {"hot": list(range(400))} | {str(key): [1, 2, 3] for key in range(500)}
    )
    sliced_df = with_time_slice(df, ["key"], "time", 50, busy_rows=2)
    assert collect_values(
        sliced_df.filter("_slice IS NOT NULL").select("key").distinct(), "key"
    ) == ["hot"]
