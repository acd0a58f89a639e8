"""Test that skew detection and shuffle partition sizing share a single scan of the input."""

import pytest

from tests.support import (
    at,
    prediction,
    reading,
    count_input_rows,
    stages_run,
    collect_values,
)
from vanecast.operators.forecasts import join_latest_with_observations
from vanecast.operators.series import find_skewed_series

HOURS = 200


@pytest.mark.parametrize("busy_rows", [10, 10_000])
def test_scoring_scans_inputs_once_for_sizing_and_once_for_join(
    spark, monkeypatch, warehouse_with, busy_rows
):
    monkeypatch.setattr("vanecast.operators.series.BUSY_ROWS", busy_rows)
    tables = warehouse_with(
        predictions=[
            prediction("x", hour - 1, hour, 1, temperature_c=hour)
            for hour in range(HOURS)
        ],
        observations=[reading(at(7), temperature_c=1.0)],
    )
    with stages_run(spark) as stages:
        joined_df = join_latest_with_observations(
            tables.predictions.read(), tables.observations.read()
        )
        assert collect_values(joined_df, "temperature_c", "observed_temperature_c") == [
            (7.0, 1.0)
        ]
    assert count_input_rows(stages) == 2 * (HOURS + 1)


def test_skew_detection_counts_null_keys_null_times_and_duplicates(spark):
    rows = (
        [("a", at(0))] * 3
        + [(None, at(hour)) for hour in range(3)]
        + [("b", None)] * 3
        + [("c", at(0))]
    )
    df = spark.createDataFrame(rows, "key string, time timestamp")
    skewed_df = find_skewed_series(df, ["key"], "time", 1, busy_rows=3)
    assert collect_values(skewed_df, "key", "_size") == [(None, 3), ("a", 3), ("b", 3)]
    assert find_skewed_series(df, ["key"], "time", 1, busy_rows=4) is None
    assert find_skewed_series(df.limit(0), ["key"], "time", 1, busy_rows=1) is None
