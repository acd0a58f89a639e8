"""Test that scoring avoids unnecessary shuffles of forecast rows."""

import pytest

from tests.support import (
    assert_same_rows,
    at,
    event_body,
    make_df,
    message,
    prediction,
    reading,
    count_shuffled_rows,
    site,
    stages_run,
    collect_values,
)
from vanecast.operators import champions
from vanecast.operators.forecasts import (
    latest_forecasts,
    join_latest_with_observations,
    join_observations,
)
from vanecast.schemas import LOCATIONS, OBSERVATIONS, PREDICTIONS, TOPIC_MESSAGES
from vanecast.streaming.scoring import ForecastScorer, live_leaderboard


@pytest.fixture(autouse=True)
def as_on_large_tables(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_micro_batch_shuffles_only_forecasts_for_observed_hours(spark, warehouse_with):
    location_ids = ["a", *map(str, range(200))]
    prediction_rows = [
        prediction("v", -20, -hour, 20 - hour, location_id, temperature_c=4.0)
        for location_id in location_ids
        for hour in range(10)
    ]
    warehouse = warehouse_with(locations=[site("a")], predictions=prediction_rows)
    for index, temperature in enumerate([1.0, 2.5]):
        body = event_body(
            reading(at(0), temperature_c=temperature), event_id=str(index)
        )
        warehouse.observation_topic.publish(
            make_df(spark, TOPIC_MESSAGES, [message(index, at(0, index), body)])
        )
        with stages_run(spark) as stages:
            ForecastScorer(warehouse).run(warehouse.observation_topic.stream())
    assert collect_values(live_leaderboard(warehouse), "n", "bias") == [(1, 1.5)]
    assert count_shuffled_rows(stages) < len(prediction_rows) / 10
    assert warehouse.latest_forecasts.fragmented_days() == []


@pytest.fixture
def hourly_history(spark):
    """Return predictions, observations and locations for five locations, with 300 hourly forecasts and readings each."""
    location_hours = [
        (location_id, hour) for location_id in "abcde" for hour in range(-300, 0)
    ]
    prediction_rows = [
        prediction("v", hour - 24, hour, 24, location_id, temperature_c=3.0)
        for location_id, hour in location_hours
    ]
    observation_rows = [
        reading(at(hour), location_id, temperature_c=1.0)
        for location_id, hour in location_hours
    ]
    location_rows = list(map(site, "abcde"))
    return (
        make_df(spark, PREDICTIONS, prediction_rows),
        make_df(spark, OBSERVATIONS, observation_rows),
        make_df(spark, LOCATIONS, location_rows),
    )


def test_backtest_shuffles_forecasts_and_observations_once(spark, hourly_history):
    with stages_run(spark) as stages:
        past_maes = collect_values(
            champions.backtest_champions(*hourly_history, at(-100), 3), "past_mae"
        )
    assert past_maes == [2.0] * 15
    assert count_shuffled_rows(stages) < 3600


@pytest.mark.parametrize("busy_rows", [2, 10_000])
def test_join_latest_with_observations_matches_plain_join(
    spark, monkeypatch, busy_rows
):
    monkeypatch.setattr("vanecast.operators.series.BUSY_ROWS", busy_rows)
    prediction_rows = [
        prediction(
            version,
            issue_hour,
            hour,
            hour - issue_hour,
            location_id,
            temperature_c=issue_hour + hour,
        )
        for location_id in ("a", "unobserved", None)
        for version in ("v", None)
        for issue_hour in (-9, -8)
        for hour in range(4)
    ]
    observation_rows = [
        reading(at(0), temperature_c=value) for value in (1.0, 1.0, 2.0)
    ]
    observation_rows += [
        reading(at(1)),
        reading(at(2), source="backup"),
        reading(at(3), None),
        reading(at(9)),
        reading(None),
    ]
    predictions_df = make_df(spark, PREDICTIONS, prediction_rows)
    observations_df = make_df(spark, OBSERVATIONS, observation_rows)
    expected_df = join_observations(latest_forecasts(predictions_df), observations_df)
    assert_same_rows(
        join_latest_with_observations(predictions_df, observations_df).drop("_part"),
        expected_df,
    )


def test_champion_selection_shuffles_forecasts_and_observations_once(
    spark, hourly_history
):
    with stages_run(spark) as stages:
        champion_scores = collect_values(
            champions.select_champions(*hourly_history, at(0)), "mae", "n_scored"
        )
    assert champion_scores == [(2.0, 300)] * 5
    assert count_shuffled_rows(stages) < 3600
