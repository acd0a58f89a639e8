"""Test serving, ranking and champion selection on small datasets with hand-computed results."""

import pytest

from tests.support import (
    assert_same_rows,
    at,
    champion,
    make_df,
    prediction,
    reading,
    collect_rows,
    site,
    collect_values,
)
from vanecast.jobs.serving import look_up, refresh_served, upsert_served_rows
from vanecast.operators import serving as operators
from vanecast.plans import serving, verification
from vanecast.schemas import MODEL_CHAMPIONS, PREDICTIONS
from vanecast.warehouse import Warehouse

# The first two hours of the latest issue share a horizon because they come from different ensemble members.
ENSEMBLE_PREDICTIONS = [
    prediction("ensemble", 0, 1, 4, temperature_c=1.0),
    prediction("ensemble", 0, 2, 4, temperature_c=2.0),
    prediction("ensemble", 0, 3, 5, temperature_c=3.0),
    prediction("ensemble", -24, -20, 4, temperature_c=9.0),
]


def make_scored_predictions(version: str, hours: range, **values) -> list[dict]:
    """Build day-ahead predictions. Observed values are 0, so each predicted value equals its error."""
    return [prediction(version, hour - 24, hour, 24, **values) for hour in hours]


def make_zero_observations(hours: range) -> list[dict]:
    return [
        reading(at(hour), temperature_c=0.0, precipitation_mm=0.0, wind_speed_ms=0.0)
        for hour in hours
    ]


def test_best_forecast_uses_longest_horizon_without_filling_nulls(
    spark, warehouse_with
):
    tables = warehouse_with(
        model_champions=[
            champion("temperature_c", "warm"),
            champion("wind_speed_ms", "windy"),
        ],
        predictions=[
            prediction("warm", -1, 1, 2, temperature_c=5.0, wind_speed_ms=9.0),
            prediction("warm", -2, 1, 3),
            prediction("warm", -2, 0, 2, temperature_c=8.0),
            prediction("windy", 0, 1, 1, temperature_c=7.0, wind_speed_ms=3.0),
            prediction("windy", 0, 2, 2, temperature_c=7.0, wind_speed_ms=4.0),
        ],
    )
    columns = (
        "valid_time",
        "horizon_hours",
        "temperature_c",
        "temperature_source",
        "wind_speed_ms",
    )
    assert collect_values(serving.best_forecast(spark, tables), *columns) == [
        (at(1), 2, None, "warm", 3.0),
        (at(2), 2, None, None, 4.0),
    ]


@pytest.mark.parametrize(
    "rows",
    [ENSEMBLE_PREDICTIONS, ENSEMBLE_PREDICTIONS[::-1]],
    ids=["in order", "reversed"],
)
def test_ensemble_hours_sharing_a_horizon_are_all_served(spark, rows):
    predictions_df = make_df(spark, PREDICTIONS, rows).coalesce(1)
    best_df = operators.get_champion_forecasts(
        make_df(spark, MODEL_CHAMPIONS, [champion("temperature_c", "ensemble")]),
        predictions_df,
    )
    assert collect_values(best_df, "valid_time", "temperature_c") == [
        (at(1), 1.0),
        (at(2), 2.0),
        (at(3), 3.0),
    ]
    assert collect_values(
        operators.get_current_by_model(predictions_df), "horizon_hours", "temperature_c"
    ) == [(4, 1.0), (5, 3.0)]


def test_served_rows_are_independent_of_batch_boundaries_and_order(
    spark, warehouse_with
):
    tables = warehouse_with()
    other_model_row = prediction("aifs_raw", 0, 5, 5, temperature_c=6.0)
    for batch in (
        [ENSEMBLE_PREDICTIONS[1], other_model_row],
        [ENSEMBLE_PREDICTIONS[0], ENSEMBLE_PREDICTIONS[2]],
        [ENSEMBLE_PREDICTIONS[3]],
        [ENSEMBLE_PREDICTIONS[1]],
    ):
        upsert_served_rows(tables, make_df(spark, PREDICTIONS, batch))
    assert collect_values(tables.served_issues.read(), "hours.temperature_c") == [
        [1.0, 2.0],
        [3.0],
        [6.0],
    ]

    def get_forecast(*lookup_args) -> tuple:
        return collect_values(
            look_up(tables, *lookup_args), "found", "forecast.temperature_c"
        )[0]

    assert [get_forecast("a"), get_forecast("a", "ensemble"), get_forecast("A")] == [
        (True, [1.0, 6.0]),
        (True, [1.0, 3.0]),
        (False, []),
    ]


def test_serving_reads_only_appends_since_last_refresh(
    spark, awkward_tables, monkeypatch
):
    baseline = Warehouse.copy_of(spark, awkward_tables)
    refreshed = Warehouse.copy_of(spark, awkward_tables)
    refresh_served(refreshed)
    new_rows = [
        {**row, "created_at": at(9), "temperature_c": 44.0}
        for row in collect_rows(baseline.predictions.read())[::50]
    ]
    for tables in (baseline, refreshed):
        tables.predictions.append_once(
            make_df(spark, PREDICTIONS, new_rows).coalesce(1)
        )
    monkeypatch.setattr(refreshed.predictions, "read", None)
    for plan in (
        serving.best_forecast,
        serving.raw_vs_corrected,
        serving.served_predictions,
    ):
        assert_same_rows(plan(spark, refreshed), plan(spark, baseline))
    refresh_served(refreshed)
    current_df = serving.served_predictions_by_model(spark, refreshed)
    assert all("served_issues" in path for path in current_df.inputFiles())
    assert_same_rows(current_df, serving.served_predictions_by_model(spark, baseline))


def test_champion_selection_breaks_ties_by_temperature_then_name_and_skips_nulls(
    spark, warehouse_with
):
    hours = range(-10, 0)
    short_range = [
        prediction("short", hour - 23, hour, 23, temperature_c=0.0) for hour in hours
    ]
    tables = warehouse_with(
        locations=[site("a")],
        observations=make_zero_observations(hours),
        model_champions=[champion("precipitation_mm", "stale")],
        predictions=[
            *make_scored_predictions("a no temperature", hours, wind_speed_ms=2.0),
            *make_scored_predictions(
                "b warm", hours, temperature_c=3.0, wind_speed_ms=2.0
            ),
            *make_scored_predictions(
                "c close", hours, temperature_c=1.0, wind_speed_ms=2.0
            ),
            *make_scored_predictions(
                "d close", hours, temperature_c=-1.0, wind_speed_ms=5.0
            ),
            *make_scored_predictions(
                "nine hours", hours[1:], temperature_c=0.0, precipitation_mm=0.0
            ),
            *short_range,
        ],
    )
    assert collect_values(
        verification.champion_selection(spark, tables),
        "variable",
        "model_version",
        "mae",
    ) == [
        ("precipitation_mm", "stale", None),
        ("temperature_c", "c close", 1.0),
        ("wind_speed_ms", "c close", 2.0),
    ]


def test_backtest_breaks_ties_by_name_and_has_no_lookahead(spark, warehouse_with):
    """Champions are selected at hours -53.7 and -29.7. Both versions have the same MAE before the first cutoff."""
    early_hours = range(-70, -60)
    middle_hours = range(-50, -40)
    late_hours = range(-20, -19)
    tables = warehouse_with(
        locations=[site("a")],
        observations=make_zero_observations(range(-70, 0)),
        predictions=[
            *(
                row
                for version in "xy"
                for row in make_scored_predictions(
                    version, early_hours, temperature_c=1.0
                )
            ),
            *make_scored_predictions("x", middle_hours, temperature_c=5.0),
            *make_scored_predictions("y", middle_hours, temperature_c=2.0),
            *make_scored_predictions("x", late_hours, temperature_c=0.0),
            *make_scored_predictions("y", late_hours),
        ],
    )
    backtest_df = verification.champion_backtest(spark, tables, days=2)
    assert collect_values(
        backtest_df, "model_version", "past_mae", "n_next", "next_mae", "changed"
    ) == [
        ("x", 1.0, 10, 5.0, None),
        ("y", 1.5, 0, None, True),
    ]


def test_ranking_orders_by_rounded_mae_then_temperature_mae(spark, warehouse_with):
    hours = range(-1, 0)
    tables = warehouse_with(
        observations=make_zero_observations(hours),
        predictions=[
            *make_scored_predictions("a no temperature", hours, wind_speed_ms=2.0),
            *make_scored_predictions(
                "b warm", hours, temperature_c=3.0, wind_speed_ms=2.0001
            ),
            *make_scored_predictions(
                "c close", hours, temperature_c=1.0, wind_speed_ms=2.0004
            ),
            *make_scored_predictions("d close", hours, temperature_c=-1.0),
        ],
    )
    assert collect_values(
        verification.variable_ranking(spark, tables),
        "variable",
        "position",
        "model_version",
        "mae",
    ) == [
        ("temperature_c", 1, "c close", 1.0),
        ("temperature_c", 2, "d close", 1.0),
        ("temperature_c", 3, "b warm", 3.0),
        ("wind_speed_ms", 1, "c close", 2.0),
        ("wind_speed_ms", 2, "b warm", 2.0),
        ("wind_speed_ms", 3, "a no temperature", 2.0),
    ]


def test_leaderboard_scores_against_requested_source(spark, warehouse_with):
    readings = [
        reading(at(-1), temperature_c=1.0),
        reading(at(-1), source="backup", temperature_c=4.0),
    ]
    tables = warehouse_with(
        observations=readings,
        predictions=make_scored_predictions("v", range(-1, 0), temperature_c=2.0),
    )
    assert collect_values(
        verification.model_leaderboard(spark, tables, source="backup"), "temp_bias"
    ) == [-2.0]
    by_source_df = verification.leaderboard_by_source(spark, tables, source="backup")
    assert collect_values(by_source_df, "source", "mae", "mae_primary", "is_best") == [
        ("backup", 2.0, 1.0, True)
    ]
