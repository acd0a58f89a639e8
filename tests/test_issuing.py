"""Test inference with the saved nowcast and tree models."""

from datetime import timedelta
from statistics import mean

from tests.support import (
    NOW,
    assert_same_rows,
    at,
    make_df,
    reading,
    collect_rows,
    collect_values,
)
from vanecast.models import nowcast
from vanecast.operators.observations import get_current_conditions
from vanecast.plans.training import nowcast_cycle, tree_correction_cycle
from vanecast.schemas import NOWCAST_MODELS, OBSERVATIONS
from vanecast.warehouse import Warehouse


def make_trend_model(variable: str, horizon_hours: int) -> dict:
    """Build a model that extrapolates the latest change, plus 0.5 from the imputed lag 4 when the series is short."""
    weights = {"lag_1_minus_value": -float(horizon_hours), "lag_4_minus_value": 1.0}
    return {
        "variable": variable,
        "horizon_hours": horizon_hours,
        "weights": [weights.get(name, 0.0) for name in nowcast.INPUTS],
        "fill_values": [0.5] * len(nowcast.INPUTS),
        "intercept": 0.0,
    }


def test_nowcast_falls_back_to_persistence_unless_model_has_lower_mae(spark):
    scores = [{"mae_model": mae, "mae_persistence": 1.0} for mae in (0.9, 1.0, 1.1)]
    models = [
        make_trend_model("temperature_c", hours) | score
        for hours, score in enumerate(scores, 1)
    ]
    observations_df = make_df(
        spark,
        OBSERVATIONS,
        [reading(at(-1), temperature_c=1.0), reading(at(0), temperature_c=3.0)],
    )
    predictions_df = nowcast.predict(
        observations_df, make_df(spark, NOWCAST_MODELS, models), NOW
    )
    assert collect_values(predictions_df, "horizon_hours", "temperature_c") == [
        (1, 5.5),
        (2, 3.0),
        (3, 3.0),
    ]


def test_nowcast_cycle_predicts_from_latest_observations(spark, small_tables):
    warehouse = Warehouse.copy_of(spark, small_tables)
    predictions = collect_rows(nowcast_cycle(spark, warehouse))
    latest_times = dict(
        collect_values(
            get_current_conditions(warehouse.observations.read()), "location_id", "time"
        )
    )
    assert predictions
    for row in predictions:
        assert (
            row["valid_time"]
            == latest_times[row["location_id"]] + timedelta(hours=row["horizon_hours"])
            > NOW
        )
    assert_same_rows(warehouse.predictions.added_after(0), predictions)


def test_cycles_return_no_predictions_without_history(spark, empty_tables):
    assert tree_correction_cycle(spark, empty_tables).isEmpty()
    assert nowcast_cycle(spark, empty_tables).isEmpty()
