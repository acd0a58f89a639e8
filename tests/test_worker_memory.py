"""Test that a Python worker holds only a few sample blocks in memory, regardless of task size."""

import pytest
from pyspark.sql.functions import col, lit

from tests.support import at, prediction, reading, site, collect_values
from vanecast.domain import VARIABLES
from vanecast.models import ridge_math
from vanecast.models.ridge import fit_ridge
from vanecast.plans import training
from vanecast.runtime import ARROW_BATCH_SETTING

MAX_BATCH_BYTES = 2**21

SITES = [f"site-{index}" for index in range(30)]
HOURS = range(-1000, 0)
MODEL_COUNT = len(SITES) * len(VARIABLES)


@pytest.fixture(autouse=True)
def refusing_large_batches(spark, monkeypatch):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    original_fit = ridge_math.fit_whole_blocks

    def fit_with_size_check(layout, batches):
        for batch in batches:
            if batch.nbytes > MAX_BATCH_BYTES:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from original_fit(layout, [batch])

    monkeypatch.setattr(ridge_math, "fit_whole_blocks", fit_with_size_check)


def test_fit_ridge_limits_batch_size_with_many_models_per_task(spark):
    samples = spark.range(300_000, numPartitions=1).selectExpr(
        "id % 100 AS model", "id AS x", "true AS is_train"
    )
    fits = fit_ridge(
        samples.coalesce(1),
        ["model"],
        ["x"],
        {"y": col("x") * 2},
        lit(None).cast("int"),
    ).collect()
    assert [fit.n_samples for fit in fits] == [3000] * 100


@pytest.fixture
def history_in_one_task(spark, warehouse_with):
    """Yield a warehouse with a forecast bias of -2, using large Arrow batches and one shuffle partition."""
    observations, forecasts, predictions = [], [], []
    for location_id in SITES:
        for hour in HOURS:
            values = dict.fromkeys(VARIABLES, float(hour % 7))
            time_fields = {
                "run_time": at(hour - 1),
                "valid_time": at(hour),
                "horizon_hours": 1,
            }
            observations.append(
                reading(
                    at(hour), location_id, **dict.fromkeys(VARIABLES, hour % 7 + 2.0)
                )
            )
            forecasts.append(
                {"location_id": location_id, "model": "gfs", **time_fields, **values}
            )
            predictions.append(
                prediction("gfs_raw", hour - 1, hour, 1, location_id, **values)
            )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    spark.conf.set(ARROW_BATCH_SETTING, "256m")
    yield warehouse_with(
        locations=list(map(site, SITES)),
        observations=observations,
        nwp_forecasts=forecasts,
        predictions=predictions,
    )
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset(ARROW_BATCH_SETTING)


@pytest.mark.parametrize("chosen", [None, "256m"])
def test_fit_ridge_preserves_session_batch_size(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(ARROW_BATCH_SETTING, chosen)
    samples = session.range(10).selectExpr("0 AS model", "id AS x", "true AS is_train")
    assert (
        fit_ridge(
            samples, ["model"], ["x"], {"y": col("x") * 2}, lit(None).cast("int")
        ).count()
        == 1
    )
    assert session.conf.get(ARROW_BATCH_SETTING, None) == chosen


def test_ensemble_daily_cycle_limits_batch_size_despite_session_config(
    spark, history_in_one_task
):
    assert (
        collect_values(
            training.ensemble_daily_cycle(spark, history_in_one_task), "model_used"
        )
        == ["new"] * MODEL_COUNT
    )


def test_correction_retrain_cycle_limits_batch_size_despite_session_config(
    spark, history_in_one_task
):
    predictions = training.correction_retrain_cycle(spark, history_in_one_task)
    assert (
        collect_values(
            predictions, "model_used", "round(corrected_value - raw_value, 6)"
        )
        == [("new", 2.0)] * MODEL_COUNT
    )


def test_correction_train_limits_batch_size_despite_session_config(
    spark, history_in_one_task
):
    fits = training.correction_train(spark, history_in_one_task)
    assert (
        collect_values(fits, "n_samples", "mae_raw", "round(mae_corrected, 6)")
        == [(len(HOURS), 2.0, 0.0)] * MODEL_COUNT
    )


def test_ensemble_weights_limits_batch_size_despite_session_config(
    spark, history_in_one_task
):
    weights = training.ensemble_weights(spark, history_in_one_task).filter(
        "input_name = 'gfs_raw'"
    )
    actual = collect_values(
        weights, "n_samples", "round(weight, 2)", "round(intercept, 2)"
    )
    assert actual == [(len(HOURS), 1.0, 2.0)] * MODEL_COUNT
