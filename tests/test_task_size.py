"""Test that the input size per task stays bounded as the prediction log grows."""

import pytest

from tests.support import at, make_df, reading, stages_run
from vanecast.operators.forecasts import join_latest_with_observations
from vanecast.plans import training, verification
from vanecast.runtime import INITIAL_PARTITIONS_SETTING, scale_shuffle_partitions
from vanecast.schemas import OBSERVATIONS
from vanecast.warehouse import Warehouse

LOG_ROWS = 800_000

# Rows-per-partition limit, set low enough for small test tables to reach it.
PARTITION_ROWS = 5_000


@pytest.fixture(scope="module")
def long_log(spark, tmp_path_factory) -> str:
    """Write about 24 MB of forecasts covering 100 hours to eight files and return the seed directory."""
    seed_dir = tmp_path_factory.mktemp("long_log")
    spark.range(LOG_ROWS, numPartitions=8).selectExpr(
        "timestamp_seconds(id) AS created_at",
        f"timestamp_seconds({int(at(0).timestamp())} + id % 100 * 3600) AS valid_time",
        "'a' AS location_id",
        "1 AS horizon_hours",
        "rand(1) AS temperature_c",
        "rand(2) AS precipitation_mm",
        "rand(3) AS wind_speed_ms",
        "'gfs_raw' AS model_version",
    ).write.parquet(f"{seed_dir}/predictions.parquet")
    make_df(spark, OBSERVATIONS, [reading(at(0), temperature_c=1.0)]).write.parquet(
        f"{seed_dir}/observations.parquet"
    )
    return str(seed_dir)


@pytest.fixture
def largest_share(spark, long_log):
    """Yield a function that measures the mean fraction of the log read per task in a plan's worst stage.

    Setting minPartitionNum to 1 stops Spark from splitting the scan just to use idle cores.
    """

    def measure(plan) -> float:
        with stages_run(spark) as stages:
            assert plan(spark, long_log).collect()
        return (
            max(stage.inputRecords() / stage.numTasks() for stage in stages) / LOG_ROWS
        )

    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield measure
    spark.conf.unset("spark.sql.files.minPartitionNum")


def test_best_member_holdout_has_bounded_input_per_task(largest_share):
    assert largest_share(training.best_member_holdout) < 0.5


def test_ensemble_training_set_has_bounded_input_per_task(largest_share):
    assert largest_share(training.ensemble_training_set) < 0.5


def test_latest_forecast_per_hour_has_bounded_input_per_task(largest_share):
    assert largest_share(verification.latest_forecast_per_hour) < 0.5


@pytest.fixture
def narrow_session(spark, monkeypatch):
    """Return an isolated Spark session with two shuffle partitions."""
    monkeypatch.setattr("vanecast.runtime.ROWS_PER_PARTITION", PARTITION_ROWS)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


@pytest.fixture(params=[50_000, 200_000])
def rows_per_reducer(request, narrow_session, tmp_path):
    """Return a function that measures the mean shuffle records read per task in a plan's worst stage.

    The prediction log contains one forecast per location and hour.
    """
    hourly_df = narrow_session.range(request.param).selectExpr(
        "timestamp_seconds(id % 100 * 3600) AS time",
        "string(id div 100) AS location_id",
        "rand(1) AS temperature_c",
    )
    forecast_exprs = (
        "time AS created_at",
        "time AS valid_time",
        "0 AS horizon_hours",
        "'gfs_raw' AS model_version",
    )
    hourly_df.selectExpr("location_id", "temperature_c", *forecast_exprs).write.parquet(
        f"{tmp_path}/predictions.parquet"
    )
    hourly_df.selectExpr("*", "'primary' AS source").write.parquet(
        f"{tmp_path}/observations.parquet"
    )

    def measure(plan) -> float:
        with stages_run(narrow_session) as stages:
            assert (
                plan(narrow_session, str(tmp_path)).toArrow().num_rows == request.param
            )
        return max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)

    return measure


def test_ensemble_training_set_has_bounded_shuffle_read_per_task(rows_per_reducer):
    assert rows_per_reducer(training.ensemble_training_set) <= 2 * PARTITION_ROWS


def test_shuffle_partitions_scale_up_as_needed_and_never_down(narrow_session):
    for num_partitions, expected in [(0, None), (2, None), (5, "5"), (3, "5")]:
        scale_shuffle_partitions(narrow_session.range(num_partitions * PARTITION_ROWS))
        assert narrow_session.conf.get(INITIAL_PARTITIONS_SETTING, None) == expected


def test_latest_forecast_per_hour_has_bounded_shuffle_read_per_task(rows_per_reducer):
    assert rows_per_reducer(verification.latest_forecast_per_hour) <= PARTITION_ROWS


def test_observation_join_has_bounded_shuffle_read_per_task(rows_per_reducer):
    def build_join_plan(spark, seed_dir: str):
        tables = Warehouse.copy_of(spark, seed_dir)
        return join_latest_with_observations(
            tables.predictions.read(), tables.observations.read()
        )

    assert rows_per_reducer(build_join_plan) <= 2 * PARTITION_ROWS
