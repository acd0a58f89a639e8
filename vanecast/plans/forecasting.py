"""Plans that load gridded and point model runs into the forecast table and issue predictions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vanecast.jobs import forecasting
from vanecast.operators.quality import missing_horizons
from vanecast.plans.base import SNAPSHOT_TIME, DataSource, mark_loaded_rows, open_tables
from vanecast.sources import grid


def grid_point_extraction(spark: SparkSession, data: DataSource) -> DataFrame:
    """Extract point forecasts for the configured locations from all grid runs, in station units."""
    tables = open_tables(spark, data)
    return grid.extract_point_forecasts(
        tables.grid_cells.read(), tables.locations.read()
    )


def grid_run_resolution(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each scheduled fetch's expected grid run, the run used after any fallback, and its completeness."""
    return grid.get_fetch_outcomes(
        open_tables(spark, data).grid_cells.read(), grid.get_scheduled_fetch_times(now)
    )


def missing_forecast_cycles(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the expected grid runs and horizons that are missing and need a backfill."""
    tables = open_tables(spark, data)
    run_times = forecasting.daily_runs(now.astimezone(UTC).date())
    stored_forecasts = tables.nwp_forecasts.read(run_times[0], run_times[-1])
    return missing_horizons(
        stored_forecasts,
        tables.locations.read(),
        run_times,
        forecasting.BACKFILL_HORIZONS,
    )


def backfill_grid_forecasts(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill recent midnight grid runs and return the forecast table with backfilled rows flagged."""
    tables = open_tables(spark, data)
    loaded = forecasting.backfill_grid(tables, now.astimezone(UTC).date())
    return mark_loaded_rows(
        tables.nwp_forecasts, loaded, "backfilled", lit(True), False
    )


def grid_forecast_cycle(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the latest published grid run and return the raw and corrected predictions issued from it."""
    return forecasting.run_grid_cycle(open_tables(spark, data), now).drop(
        "correction_active"
    )


def forecast_upsert(spark: SparkSession, data: DataSource) -> DataFrame:
    """Upsert point model responses into the forecast table and return it with each row's upsert outcome."""
    tables = open_tables(spark, data)
    loaded = forecasting.upsert_forecasts(tables)
    return mark_loaded_rows(
        tables.nwp_forecasts, loaded, "outcome", col("outcome"), "untouched"
    )


def point_model_cycle(spark: SparkSession, data: DataSource) -> DataFrame:
    """Load the point model runs and return the appended raw predictions."""
    return forecasting.run_point_model_cycle(open_tables(spark, data))


def fetch_and_correct_cycle(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the point model runs, bias-correct the latest grid runs, and return predictions from both stages."""
    return forecasting.fetch_and_correct(open_tables(spark, data), now)


def correction_predict(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Apply the stored bias correction models to the latest stored grid runs and return the predictions."""
    return forecasting.issue_corrections(open_tables(spark, data), now).drop("run_time")


def ensemble_predict(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Apply the stored ensemble models to member forecasts valid after `now` and return the predictions."""
    return forecasting.issue_ensemble(open_tables(spark, data), now)
