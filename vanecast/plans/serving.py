"""Plans that serve forecasts to applications and dashboards."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from vanecast.domain import ENSEMBLE_VERSION, ENSEMBLE_MEMBERS
from vanecast.jobs.serving import serve_requests, read_servable_predictions
from vanecast.operators import forecasts, serving
from vanecast.operators.keyed import only
from vanecast.operators.locations import get_location_ids
from vanecast.plans.base import SNAPSHOT_TIME, DataSource, open_tables
from vanecast.streaming.serving import ServedRowsUpdater
from vanecast.warehouse import Warehouse


def best_forecast(
    spark: SparkSession, data: DataSource, location_id: str | None = None
) -> DataFrame:
    """Return each variable's forecast from its champion model, merged by valid time."""
    tables = open_tables(spark, data)
    champions = only(tables.model_champions.read(), location_id=location_id)
    return serving.get_champion_forecasts(
        champions, read_servable_predictions(tables, location_id)
    )


def raw_vs_corrected(
    spark: SparkSession, data: DataSource, location_id: str | None = None
) -> DataFrame:
    """Compare the raw and bias-corrected grid forecasts and flag rows that differ."""
    return serving.compare_raw_and_corrected(
        read_servable_predictions(open_tables(spark, data), location_id)
    )


def served_predictions(
    spark: SparkSession,
    data: DataSource,
    location_id: str | None = None,
    model_version: str | None = None,
) -> DataFrame:
    """Return the latest prediction per location and horizon with its feature timestamp, optionally for one model."""
    tables = open_tables(spark, data)
    observations = only(tables.observations.read(), location_id=location_id)
    return serving.get_latest_per_horizon(
        read_servable_predictions(tables, location_id, model_version), observations
    )


def served_predictions_by_model(
    spark: SparkSession,
    data: DataSource,
    location_id: str | None = None,
    model_version: str | None = None,
) -> DataFrame:
    """Return the current forecast for each model and location."""
    return serving.get_current_by_model(
        read_servable_predictions(open_tables(spark, data), location_id, model_version)
    )


def prediction_lookup(spark: SparkSession, data: DataSource) -> DataFrame:
    """Consume the full prediction log, then serve each location's forecast for each version and `ANY_VERSION`."""
    tables = open_tables(spark, data)
    ServedRowsUpdater(tables).run(tables.predictions.stream())
    versions = explode(lit([*ENSEMBLE_MEMBERS, ENSEMBLE_VERSION, serving.ANY_VERSION]))
    return serve_requests(
        tables,
        get_location_ids(tables.locations.read()).withColumn(
            "requested_version", versions
        ),
    )


def latest_model_run(
    spark: SparkSession, data: DataSource, location_id: str | None = None
) -> DataFrame:
    """Return all horizons of the latest stored run for each model and location."""
    return forecasts.get_latest_runs(
        only(open_tables(spark, data).nwp_forecasts.read(), location_id=location_id)
    )


def forecast_comparison_series(
    spark: SparkSession,
    data: DataSource,
    now: datetime = SNAPSHOT_TIME,
    location_id: str | None = None,
) -> DataFrame:
    """Return forecasts valid after `now` as series for the model comparison chart, in local time."""
    return _build_comparison_series(
        open_tables(spark, data), now, location_id, every_hour=False
    )


def nearest_forecast_point(
    spark: SparkSession,
    data: DataSource,
    now: datetime = SNAPSHOT_TIME,
    location_id: str | None = None,
) -> DataFrame:
    """Return each model's nearest forecast point for every hour of the comparison chart."""
    return serving.find_nearest_points(
        _build_comparison_series(
            open_tables(spark, data), now, location_id, every_hour=True
        )
    )


def _build_comparison_series(
    tables: Warehouse, now: datetime, location_id: str | None, every_hour: bool
) -> DataFrame:
    champions = only(tables.model_champions.read(), location_id=location_id)
    locations = only(tables.locations.read(), id=location_id)
    return serving.build_comparison_series(
        read_servable_predictions(tables, location_id),
        champions,
        locations,
        now,
        every_hour,
    )
