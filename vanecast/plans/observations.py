"""Plans for stored observations, derived features and data quality checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vanecast.jobs.features import rebuild_features, rebuild_grid_features
from vanecast.operators import features, locations, observations, quality
from vanecast.operators.keyed import only
from vanecast.plans.base import PANEL_RANGE, SNAPSHOT_TIME, DataSource, open_tables
from vanecast.schemas import FEATURES


def latest_observation(
    spark: SparkSession, data: DataSource, location_id: str | None = None
) -> DataFrame:
    """Return current conditions: the latest primary observation for each location."""
    return observations.get_current_conditions(
        only(open_tables(spark, data).observations.read(), location_id=location_id)
    )


def recent_observation_history(
    spark: SparkSession, data: DataSource, limit: int = 72
) -> DataFrame:
    """Return the latest `limit` observations per location and source, numbered chronologically."""
    return observations.get_latest_observations(
        open_tables(spark, data).observations.read(), limit
    )


def dashboard_series(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the last 24 hours of temperature, precipitation and wind as time series for the live dashboard."""
    return observations.build_panel_series(
        open_tables(spark, data).observations.read(now - PANEL_RANGE, now)
    )


def daily_weather_summary(spark: SparkSession, data: DataSource) -> DataFrame:
    """Aggregate observations by location and local calendar day."""
    tables = open_tables(spark, data)
    return observations.summarize_by_day(
        tables.observations.read(), tables.locations.read()
    )


def location_directory(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return all locations that are configured or have observations."""
    tables = open_tables(spark, data)
    return locations.build_location_directory(
        tables.locations.read(), tables.observations.read()
    )


def feature_history(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rebuild and return the features table for the full observation history."""
    return rebuild_features(open_tables(spark, data))


def features_with_grid_forecast(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rebuild and return the features with point-in-time grid forecasts for the next six hours."""
    return rebuild_grid_features(open_tables(spark, data))


def current_features(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the latest feature row for each location, used to serve nowcasts."""
    history = observations.primary(open_tables(spark, data).observations.read())
    return features.compute_latest_features(history).select(*FEATURES.columns)


def observation_gaps(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find gaps in each location's hourly history and flag those starting before the polling lookback window."""
    tables = open_tables(spark, data)
    return quality.find_hourly_gaps(
        tables.observations.read(), tables.locations.read(), now
    )


def observation_range_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count out-of-range and empty readings per location and source; batch loads do not validate ranges."""
    return quality.audit_value_ranges(open_tables(spark, data).observations.read())


def source_agreement(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare backup and primary observations to assess whether the backup service is suitable for failover."""
    return quality.compare_backup_to_primary(
        open_tables(spark, data).observations.read()
    )
