"""Plans for forecast verification and champion model selection."""

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vanecast.domain import PRIMARY_SOURCE
from vanecast.jobs.training import select_champions
from vanecast.operators import champions, forecasts, verification
from vanecast.operators.champions import SCORING_WINDOW_HOURS
from vanecast.operators.keyed import only
from vanecast.operators.verification import LEADERBOARD_WINDOW_HOURS
from vanecast.plans.base import (
    SNAPSHOT_TIME,
    DataSource,
    open_tables,
    read_scoring_window,
)

# When the daily champion selection runs.
SELECTION_TIME = time(6, 20, tzinfo=UTC)


def latest_forecast_per_hour(spark: SparkSession, data: DataSource) -> DataFrame:
    """Deduplicate the prediction log to the latest forecast per location, model and hour."""
    return forecasts.latest_forecasts(open_tables(spark, data).predictions.read())


def model_leaderboard(
    spark: SparkSession,
    data: DataSource,
    now: datetime = SNAPSHOT_TIME,
    hours: int = LEADERBOARD_WINDOW_HOURS,
    location_id: str | None = None,
    source: str = PRIMARY_SOURCE,
) -> DataFrame:
    """Return error metrics per model and location over the last `hours`, counting each hour once."""
    return verification.build_leaderboard(
        *read_scoring_window(open_tables(spark, data), hours, now, location_id), source
    )


def leaderboard_report(
    spark: SparkSession,
    data: DataSource,
    now: datetime = SNAPSHOT_TIME,
    hours: int = LEADERBOARD_WINDOW_HOURS,
    location_id: str | None = None,
    source: str = PRIMARY_SOURCE,
) -> DataFrame:
    """Return the leaderboard as one nested record per location, including the best model for temperature."""
    return verification.build_nested_report(
        model_leaderboard(spark, data, now, hours, location_id, source), hours
    )


def leaderboard_by_source(
    spark: SparkSession,
    data: DataSource,
    now: datetime = SNAPSHOT_TIME,
    hours: int = LEADERBOARD_WINDOW_HOURS,
    location_id: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Return each model's errors per observation source, to show sensitivity to the choice of ground truth."""
    predictions_df, observations_df = read_scoring_window(
        open_tables(spark, data), hours, now, location_id
    )
    if source is not None:
        observations_df = observations_df.filter(
            col("source").isin(source, PRIMARY_SOURCE)
        )
    return only(
        verification.score_by_source(predictions_df, observations_df), source=source
    )


def variable_ranking(
    spark: SparkSession,
    data: DataSource,
    now: datetime = SNAPSHOT_TIME,
    hours: int = SCORING_WINDOW_HOURS,
    location_id: str | None = None,
) -> DataFrame:
    """Rank the models by accuracy for each location and variable."""
    return verification.rank_by_variable(
        *read_scoring_window(open_tables(spark, data), hours, now, location_id)
    )


def horizon_coverage(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each model's current maximum forecast horizon and its resulting champion eligibility."""
    recent_df = open_tables(spark, data).predictions.read(
        since=now - timedelta(hours=champions.COVERAGE_WINDOW_HOURS)
    )
    return champions.compute_horizon_coverage(recent_df, now)


def champion_selection(
    spark: SparkSession,
    data: DataSource,
    now: datetime = SNAPSHOT_TIME,
    hours: int = SCORING_WINDOW_HOURS,
) -> DataFrame:
    """Select champions based on the last `hours` and return the updated champions table."""
    return select_champions(open_tables(spark, data), now, hours)


def champions_by_location(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the stored champions as one nested record per location."""
    return champions.nest_by_location(open_tables(spark, data).model_champions.read())


def champion_backtest(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME, days: int = 7
) -> DataFrame:
    """Backtest daily champion selection over the last `days` and return each champion's next-day error."""
    tables = open_tables(spark, data)
    first_selection_time = datetime.combine(
        now.astimezone(UTC).date() - timedelta(days=days), SELECTION_TIME
    )
    return champions.backtest_champions(
        tables.predictions.read(),
        tables.observations.read(),
        tables.locations.read(),
        first_selection_time,
        days,
    )
