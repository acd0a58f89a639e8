"""Plans for training sets, model training with deployment gates, and the daily retraining cycles."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, avg, col, count, inline, lit, when

from vanecast.domain import CORRECTED_VERSION, RAW_VERSION
from vanecast.functions.times import midnight
from vanecast.jobs import forecasting, ingest, runbook, schedule, training
from vanecast.models import correction, ensemble, nowcast, readiness, store
from vanecast.models.correction import Settings
from vanecast.models.holdout import MODEL_KEY
from vanecast.operators.locations import get_location_variables
from vanecast.operators.reshape import PerVariable, aggregate_by_variable
from vanecast.plans.base import SNAPSHOT_TIME, DataSource, open_tables

# Default, lenient and strict training settings for the correction models.
TRIAL_SETTINGS = (Settings(), Settings(100, 10), Settings(500, 30))

_CORRECTION_SCORES = {"benchmark_mae": "mae_raw", "holdout_mae": "mae_corrected"}
_BLEND_SCORES = {
    "holdout_mae": "ensemble_mae",
    "benchmark": "best_member",
    "benchmark_mae": "best_member_mae",
}


def correction_training_set(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each NWP forecast with its residual and its chronological train/holdout assignment."""
    tables = open_tables(spark, data)
    samples_df = correction.training_samples(
        tables.nwp_forecasts.read(), tables.observations.read()
    )
    output_df = samples_df.select(
        *MODEL_KEY, "run_time", "valid_time", *correction.INPUTS, "residual", "is_train"
    )
    return output_df.withColumnsRenamed(
        {name: f"nwp_{name}" for name in store.CORRECTION_MEASURES}
    )


def ensemble_training_set(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the latest member forecasts with the observed value and chronological train/holdout assignment."""
    tables = open_tables(spark, data)
    samples_df = ensemble.training_samples(
        tables.predictions.read(), tables.observations.read()
    )
    return samples_df.select(
        *MODEL_KEY, "valid_time", *ensemble.INPUTS, "observed", "is_train"
    )


def training_readiness(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report which locations have enough forecast-observation pairs to exit cold start."""
    tables = open_tables(spark, data)
    return readiness.count_training_samples(
        tables.nwp_forecasts.read(),
        tables.predictions.read(),
        tables.observations.read(),
        tables.locations.read(),
    )


def best_member_holdout(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the best single member on the holdout set, which is the baseline the ensemble must beat."""
    return ensemble.select_best_members(
        ensemble_training_set(spark, data)
    ).withColumnsRenamed(_BLEND_SCORES)


def model_store_status(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report whether each model used for inference is active, missing or incompatible."""
    tables = open_tables(spark, data)
    return store.get_store_status(
        tables.model_artifacts.read(), tables.locations.read()
    )


def correction_train(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Train the bias corrections and return their holdout errors and deployment status."""
    fits_df = _format_correction_report(
        training.train_corrections(open_tables(spark, data), now)
    )
    return fits_df.select(
        *MODEL_KEY, "n_samples", "n_holdout", *_CORRECTION_SCORES.values(), "deployed"
    )


def linear_correction_fit(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Train only the linear corrections with enough holdout data and report which pass the deployment gate."""
    fits_df = _format_correction_report(
        training.train_corrections(open_tables(spark, data), now, validated_only=True)
    )
    passes_gate = col("deployed").alias("passes_gate")
    return fits_df.select(
        *MODEL_KEY, "n_train", "n_holdout", *_CORRECTION_SCORES.values(), passes_gate
    )


def correction_gate_report(
    spark: SparkSession, data: DataSource, settings: Sequence[Settings] = TRIAL_SETTINGS
) -> DataFrame:
    """Report why a correction would be deployed or skipped, per location, variable and training configuration."""
    return training.try_correction_settings(open_tables(spark, data), settings)


def pooled_correction_trees(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Train one boosted-tree correction per variable and report at which locations it beats the raw forecast."""
    return training.train_pooled_trees(open_tables(spark, data), now).drop(
        "model_path", "updated_at"
    )


def tree_correction_cycle(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Train the pooled tree models and return the saved models' predictions for the latest NWP runs."""
    tables = open_tables(spark, data)
    training.train_pooled_trees(tables, now)
    return forecasting.issue_tree_corrections(tables, now)


def ensemble_train(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Train the ensembles and return each one's holdout error, best-member baseline and deployment status."""
    fits_df = training.train_ensembles(
        open_tables(spark, data), now
    ).withColumnsRenamed(_BLEND_SCORES)
    trained_df = fits_df.filter(col("n_samples") >= ensemble.MIN_SAMPLES)
    return trained_df.select(
        *MODEL_KEY, "n_samples", "n_holdout", *_BLEND_SCORES.values(), "deployed"
    )


def ensemble_weights(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Fit each ensemble on its full history and return the weight of each input."""
    fits_df = training.fit_ungated_blends(open_tables(spark, data), now)
    inputs = arrays_zip(lit(list(ensemble.INPUTS)), "weights", "fill_values")
    terms = inline(inputs).alias("input_name", "weight", "fill_value")
    return fits_df.select(*MODEL_KEY, terms, "intercept", "alpha", "n_samples")


def nowcast_train(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Train the nowcast models and return their holdout error alongside the persistence baseline."""
    models_df = training.train_nowcasts(open_tables(spark, data), now)
    return models_df.select(
        *nowcast.MODEL_KEY, "n_train", "n_holdout", "mae_persistence", "mae_model"
    )


def nowcast_cycle(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Ingest new polls, train the nowcasts and return the saved models' predictions for the coming hours."""
    tables = open_tables(spark, data)
    ingest.ingest_new_polls(tables)
    training.train_nowcasts(tables, now)
    return forecasting.issue_nowcasts(tables, now)


def correction_retrain_cycle(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Retrain the corrections and return the latest NWP runs before and after applying the active models."""
    tables = open_tables(spark, data)
    cycle = training.run_correction_cycle(tables, now)

    def value_for_version(version: str) -> PerVariable:
        return lambda variable: F.max(
            when(col("model_version") == version, col(variable))
        )

    time_columns = ["valid_time", "horizon_hours"]
    values_df = aggregate_by_variable(
        cycle.predictions,
        ["location_id", *time_columns],
        raw_value=value_for_version(RAW_VERSION),
        corrected_value=value_for_version(CORRECTED_VERSION),
    )
    report_df = store.with_model_used(
        values_df, cycle.fits, tables.model_artifacts.read(), store.CORRECTION
    )
    return report_df.select(
        *MODEL_KEY, *time_columns, "raw_value", "corrected_value", "model_used"
    )


def ensemble_daily_cycle(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Retrain the ensembles, issue forecasts and select champions; return a summary per location and variable."""
    tables = open_tables(spark, data)
    cycle = training.run_ensemble_cycle(tables, now)
    prediction_stats_df = aggregate_by_variable(
        cycle.predictions,
        ["location_id"],
        n_predicted=count,
        mean_predicted=avg,
        last_valid_time=lambda variable: F.max(
            when(col(variable).isNotNull(), col("valid_time"))
        ),
    )
    champions_df = tables.model_champions.read().select(
        *MODEL_KEY,
        col("model_version").alias("champion"),
        col("mae").alias("champion_mae"),
    )
    location_variables_df = get_location_variables(tables.locations.read())
    return (
        store.with_model_used(
            location_variables_df,
            cycle.fits,
            tables.model_artifacts.read(),
            store.ENSEMBLE,
        )
        .join(prediction_stats_df, list(MODEL_KEY), "left")
        .fillna({"n_predicted": 0})
        .join(champions_df, list(MODEL_KEY), "left")
    )


def train_and_select_cycle(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Retrain corrections and ensembles, issue ensemble forecasts, select champions and return a combined report."""
    return training.retrain_everything(open_tables(spark, data), now)


def bootstrap_to_best_forecast(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run every batch job in order, starting with the backfills, and return the best available forecast."""
    return runbook.bootstrap(open_tables(spark, data), now)


def scheduled_day_replay(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the jobs scheduled from midnight UTC to `now` and return the predictions that each job appended."""
    return schedule.run_due_jobs(
        open_tables(spark, data), midnight(now.astimezone(UTC).date()), now
    )


def _format_correction_report(fits_df: DataFrame) -> DataFrame:
    return fits_df.filter(
        col("n_samples") >= correction.MIN_SAMPLES
    ).withColumnsRenamed(_CORRECTION_SCORES)
