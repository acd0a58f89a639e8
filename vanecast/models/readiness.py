"""Check which locations have enough history to train their models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from vanecast.models import correction, ensemble
from vanecast.models.holdout import MODEL_KEY
from vanecast.operators.forecasts import filter_grid_model, join_observations
from vanecast.operators.locations import get_location_variables
from vanecast.operators.reshape import aggregate_by_variable
from vanecast.operators.verification import pair_count


def count_training_samples(
    nwp_forecasts: DataFrame,
    predictions: DataFrame,
    observations: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Count the training samples available to each model kind, per configured location and variable."""
    correction_counts = aggregate_by_variable(
        join_observations(filter_grid_model(nwp_forecasts), observations),
        ["location_id"],
        n_pairs=lambda _: count("*"),
        correction_samples=pair_count,
    )
    member_forecasts = ensemble.pivot_member_forecasts(predictions, observations)
    ensemble_counts = member_forecasts.groupBy(*MODEL_KEY).agg(
        count("*").alias("ensemble_samples")
    )
    counts = (
        get_location_variables(locations)
        .join(correction_counts, list(MODEL_KEY), "left")
        .join(ensemble_counts, list(MODEL_KEY), "left")
        .fillna(0)
    )
    return counts.select(
        *MODEL_KEY,
        "n_pairs",
        "correction_samples",
        (col("correction_samples") >= correction.MIN_SAMPLES).alias("correction_ready"),
        "ensemble_samples",
        (col("ensemble_samples") >= ensemble.MIN_SAMPLES).alias("ensemble_ready"),
    )
