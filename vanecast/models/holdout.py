"""Time-based train/holdout split used to validate every model before promotion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from vanecast.functions.times import DAY
from vanecast.operators.series import with_position

HOLDOUT_PERCENT = 20

# Minimum holdout size for a meaningful estimate of model skill.
MIN_HOLDOUT_SAMPLES = 20

# Key columns that identify a per-location model.
MODEL_KEY = ("location_id", "variable")


def split_by_time(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_seconds: int = DAY,
    sizing_df: DataFrame | None = None,
) -> DataFrame:
    """Apply `with_position` and add `is_train`: true for each key's oldest rows, false for the holdout."""
    numbered = with_position(df, keys, order_by, slice_seconds, sizing_df)
    return numbered.withColumn("is_train", is_in_oldest_percent(100 - HOLDOUT_PERCENT))


def is_in_oldest_percent(percent: Column | int) -> Column:
    """Return whether a `with_position` row is in the first `percent` of its series, rounded down."""
    return col("position") * 100 <= col("total") * percent


def held_out(value: Column) -> Column:
    """Return `value` for holdout samples and null otherwise, so aggregates cover only the holdout set."""
    return when(~col("is_train"), value)
