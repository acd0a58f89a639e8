"""Nowcast models that predict the next few hours of each variable from window features pooled across locations.

Models predict the change from the current value, so predicting zero equals the persistence baseline.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from vanecast.domain import NOWCAST_VERSION, VARIABLES
from vanecast.functions.numeric import clamp_to_physical_bounds
from vanecast.functions.times import HOUR, WEEK, add_seconds
from vanecast.models.holdout import held_out, split_by_time
from vanecast.models.ridge import BLOCK_ROWS, fit_ridge
from vanecast.models.store import with_linear_prediction
from vanecast.operators.features import compute_features, compute_latest_features
from vanecast.operators.observations import primary
from vanecast.operators.reshape import PerVariable, unpivot_variables
from vanecast.runtime import broadcast_if_small
from vanecast.schemas import FEATURE_COLUMNS, PREDICTIONS

HORIZONS = (1, 2, 3, 4, 5, 6)
MODEL_KEY = ("variable", "horizon_hours")

# Window features are expressed as deltas from the current value. This makes them comparable across
# climates and makes it reasonable to impute missing values with the global mean.
_WINDOW_SUFFIXES = ("lag_1", "lag_4", "roll_3", "roll_12")
INPUTS = (
    "value",
    *(f"{window}_minus_value" for window in _WINDOW_SUFFIXES),
    "humidity_pct",
    "pressure_hpa",
)


def build_model_inputs(
    features: DataFrame, id_cols: Sequence[str], **extra_exprs: PerVariable
) -> DataFrame:
    """Build each variable's `INPUTS` from feature rows that include the variables' current values."""
    deltas = {
        f"{window}_minus_value": partial(_delta_from_current, window)
        for window in _WINDOW_SUFFIXES
    }
    return unpivot_variables(
        features,
        [*id_cols, "humidity_pct", "pressure_hpa"],
        value=col,
        **deltas,
        **extra_exprs,
    )


def training_samples(observations: DataFrame) -> DataFrame:
    """Build one sample per feature row and variable, with the `INPUTS` and per-horizon `changes` as labels.

    All locations share one train/holdout cutoff. Changes that span the cutoff are null,
    so holdout data cannot leak into the training labels.
    """
    readings = primary(observations)
    cutoff, n_blocks = _compute_cutoff_and_block_count(readings)
    origin_time = add_seconds("time", -col("horizon") * HOUR)

    def collect_future_values(variable: str) -> Column:
        by_horizon = (
            F.max(when(col("horizon") == hours, col(variable))) for hours in HORIZONS
        )
        return array(*by_horizon).alias(f"later_{variable}")

    def compute_changes(variable: str) -> Column:
        return array(
            *(
                col(f"later_{variable}")[index] - col(variable)
                for index in range(len(HORIZONS))
            )
        )

    future_values = (
        readings.withColumn("horizon", explode(lit(list(HORIZONS))))
        .filter((col("time") < cutoff) | (origin_time >= cutoff))
        .groupBy("location_id", origin_time.alias("time"))
        .agg(*map(collect_future_values, VARIABLES))
    )
    labelled_features = (
        compute_features(readings, keep=VARIABLES)
        .join(future_values, ["location_id", "time"])
        .withColumn("block", pmod(xxhash64("location_id", "time"), lit(n_blocks)))
        .withColumn("is_train", col("time") < cutoff)
        .repartition("block")
    )
    return build_model_inputs(
        labelled_features, ["block", "is_train"], changes=compute_changes
    )


def fit_nowcasts(samples: DataFrame) -> DataFrame:
    """Fit one pooled ridge model per variable and horizon, and score it against persistence on the holdout.

    Scores come from a fit on the training split. The weights are then refitted on all samples.
    """
    labels = {hours: col("changes")[index] for index, hours in enumerate(HORIZONS)}
    renames = {
        "label": "horizon_hours",
        "holdout_mae": "mae_model",
        "label_mae": "mae_persistence",
    }
    return (
        fit_ridge(samples, ["variable"], INPUTS, labels, col("block"))
        .withColumnsRenamed(renames)
        .filter(col("mae_model").isNotNull())
        .withColumn("input_names", lit(list(INPUTS)))
    )


def predict(observations: DataFrame, models: DataFrame, now: datetime) -> DataFrame:
    """Predict from each location's latest feature row, for horizons with a valid time after `now`.

    Falls back to the current value when a model did not beat persistence on the holdout.
    Variables with no current value or no model are null; hours where this applies to all are omitted.
    """
    inputs = build_model_inputs(
        compute_latest_features(primary(observations), keep=VARIABLES),
        ["location_id", "time"],
    )
    use_persistence = (col("mae_model") >= col("mae_persistence")).alias("lost")
    linear_models = models.select(
        *MODEL_KEY,
        use_persistence,
        struct("weights", "fill_values", "intercept").alias("model"),
    )
    changes = with_linear_prediction(
        inputs.join(broadcast_if_small(linear_models), "variable"),
        "change",
        col("model"),
        INPUTS,
    )

    def build_nowcast_column(variable: str) -> Column:
        predicted = clamp_to_physical_bounds(
            variable, col("value") + when(col("lost"), 0.0).otherwise(col("change"))
        )
        return F.max(when(col("variable") == variable, predicted)).alias(variable)

    return (
        changes.withColumn(
            "valid_time", add_seconds("time", col("horizon_hours") * HOUR)
        )
        .filter((col("valid_time") > now) & col("value").isNotNull())
        .groupBy("location_id", "valid_time", "horizon_hours")
        .agg(*map(build_nowcast_column, VARIABLES))
        .withColumns({"created_at": lit(now), "model_version": lit(NOWCAST_VERSION)})
        .select(*PREDICTIONS.columns)
    )


def _compute_cutoff_and_block_count(readings: DataFrame) -> tuple[Column, int]:
    """Return the first holdout time, splitting on distinct times, and the block count for the readings."""
    times = split_by_time(
        readings.groupBy("source", "time").count(), ["source"], ["time"], WEEK
    )
    cutoff_micros, n_readings = times.agg(
        F.min(held_out(unix_micros("time"))), F.sum("count")
    ).first()
    return (
        timestamp_micros(lit(cutoff_micros).cast("bigint")),
        (n_readings or 0) // BLOCK_ROWS + 1,
    )


def _delta_from_current(window: str, variable: str) -> Column:
    name = f"{variable}_{window}"
    return (
        col(name) - col(variable)
        if name in FEATURE_COLUMNS
        else lit(None).cast("double")
    )
