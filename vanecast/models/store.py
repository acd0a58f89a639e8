"""Store linear models as table rows, keyed by '<location_id>/<kind>_<variable>'.

Models are plain numeric arrays, so inference is a join and a dot product inside the JVM and scales to
any number of locations.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    forall,
    left,
    length,
    lit,
    raise_error,
    size,
    struct,
    substr,
    substring_index,
    when,
)

from vanecast.domain import ENSEMBLE_MEMBERS, VARIABLES
from vanecast.models.holdout import MODEL_KEY
from vanecast.operators.locations import get_location_variables
from vanecast.operators.reshape import with_column_evaluated_once

CORRECTION = "gfs_correction"
ENSEMBLE = "ensemble"

_TIME_INPUTS = ("horizon_hours", "hour_sin", "hour_cos")
CORRECTION_MEASURES = (*VARIABLES, "humidity_pct", "pressure_hpa")

# Input columns for each model kind, in the same order as its weights.
INPUT_NAMES = {
    CORRECTION: (*CORRECTION_MEASURES, *_TIME_INPUTS),
    ENSEMBLE: (*ENSEMBLE_MEMBERS, *_TIME_INPUTS),
}

_INT32_MAX = 2**31 - 1


def to_artifacts(fits: DataFrame, kind: str, now: datetime) -> DataFrame:
    """Convert per-location fits to model table rows."""
    overflow_error = raise_error(
        "a model has more samples than the model table can count"
    )
    return fits.withColumns(
        {
            "model_key": _model_key(lit(kind)),
            "members": lit(list(ENSEMBLE_MEMBERS) if kind == ENSEMBLE else None),
            "input_names": lit(list(INPUT_NAMES[kind])),
            "n_samples": when(
                col("n_samples") <= _INT32_MAX, col("n_samples")
            ).otherwise(overflow_error),
            "updated_at": lit(now),
        }
    )


def get_usable_models(artifacts: DataFrame, kind: str) -> DataFrame:
    """Return `location_id`, `variable` and `model` for models of `kind` compatible with the current inputs."""
    model_name = substring_index("model_key", "/", -1)
    matches_kind = col("model_key").contains("/") & model_name.isin(
        *(f"{kind}_{variable}" for variable in VARIABLES)
    )
    return artifacts.filter(matches_kind & _is_usable(kind)).select(
        left("model_key", length("model_key") - length(model_name) - 1).alias(
            "location_id"
        ),
        substr(model_name, lit(len(kind) + 2)).alias("variable"),
        struct("weights", "fill_values", "intercept").alias("model"),
    )


def group_models_by_location(artifacts: DataFrame, kind: str) -> DataFrame:
    """Return one row per location with a usable model; the `models` struct has one field per variable."""
    fields = (
        F.max(when(col("variable") == name, col("model"))).alias(name)
        for name in VARIABLES
    )
    return (
        get_usable_models(artifacts, kind)
        .groupBy("location_id")
        .agg(struct(*fields).alias("models"))
    )


def with_linear_prediction(
    df: DataFrame, output_col: str, model: Column, inputs: Sequence[Column | str]
) -> DataFrame:
    """Add the linear prediction, imputing missing inputs with their fill values; null if there is no model.

    The sum is evaluated in a separate step. Inlining it into every expression that uses it would make the
    generated method too large for the JVM to compile.
    """
    weights = model["weights"]
    fill_values = model["fill_values"]
    terms = (
        weights[index] * coalesce(value, fill_values[index])
        for index, value in enumerate(inputs)
    )
    return with_column_evaluated_once(df, output_col, sum(terms, model["intercept"]))


def with_model_used(
    df: DataFrame, fits: DataFrame, artifacts: DataFrame, kind: str
) -> DataFrame:
    """Add `model_used` per location and variable: 'new' if `fits` deployed one, else 'stored' or 'none'."""
    join_keys = list(MODEL_KEY)
    newly_deployed = fits.filter("deployed").select(
        *join_keys, lit("new").alias("model_used")
    )
    active_models = (
        get_usable_models(artifacts, kind)
        .select(*join_keys)
        .join(newly_deployed, join_keys, "left")
    )
    return df.join(
        active_models.fillna({"model_used": "stored"}), join_keys, "left"
    ).fillna({"model_used": "none"})


def get_store_status(artifacts: DataFrame, locations: DataFrame) -> DataFrame:
    """Report whether each model needed for inference is active, missing (cold start) or incompatible."""
    required_models = (
        get_location_variables(locations)
        .withColumn("kind", explode(lit(list(INPUT_NAMES))))
        .withColumn("model_key", _model_key(col("kind")))
    )
    is_usable = when(col("kind") == ENSEMBLE, _is_usable(ENSEMBLE)).otherwise(
        _is_usable(CORRECTION)
    )
    status = (
        when(col("updated_at").isNull(), "cold_start")
        .when(is_usable, "active")
        .otherwise("incompatible")
    )
    return required_models.join(artifacts, "model_key", "left").select(
        "location_id",
        "kind",
        "variable",
        status.alias("status"),
        "n_samples",
        "updated_at",
    )


def _model_key(kind: Column) -> Column:
    return concat("location_id", lit("/"), kind, lit("_"), "variable")


def _is_usable(kind: str) -> Column:
    def is_complete(array_col: str) -> Column:
        return (size(array_col) == len(INPUT_NAMES[kind])) & forall(
            array_col, lambda x: x.isNotNull()
        )

    complete = is_complete("weights") & is_complete("fill_values")
    return (
        complete & col("members").eqNullSafe(lit(list(ENSEMBLE_MEMBERS)))
        if kind == ENSEMBLE
        else complete
    )
