"""Stacking ensemble: a linear blend of member forecasts, trained per location and variable."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count_if,
    get,
    lit,
    struct,
    when,
)

from vanecast.domain import ENSEMBLE_VERSION, ENSEMBLE_MEMBERS, VARIABLES
from vanecast.functions.numeric import (
    is_lower_beyond_tolerance,
    clamp_to_physical_bounds,
)
from vanecast.functions.times import WEEK, encode_cyclical_hour
from vanecast.models import store
from vanecast.models.holdout import (
    MIN_HOLDOUT_SAMPLES,
    MODEL_KEY,
    held_out,
    split_by_time,
)
from vanecast.models.ridge import fit_ridge, block_id_from_position
from vanecast.operators.forecasts import (
    member_value,
    members_side_by_side,
    observed,
    join_observations,
)
from vanecast.operators.observations import primary
from vanecast.operators.reshape import unpivot_variables

INPUTS = store.INPUT_NAMES[store.ENSEMBLE]
MIN_SAMPLES = 100


def pivot_member_forecasts(
    predictions: DataFrame, observations: DataFrame
) -> DataFrame:
    """Pivot forecasts to one column per member and one row per location, variable and hour.

    Only rows with an observation and at least one member forecast are kept.
    """
    hourly = join_observations(members_side_by_side(predictions), observations)
    member_values = {member: member_value(member) for member in ENSEMBLE_MEMBERS}
    unpivoted = unpivot_variables(
        hourly,
        ["location_id", "valid_time", "horizon_hours"],
        observed=observed,
        **member_values,
    )
    return unpivoted.filter(
        col("observed").isNotNull() & coalesce(*ENSEMBLE_MEMBERS).isNotNull()
    )


def training_samples(predictions: DataFrame, observations: DataFrame) -> DataFrame:
    """Return `pivot_member_forecasts` with all `INPUTS`, split by time within each location and variable.

    Each sample has its own observation, so the observations identify high-volume locations without
    scanning the prediction log.
    """
    observed_hours = unpivot_variables(
        primary(observations), ["location_id", col("time").alias("valid_time")]
    )
    samples = split_by_time(
        pivot_member_forecasts(predictions, observations),
        MODEL_KEY,
        ["valid_time"],
        WEEK,
        observed_hours,
    )
    return samples.withColumns(encode_cyclical_hour("valid_time"))


def select_best_members(samples: DataFrame) -> DataFrame:
    """Select the member with the lowest holdout MAE per location and variable as the blend's benchmark."""
    totals = samples.groupBy(*MODEL_KEY).agg(
        count_if(~col("is_train")).alias("n_holdout"),
        *(F.sum(expr).alias(name) for name, expr in _member_aggregates().items()),
    )
    return _with_best_member(totals)


def fit_blends(samples: DataFrame) -> DataFrame:
    """Fit a ridge blend for each location and variable, and flag whether to deploy it.

    A blend must have enough samples and outperform the best member on the holdout set; `skip_reason`
    records which check failed.
    """
    labels = {"observed": col("observed")}
    models = fit_ridge(
        samples,
        MODEL_KEY,
        INPUTS,
        labels,
        block_id_from_position(),
        _member_aggregates(),
    )
    skip_reason = when(col("n_samples") < MIN_SAMPLES, "too_few_samples").when(
        ~is_lower_beyond_tolerance(col("holdout_mae"), col("benchmark_mae")),
        "loses_to_best_member",
    )
    return _with_best_member(models).withColumns(
        {"skip_reason": skip_reason, "deployed": skip_reason.isNull()}
    )


def predict(
    predictions: DataFrame, artifacts: DataFrame, now: datetime, widen: bool = True
) -> DataFrame:
    """Return blended forecasts for every hour after `now` with a usable blend and at least one member forecast."""
    future_forecasts = members_side_by_side(
        predictions.filter(col("valid_time") > now), widen=widen
    )
    hourly = future_forecasts.join(
        store.group_models_by_location(artifacts, store.ENSEMBLE), "location_id"
    )
    time_features = [col("horizon_hours"), *encode_cyclical_hour("valid_time").values()]
    member_values = {
        variable: [member_value(member)(variable) for member in ENSEMBLE_MEMBERS]
        for variable in VARIABLES
    }
    for variable in VARIABLES:
        hourly = store.with_linear_prediction(
            hourly,
            variable,
            col("models")[variable],
            [*member_values[variable], *time_features],
        )

    def build_forecast_column(variable: str) -> Column:
        has_member = coalesce(*member_values[variable]).isNotNull()
        return when(
            has_member, clamp_to_physical_bounds(variable, col(variable))
        ).alias(variable)

    blended_forecasts = hourly.select(
        lit(now).alias("created_at"),
        "valid_time",
        "location_id",
        "horizon_hours",
        *map(build_forecast_column, VARIABLES),
        lit(ENSEMBLE_VERSION).alias("model_version"),
    )
    return blended_forecasts.dropna(how="all", subset=list(VARIABLES))


def _member_aggregates() -> dict[str, Column]:
    aggregates = {}
    for member in ENSEMBLE_MEMBERS:
        abs_error = held_out(F.abs(col(member) - col("observed")))
        aggregates |= {
            f"{member}_error": abs_error,
            f"{member}_scored": abs_error.isNotNull().cast("int"),
        }
    return aggregates


def _with_best_member(totals: DataFrame) -> DataFrame:
    """Replace the summed `_member_aggregates` columns with `benchmark`, `benchmark_mae` and `n_scored`."""

    def score_member(member: str) -> Column:
        n_scored = col(f"{member}_scored")
        mae = when(n_scored >= MIN_HOLDOUT_SAMPLES, col(f"{member}_error") / n_scored)
        return struct(
            lit(member).alias("benchmark"),
            mae.alias("benchmark_mae"),
            n_scored.alias("n_scored"),
        )

    min_mae = array_min("scores.benchmark_mae")
    best_member = get(
        F.filter(
            "scores",
            lambda member: ~is_lower_beyond_tolerance(min_mae, member["benchmark_mae"]),
        ),
        0,
    )
    ranked = totals.withColumn(
        "scores", array(*map(score_member, ENSEMBLE_MEMBERS))
    ).withColumn("best", best_member)
    return ranked.select("*", "best.*").drop("scores", "best", *_member_aggregates())
