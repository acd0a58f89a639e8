"""Score forecasts against observations and rank models by their error metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    when,
)

from vanecast.domain import (
    PRECIPITATION,
    PRIMARY_SOURCE,
    TEMPERATURE,
    VARIABLES,
    WIND_SPEED,
)
from vanecast.functions.numeric import is_lower_beyond_tolerance, stable_round
from vanecast.operators.forecasts import (
    error,
    latest_forecasts,
    join_latest_with_observations,
)
from vanecast.operators.keyed import with_tie_rank
from vanecast.operators.observations import primary
from vanecast.operators.reshape import aggregate_by_variable

LEADERBOARD_WINDOW_HOURS = 168
REPORT_DECIMALS = 3


def pair_count(variable: str) -> Column:
    """Return an aggregate expression counting pairs with non-null forecast and observed values."""
    return count(error(variable))


def mae(variable: str) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return avg(F.abs(error(variable)))


def rmse(variable: str) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(avg(error(variable) * error(variable)))


def bias(variable: str) -> Column:
    """Return an aggregate expression for the mean error (forecast minus observed)."""
    return avg(error(variable))


def build_scored_pairs(
    predictions: DataFrame, observations: DataFrame, source: str = PRIMARY_SOURCE
) -> DataFrame:
    """Join each version's latest forecast per hour to the matching observation from `source`."""
    return join_latest_with_observations(predictions, observations, source).drop(
        "_part"
    )


def score_by_variable(
    pairs: DataFrame, keys: Sequence[str] = ("location_id", "model_version")
) -> DataFrame:
    """Compute `n` and `mae` per key and variable, with the key's `temperature_mae` as a tiebreaker."""
    return aggregate_by_variable(
        pairs, keys, n=pair_count, mae=mae, temperature_mae=lambda _: mae(TEMPERATURE)
    )


def build_leaderboard(
    predictions: DataFrame, observations: DataFrame, source: str = PRIMARY_SOURCE
) -> DataFrame:
    """Compute unrounded error metrics per location and version against the observations from `source`."""
    return (
        build_scored_pairs(predictions, observations, source)
        .groupBy("location_id", "model_version")
        .agg(
            count("*").alias("scored"),
            mae(TEMPERATURE).alias("temp_mae"),
            rmse(TEMPERATURE).alias("temp_rmse"),
            bias(TEMPERATURE).alias("temp_bias"),
            pair_count(TEMPERATURE).alias("temp_n"),
            mae(WIND_SPEED).alias("wind_mae"),
            pair_count(WIND_SPEED).alias("wind_n"),
            mae(PRECIPITATION).alias("precip_mae"),
            pair_count(PRECIPITATION).alias("precip_n"),
        )
    )


def score_by_source(predictions: DataFrame, observations: DataFrame) -> DataFrame:
    """Score each version against every source, and against the primary source at the same timestamps.

    `is_best` flags the version with the lowest MAE per location, source and variable, breaking ties alphabetically.
    """
    join_keys = ["location_id", "valid_time"]
    group_keys = ["location_id", "source", "variable"]
    readings = observations.withColumnRenamed("time", "valid_time")
    actuals = readings.select(
        *join_keys,
        "source",
        *(col(name).alias(f"observed_{name}") for name in VARIABLES),
    )
    actuals = actuals.join(
        primary(readings).select(*join_keys, struct(*VARIABLES).alias("primary")),
        join_keys,
        "left",
    )

    def primary_abs_error(variable: str) -> Column:
        return when(
            error(variable).isNotNull(), F.abs(col(variable) - col("primary")[variable])
        )

    scores = aggregate_by_variable(
        latest_forecasts(predictions).join(actuals, join_keys),
        ["location_id", "source", "model_version"],
        n=pair_count,
        mae=mae,
        bias=bias,
        n_primary=lambda variable: count(primary_abs_error(variable)),
        mae_primary=lambda variable: avg(primary_abs_error(variable)),
    ).filter(col("n") > 0)
    group_window = Window.partitionBy(*group_keys)
    tied_version = when(
        ~is_lower_beyond_tolerance(F.min("mae").over(group_window), col("mae")),
        col("model_version"),
    )
    return scores.withColumn("tied", tied_version).select(
        *group_keys,
        *("model_version", "n", "mae", "bias", "n_primary", "mae_primary"),
        (col("model_version") == F.min("tied").over(group_window)).alias("is_best"),
    )


def build_nested_report(leaderboard: DataFrame, window_hours: int) -> DataFrame:
    """Nest `build_leaderboard` output into one record per location, with models sorted by temperature MAE."""

    def build_metrics_struct(prefix: str, *metrics: str) -> Column:
        rounded_cols = (
            stable_round(f"{prefix}_{name}", REPORT_DECIMALS).alias(name)
            for name in metrics
        )
        return struct(*rounded_cols, col(f"{prefix}_n").alias("n"))

    model_struct = struct(
        "model_version",
        "scored",
        build_metrics_struct("temp", "mae", "rmse", "bias").alias("temperature"),
        build_metrics_struct("wind", "mae").alias("wind_speed"),
        build_metrics_struct("precip", "mae").alias("precipitation"),
    )
    ranked_df = with_tie_rank(leaderboard, ["location_id"], "temp_mae", "place")
    sorted_models = sort_array(
        collect_list(struct("place", model_struct.alias("model")))
    )
    reports = ranked_df.groupBy("location_id").agg(
        sorted_models["model"].alias("models")
    )
    best_model = col("models")[0]
    return reports.select(
        "location_id",
        lit(window_hours).alias("window_hours"),
        when(
            best_model["temperature"]["mae"].isNotNull(), best_model["model_version"]
        ).alias("best_model"),
        "models",
    )


def rank_by_variable(predictions: DataFrame, observations: DataFrame) -> DataFrame:
    """Rank versions per location and variable by the rounded MAE shown to users."""
    group_keys = ["location_id", "variable"]
    scores = score_by_variable(build_scored_pairs(predictions, observations)).filter(
        col("n") > 0
    )
    rounded_scores = scores.withColumn("mae", stable_round("mae", REPORT_DECIMALS))
    rank_window = Window.partitionBy(*group_keys).orderBy(
        "mae", "temperature_place", "model_version"
    )
    return with_tie_rank(
        rounded_scores, group_keys, "temperature_mae", "temperature_place"
    ).select(
        *group_keys,
        "model_version",
        "n",
        "mae",
        row_number().over(rank_window).alias("position"),
    )
