"""Select the champion model to serve for each location and variable."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from vanecast.domain import TEMPERATURE
from vanecast.functions.numeric import stable_round
from vanecast.functions.times import DAY, HOUR, add_seconds, seconds_between
from vanecast.operators.forecasts import error, join_latest_with_observations
from vanecast.operators.keyed import first_per_key, filter_near_minimum
from vanecast.operators.locations import filter_configured
from vanecast.operators.reshape import aggregate_by_variable
from vanecast.operators.verification import build_scored_pairs, score_by_variable

SCORING_WINDOW_HOURS = 336
MIN_SCORED_PAIRS = 10
MAE_DECIMALS = 4

# Short horizons are easier to predict, so only models that recently forecast a full day ahead are eligible.
MIN_HORIZON_HOURS = 24
COVERAGE_WINDOW_HOURS = 48


def compute_horizon_coverage(predictions: DataFrame, now: datetime) -> DataFrame:
    """Compute the maximum recent horizon per location and model version, and flag eligible versions."""
    return (
        predictions.filter(
            col("created_at") >= now - timedelta(hours=COVERAGE_WINDOW_HOURS)
        )
        .groupBy("location_id", "model_version")
        .agg(F.max("horizon_hours").alias("max_horizon"))
        .withColumn("eligible", col("max_horizon") >= MIN_HORIZON_HOURS)
    )


def select_champions(
    predictions: DataFrame,
    observations: DataFrame,
    locations: DataFrame,
    now: datetime,
    window_hours: int = SCORING_WINDOW_HOURS,
) -> DataFrame:
    """Select the most accurate eligible version as champion for each configured location and variable."""
    recent_predictions = predictions.filter(
        col("valid_time") >= now - timedelta(hours=window_hours)
    )
    scores = score_by_variable(build_scored_pairs(recent_predictions, observations))
    eligible = compute_horizon_coverage(predictions, now).filter("eligible")
    return _select_best_versions(
        scores, filter_configured(eligible, locations), ["location_id"]
    ).select(
        "location_id",
        "variable",
        "model_version",
        stable_round("mae", MAE_DECIMALS).alias("mae"),
        col("n").alias("n_scored"),
        lit(window_hours).alias("window_hours"),
        lit(now).alias("evaluated_at"),
    )


def backtest_champions(
    predictions: DataFrame,
    observations: DataFrame,
    locations: DataFrame,
    first_decision: datetime,
    days: int,
) -> DataFrame:
    """Replay `days` daily champion selections on point-in-time data, scoring each on the next 24 hours.

    The prediction log is deduplicated once for all decisions: each forecast is effective from the
    first decision after it was issued until the first decision at which a newer one is available.
    """

    def days_from_start(time: Column | str) -> Column:
        return seconds_between(lit(first_decision), time) / DAY

    def explode_decision_days(df: DataFrame, last_day: Column) -> DataFrame:
        intervals = df.withColumn("last_day", least(last_day, lit(days - 1))).filter(
            "first_day <= last_day"
        )
        exploded = intervals.withColumn(
            "day", explode(sequence("first_day", "last_day"))
        )
        return exploded.withColumn(
            "decided_at", add_seconds(lit(first_decision), col("day") * DAY)
        )

    last_decision = first_decision + timedelta(days=days - 1)
    available_predictions = predictions.filter(
        col("created_at") <= last_decision
    ).withColumn("first_day", greatest(ceil(days_from_start("created_at")), lit(0)))

    last_eligible_day = floor(
        days_from_start(add_seconds("created_at", COVERAGE_WINDOW_HOURS * HOUR))
    )
    eligibility_intervals = (
        available_predictions.filter(col("horizon_hours") >= MIN_HORIZON_HOURS)
        .select(
            "location_id",
            "model_version",
            "first_day",
            last_eligible_day.alias("last_day"),
        )
        .distinct()
    )
    eligible = explode_decision_days(eligibility_intervals, col("last_day"))

    in_scoring_range = col("valid_time").between(
        first_decision - timedelta(hours=SCORING_WINDOW_HOURS),
        last_decision + timedelta(days=1),
    )
    revisions = join_latest_with_observations(
        available_predictions.filter(in_scoring_range), observations, per=["first_day"]
    )
    revision_window = Window.partitionBy(
        "_part", "location_id", "valid_time", "model_version"
    )
    superseded_on = lead("first_day").over(revision_window.orderBy("first_day"))
    pairs = explode_decision_days(revisions, superseded_on - 1)

    champions = _select_best_versions(
        _score_trailing_and_next_day(pairs),
        filter_configured(eligible, locations),
        ["decided_at", "location_id"],
    )
    decision_window = Window.partitionBy("location_id", "variable").orderBy(
        "decided_at"
    )
    is_consecutive_day = lag("decided_at").over(decision_window) == add_seconds(
        "decided_at", -DAY
    )
    return champions.select(
        "decided_at",
        "location_id",
        "variable",
        "model_version",
        col("mae").alias("past_mae"),
        "n_next",
        "next_mae",
        when(
            is_consecutive_day,
            lag("model_version").over(decision_window) != col("model_version"),
        ).alias("changed"),
    )


def nest_by_location(champions: DataFrame) -> DataFrame:
    """Return one row per location, with arrays of its champions and their distinct model versions."""
    champion_struct = struct(
        *(name for name in champions.columns if name != "location_id")
    )
    return champions.groupBy("location_id").agg(
        sort_array(collect_list(champion_struct)).alias("champions"),
        sort_array(collect_set("model_version")).alias("versions"),
    )


def _score_trailing_and_next_day(pairs: DataFrame) -> DataFrame:
    """Compute `score_by_variable` metrics over each decision's trailing window, plus the next day's score."""
    offset_seconds = seconds_between("decided_at", "valid_time")
    pairs_in_window = pairs.filter(
        offset_seconds.between(-SCORING_WINDOW_HOURS * HOUR, DAY)
    ).withColumn("is_past", offset_seconds <= 0)

    def trailing_abs_error(variable: str) -> Column:
        return when(col("is_past"), F.abs(error(variable)))

    def next_day_abs_error(variable: str) -> Column:
        return when(~col("is_past"), F.abs(error(variable)))

    return aggregate_by_variable(
        pairs_in_window,
        ["decided_at", "location_id", "model_version"],
        n=lambda variable: count(trailing_abs_error(variable)),
        mae=lambda variable: avg(trailing_abs_error(variable)),
        temperature_mae=lambda _: avg(trailing_abs_error(TEMPERATURE)),
        n_next=lambda variable: count(next_day_abs_error(variable)),
        next_mae=lambda variable: avg(next_day_abs_error(variable)),
    )


def _select_best_versions(
    scores: DataFrame, eligible: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Select the eligible version with the lowest MAE, breaking ties by temperature MAE, then by name."""
    group_keys = [*keys, "variable"]
    candidates = scores.filter(col("n") >= MIN_SCORED_PAIRS).join(
        eligible, [*keys, "model_version"], "left_semi"
    )
    best_candidates = filter_near_minimum(
        filter_near_minimum(candidates, group_keys, "mae"),
        group_keys,
        "temperature_mae",
    )
    return first_per_key(best_candidates, group_keys, ["model_version"])
