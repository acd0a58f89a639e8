"""Deduplicate the append-only forecast tables and join them to observations."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    rank,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
)

from vanecast.domain import (
    ENSEMBLE_VERSION,
    GRID_MODEL,
    ENSEMBLE_MEMBERS,
    PRIMARY_SOURCE,
    VARIABLES,
)
from vanecast.functions.times import HOUR, floor_time
from vanecast.operators.reshape import PerVariable
from vanecast.operators.series import repartition_by_series
from vanecast.runtime import scale_shuffle_partitions

# Identifies one model version's forecast for one location and hour.
FORECAST_HOUR_KEY = ("location_id", "model_version", "valid_time")

# Within these ranges, an issue time in microseconds and a horizon can be packed into one 64-bit integer.
_PACKABLE_ISSUE_TIMES = (
    datetime(1900, 1, 1, tzinfo=UTC),
    datetime(2100, 1, 1, tzinfo=UTC),
)
_PACKABLE_HORIZONS = range(-1024, 1024)


def recency_sort_key(predictions: DataFrame) -> Column:
    """Return a sort key that orders `predictions` by ascending issue time, then descending horizon.

    A packed integer lets Spark use hash aggregation, at half the cost of the sort aggregation that a
    struct requires. Runs a job, served from Parquet statistics, to check that every row can be packed.
    """
    horizon = col("horizon_hours")
    is_horizon_packable = horizon.between(_PACKABLE_HORIZONS[0], _PACKABLE_HORIZONS[-1])
    if predictions.filter(
        ~is_horizon_packable | ~col("created_at").between(*_PACKABLE_ISSUE_TIMES)
    ).count():
        return struct("created_at", -horizon.cast("bigint"))
    return unix_micros("created_at") * len(_PACKABLE_HORIZONS) - horizon


def latest_forecasts(
    predictions: DataFrame, per: Sequence[str] = (), order: Column | None = None
) -> DataFrame:
    """Return the latest forecast per location, version and hour; `n_issued` counts the rows before deduplication.

    Scoring and blending use this so that models that run more often do not get extra weight.
    A caller that has already joined the prediction log must pass the original log's `recency_sort_key` as
    `order` and is responsible for scaling the shuffle partitions to the log.
    """
    if order is None:
        scale_shuffle_partitions(predictions)
        order = recency_sort_key(predictions)
    key = [*FORECAST_HOUR_KEY, *per]
    ranked = predictions.withColumn("_recency", order)
    latest_cols = (
        max_by(name, "_recency").alias(name)
        for name in predictions.columns
        if name not in key
    )
    return (
        ranked.groupBy(*key)
        .agg(*latest_cols, count("*").alias("n_issued"))
        .select(*predictions.columns, "n_issued")
    )


def get_served_forecasts(predictions: DataFrame, every_hour: bool = False) -> DataFrame:
    """Return each version's current forecast: the latest row per location and horizon, regardless of age.

    The ensemble inherits each hour's horizon from a member, so one issue can have several hours per horizon.
    Set `every_hour` to keep them all for results keyed by time; otherwise only the earliest is kept.

    Those hours have different lead times, and other versions cannot tie, so a single hash aggregation reduces
    the log to the latest row per lead time without a sort. The few remaining rows are then repartitioned by
    location, and downstream steps of the request reuse that partitioning.
    """
    key = ("location_id", "model_version", "horizon_hours")
    lead_time = unix_micros("valid_time") - unix_micros(floor_time("created_at", HOUR))
    ensemble_lead_time = when(
        col("model_version") == ENSEMBLE_VERSION, lead_time
    ).alias("_lead")
    latest_cols = (
        max_by(name, "created_at").alias(name)
        for name in predictions.columns
        if name not in key
    )
    candidates = (
        predictions.groupBy(*key, ensemble_lead_time)
        .agg(*latest_cols)
        .select(*predictions.columns)
    )
    window = Window.partitionBy(*key).orderBy(
        desc("created_at"), *([] if every_hour else ["valid_time"])
    )
    ranked = candidates.repartition("location_id").withColumn(
        "_age", rank().over(window)
    )
    return ranked.filter("_age = 1").drop("_age")


def get_latest_runs(nwp_forecasts: DataFrame) -> DataFrame:
    """Return all rows of the latest run per location and model, without filling gaps from older runs."""
    window = Window.partitionBy("location_id", "model").orderBy(desc("run_time"))
    return (
        nwp_forecasts.withColumn("_age", rank().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def filter_grid_model(nwp_forecasts: DataFrame) -> DataFrame:
    """Return the stored runs of the gridded model."""
    return nwp_forecasts.filter(col("model") == GRID_MODEL)


def members_side_by_side(
    predictions: DataFrame,
    members: Sequence[str] = ENSEMBLE_MEMBERS,
    widen: bool = True,
) -> DataFrame:
    """Pivot to one row per location and hour, with each member's latest forecast in a struct named after it.

    `horizon_hours` comes from the alphabetically first member that has a row. If the shuffle partitions are
    already scaled for these rows, pass `widen=False` to avoid counting them.
    """

    def build_member_struct(member: str) -> Column:
        return struct(
            *(
                max_by(name, member).alias(name)
                for name in ("horizon_hours", *VARIABLES)
            )
        ).alias(member)

    if widen:
        scale_shuffle_partitions(predictions)
    version = col("model_version")
    sort_key = recency_sort_key(predictions)
    pivoted = (
        predictions.filter(version.isin(*members))
        .withColumns({member: when(version == member, sort_key) for member in members})
        .groupBy("location_id", "valid_time")
        .agg(*map(build_member_struct, members))
    )
    return pivoted.withColumn(
        "horizon_hours",
        coalesce(*(f"{member}.horizon_hours" for member in sorted(members))),
    )


def member_value(member: str) -> PerVariable:
    """Return a function that selects `member`'s forecast of a variable from `members_side_by_side` output."""
    return lambda variable: col(member)[variable]


def join_observations(
    forecasts: DataFrame, observations: DataFrame, source: str = PRIMARY_SOURCE
) -> DataFrame:
    """Inner-join forecasts to the observations from `source`, adding the `observed` value of each variable.

    The join key includes the hour, which spreads a skewed location across many tasks.
    """
    actuals = observations.filter(col("source") == source).select(
        "location_id",
        col("time").alias("valid_time"),
        *(col(variable).alias(f"observed_{variable}") for variable in VARIABLES),
    )
    return forecasts.join(actuals, ["location_id", "valid_time"])


def join_latest_with_observations(
    predictions: DataFrame,
    observations: DataFrame,
    source: str = PRIMARY_SOURCE,
    per: Sequence[str] = (),
) -> DataFrame:
    """Combine `latest_forecasts` and `join_observations` in one shuffle, a `repartition_by_series` on location.

    A join would scatter a location's hours across all tasks, making partial aggregation of per-location scores
    less effective as the task count grows. The readings are instead unioned and shuffled with the forecasts.
    """
    readings = observations.filter(col("source") == source).select(
        "location_id",
        col("time").alias("valid_time"),
        *VARIABLES,
        timestamp_seconds(lit(0)).alias("created_at"),
        lit(0).alias("horizon_hours"),
        monotonically_increasing_id().alias("_reading"),
    )
    join_key = ["location_id", "valid_time"]
    combined = predictions.unionByName(readings, allowMissingColumns=True).dropna(
        subset=join_key
    )
    partitioned = repartition_by_series(
        combined.withColumn("_order", recency_sort_key(predictions)),
        ["location_id"],
        "valid_time",
    )
    latest = latest_forecasts(partitioned, [*per, "_reading", "_part"], col("_order"))

    is_reading = col("_reading").isNotNull()
    observed_values = struct(
        *(col(variable).alias(f"observed_{variable}") for variable in VARIABLES)
    )
    actuals = collect_list(when(is_reading, observed_values)).over(
        Window.partitionBy("_part", *join_key)
    )
    joined = latest.withColumn("_truth", actuals).filter(~is_reading)
    return joined.select(*predictions.columns, "n_issued", "_part", inline("_truth"))


def observed(variable: str) -> Column:
    """Return the observed value of `variable` in `join_observations` output."""
    return col(f"observed_{variable}")


def error(variable: str) -> Column:
    """Return forecast minus observed in `join_observations` output, or null if either is missing."""
    return col(variable) - observed(variable)
