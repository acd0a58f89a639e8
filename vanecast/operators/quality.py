"""Data quality checks on stored data: completeness, value ranges and cross-source consistency."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    least,
    lit,
    sequence,
    size,
    when,
)

from vanecast.domain import BACKUP_SOURCE, MEASURES, TEMPERATURE, VARIABLES, WIND_SPEED
from vanecast.functions.limits import is_invalid_temperature, is_invalid_wind_speed
from vanecast.functions.times import (
    HOUR,
    add_seconds,
    ceil_period_index,
    floor_time,
    seconds_between,
    period_index_to_timestamp,
)
from vanecast.operators.forecasts import filter_grid_model
from vanecast.operators.locations import filter_configured, get_location_ids
from vanecast.operators.observations import SERIES_KEY, primary
from vanecast.operators.reshape import aggregate_by_variable
from vanecast.operators.series import asof_join_bidirectional, with_trailing_windows

# Lookback window of a regular poll. Older gaps can only be backfilled from the archive.
POLL_LOOKBACK_HOURS = 48

MATCH_TOLERANCE_SECONDS = 3600


def find_hourly_gaps(
    observations: DataFrame, locations: DataFrame, now: datetime
) -> DataFrame:
    """Find ranges of consecutive missing hours before `now` in each configured location's primary observations.

    Missing hours are never enumerated: gaps are derived from the interval between adjacent stored hours,
    with sentinel rows before the first stored time and after the last expected hour.
    """
    end_sentinel = period_index_to_timestamp(ceil_period_index(lit(now), HOUR), HOUR)
    times = (
        primary(observations)
        .select("location_id", "time")
        .filter(col("time") < end_sentinel)
    )
    start_sentinel = period_index_to_timestamp(
        ceil_period_index(F.min("time"), HOUR) - 1, HOUR
    )
    sentinels = times.groupBy("location_id").agg(
        explode(array(start_sentinel, end_sentinel)).alias("time")
    )
    hours = times.filter(col("time") == floor_time("time", HOUR)).unionByName(sentinels)

    lagged = with_trailing_windows(
        hours,
        ["location_id"],
        "time",
        1,
        lambda window: {"previous": lag("time").over(window)},
    )
    gaps = lagged.select(
        "location_id",
        add_seconds("previous", HOUR).alias("gap_start"),
        add_seconds("time", -HOUR).alias("gap_end"),
        (seconds_between("previous", "time") / HOUR - 1)
        .cast("bigint")
        .alias("n_hours"),
    ).filter(col("n_hours") > 0)
    needs_archive = col("gap_start") < now - timedelta(hours=POLL_LOOKBACK_HOURS)
    return filter_configured(gaps, locations).withColumn("needs_archive", needs_archive)


def missing_horizons(
    nwp_forecasts: DataFrame,
    locations: DataFrame,
    run_times: Sequence[datetime],
    max_horizon: int,
) -> DataFrame:
    """Find the missing horizons from 1 to `max_horizon` for each configured location and expected grid run."""
    run_key = ["location_id", "run_time"]
    expected_runs = get_location_ids(locations).withColumn(
        "run_time", explode(lit(list(run_times)))
    )
    stored_runs = (
        filter_grid_model(nwp_forecasts)
        .filter(
            col("run_time").isin(*run_times)
            & col("horizon_hours").between(1, max_horizon)
        )
        .groupBy(*run_key)
        .agg(collect_set("horizon_hours").alias("stored"))
    )
    expected_horizons = sequence(lit(1), lit(max_horizon))
    missing = coalesce(array_except(expected_horizons, "stored"), expected_horizons)
    return (
        expected_runs.join(stored_runs, run_key, "left")
        .select(
            *run_key,
            size(missing).alias("n_missing"),
            missing.alias("missing_horizons")
        )
        .filter(col("n_missing") > 0)
    )


def audit_value_ranges(observations: DataFrame) -> DataFrame:
    """Count, per series, rows that would fail the streaming range checks and rows whose measures are all null."""
    is_bad_temperature = is_invalid_temperature(col(TEMPERATURE))
    is_bad_wind = is_invalid_wind_speed(col(WIND_SPEED))
    return observations.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_rows"),
        count_if(is_bad_temperature).alias("n_bad_temperature"),
        count_if(is_bad_wind).alias("n_bad_wind"),
        count_if(is_bad_temperature | is_bad_wind).alias("n_invalid"),
        count_if(coalesce(*MEASURES).isNull()).alias("n_empty"),
        F.max(when(is_bad_temperature | is_bad_wind, col("time"))).alias(
            "last_invalid_time"
        ),
    )


def compare_backup_to_primary(
    observations: DataFrame, tolerance_seconds: int = MATCH_TOLERANCE_SECONDS
) -> DataFrame:
    """Compute bias and MAE of backup readings against the primary reading nearest in time (the earlier on ties)."""
    readings = observations.select("source", "location_id", "time", *VARIABLES)
    backup = readings.filter(col("source") == BACKUP_SOURCE)
    asof_joined = asof_join_bidirectional(
        backup, primary(readings).drop("source"), ["location_id"], "time", "time"
    )

    seconds_before = seconds_between("before.time", "time")
    seconds_after = seconds_between("time", "after.time")
    nearest = when(
        coalesce(seconds_before <= seconds_after, seconds_after.isNull()), col("before")
    ).otherwise(col("after"))
    matched = asof_joined.withColumn(
        "match",
        when(least(seconds_before, seconds_after) <= tolerance_seconds, nearest),
    )

    def compute_difference(variable: str) -> Column:
        return col(variable) - col("match")[variable]

    return aggregate_by_variable(
        matched,
        ["location_id"],
        n_backup=lambda _: count("*"),
        n_matched=lambda _: count("match"),
        n_compared=lambda variable: count(compute_difference(variable)),
        bias=lambda variable: avg(compute_difference(variable)),
        mae=lambda variable: avg(F.abs(compute_difference(variable))),
    )
