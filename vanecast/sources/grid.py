"""Run selection and point forecast extraction for gridded model output."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    min_by,
    unix_seconds,
    when,
)

from vanecast.domain import GRID_MODEL
from vanecast.functions import units
from vanecast.functions.numeric import nan_to_null
from vanecast.functions.times import HOUR, add_seconds
from vanecast.schemas import GRID_FIELDS

GRID_STEP_DEGREES = 0.25
MAX_HORIZON_HOURS = 48

# The model runs every six hours, and a run is published about five hours after it starts.
RUN_INTERVAL = timedelta(hours=6)
RUN_HOURS = (0, 6, 12, 18)
PUBLISHING_LAG = timedelta(hours=5)

# If a run is late, fall back by up to this many runs. The last fallback is selected even if unavailable.
MAX_FALLBACK_RUNS = 3

# Delay between a run's start and its scheduled fetch, and the source's retention period for runs.
FETCH_DELAY = timedelta(hours=5, minutes=30)
RETENTION = timedelta(days=10)


class RunSelection(NamedTuple):
    """The run selected for a fetch: either `expected_run` or an earlier fallback."""

    expected_run: datetime
    resolved_run: datetime
    steps_back: int
    available: bool


def expected_run(fetch_time: datetime) -> datetime:
    """Return the latest run that should be published by `fetch_time`."""
    cutoff_seconds = fetch_time.timestamp() - PUBLISHING_LAG.total_seconds()
    return datetime.fromtimestamp(
        cutoff_seconds - cutoff_seconds % RUN_INTERVAL.total_seconds(), UTC
    )


def get_scheduled_fetch_times(now: datetime) -> list[datetime]:
    """Return the fetch times up to `now` for runs within the source's retention period, oldest first."""
    latest_fetch = expected_run(now - FETCH_DELAY + PUBLISHING_LAG) + FETCH_DELAY
    return [
        latest_fetch - steps * RUN_INTERVAL
        for steps in reversed(range(RETENTION // RUN_INTERVAL))
    ]


def select_runs(
    cells: DataFrame, expected_runs: Sequence[datetime]
) -> list[RunSelection]:
    """Select a run for each of `expected_runs`. A run is available once its first forecast hour is published.

    All candidates are checked in a single scan. Resolving the runs up front enables predicate pushdown
    on `run_time` in the subsequent extraction.
    """
    candidates = {
        run - steps * RUN_INTERVAL
        for run in expected_runs
        for steps in range(MAX_FALLBACK_RUNS + 1)
    }
    first_hours = cells.filter(
        (col("horizon_hours") == 1) & col("run_time").isin(*candidates)
    )
    published = {
        seconds
        for (seconds,) in first_hours.select(unix_seconds("run_time"))
        .distinct()
        .collect()
    }

    def resolve_run(expected: datetime) -> RunSelection:
        runs = (
            expected - steps * RUN_INTERVAL for steps in range(MAX_FALLBACK_RUNS + 1)
        )
        options = [
            RunSelection(expected, run, steps, run.timestamp() in published)
            for steps, run in enumerate(runs)
        ]
        return next((option for option in options if option.available), options[-1])

    return [resolve_run(run) for run in expected_runs]


def summarize_runs(cells: DataFrame) -> DataFrame:
    """Count the distinct forecast horizons and grid cells received for each run."""
    horizons_per_cell = (
        cells.filter(col("horizon_hours").between(1, MAX_HORIZON_HOURS))
        .groupBy("run_time", "lat", "lon")
        .agg(bit_or(expr("shiftleft(1L, horizon_hours)")).alias("horizon_bits"))
    )
    return horizons_per_cell.groupBy("run_time").agg(
        bit_count(bit_or("horizon_bits")).cast("bigint").alias("n_horizons"),
        count("*").alias("n_cells"),
    )


def get_fetch_outcomes(cells: DataFrame, fetch_times: Sequence[datetime]) -> DataFrame:
    """Return the expected and resolved run per fetch time, with the resolved run's horizon and cell counts."""
    selections = select_runs(cells, [expected_run(time) for time in fetch_times])
    rows = [(time, *selection) for time, selection in zip(fetch_times, selections)]
    resolved = cells.sparkSession.createDataFrame(
        pa.table(list(zip(*rows)), ["fetch_time", *RunSelection._fields])
    )
    resolved = resolved.withColumn("steps_back", col("steps_back").cast("int"))
    run_counts = summarize_runs(cells).withColumnRenamed("run_time", "resolved_run")
    return (
        resolved.join(run_counts, "resolved_run", "left")
        .fillna(0, ["n_horizons", "n_cells"])
        .select(*resolved.columns, "n_horizons", "n_cells")
    )


def find_nearest_cells(
    locations: DataFrame, step: float = GRID_STEP_DEGREES
) -> DataFrame:
    """Return the nearest grid cell for each location. Ties round up, and longitude does not wrap."""

    def snap_to_grid(degrees: Column) -> Column:
        return floor(degrees / step + 0.5) * step

    return locations.select(
        col("id").alias("location_id"),
        snap_to_grid(col("latitude")).alias("lat"),
        least(
            snap_to_grid(units.normalize_longitude(col("longitude"))), lit(360 - step)
        ).alias("lon"),
    )


def extract_point_forecasts(
    cells: DataFrame, locations: DataFrame, max_horizon: int = MAX_HORIZON_HOURS
) -> DataFrame:
    """Extract the forecast for each location, run and horizon, converted to station units.

    Snapping locations to the grid turns the nearest-cell search into an equi-join. The join runs before the
    aggregation because most cells match no location. A field present in several layers is read from the
    lowest one, even if its value there is masked (NaN).
    """

    def get_lowest_layer_value(field: str) -> Column:
        return nan_to_null(
            min_by(field, when(col(field).isNotNull(), col("layer")))
        ).alias(field)

    point_values = (
        cells.filter(col("horizon_hours").between(1, max_horizon))
        .join(find_nearest_cells(locations), ["lat", "lon"])
        .groupBy("location_id", "run_time", "horizon_hours")
        .agg(*map(get_lowest_layer_value, GRID_FIELDS))
    )
    return point_values.select(
        "run_time",
        add_seconds("run_time", col("horizon_hours") * HOUR).alias("valid_time"),
        "location_id",
        lit(GRID_MODEL).alias("model"),
        "horizon_hours",
        units.kelvin_to_celsius(col("t2m")).alias("temperature_c"),
        col("tp").alias("precipitation_mm"),
        units.wind_speed(col("u10"), col("v10")).alias("wind_speed_ms"),
        units.wind_direction(col("u10"), col("v10")).alias("wind_direction_deg"),
        col("r2").alias("humidity_pct"),
        units.pascal_to_hectopascal(col("sp")).alias("pressure_hpa"),
        col("tcc").alias("cloud_cover_pct"),
    )
