"""Point-in-time join of feature rows to the grid model's forecast for the following hours."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    map_from_entries,
    size,
    struct,
    try_element_at,
)

from vanecast.domain import VARIABLES
from vanecast.functions.times import HOUR, add_seconds
from vanecast.operators.forecasts import filter_grid_model
from vanecast.operators.series import asof_join_bidirectional
from vanecast.runtime import materialize
from vanecast.sources.grid import PUBLISHING_LAG

GRID_HORIZON_HOURS = 6


def with_grid_forecast(
    features: DataFrame, nwp_forecasts: DataFrame, hours: int = GRID_HORIZON_HOURS
) -> DataFrame:
    """Add `gfs_run_time`, the latest run published as of each row's time, and its values for the next `hours`.

    Each variable is an array with nulls where the run has no value; gaps are not filled from other runs.
    `n_covered` counts the hours for which the run has a row. Runs are collapsed to one row before the as-of join.
    """
    values_by_hour = map_from_entries(
        collect_list(struct("valid_time", struct(*VARIABLES)))
    )
    runs = (
        filter_grid_model(nwp_forecasts)
        .groupBy("location_id", "run_time")
        .agg(values_by_hour.alias("_run"))
    )
    published_at = add_seconds("run_time", int(PUBLISHING_LAG.total_seconds())).alias(
        "published_at"
    )
    publish_times = runs.select("location_id", "run_time", published_at)
    asof_joined = asof_join_bidirectional(
        materialize(features), publish_times, ["location_id"], "time", "published_at"
    )
    joined = asof_joined.withColumn("run_time", col("before.run_time")).join(
        runs, ["location_id", "run_time"], "left"
    )

    horizon_values = array(
        *(
            try_element_at("_run", add_seconds("time", step * HOUR))
            for step in range(1, hours + 1)
        )
    )
    return joined.withColumn("_ahead", horizon_values).select(
        *features.columns,
        col("run_time").alias("gfs_run_time"),
        *(col("_ahead")[variable].alias(f"gfs_{variable}") for variable in VARIABLES),
        size(array_compact("_ahead")).alias("n_covered"),
    )
