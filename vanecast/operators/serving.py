"""Transformations that build the forecasts served to users.

The prediction log is first reduced to the served forecasts. This leaves one row per location, version
and horizon regardless of how often forecasts were issued, so the window partitions below are small.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from vanecast import domain
from vanecast.domain import CORRECTED_VERSION, RAW_VERSION, VARIABLES
from vanecast.functions.times import (
    HOUR,
    ceil_period_index,
    format_local_minute,
    seconds_between,
    slot,
    period_index_to_timestamp,
)
from vanecast.operators.features import get_latest_feature_times
from vanecast.operators.forecasts import get_served_forecasts
from vanecast.operators.keyed import first_per_key
from vanecast.operators.locations import with_time_zone
from vanecast.operators.observations import primary
from vanecast.operators.reshape import unpivot_variables

SOURCE_COLUMNS = {
    domain.TEMPERATURE: "temperature_source",
    domain.PRECIPITATION: "precipitation_source",
    domain.WIND_SPEED: "wind_source",
}

# Model versions plotted in the comparison chart.
ALWAYS_PLOTTED_VERSIONS = (
    domain.ENSEMBLE_VERSION,
    CORRECTED_VERSION,
    domain.AIFS_VERSION,
    RAW_VERSION,
)
CHAMPION_ONLY_VERSIONS = (domain.ICON_VERSION, domain.BASELINE_VERSION)

# Sentinel that requests the latest prediction across all model versions.
ANY_VERSION = ""

_CHART_LINE_KEY = ("location_id", "variable", "model_version")


def get_latest_per_horizon(
    predictions: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the latest prediction per location and horizon across versions, with the latest feature timestamp."""
    latest_first = [desc("created_at"), "model_version"]
    latest_df = first_per_key(
        get_served_forecasts(predictions),
        ["location_id", "horizon_hours"],
        latest_first,
    )
    feature_times = get_latest_feature_times(primary(observations)).withColumnRenamed(
        "time", "features_as_of"
    )
    return latest_df.join(feature_times, "location_id", "left").select(
        *predictions.columns, "features_as_of"
    )


def get_current_by_model(predictions: DataFrame) -> DataFrame:
    """Return all served forecasts, with `from_newest_batch` false for older rows a partial batch did not replace."""
    latest_batch_time = F.max("created_at").over(
        Window.partitionBy("location_id", "model_version")
    )
    return get_served_forecasts(predictions).withColumn(
        "from_newest_batch", col("created_at") == latest_batch_time
    )


def resolve_forecast_requests(requests: DataFrame, served_df: DataFrame) -> DataFrame:
    """Look up each request (`location_id`, `requested_version`) in `served_df` and add `found` and `forecast`.

    `forecast` holds the latest row per horizon, sorted by horizon, and is empty if there is no match.
    `ANY_VERSION` matches all versions, with ties broken alphabetically by version.
    """
    join_keys = ["location_id", "requested_version"]
    latest_first = [desc("created_at"), "model_version", "valid_time"]
    candidates = served_df.withColumn(
        "requested_version", explode(array("model_version", lit(ANY_VERSION)))
    )
    latest_df = first_per_key(
        candidates.repartition(*join_keys), [*join_keys, "horizon_hours"], latest_first
    )
    forecast_struct = struct(
        "horizon_hours", "valid_time", *VARIABLES, "model_version", "created_at"
    )
    forecasts = latest_df.groupBy(*join_keys).agg(
        sort_array(collect_list(forecast_struct)).alias("forecast")
    )
    return requests.join(forecasts, join_keys, "left").select(
        *join_keys,
        col("forecast").isNotNull().alias("found"),
        coalesce("forecast", array()).alias("forecast"),
    )


def get_champion_forecasts(champions: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row per location and valid time, taking each variable from its champion model with no fallback.

    If a champion has several served rows for the same valid time, the value comes from the longest horizon.
    `horizon_hours` is the shortest horizon of the alphabetically first variable that has a champion forecast.
    """
    champions_by_location = (
        champions.groupBy("location_id")
        .pivot("variable", list(VARIABLES))
        .agg(F.max("model_version"))
    )
    source_cols = [col(name) for name in SOURCE_COLUMNS.values()]

    def get_champion_horizon(variable: str) -> Column:
        return when(
            col("model_version") == col(SOURCE_COLUMNS[variable]), col("horizon_hours")
        )

    def get_source_version(variable: str) -> Column:
        name = SOURCE_COLUMNS[variable]
        return when(count(get_champion_horizon(variable)) > 0, col(name)).alias(name)

    merged_struct = struct(
        coalesce(
            *(F.min(get_champion_horizon(variable)) for variable in sorted(VARIABLES))
        ).alias("horizon_hours"),
        *(
            max_by(variable, get_champion_horizon(variable)).alias(variable)
            for variable in VARIABLES
        ),
        *map(get_source_version, VARIABLES),
    )
    return (
        get_served_forecasts(predictions, every_hour=True)
        .join(champions_by_location.withColumnsRenamed(SOURCE_COLUMNS), "location_id")
        .filter(col("model_version").isin(source_cols))
        .groupBy("location_id", "valid_time", *source_cols)
        .agg(merged_struct.alias("merged"))
        .select("location_id", "valid_time", "merged.*")
    )


def get_champion_values(champions: DataFrame, predictions: DataFrame) -> DataFrame:
    """Unpivot `get_champion_forecasts` to one row per variable, with its `value` and source `model_version`."""
    champion_forecasts = get_champion_forecasts(champions, predictions)
    return unpivot_variables(
        champion_forecasts,
        ["location_id", "valid_time"],
        value=col,
        model_version=lambda name: col(SOURCE_COLUMNS[name]),
    )


def compare_raw_and_corrected(predictions: DataFrame) -> DataFrame:
    """Compare the served raw and corrected grid forecasts by horizon, flagging rows that the correction changes."""
    version_by_side = {"raw": RAW_VERSION, "corrected": CORRECTED_VERSION}

    def get_latest_value(side: str, column: str) -> Column:
        issued_at = when(
            col("model_version") == version_by_side[side], col("created_at")
        )
        return max_by(column, issued_at).alias(f"{side}_{column}")

    def get_values(side: str) -> Column:
        return when(
            col(f"{side}_valid_time").isNotNull(),
            array(*(f"{side}_{name}" for name in VARIABLES)),
        )

    return (
        predictions.filter(col("model_version").isin(*version_by_side.values()))
        .groupBy("location_id", "horizon_hours")
        .agg(
            *(
                get_latest_value(side, column)
                for side in version_by_side
                for column in ("valid_time", *VARIABLES)
            )
        )
        .withColumn(
            "differs",
            get_values("corrected").isNotNull()
            & ~get_values("corrected").eqNullSafe(get_values("raw")),
        )
        .withColumn(
            "correction_active",
            F.max("differs").over(Window.partitionBy("location_id")),
        )
    )


def build_comparison_series(
    predictions: DataFrame,
    champions: DataFrame,
    locations: DataFrame,
    now: datetime,
    every_hour: bool = False,
) -> DataFrame:
    """Return the future points of each plotted version, with a champion flag and local times.

    Each line has one point per horizon unless `every_hour` is set (see `get_served_forecasts`).
    """
    version = col("model_version")
    served_df = get_served_forecasts(
        predictions.filter(
            version.isin(*ALWAYS_PLOTTED_VERSIONS, *CHAMPION_ONLY_VERSIONS)
        ),
        every_hour,
    )
    future_df = with_time_zone(served_df.filter(col("valid_time") > now), locations)
    future_df = future_df.withColumn(
        "local_time", format_local_minute("valid_time", col("zone"))
    )
    id_cols = [
        "location_id",
        "model_version",
        "horizon_hours",
        "valid_time",
        "local_time",
    ]
    points = (
        unpivot_variables(future_df, id_cols, value=col)
        .filter(col("value").isNotNull())
        .join(
            champions.select(*_CHART_LINE_KEY, lit(True).alias("is_champion")),
            list(_CHART_LINE_KEY),
            "left",
        )
        .fillna({"is_champion": False})
        .filter(col("is_champion") | version.isin(*ALWAYS_PLOTTED_VERSIONS))
    )
    line_window = Window.partitionBy(*_CHART_LINE_KEY).orderBy(
        "valid_time", "horizon_hours"
    )
    return points.select(
        *_CHART_LINE_KEY,
        "horizon_hours",
        "valid_time",
        "local_time",
        "value",
        row_number().over(line_window).alias("point_no"),
        "is_champion",
    )


def find_nearest_points(series: DataFrame) -> DataFrame:
    """Return each line's nearest point for every whole hour spanned by a `build_comparison_series` chart.

    To avoid a cross join of hours and points, each point is exploded into the hours it is nearest to:
    those between the midpoints to its two neighbours, including the later midpoint.
    """
    chart_window = Window.partitionBy("location_id", "variable")
    line_window = Window.partitionBy(*_CHART_LINE_KEY).orderBy(
        "valid_time", "horizon_hours"
    )

    def get_midpoint_hour(neighbour_time: Column) -> Column:
        midpoint_micros = shiftright(
            unix_micros("valid_time") + unix_micros(neighbour_time), 1
        )
        return slot(timestamp_micros(midpoint_micros), HOUR)

    points = series.withColumns(
        {
            "chart_start": ceil_period_index(
                F.min("valid_time").over(chart_window), HOUR
            ),
            "chart_end": slot(F.max("valid_time").over(chart_window), HOUR),
        }
    ).withColumn("previous", lag("valid_time").over(line_window))
    hour_ranges = points.filter(
        ~col("previous").eqNullSafe(col("valid_time"))
    ).withColumns(
        {
            "first_hour": coalesce(
                get_midpoint_hour(col("previous")) + 1, "chart_start"
            ),
            "last_hour": coalesce(
                get_midpoint_hour(lead("valid_time").over(line_window)), "chart_end"
            ),
        }
    )
    target_hours = (
        hour_ranges.filter("first_hour <= last_hour")
        .withColumn("hour", explode(sequence("first_hour", "last_hour")))
        .withColumn("target_time", period_index_to_timestamp(col("hour"), HOUR))
    )
    offset = (
        seconds_between("target_time", "valid_time")
        .cast("bigint")
        .alias("offset_seconds")
    )
    return target_hours.select(
        "location_id",
        "variable",
        "target_time",
        "model_version",
        "valid_time",
        "value",
        offset,
    )
