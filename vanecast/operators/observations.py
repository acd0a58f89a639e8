"""Queries on the observations table: current conditions, recent history and summaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, struct, when

from vanecast.domain import (
    MEASURES,
    PRECIPITATION,
    PRIMARY_SOURCE,
    TEMPERATURE,
    WIND_SPEED,
)
from vanecast.functions.times import local_date
from vanecast.operators.keyed import first_per_key, top_n_per_key
from vanecast.operators.locations import with_time_zone
from vanecast.operators.reshape import unpivot_variables
from vanecast.operators.series import with_position
from vanecast.schemas import OBSERVATION_COLUMNS, OBSERVATIONS

# Columns that identify one observation time series.
SERIES_KEY = ("location_id", "source")


def primary(observations: DataFrame) -> DataFrame:
    """Return the observations from the primary source."""
    return observations.filter(col("source") == PRIMARY_SOURCE)


def get_current_conditions(observations: DataFrame) -> DataFrame:
    """Return the latest primary observation for each location, regardless of age."""
    return first_per_key(primary(observations), ["location_id"], [desc("time")]).select(
        *OBSERVATION_COLUMNS
    )


def get_latest_observations(observations: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` rows of each series, numbered oldest first in `position`."""
    latest = top_n_per_key(observations, SERIES_KEY, [desc("time")], limit, "_age")
    position = F.max("_age").over(Window.partitionBy(*SERIES_KEY)) - col("_age") + 1
    return latest.select(*OBSERVATION_COLUMNS, position.alias("position"))


def build_panel_series(observations: DataFrame) -> DataFrame:
    """Unpivot primary readings into chart points, one series per location and variable. Null values are kept."""
    numbered = with_position(primary(observations), ["location_id"], ["time"])
    points = unpivot_variables(numbered, ["location_id", "time", "position"], value=col)
    point_no = col("position").cast("int").alias("point_no")
    return points.select("location_id", "variable", "time", "value", point_no)


def summarize_by_day(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate primary observations by configured location and local calendar date."""
    localized = with_time_zone(primary(observations), locations)
    return localized.groupBy(
        "location_id", local_date("time", col("zone")).alias("local_date")
    ).agg(
        count("*").alias("n_rows"),
        F.min(TEMPERATURE).alias("temp_min"),
        F.max(TEMPERATURE).alias("temp_max"),
        avg(TEMPERATURE).alias("temp_mean"),
        F.sum(PRECIPITATION).alias("precipitation_total"),
        F.max(WIND_SPEED).alias("wind_max"),
    )


def classify_upserts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare each incoming row with `stored` and add an `outcome` of 'inserted', 'updated' or 'same'."""
    join_key = list(OBSERVATIONS.key)
    existing = stored.select(*join_key, struct(*MEASURES).alias("_before"))
    outcome = (
        when(col("_before").isNull(), "inserted")
        .when(col("_before") == struct(*MEASURES), "same")
        .otherwise("updated")
    )
    return incoming.join(existing, join_key, "left").select(
        *incoming.columns, outcome.alias("outcome")
    )
