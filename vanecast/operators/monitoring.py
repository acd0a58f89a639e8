"""Operational monitoring views: latest alerts and delivery counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    xxhash64,
)

from vanecast.functions.times import utc_date
from vanecast.operators.keyed import top_n_per_key

DEFAULT_ALERT_LIMIT = 50

# 2^14 HyperLogLog sketch buckets give a standard error of 0.8%.
_SKETCH_BITS = 14


def get_latest_alerts(alerts: DataFrame, limit: int = DEFAULT_ALERT_LIMIT) -> DataFrame:
    """Return the latest `limit` alerts across all locations. Only these move to one partition for numbering."""
    latest = alerts.orderBy(*_latest_first_order()).limit(limit)
    return latest.withColumn(
        "position", row_number().over(Window.orderBy(*_latest_first_order()))
    )


def get_latest_alerts_by_location(
    alerts: DataFrame, limit: int = DEFAULT_ALERT_LIMIT
) -> DataFrame:
    """Return the latest `limit` alerts for each location."""
    return top_n_per_key(
        alerts, ["location_id"], _latest_first_order(), limit, "position"
    )


def count_predictions_by_version(predictions: DataFrame) -> DataFrame:
    """Return the prediction count, distinct location count and latest issue time per model version."""
    per_location = predictions.groupBy("model_version", "location_id").agg(
        count("*").alias("n"), F.max("created_at").alias("newest")
    )
    return per_location.groupBy("model_version").agg(
        F.sum("n").alias("n_predictions"),
        count("*").alias("n_locations"),
        F.max("newest").alias("last_created_at"),
    )


def estimate_coverage(predictions: DataFrame) -> DataFrame:
    """Count rows and estimate distinct location-hours and locations per version, by issue date and overall.

    The log is scanned once to build daily HyperLogLog sketches, which are merged for the overall figures.
    """
    daily_sketches = predictions.groupBy(
        "model_version", utc_date("created_at").alias("day")
    ).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("location_id", "valid_time"), _SKETCH_BITS).alias(
            "location_hours"
        ),
        hll_sketch_agg(xxhash64("location_id"), _SKETCH_BITS).alias("locations"),
    )
    periods = daily_sketches.withColumn(
        "period", explode(array(col("day").cast("string"), lit("all")))
    )
    return periods.groupBy("model_version", "period").agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("location_hours")).alias(
            "approx_location_hours"
        ),
        hll_sketch_estimate(hll_union_agg("locations")).alias("approx_locations"),
    )


def _latest_first_order() -> list[Column]:
    return [desc("triggered_at"), asc("id")]
