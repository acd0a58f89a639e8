"""Reconcile stored features with observations to detect a stalled feature job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    when,
    zeroifnull,
)

from vanecast.functions.times import seconds_between
from vanecast.operators.features import compute_features
from vanecast.operators.locations import get_location_ids
from vanecast.operators.observations import primary
from vanecast.schemas import FEATURE_COLUMNS, FEATURES

TOLERANCE = 1e-9


def audit_features(
    stored: DataFrame,
    observations: DataFrame,
    locations: DataFrame,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Report, per configured location, the lag of its `stored` features and how many rows revisions have outdated.

    `status` is the first that applies: 'cold_start' (too few readings for any features), 'missing' (no stored
    row), 'behind' (a newer reading exists), 'outdated' (the latest row differs when recomputed) or 'current'.

    The recomputed features include a row for every reading, so the same pass also finds the latest reading.
    `sized_by` optionally supplies a cheaper source of the observation keys for detecting skewed locations.
    """
    readings = primary(observations)
    join_key = list(FEATURES.key)
    features = compute_features(
        readings,
        sized_by=readings if sized_by is None else primary(sized_by),
        with_first=True,
    )
    recomputed = features.select(
        *join_key,
        "is_first",
        *(col(name).alias(f"fresh_{name}") for name in FEATURE_COLUMNS),
    )

    def is_mismatch(name: str) -> Column:
        old, new = col(name), col(f"fresh_{name}")
        return coalesce(F.abs(old - new) > TOLERANCE, old.isNotNull() | new.isNotNull())

    is_stored = col("is_stored")
    is_observed = col("is_first").isNotNull()
    joined = stored.withColumn("is_stored", lit(True)).join(
        recomputed, join_key, "full"
    )
    flagged = joined.withColumn(
        "outdated", when(is_stored, greatest(*map(is_mismatch, FEATURE_COLUMNS)))
    )
    location_stats = flagged.groupBy("location_id").agg(
        F.max(when(is_stored, col("time"))).alias("features_as_of"),
        count(is_stored).alias("n_stored"),
        count_if("outdated").alias("n_outdated"),
        max_by("outdated", when(is_stored, col("time"))).alias("newest_is_outdated"),
        F.max(when(is_observed, col("time"))).alias("newest_time"),
        count_if(~col("is_first")).alias("n_later_readings"),
    )
    status = (
        when(zeroifnull("n_later_readings") == 0, "cold_start")
        .when(col("n_stored") == 0, "missing")
        .when(col("newest_time") > col("features_as_of"), "behind")
        .when(col("newest_is_outdated"), "outdated")
        .otherwise("current")
    )
    report = get_location_ids(locations).join(location_stats, "location_id", "left")
    return report.select(
        "location_id",
        "features_as_of",
        "newest_time",
        seconds_between("features_as_of", "newest_time")
        .cast("bigint")
        .alias("lag_seconds"),
        *(zeroifnull(name).alias(name) for name in ("n_stored", "n_outdated")),
        status.alias("status"),
    )
