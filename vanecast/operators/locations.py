"""Joins against the configured locations.

The locations table grows with the data, so batch joins have no broadcast hint: Spark broadcasts it
when its measured size allows, and otherwise shuffles and splits skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, explode, lit, pmod

from vanecast.functions.times import timezone_or_utc
from vanecast.operators.reshape import unpivot_variables
from vanecast.runtime import is_small

BROADCAST_ID_LIMIT = 500_000

# Number of tasks that a streaming join spreads one location's rows across.
_NUM_SALT_BUCKETS = 32


def get_location_ids(locations: DataFrame) -> DataFrame:
    """Return the configured IDs as `location_id`, the column name used by all other tables."""
    return locations.select(col("id").alias("location_id"))


def get_location_variables(locations: DataFrame) -> DataFrame:
    """Return one row per configured location and variable, as the spine for reports that list every pair."""
    return unpivot_variables(get_location_ids(locations), ["location_id"])


def filter_configured(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Keep rows whose `location_id` exactly matches a configured location.

    IDs are unique, so an inner join adds no duplicates. A semi-join would be pushed below any upstream
    aggregation of `df` and would then shuffle the unaggregated table by location.
    """
    return df.join(get_location_ids(locations), "location_id").select(*df.columns)


def filter_configured_stream(
    df: DataFrame, locations: DataFrame, row_id_col: str
) -> DataFrame:
    """Like `filter_configured`, but for stateful streaming queries, where Spark does not split skewed partitions.

    The IDs are broadcast if there are few enough. Otherwise the join key is salted with a hash of `row_id_col`.
    """
    ids = get_location_ids(locations)
    if is_small(ids, BROADCAST_ID_LIMIT):
        return df.join(broadcast(ids), "location_id").select(*df.columns)
    salted = df.withColumn("_salt", pmod(F.hash(row_id_col), lit(_NUM_SALT_BUCKETS)))
    replicated_ids = ids.withColumn(
        "_salt", explode(lit(list(range(_NUM_SALT_BUCKETS))))
    )
    return salted.join(replicated_ids.hint("merge"), ["location_id", "_salt"]).select(
        *df.columns
    )


def with_time_zone(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Keep rows of configured locations and add their time `zone`, defaulting to UTC if missing or unknown."""
    zones = locations.select(
        col("id").alias("location_id"), timezone_or_utc(col("timezone")).alias("zone")
    )
    return df.join(zones, "location_id")


def build_location_directory(
    locations: DataFrame, observations: DataFrame
) -> DataFrame:
    """List all configured and observed locations, including those with no data or no configuration."""
    configured = locations.select(
        col("id").alias("location_id"),
        lit(True).alias("configured"),
        "name",
        "latitude",
        "longitude",
        coalesce("timezone", lit("UTC")).alias("timezone"),
    )
    observed = observations.groupBy("location_id").agg(
        count("*").alias("n_observations"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    return configured.join(observed, "location_id", "full").fillna(
        {"configured": False, "n_observations": 0}
    )
