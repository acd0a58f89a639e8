"""Plans that ingest API responses into the raw store and the observations table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, sha2

from vanecast.functions.times import utc_date
from vanecast.jobs import ingest, intake
from vanecast.plans.base import SNAPSHOT_TIME, DataSource, mark_loaded_rows, open_tables
from vanecast.schemas import FEATURES, OBSERVATION_COLUMNS
from vanecast.sources.payloads import ARCHIVE, CURRENT, RECENT, extract_observations


def bronze_landing(spark: SparkSession, data: DataSource) -> DataFrame:
    """Land API responses unchanged in the raw store and return the stored payload for each object key."""
    tables = open_tables(spark, data)
    intake.land_payloads(tables, tables.api_payloads.read())
    landed_date = utc_date("fetched_at").alias("landed_date")
    return tables.raw_payloads.read().select(
        "object_key", "payload_id", "source", "location_id", landed_date, "body"
    )


def bronze_binary_landing(spark: SparkSession, data: DataSource) -> DataFrame:
    """Land the grid downloads as opaque bytes and return the size and checksum of each stored file."""
    tables = open_tables(spark, data)
    tables.raw_files.land(tables.grid_files.read())
    return tables.raw_files.read().select(
        "object_key",
        "file_id",
        "source",
        "location_id",
        octet_length("content").cast("bigint").alias("n_bytes"),
        sha2("content", 256).alias("checksum"),
    )


def hourly_payload_rows(spark: SparkSession, data: DataSource) -> DataFrame:
    """Parse each entry of the valid recent and archive payloads into a typed observation."""
    return _parse_observations(spark, data, RECENT, ARCHIVE).select(
        "payload_id", "position", *OBSERVATION_COLUMNS
    )


def current_payload_rows(spark: SparkSession, data: DataSource) -> DataFrame:
    """Parse the backup service's valid payloads into observations, normalizing rain to an hourly amount."""
    return _parse_observations(spark, data, CURRENT).select(
        "payload_id", *OBSERVATION_COLUMNS
    )


def observation_upsert(spark: SparkSession, data: DataSource) -> DataFrame:
    """Upsert observations polled from both services and return the table with each row's upsert outcome."""
    tables = open_tables(spark, data)
    merged = mark_loaded_rows(
        tables.observations,
        ingest.upsert_polls(tables),
        "outcome",
        col("outcome"),
        "untouched",
    )
    return merged.select(*OBSERVATION_COLUMNS, "outcome")


def backfill_observations(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill from the archive and return the observations table with backfilled rows flagged."""
    tables = open_tables(spark, data)
    loaded = ingest.backfill(tables, now.astimezone(UTC).date())
    merged = mark_loaded_rows(
        tables.observations, loaded, "backfilled", lit(True), False
    )
    return merged.select(*OBSERVATION_COLUMNS, "backfilled")


def baseline_nowcast(spark: SparkSession, data: DataSource) -> DataFrame:
    """Issue the six-hour baseline from the primary service's forecasts and return the appended predictions."""
    return ingest.issue_baseline(open_tables(spark, data))


def ingest_cycle(spark: SparkSession, data: DataSource) -> DataFrame:
    """Run one batch ingest cycle for all locations and return its report."""
    return ingest.run_cycle(open_tables(spark, data))


def feature_repair(spark: SparkSession, data: DataSource) -> DataFrame:
    """Apply polled updates to past observations and return the recomputed feature rows."""
    return ingest.repair_features(open_tables(spark, data)).select(
        *FEATURES.columns, "directly_changed"
    )


def _parse_observations(
    spark: SparkSession, data: DataSource, *kinds: str
) -> DataFrame:
    tables = open_tables(spark, data)
    payloads = tables.api_payloads.read().filter(col("kind").isin(*kinds))
    return extract_observations(intake.parse_and_quarantine_payloads(tables, payloads))
