"""Plans that run the streaming jobs to completion over the stored payloads, topic messages and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_element_at

from vanecast.jobs.messages import record_messages
from vanecast.plans.base import DataSource, open_tables
from vanecast.runtime import materialize
from vanecast.schemas import OBSERVATION_COLUMNS
from vanecast.sources.events import validate_messages, decode_events
from vanecast.streaming.alerting import Alerter, EpisodeTracker
from vanecast.streaming.feed import EventDeduplicator, HourlyRollup
from vanecast.streaming.ingest import FeatureConsumer, ObservationConsumer
from vanecast.streaming.producer import EventProducer
from vanecast.streaming.replay import replay
from vanecast.streaming.scoring import ForecastScorer, live_leaderboard


def publish_observation_events(spark: SparkSession, data: DataSource) -> DataFrame:
    """Publish each API payload as an event and return the messages with their decoded fields."""
    tables = open_tables(spark, data)
    EventProducer(tables).run(tables.api_payloads.stream())
    first_obs, last_obs = (
        try_element_at("observations", lit(index)) for index in (1, -1)
    )
    return decode_events(tables.observation_topic.read()).select(
        col("message_id").alias("payload_id"),
        "event_id",
        "message_key",
        "ingested_at",
        "n_observations",
        first_obs["time"].alias("first_time"),
        last_obs["time"].alias("last_time"),
        last_obs["temperature_c"].alias("last_temperature_c"),
        "body",
    )


def event_validation(spark: SparkSession, data: DataSource) -> DataFrame:
    """Route topic messages to accepted events or quarantine and return each message's validation status."""
    tables = open_tables(spark, data)
    validated_df = materialize(
        validate_messages(
            decode_events(tables.topic_messages.read()), tables.locations.read()
        )
    )
    record_messages(tables, validated_df, tables.accepted_events)
    return validated_df.select(
        "message_id",
        "n_deliveries",
        "status",
        "event_id",
        "location_id",
        "ingested_at",
        "n_observations",
    )


def stream_ingest_observations(spark: SparkSession, data: DataSource) -> DataFrame:
    """Upsert observations from the topic and return the table with each row's source message ID."""
    tables = open_tables(spark, data)
    replay(tables.topic_messages, ObservationConsumer(tables))
    return tables.observations.read().select(*OBSERVATION_COLUMNS, "message_id")


def stream_feature_refresh(spark: SparkSession, data: DataSource) -> DataFrame:
    """Consume the topic and return the latest feature row for each updated series."""
    tables = open_tables(spark, data)
    replay(tables.topic_messages, FeatureConsumer(tables))
    return tables.live_features.read()


def stream_alerts_cooldown(spark: SparkSession, data: DataSource) -> DataFrame:
    """Run the alerter over the topic and return the newly fired alerts."""
    tables = open_tables(spark, data)
    start_version = tables.alerts.version
    replay(tables.topic_messages, Alerter(tables))
    return tables.alerts.added_after(start_version)


def stream_alert_episodes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Sessionize the stored alerts into episodes, so that a long storm is reported as a single incident."""
    tables = open_tables(spark, data)
    replay(tables.alerts, EpisodeTracker(tables))
    return tables.alert_episodes.read()


def stream_dedup_events(spark: SparkSession, data: DataSource) -> DataFrame:
    """Deduplicate the topic's events and return the first occurrence of each."""
    tables = open_tables(spark, data)
    replay(tables.topic_messages, EventDeduplicator(tables))
    return tables.unique_events.read()


def stream_hourly_rollup(spark: SparkSession, data: DataSource) -> DataFrame:
    """Aggregate the topic's event counts, arrival delays and readings by location and hour."""
    tables = open_tables(spark, data)
    replay(tables.topic_messages, HourlyRollup(tables))
    return tables.hourly_rollup.read()


def stream_forecast_scoring(spark: SparkSession, data: DataSource) -> DataFrame:
    """Score the stored forecasts against the topic's observations and return the live leaderboard."""
    tables = open_tables(spark, data)
    replay(tables.topic_messages, ForecastScorer(tables))
    return live_leaderboard(tables)
