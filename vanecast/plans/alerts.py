"""Plans that query stored alerts and evaluate alert rules against observations and forecasts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vanecast.jobs.messages import export_alerts
from vanecast.jobs.serving import read_servable_predictions
from vanecast.operators import alerts, monitoring
from vanecast.operators.keyed import only
from vanecast.operators.locations import filter_configured
from vanecast.operators.monitoring import DEFAULT_ALERT_LIMIT
from vanecast.operators.observations import primary
from vanecast.plans.base import PANEL_RANGE, SNAPSHOT_TIME, DataSource, open_tables
from vanecast.runtime import materialize
from vanecast.sources.events import (
    ALERT_FIELDS,
    accepted_events,
    decode_alerts,
    decode_events,
)

# Cooldowns to backtest, in seconds: 30 minutes, 3 hours, 12 hours and 24 hours.
TRIAL_COOLDOWNS = (1800, 10_800, 43_200, 86_400)


def recent_alerts(
    spark: SparkSession,
    data: DataSource,
    limit: int = DEFAULT_ALERT_LIMIT,
    location_id: str | None = None,
) -> DataFrame:
    """Return the latest alerts, optionally filtered to one location."""
    return monitoring.get_latest_alerts(
        only(open_tables(spark, data).alerts.read(), location_id=location_id), limit
    )


def location_alert_panel(
    spark: SparkSession,
    data: DataSource,
    now: datetime = SNAPSHOT_TIME,
    limit: int = DEFAULT_ALERT_LIMIT,
) -> DataFrame:
    """Return the latest alerts per location from the last 24 hours."""
    return monitoring.get_latest_alerts_by_location(
        open_tables(spark, data).alerts.read(now - PANEL_RANGE, now), limit
    )


def rule_matches(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return one row per stored observation and breached rule, ignoring cooldowns."""
    tables = open_tables(spark, data)
    breaches = alerts.find_reading_breaches(
        tables.observations.read(), tables.alert_rules.read()
    )
    return breaches.select(
        "time",
        "location_id",
        "source",
        "rule_id",
        "metric",
        "value",
        "threshold",
        "severity",
    )


def cooldown_check(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the breaches in the topic backlog, flagging those suppressed by a stored alert's cooldown."""
    tables = open_tables(spark, data)
    events = accepted_events(
        decode_events(tables.topic_messages.read()), tables.locations.read()
    )
    breaches = alerts.find_event_breaches(events, tables.alert_rules.read()).select(
        "message_id",
        "rule_id",
        "location_id",
        "arrived_at",
        "observation_time",
        "value",
    )
    return alerts.with_cooldown_state(materialize(breaches), tables.alerts.read())


def alert_cooldown_backtest(
    spark: SparkSession, data: DataSource, cooldowns: Sequence[int] = TRIAL_COOLDOWNS
) -> DataFrame:
    """Count the alerts that would have fired over the stored history under each cooldown setting."""
    tables = open_tables(spark, data)
    history = filter_configured(
        primary(tables.observations.read()), tables.locations.read()
    )
    return alerts.backtest_cooldowns(history, tables.alert_rules.read(), cooldowns)


def forecast_alert_outlook(
    spark: SparkSession, data: DataSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return early warnings for the rule breaches predicted by each location's champion forecast."""
    tables = open_tables(spark, data)
    return alerts.find_forecast_breaches(
        tables.model_champions.read(),
        read_servable_predictions(tables),
        tables.alert_rules.read(),
        now,
    )


def alert_topic_export(spark: SparkSession, data: DataSource) -> DataFrame:
    """Publish the stored alerts and return each message as a downstream consumer would decode it."""
    tables = open_tables(spark, data)
    export_alerts(tables)
    return decode_alerts(tables.alert_topic.read()).select(
        *ALERT_FIELDS, "message_key", "body"
    )
