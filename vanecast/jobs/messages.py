"""Batch jobs for topic messages: split a backlog into accepted and rejected messages, and export stored alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from vanecast.functions.times import utc_date
from vanecast.runtime import run_concurrently
from vanecast.sources.events import ACCEPTED, encode_alerts
from vanecast.sources.tables import LogTable
from vanecast.sources.topics import Topic
from vanecast.warehouse import Warehouse


def record_messages(
    warehouse: Warehouse, validated: DataFrame, events: LogTable
) -> dict[str, int]:
    """Append messages accepted by `validate_messages` to `events` as typed rows; quarantine the rest with their bodies.

    Returns the counts of accepted `events`, their `observations`, and `refused` messages.
    """
    is_accepted = col("status") == ACCEPTED
    daily_counts = (
        validated.groupBy(
            is_accepted.alias("accepted"), utc_date("arrived_at").alias("day")
        )
        .agg(
            count("*").alias("messages"), F.sum("n_observations").alias("observations")
        )
        .collect()
    )
    accepted_counts = [row for row in daily_counts if row.accepted]
    rejected_counts = [row for row in daily_counts if not row.accepted]
    run_concurrently(
        warehouse.spark,
        lambda: events.append(
            validated.filter(is_accepted), [row.day for row in accepted_counts]
        ),
        lambda: warehouse.quarantined_messages.append(
            validated.filter(~is_accepted), [row.day for row in rejected_counts]
        ),
    )
    return {
        "events": sum(row.messages for row in accepted_counts),
        "observations": sum(row.observations for row in accepted_counts),
        "refused": sum(row.messages for row in rejected_counts),
    }


def export_alerts(warehouse: Warehouse, topic: Topic | None = None) -> None:
    """Publish every stored alert that is not on the alert topic yet."""
    (topic or warehouse.alert_topic).publish(encode_alerts(warehouse.alerts.read()))
