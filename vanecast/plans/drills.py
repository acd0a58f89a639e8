"""Recovery drills: inject a failure at a job's most vulnerable point, restart it, and check for data loss."""

from contextlib import suppress
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from vanecast.domain import TEMPERATURE
from vanecast.jobs import features, ingest
from vanecast.operators.locations import get_location_ids
from vanecast.operators.observations import get_current_conditions
from vanecast.plans.base import DataSource, open_tables
from vanecast.runtime import run_concurrently
from vanecast.streaming.alerting import Alerter
from vanecast.streaming.base import StreamingJob
from vanecast.streaming.ingest import ObservationConsumer
from vanecast.streaming.replay import deliveries, replay
from vanecast.warehouse import Warehouse


class PlannedStop(Exception):
    """Raised to simulate a job failure."""


class FailOnceCallback:
    """Progress callback that raises `PlannedStop` only on call number `fail_on_call` (1-based)."""

    def __init__(self, fail_on_call: int):
        self._calls_left = fail_on_call

    def __call__(self, _progress: object) -> None:
        self._calls_left -= 1
        if self._calls_left == 0:
            raise PlannedStop


def ingest_resume_after_stop(spark: SparkSession, data: DataSource) -> DataFrame:
    """Run pending ingest cycles, fail between the second cycle's writes, resume, and return the features."""
    tables = open_tables(spark, data)
    with suppress(PlannedStop):
        ingest.catch_up(tables, on_observations=FailOnceCallback(2))
    ingest.catch_up(tables)
    return tables.features.read()


def feature_store_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Run pending ingest cycles, consume the topic without refreshing features, and audit the stored features."""
    tables = open_tables(spark, data)
    ingest.catch_up(tables)
    replay(tables.topic_messages, ObservationConsumer(tables))
    return features.audit_stored_features(tables)


def stream_consumers_restart(spark: SparkSession, data: DataSource) -> DataFrame:
    """Run the ingest consumer and the alerter concurrently, failing each after a different batch's writes.

    Both restart from their checkpoints. Returns a summary of their output per configured location.
    """
    tables = open_tables(spark, data)
    initial_alerts_version = tables.alerts.version
    consumers = [
        ObservationConsumer(tables, FailOnceCallback(2)),
        Alerter(tables, FailOnceCallback(3)),
    ]
    for stream in deliveries(tables.topic_messages, count=4):
        run_concurrently(
            spark,
            *(partial(run_through_stop, consumer, stream) for consumer in consumers)
        )
    return _compute_consumer_totals(
        tables, tables.alerts.added_after(initial_alerts_version)
    )


def run_through_stop(job: StreamingJob, stream: DataFrame) -> None:
    """Run `job` on the available data in `stream`, restarting from its checkpoint after an injected failure."""
    try:
        job.run(stream)
    except StreamingQueryException as exc:
        if PlannedStop.__name__ not in str(exc):
            raise
        job.run(stream)


def _compute_consumer_totals(tables: Warehouse, new_alerts: DataFrame) -> DataFrame:
    def count_by_location(df: DataFrame, count_column: str, *extra_aggs) -> DataFrame:
        return df.groupBy("location_id").agg(
            count("*").alias(count_column), *extra_aggs
        )

    observations = tables.observations.read()
    summaries = [
        count_by_location(tables.consumed_events.read(), "n_messages"),
        count_by_location(observations, "n_observations"),
        get_current_conditions(observations).select(
            "location_id", col("time").alias("newest_time"), TEMPERATURE
        ),
        count_by_location(
            new_alerts, "n_alerts", F.max("triggered_at").alias("last_alert_at")
        ),
        count_by_location(
            tables.alert_topic.read().withColumnRenamed("message_key", "location_id"),
            "n_published",
        ),
    ]
    totals = get_location_ids(tables.locations.read())
    for summary in summaries:
        totals = totals.join(summary, "location_id", "left")
    return totals.fillna(0, ["n_messages", "n_observations", "n_alerts", "n_published"])
