"""Streaming job that publishes polled API payloads as events on the observation topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from vanecast.functions.limits import has_invalid_reading
from vanecast.jobs.intake import UNREADABLE, land_payloads, quarantine_payloads
from vanecast.operators.locations import filter_configured
from vanecast.runtime import cached, run_concurrently
from vanecast.sources.events import OUT_OF_RANGE, encode_events
from vanecast.sources.payloads import RECENT, is_valid_payload, parse_payloads
from vanecast.sources.topics import Topic
from vanecast.streaming.base import BatchReport, StreamingJob
from vanecast.warehouse import Warehouse

POLL_INTERVAL_SECONDS = 600


class EventProducer(StreamingJob):
    """Reads a stream of payloads, lands each `RECENT` payload, and publishes it as one validated event."""

    name = "event_producer"

    def __init__(
        self,
        warehouse: Warehouse,
        on_batch: Callable[[BatchReport], None] | None = None,
        topic: Topic | None = None,
    ):
        super().__init__(warehouse, on_batch)
        self.topic = topic or warehouse.observation_topic

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(col("kind") == RECENT)

    def process(self, batch: DataFrame, batch_id: int) -> dict[str, int]:
        raw_payloads = filter_configured(batch, self.warehouse.locations.read())
        parsed = parse_payloads(
            land_payloads(self.warehouse, raw_payloads), keep_bodies=True
        )
        rejection_reason = when(~is_valid_payload(), UNREADABLE).when(
            has_invalid_reading("entries"), OUT_OF_RANGE
        )
        with cached(parsed.withColumn("reason", rejection_reason)) as payloads:
            valid_payloads = payloads.filter(col("reason").isNull())
            daily_counts = self.warehouse.api_payloads.count_by_day(valid_payloads)
            _, n_rejected = run_concurrently(
                self.warehouse.spark,
                lambda: self.topic.publish(encode_events(valid_payloads), daily_counts),
                lambda: quarantine_payloads(
                    self.warehouse, payloads.filter(col("reason").isNotNull())
                ),
            )
        return {"events": sum(daily_counts.values()), "refused": n_rejected}
