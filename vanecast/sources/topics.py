"""Topics of keyed JSON messages, backed by Kafka or by a folder.

Both backends read and write rows of `message_id, message_key, arrived_at, body`, so producers and
consumers are independent of the backend.
"""

from collections.abc import Collection, Mapping
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftleft

from vanecast.runtime import cached
from vanecast.schemas import TOPIC_MESSAGES
from vanecast.sources.folders import Folder
from vanecast.sources.tables import LogTable

# A Kafka record's id packs its partition into the high bits and its offset into the low bits.
_OFFSET_BITS = 47

KAFKA_READ_OPTIONS = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "5000000"}
KAFKA_WRITE_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3"}


class Topic(Protocol):
    """Interface for publishing and streaming messages."""

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest."""

    def publish(
        self, messages: DataFrame, days: Collection[date] | None = None
    ) -> None:
        """Publish `messages`, skipping those already sent. `days` optionally lists their date partitions."""


class FolderTopic:
    """A topic backed by an append-only table. Each message is published exactly once."""

    def __init__(self, folder: Folder):
        self.log = LogTable(TOPIC_MESSAGES, folder)

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest."""
        return self.log.stream()

    def publish(
        self, messages: DataFrame, days: Collection[date] | None = None
    ) -> None:
        """Append `messages`, skipping those already on the topic."""
        self.log.append(messages, days)

    def read(self) -> DataFrame:
        """Return all messages published so far."""
        return self.log.read()


class KafkaTopic:
    """A Kafka topic. Requires Spark's `spark-sql-kafka-0-10` package on the classpath.

    Sent messages are recorded in the `outbox` folder, so reruns do not resend them. A failure
    between sending and recording redelivers that batch with the same event and alert ids.
    """

    def __init__(
        self,
        servers: str,
        name: str,
        outbox: Folder,
        options: Mapping[str, str] | None = None,
    ):
        connection_options = {"kafka.bootstrap.servers": servers, **(options or {})}
        self.read_options = {
            **KAFKA_READ_OPTIONS,
            "subscribe": name,
            **connection_options,
        }
        self.write_options = {
            **KAFKA_WRITE_OPTIONS,
            "topic": name,
            **connection_options,
        }
        self._outbox = LogTable(TOPIC_MESSAGES, outbox)

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest."""
        reader = self._outbox.folder.spark.readStream.format("kafka").options(
            **self.read_options
        )
        return from_kafka_records(reader.load())

    def publish(
        self, messages: DataFrame, days: Collection[date] | None = None
    ) -> None:
        """Send `messages`, skipping those already recorded in the outbox."""
        with cached(messages) as batch:
            days = self._outbox.count_by_day(batch) if days is None else days
            self.send(to_kafka_records(self._outbox.unseen(batch, days)))
            self._outbox.append(batch, days)

    def send(self, records: DataFrame) -> None:
        """Write key/value records to Kafka and wait for all in-sync replicas to acknowledge them."""
        records.write.format("kafka").options(**self.write_options).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to messages. Ids increase with the offset within a partition."""
    return records.select(
        (
            shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
        ).alias("message_id"),
        col("key").cast("string").alias("message_key"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("body"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to rows for Spark's Kafka sink."""
    return messages.select(col("message_key").alias("key"), col("body").alias("value"))
