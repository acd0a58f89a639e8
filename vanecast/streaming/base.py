"""Base classes for streaming jobs, providing per-job checkpoints, triggers and batch reporting."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vanecast.jobs.upkeep import compact_written_tables
from vanecast.sources.events import decode_events
from vanecast.warehouse import Warehouse

logger = logging.getLogger(__name__)


class BatchReport(NamedTuple):
    """Processing metrics for one micro-batch of a job."""

    job: str
    batch_id: int
    counts: dict[str, int]


class StreamingJob(ABC):
    """A streaming query that writes to a warehouse.

    Spark commits a batch only after `process` and `on_batch` have returned, and replays the
    same batch after a failure, so `process` must be idempotent.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(
        self,
        warehouse: Warehouse,
        on_batch: Callable[[BatchReport], None] | None = None,
    ):
        self.warehouse = warehouse
        self.on_batch = on_batch

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, such as stateful operations."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> dict[str, int]:
        """Write one micro-batch of the prepared stream and return its summary counts."""

    def start(
        self, stream: DataFrame, every_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the query from its checkpoint. Without `every_seconds`, stop once all input is processed."""
        run_once = every_seconds is None
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", self.warehouse.progress_folder(self.name).path
            )
            .trigger(
                **(
                    {"availableNow": True}
                    if run_once
                    else {"processingTime": f"{every_seconds} seconds"}
                )
            )
            .foreachBatch(self._process_and_report)
            .start()
        )

    def run(self, stream: DataFrame, every_seconds: int | None = None) -> None:
        """Start the query and block until it terminates."""
        self.start(stream, every_seconds).awaitTermination()

    def _process_and_report(self, batch: DataFrame, batch_id: int) -> None:
        report = BatchReport(self.name, batch_id, self.process(batch, batch_id))
        logger.info("%s batch %d: %s", *report)
        if self.on_batch:
            self.on_batch(report)
        compact_written_tables(self.warehouse)


class EventConsumer(StreamingJob):
    """A job that consumes the observation topic. Its batches contain messages decoded by `decode_events`."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_events(stream)
