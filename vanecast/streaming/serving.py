"""Stream the prediction log into the serving table, so requests do not have to scan the log."""

from pyspark.sql import DataFrame

from vanecast.jobs.serving import upsert_served_rows
from vanecast.streaming.base import StreamingJob


class ServedRowsUpdater(StreamingJob):
    """Upserts a stream of predictions into the serving table.

    The most recently issued forecast is kept across batches, so updates are order-independent and idempotent.
    """

    name = "served_rows_keeper"

    def process(self, batch: DataFrame, batch_id: int) -> dict[str, int]:
        upsert_served_rows(self.warehouse, batch)
        return {"predictions": batch.count()}
