"""Replay a stored table through streaming jobs in time order, as when processing a backlog."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_micros

from vanecast.runtime import scratch_folder, repartition_for_parallelism
from vanecast.sources.folders import Folder
from vanecast.sources.tables import Table
from vanecast.streaming.base import StreamingJob

DEFAULT_REPLAY_BATCHES = 3


def deliveries(
    table: Table, count: int = DEFAULT_REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Feed the rows of `table`, unchanged, to a file stream in `count` batches of consecutive time ranges.

    Yields the stream each time a new batch is available. Batches are roughly equal in size,
    and each is written and read in parallel.
    """
    spark, rows = table.folder.spark, table.read()
    scratch = Folder(spark, scratch_folder(spark))
    staging = scratch / "waiting"
    source_folder = scratch / "arrived"

    time_micros = unix_micros(table.spec.time)
    upper_bounds = rows.agg(
        percentile_approx(time_micros, [i / count for i in range(1, count + 1)])
    ).first()[0]
    batch_col = sum(
        ((time_micros > bound).cast("int") for bound in upper_bounds or []), lit(0)
    )
    repartition_for_parallelism(rows).withColumn(
        "stretch", batch_col
    ).write.partitionBy("stretch").parquet(staging.path)

    source_folder.create()
    stream = spark.readStream.schema(table.spec.schema).parquet(
        (source_folder / "*").path
    )
    for batch_index in range(count):
        batch_folder = staging / f"stretch={batch_index}"
        if batch_folder.exists():
            if not batch_folder.rename_to(source_folder / str(batch_index)):
                raise OSError(f"could not deliver {batch_folder.path}")
            yield stream


def replay(
    table: Table, job: StreamingJob, count: int = DEFAULT_REPLAY_BATCHES
) -> None:
    """Run `job` over all of `table` as a single streaming query, with one micro-batch per time range."""
    query = None
    try:
        for stream in deliveries(table, count):
            query = query or job.start(stream, every_seconds=0)
            query.processAllAvailable()
    finally:
        if query:
            query.stop()
