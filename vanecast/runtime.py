"""Spark session configuration and shared execution helpers."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Spark 4.1 can assume that a union preserves its inputs' partitioning, drop the following shuffle, and then
# execute the union without that partitioning. A downstream window then sees keys split across partitions.
REQUIRED_SETTINGS = {"spark.sql.unionOutputPartitioning": "false"}

# Applied to every session unless the user has set a value.
PLANNER_DEFAULTS = {
    # Most joins here feed an aggregation by location. By default Spark skips skew optimization for them,
    # because splitting the hot key requires an extra shuffle, although only of pre-aggregated data.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Forecasts compress to about three bytes per row, so the default minimum split size of 4 MB would give
    # one core more than a million rows while the others idle.
    "spark.sql.files.openCostInBytes": "512k",
    # The default maximum split size of 128 MB would put 40 million rows into one task's hash table.
    "spark.sql.files.maxPartitionBytes": "8m",
    # Forecasts also expand to several times their shuffle size in the task that aggregates and sorts them.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # At this compression ratio, estimates based on file size alone would broadcast multi-million-row tables.
    "spark.sql.sources.fileCompressionFactor": "4",
}

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A cycle or micro-batch runs more distinct stages than fit in the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Seen event IDs are retained indefinitely, so streaming state must be able to exceed the heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # AQE regenerates the full plan description after every stage, even though the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

BROADCAST_ROW_LIMIT = 10_000

# This many forecast rows use a few hundred MB in the task that aggregates and sorts them.
ROWS_PER_PARTITION = 1_000_000
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "1m"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("vanecast").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    configure_session(spark)
    return spark


def configure_session(spark: SparkSession) -> None:
    """Apply the planner settings that the jobs rely on to any existing session."""
    missing_defaults = {
        key: value
        for key, value in PLANNER_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (missing_defaults | REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces the small ones."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def scale_shuffle_partitions(frame: DataFrame, n_rows: int | None = None) -> None:
    """Increase the initial shuffle partition count to fit `frame`. Runs a count unless `n_rows` is given.

    AQE coalesces small partitions but never splits those of an aggregation or window, so with a fixed
    partition count, task size grows with the table. Queries are planned lazily, so the setting stays
    in effect for the session. It is never lowered.
    """
    required_partitions = math.ceil(
        (frame.count() if n_rows is None else n_rows) / ROWS_PER_PARTITION
    )
    if required_partitions > get_shuffle_partitions(frame.sparkSession):
        frame.sparkSession.conf.set(INITIAL_PARTITIONS_SETTING, required_partitions)


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the byte size of Arrow batches sent to Python workers, regardless of row size.

    The session's previous setting is restored on exit.
    """
    previous_limit = spark.conf.get(ARROW_BATCH_SETTING, None)
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(ARROW_BATCH_SETTING)
        else:
            spark.conf.set(ARROW_BATCH_SETTING, previous_limit)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the SparkContext if unset.

    It must be configured explicitly on a cluster. Only local mode, where all tasks share one disk,
    falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="vanecast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/vanecast-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory so that the result survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def repartition_for_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition a small, highly compressed input across all cores to parallelize expensive parsing.

    An input that already has at least one file per core is not shuffled.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    if frame.isStreaming or not 0 < len(frame.inputFiles()) < parallelism:
        return frame
    return frame.repartition(parallelism)


def is_small(frame: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Return whether `frame` has at most `max_rows` rows. Runs a Spark job that stops once the limit is exceeded."""
    return frame.offset(max_rows).isEmpty()


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Check the row count of `frame` and add a broadcast hint if it is small. Larger inputs are left to a shuffle join."""
    return broadcast(frame) if is_small(frame) else frame


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so none is left writing in the background.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
