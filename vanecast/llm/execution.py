"""Spark execution helpers for the corpus operators: Arrow UDFs, checkpointing and passthrough columns."""

import io
import json
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    from_json,
    lit,
    md5,
    struct,
    xxhash64,
)

from vanecast.llm.arrays import iter_text_slices
from vanecast.operators.reshape import with_column_evaluated_once
from vanecast.runtime import materialize, scratch_folder
from vanecast.sources.folders import Folder

WORKER_ARCHIVE = "vanecast-workers.zip"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A UDF holds a whole batch and its results in memory, and token ids are several times larger than the input.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "1m"

Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size, unless already configured, and ship this package to the Python workers."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    sc = spark.sparkContext
    if any(path.endswith(WORKER_ARCHIVE) for path in sc.listFiles):
        return
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        # The package is running from an archive, which spark-submit has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    sc.addPyFile(
        Folder(spark, scratch_folder(spark)).write_file(
            WORKER_ARCHIVE, buffer.getvalue()
        )
    )


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` after making this package importable on the workers."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_text_rows(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `function` to the rows of `df` in slices that hold about 1 MB of the `text` column."""

    def apply(batches: Batches) -> Batches:
        for batch in batches:
            yield from _apply_by_slice(function, batch, batch["text"])

    return map_batches(df, apply, schema)


def make_text_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls `function` on slices of about 1 MB, without splitting any text."""
    prepare_workers(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(_apply_by_slice(function, texts, texts)))

    return arrow_udf(apply, result_type)


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Materialize `df` to the shared folder and let Spark clean up its upstream shuffle files.

    Those files are never needed again, so a multi-step job uses only as much disk as its largest step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        # Spark reads this setting when a DataFrame is created.
        cleanup_enabled_df = df.select("*")
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
    return materialize(cleanup_enabled_df)


def skew_aware_join(
    rows: DataFrame, aggregated: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` with the per-key aggregate `aggregated` so that Spark can split skewed partitions.

    Skew join optimization applies only if both sides come directly from a shuffle, but an aggregate is
    already partitioned by the join key. Recomputing its key column forces the extra shuffle.
    """
    return rows.join(with_column_evaluated_once(aggregated, key, col(key)), key, how)


def constant(value: Any, data_type: str) -> Column:
    """Build a nested literal column that is sent to the JVM in a single call, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def row_key() -> Column:
    """Return a non-null key that distinguishes documents sharing an id. Duplicate rows have the same key."""
    return xxhash64("doc_id", "text").alias("row_key")


def text_key() -> Column:
    """Return a content hash that identifies `text`. Null is hashed as the empty string."""
    return md5(coalesce("text", lit(""))).alias("text_key")


def pack_row(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions, and select `columns` alongside it."""
    return df.select(struct("*").alias("row"), *columns)


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Restore the columns nested by `pack_row` and add `columns`, replacing any with the same name."""
    row = col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def _apply_by_slice(
    function: Callable, rows: pa.Array | pa.RecordBatch, texts: pa.Array
) -> Iterator:
    for row_slice in iter_text_slices(texts):
        yield function(rows[row_slice])
        # Arrow's memory pool would otherwise retain its peak allocation for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
