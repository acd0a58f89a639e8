"""Readers for fetched objects stored in a directory tree, one file per object, named by object key.

This is the simplest layout for a fetcher to write. These readers ingest it into the warehouse.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    xxhash64,
)

from vanecast.functions.times import parse_iso_timestamp
from vanecast.sources.raw_store import JSON_EXTENSION

_OBJECT_PATH_PATTERN = (
    r"([^/]+)/([^/]+)/year=\d{4}/month=\d\d/day=\d\d/(\d{8}T\d{6})Z\.([^/]+)\z"
)


def read_payload_files(
    spark: SparkSession, root: str, source: str, kind: str
) -> DataFrame:
    """Read the JSON files for `source` under `root` as payloads of the given `kind`."""
    files = _read_objects(spark, root, source).filter(col("ext") == JSON_EXTENSION)
    return files.select(
        col("id").alias("payload_id"),
        lit(kind).alias("kind"),
        "source",
        "location_id",
        "fetched_at",
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )


def read_binary_files(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Read the non-JSON files for `source` under `root` as grid downloads, without decoding their content."""
    files = _read_objects(spark, root, source).filter(col("ext") != JSON_EXTENSION)
    return files.withColumnRenamed("id", "file_id")


def _read_objects(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Read files whose path ends in a valid object key and skip the rest. `id` is a hash of the key."""

    def extract_path_part(group: int) -> Column:
        return regexp_extract("path", _OBJECT_PATH_PATTERN, group)

    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(f"{root}/{source}")
    )
    iso_time = regexp_replace(
        extract_path_part(3), r"(....)(..)(..)T(..)(..)(..)", "$1-$2-$3T$4:$5:$6"
    )
    objects = files.select(
        xxhash64(extract_path_part(0)).alias("id"),
        extract_path_part(1).alias("source"),
        extract_path_part(2).alias("location_id"),
        parse_iso_timestamp(iso_time, apply_offset=False).alias("fetched_at"),
        extract_path_part(4).alias("ext"),
        "content",
    )
    return objects.filter(col("fetched_at").isNotNull())
