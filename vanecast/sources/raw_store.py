"""Raw storage for unmodified API responses, addressed by source, location and day.

Objects are stored in Parquet, partitioned by day and sorted by source and location, because one file
per response would produce billions of small files. Writes are append-only. Objects fetched in the same
second share a key, and reading by key returns the latest one.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    lit,
    regexp_replace,
)

from vanecast.functions.times import format_utc_timestamp
from vanecast.operators.keyed import first_per_key
from vanecast.sources.tables import LogTable

JSON_EXTENSION = "json"
DEFAULT_BINARY_EXTENSION = "bin"


def object_key(extension: Column) -> Column:
    """Build a row's object key: '<source>/<location_id>/year=YYYY/month=MM/day=DD/YYYYMMDDTHHMMSSZ.<extension>'."""
    timestamp_path = regexp_replace(
        format_utc_timestamp("fetched_at"),
        r"(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)",
        "year=$1/month=$2/day=$3/$1$2$3T$4$5$6Z.",
    )
    return concat_ws("/", "source", "location_id", concat(timestamp_path, extension))


class RawStore:
    """Store for one kind of raw object, keyed by the object key followed by columns that identify the fetch."""

    def __init__(self, table: LogTable):
        self.table = table

    def land(self, fetched: DataFrame) -> DataFrame:
        """Append the `fetched` rows idempotently and return the stored copy of each.

        Rows with an `ext` column are binary files and keep that extension; all others are JSON.
        """
        key_columns = list(self.table.spec.key)
        is_binary = "ext" in fetched.columns
        extension = (
            coalesce("ext", lit(DEFAULT_BINARY_EXTENSION))
            if is_binary
            else lit(JSON_EXTENSION)
        )
        objects = fetched.withColumn("object_key", object_key(extension))
        stored = self.table.read_days(self.table.append_once(objects))
        return stored.join(
            objects.select(key_columns).distinct(), key_columns, "left_semi"
        ).select(*fetched.columns)

    def read(
        self,
        source: str | None = None,
        location_id: str | None = None,
        day: date | None = None,
    ) -> DataFrame:
        """Return the latest row per object key, optionally filtered by source, location or day."""
        objects = self.table.read() if day is None else self.table.read_days([day])
        if source is not None:
            objects = objects.filter(col("source") == source)
        if location_id is not None:
            objects = objects.filter(col("location_id") == location_id)
        latest_first = [desc(name) for name in ("fetched_at", *self.table.spec.key[1:])]
        return first_per_key(objects, ["object_key"], latest_first)
