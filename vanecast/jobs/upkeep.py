"""Compact the small files written by batch cycles and streams to keep reads fast."""

from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from vanecast.sources.tables import LogTable, Table
from vanecast.warehouse import Warehouse

# A stream compacts a table after this many writes: once an hour at the default trigger interval.
WRITES_PER_COMPACTION = 60


class CompactedDay(NamedTuple):
    """The number of files read for one daily partition, before and after compaction."""

    table: str
    day: date
    files_before: int
    files_after: int


def compact_table(table: Table, now: datetime) -> list[CompactedDay]:
    """Compact the fragmented daily partitions of `table`. Rerunning is a no-op.

    For log tables, only days that have ended by `now` are compacted. Keyed tables are compacted in full,
    because every read would otherwise have to merge their upserts.
    """
    days = table.fragmented_days(
        now.astimezone(UTC).date() if isinstance(table, LogTable) else date.max
    )
    file_counts_before = list(map(table.count_files, days))
    table.compact(days)
    return [
        CompactedDay(table.spec.name, day, n_files, table.count_files(day))
        for day, n_files in zip(days, file_counts_before)
    ]


def compact_tables(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Compact every table, and save a report of file counts per day before and after."""
    results = [
        result._replace(table=name)
        for name, table in warehouse.tables.items()
        for result in compact_table(table, now)
    ]
    report = warehouse.spark.createDataFrame(
        results, "table string, day date, files_before long, files_after long"
    )
    return warehouse.save_report("compaction", report.coalesce(1))


def compact_written_tables(warehouse: Warehouse) -> None:
    """Compact tables that have reached `WRITES_PER_COMPACTION` in a long-running job, including open partitions."""
    for table in warehouse.tables.values():
        if table.uncompacted_writes >= WRITES_PER_COMPACTION:
            table.compact(table.fragmented_days())
