"""Shared first stage of every load: land fetched payloads, parse them, and quarantine invalid ones."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from vanecast.functions.times import timestamp_literal
from vanecast.operators.locations import filter_configured
from vanecast.runtime import materialize
from vanecast.sources.payloads import (
    FORECAST,
    is_valid_payload,
    deduplicate_by_latest_fetch,
    parse_payloads,
)
from vanecast.sources.tables import KeyedTable, LogTable
from vanecast.warehouse import Warehouse

UNREADABLE = "unreadable"

_MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)


@dataclass(frozen=True)
class LoadResult:
    """The rows written by a load, and its input row count per day, including duplicates."""

    rows: DataFrame
    per_day: dict[date, int]

    @property
    def n_submitted(self) -> int:
        """Total number of input rows."""
        return sum(self.per_day.values())


def read_fetched_payloads(
    warehouse: Warehouse, kinds: Collection[str], since: datetime | None = None
) -> DataFrame:
    """Read payloads of the given `kinds` for configured locations, optionally starting at `since`."""
    return _filter_payloads(warehouse, warehouse.api_payloads.read(since), kinds)


@contextmanager
def new_payloads(
    warehouse: Warehouse,
    kinds: Collection[str],
    since: datetime | None = None,
    before: datetime | None = None,
) -> Iterator[DataFrame]:
    """Yield the unprocessed subset of `read_fetched_payloads`, and mark it processed if the block succeeds.

    Payloads fetched at or after `before` are left for a later job. Pass `since` to reprocess: all payloads
    from that time on are yielded again and the watermarks are not updated.

    Each kind has a watermark consisting of a payload log version and a cutoff time. A payload counts as
    processed if it was in the log at that version and was fetched before the cutoff. Late-arriving payloads
    are therefore found by their commit, regardless of age, without rereading earlier ones.
    """
    if since is not None:
        yield read_fetched_payloads(warehouse, kinds, since).filter(
            col("fetched_at") < timestamp_literal(before or _MAX_TIMESTAMP)
        )
        return
    log = warehouse.api_payloads
    watermarks = {kind: _get_watermark(warehouse, kind) for kind in kinds}
    cutoff = max(
        [
            (before or _MAX_TIMESTAMP).astimezone(UTC),
            *(watermark[1] for watermark in watermarks.values() if watermark),
        ]
    )
    version = None
    # Retry until the version is stable: a commit made during file listing would be processed now and again next run.
    while version != log.version:
        version, pending = log.version, log.empty()
        for watermark in set(watermarks.values()):
            matching_kinds = [kind for kind in kinds if watermarks[kind] == watermark]
            pending = pending.unionByName(
                _read_unprocessed(log, watermark).filter(
                    col("kind").isin(matching_kinds)
                )
            )
    yield _filter_payloads(
        warehouse, pending.filter(col("fetched_at") < timestamp_literal(cutoff)), kinds
    )
    for kind in kinds:
        (
            warehouse.progress_folder(f"{kind}_payloads")
            / f"{version:010d}-{cutoff:%Y%m%dT%H%M%S.%fZ}"
        ).create()


def land_payloads(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Write payload bodies to the raw store, and return `payloads` with the landed rows read back from it.

    The service's own forecasts and responses without a body are passed through without being stored.
    """
    should_land = col("body").isNotNull() & (col("kind") != FORECAST)
    return warehouse.raw_payloads.land(payloads.filter(should_land)).unionByName(
        payloads.filter(~should_land)
    )


def land_everything(warehouse: Warehouse, since: datetime | None = None) -> None:
    """Land fetched API responses and grid downloads in the raw store, regardless of validity or location."""
    land_payloads(warehouse, warehouse.api_payloads.read(since))
    warehouse.raw_files.land(warehouse.grid_files.read(since))


def parse_and_quarantine_payloads(
    warehouse: Warehouse, payloads: DataFrame
) -> DataFrame:
    """Parse `payloads` once and quarantine the unparseable ones, which remain in the result without entries."""
    parsed = materialize(parse_payloads(payloads))
    quarantine_payloads(
        warehouse,
        parsed.filter(~is_valid_payload()).withColumn("reason", lit(UNREADABLE)),
    )
    return parsed


def quarantine_payloads(warehouse: Warehouse, rejected: DataFrame) -> int:
    """Append rejected payloads, with their body and `reason`, to the quarantine table. Returns their count."""
    daily_counts = warehouse.quarantined_payloads.count_by_day(rejected)
    warehouse.quarantined_payloads.append(rejected, daily_counts)
    return sum(daily_counts.values())


def get_fetch_dates(warehouse: Warehouse, df: DataFrame) -> set[date]:
    """Return the distinct `fetched_at` dates, which are also the partition dates of the derived predictions."""
    return set(warehouse.api_payloads.count_by_day(df))


def upsert_entries(table: KeyedTable, entries: DataFrame) -> LoadResult:
    """Upsert entries from `parse_and_quarantine_payloads`, keeping the most recently fetched row per key.

    Daily counts come from the materialized parse result, so the deduplicated rows are written without caching.
    """
    daily_counts = table.count_by_day(entries)
    deduplicated = deduplicate_by_latest_fetch(entries, table.spec)
    table.upsert_days(daily_counts, deduplicated)
    return LoadResult(deduplicated, daily_counts)


def _filter_payloads(
    warehouse: Warehouse, payloads: DataFrame, kinds: Collection[str]
) -> DataFrame:
    return filter_configured(
        payloads.filter(col("kind").isin(*kinds)), warehouse.locations.read()
    )


def _get_watermark(warehouse: Warehouse, kind: str) -> tuple[int, datetime] | None:
    markers = warehouse.progress_folder(f"{kind}_payloads").names()
    if not markers:
        return None
    version, _, cutoff = markers[-1].partition("-")
    return int(version), datetime.fromisoformat(cutoff)


def _read_unprocessed(
    log: LogTable, watermark: tuple[int, datetime] | None
) -> DataFrame:
    if watermark is None:
        return log.read()
    version, cutoff = watermark
    late_arrivals = log.added_after(version).filter(
        col("fetched_at") < timestamp_literal(cutoff)
    )
    return (
        late_arrivals
        if cutoff == _MAX_TIMESTAMP
        else late_arrivals.unionByName(log.read(since=cutoff))
    )
