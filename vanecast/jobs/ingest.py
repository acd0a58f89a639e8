"""Observation ingestion jobs, which also keep the features and the baseline nowcast up to date."""

import logging
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_distinct, count_if, when

from vanecast.functions.times import HOUR, midnight, is_on_days, slot, utc_date
from vanecast.jobs.features import refresh_features
from vanecast.jobs.intake import (
    LoadResult,
    get_fetch_dates,
    read_fetched_payloads,
    land_payloads,
    new_payloads,
    parse_and_quarantine_payloads,
    upsert_entries,
)
from vanecast.operators.features import compute_affected_features
from vanecast.operators.locations import get_location_ids
from vanecast.operators.observations import primary, classify_upserts
from vanecast.runtime import run_concurrently, materialize
from vanecast.schemas import OBSERVATIONS
from vanecast.sources.payloads import (
    ARCHIVE,
    CURRENT,
    FORECAST,
    RECENT,
    build_baseline_predictions,
    is_valid_payload,
    deduplicate_by_latest_fetch,
    extract_observations,
)
from vanecast.warehouse import Warehouse

logger = logging.getLogger(__name__)

CYCLE_SECONDS = 6 * HOUR
BACKFILL_DAYS = 60


def run_cycle(
    warehouse: Warehouse, since: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """Run one ingest cycle for all locations: land polls, upsert observations and features, append the baseline.

    Only `new_payloads` are processed, so revisions that a stream made since an earlier cycle are not overwritten.
    Returns one report row per configured location.
    """
    location_ids = get_location_ids(warehouse.locations.read())
    is_poll = col("kind") != FORECAST

    def update_observations_and_features(polls: DataFrame) -> DataFrame:
        store_observations(warehouse, polls)
        return refresh_features(warehouse, location_ids)

    with new_payloads(
        warehouse, [RECENT, CURRENT, FORECAST], since, before
    ) as payloads:
        parsed = parse_and_quarantine_payloads(
            warehouse, land_payloads(warehouse, payloads)
        )
        features, baseline = run_concurrently(
            warehouse.spark,
            lambda: update_observations_and_features(parsed.filter(is_poll)),
            lambda: _append_baseline(warehouse, parsed.filter(~is_poll)),
        )
    ingest_counts = parsed.groupBy("location_id").agg(
        F.sum(when(is_poll, array_size("entries"))).alias("n_submitted"),
        count_if(~is_valid_payload()).alias("n_rejected"),
    )
    latest_features = features.select(
        "location_id", col("time").alias("features_time"), "temperature_c_roll_12"
    )
    return (
        location_ids.join(ingest_counts, "location_id", "left")
        .join(
            _count_rows_per_location(warehouse.observations.read(), "n_stored"),
            "location_id",
            "left",
        )
        .join(
            _count_rows_per_location(baseline, "n_predictions"), "location_id", "left"
        )
        .fillna(0)
        .join(latest_features, "location_id", "left")
    )


def catch_up(
    warehouse: Warehouse, on_observations: Callable[[datetime], None] | None = None
) -> list[datetime]:
    """Run the pending six-hourly cycles, oldest first, and return their start times.

    A cycle is checkpointed only after both of its writes, and both are idempotent, so the job can be
    interrupted at any point. The checkpoint includes the cycle's payload count: if more payloads arrive,
    that cycle and all later ones are rerun. `on_observations` is called between a cycle's two writes.
    """
    checkpoint_dir = warehouse.progress_folder("ingest_cycles")
    cycle_col = slot("fetched_at", CYCLE_SECONDS)
    payloads = read_fetched_payloads(warehouse, [RECENT])
    payload_counts = dict(
        payloads.groupBy(cycle_col).agg(count_distinct("payload_id")).collect()
    )

    def get_cycle_start(cycle: int) -> datetime:
        return datetime.fromtimestamp(cycle * CYCLE_SECONDS, UTC)

    def get_marker_name(cycle: int) -> str:
        return f"{get_cycle_start(cycle):%Y%m%dT%H}-{payload_counts[cycle]}"

    completed_markers = set(checkpoint_dir.names())
    pending_cycles = list(
        dropwhile(
            lambda cycle: get_marker_name(cycle) in completed_markers,
            sorted(payload_counts),
        )
    )
    for cycle in pending_cycles:
        in_cycle = (col("fetched_at") >= get_cycle_start(cycle)) & (
            col("fetched_at") < get_cycle_start(cycle + 1)
        )
        polls = parse_and_quarantine_payloads(
            warehouse, payloads.filter(in_cycle)
        ).filter(is_valid_payload())
        store_observations(warehouse, polls)
        if on_observations:
            on_observations(get_cycle_start(cycle))
        refresh_features(warehouse, polls.select("location_id").distinct())
        (checkpoint_dir / get_marker_name(cycle)).create()
        logger.info("finished the ingest cycle of %s", get_cycle_start(cycle))
    return [get_cycle_start(cycle) for cycle in pending_cycles]


def ingest_new_polls(warehouse: Warehouse) -> LoadResult:
    """Land unprocessed polls and upsert them into the observations table."""
    with new_payloads(warehouse, [RECENT, CURRENT]) as payloads:
        return store_observations(
            warehouse,
            parse_and_quarantine_payloads(
                warehouse, land_payloads(warehouse, payloads)
            ),
        )


def upsert_polls(
    warehouse: Warehouse, kinds: tuple[str, ...] = (RECENT, CURRENT)
) -> LoadResult:
    """Upsert all fetched polls into the observations table. The returned rows include an `outcome` column."""
    existing = warehouse.observations.read()
    result = store_observations(
        warehouse,
        parse_and_quarantine_payloads(
            warehouse, read_fetched_payloads(warehouse, kinds)
        ),
    )
    return LoadResult(
        classify_upserts(
            result.rows, existing.filter(is_on_days("time", result.per_day))
        ),
        result.per_day,
    )


def backfill(
    warehouse: Warehouse,
    end: date,
    start: date | None = None,
    days: int = BACKFILL_DAYS,
) -> LoadResult:
    """Load archived hourly observations from `start` (default: `days` before `end`) through `end`."""
    start = start or end - timedelta(days=days)
    if start > end:
        raise ValueError(f"the backfill would start on {start}, after its end on {end}")
    parsed = parse_and_quarantine_payloads(
        warehouse, land_payloads(warehouse, read_fetched_payloads(warehouse, [ARCHIVE]))
    )
    entries = extract_observations(parsed).filter(utc_date("time").between(start, end))
    result = upsert_entries(warehouse.observations, entries)
    logger.info(
        "submitted %d archived observations from %s through %s",
        result.n_submitted,
        start,
        end,
    )
    return result


def issue_baseline(warehouse: Warehouse, since: datetime | None = None) -> DataFrame:
    """Append baseline nowcasts from newly fetched forecasts and return the appended rows."""
    with new_payloads(warehouse, [FORECAST], since) as payloads:
        return _append_baseline(
            warehouse, parse_and_quarantine_payloads(warehouse, payloads)
        )


def repair_features(warehouse: Warehouse, since: datetime | None = None) -> DataFrame:
    """Upsert new `RECENT` polls and only the feature rows they affect. Returns those feature rows.

    Features are written first. If observations were written first, a restart between the two writes
    would detect no changes and leave the features stale.
    """
    table = warehouse.observations
    with new_payloads(warehouse, [RECENT], since) as payloads:
        entries = extract_observations(
            parse_and_quarantine_payloads(warehouse, payloads)
        )
        daily_counts = table.count_by_day(entries)
        classified = classify_upserts(
            OBSERVATIONS.conform(deduplicate_by_latest_fetch(entries, OBSERVATIONS)),
            table.read_days(daily_counts),
        )
        changes = materialize(
            classified.filter(col("outcome") != "same").drop("outcome")
        )
        first_day_start = midnight(min(daily_counts, default=date.max))
        affected_features = materialize(
            compute_affected_features(primary(table.read()), changes, first_day_start)
        )
        warehouse.features.upsert_days(
            warehouse.features.count_by_day(affected_features), affected_features
        )
        table.upsert_days(daily_counts, changes)
    return affected_features


def store_observations(warehouse: Warehouse, parsed: DataFrame) -> LoadResult:
    """Extract observations from parsed polls and upsert them."""
    return upsert_entries(warehouse.observations, extract_observations(parsed))


def _append_baseline(warehouse: Warehouse, parsed: DataFrame) -> DataFrame:
    return warehouse.predictions.append(
        build_baseline_predictions(parsed), get_fetch_dates(warehouse, parsed)
    )


def _count_rows_per_location(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy("location_id").agg(count("*").alias(count_col))
