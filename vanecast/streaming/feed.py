"""Observation feed monitoring: event deduplication and hourly rollups."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    struct,
)

from vanecast.domain import TEMPERATURE, WIND_SPEED
from vanecast.functions.times import (
    HOUR,
    floor_time,
    seconds_between,
    utc_date,
    in_time_range,
)
from vanecast.operators.locations import filter_configured_stream
from vanecast.operators.series import get_time_bounds
from vanecast.runtime import cached
from vanecast.schemas import ARRIVAL_ORDER_COLUMNS, EVENT_HEADER_COLUMNS
from vanecast.sources.events import (
    decode_events,
    filter_valid_events,
    with_latest_observation,
)
from vanecast.sources.tables import LogTable
from vanecast.streaming.base import StreamingJob

# Target maximum latency between a poll and its event arriving on the topic.
DELAY_TARGET_SECONDS = 900


def first_copies(events: DataFrame, locations: DataFrame, time_col: str) -> DataFrame:
    """Deduplicate events at configured locations by `event_id`, keeping the first arrival in Spark's state store.

    `dropDuplicates` would keep an arbitrary row within a batch. There is no watermark, because duplicates
    must be detected however late they arrive. In update mode, a later duplicate re-emits the first arrival.
    `copy_days` holds the `time_col` dates of all occurrences so far, one of which may already be stored.
    """
    other_columns = [
        name
        for name in events.columns
        if name not in ("event_id", *ARRIVAL_ORDER_COLUMNS)
    ]
    accepted = filter_configured_stream(events, locations, "message_id")
    first_arrivals = accepted.groupBy("event_id").agg(
        F.min(struct(*ARRIVAL_ORDER_COLUMNS, *other_columns)).alias("first"),
        collect_set(utc_date(time_col)).alias("copy_days"),
    )
    return first_arrivals.select("event_id", "first.*", "copy_days")


def append_new_events(table: LogTable, events: DataFrame) -> dict[date, int]:
    """Append the events from `first_copies` that are not stored yet. Return the input event count per day.

    If a later duplicate was processed before the first arrival, the stored duplicate is not replaced.
    """
    days = events.select(
        explode("copy_days").alias("day"), utc_date(table.spec.time).alias("own_day")
    )
    daily_counts = dict(
        days.groupBy("day").agg(count_if(col("day") == col("own_day"))).collect()
    )
    table.append(events, daily_counts)
    return daily_counts


def aggregate_hourly_totals(events: DataFrame) -> DataFrame:
    """Aggregate event counts, delays and readings by location and `window_start`."""
    delay = seconds_between("ingested_at", "arrived_at")
    return events.groupBy("location_id", "window_start").agg(
        count("*").alias("n_events"),
        count_if(delay > DELAY_TARGET_SECONDS).alias("n_late"),
        F.max(delay).alias("max_delay_seconds"),
        avg(TEMPERATURE).alias("temp_mean"),
        F.max(WIND_SPEED).alias("wind_max"),
    )


class EventDeduplicator(StreamingJob):
    """Appends each accepted event to `unique_events` once, even if retries duplicate it on the topic."""

    name = "event_deduplicator"
    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        headers = filter_valid_events(decode_events(stream)).select(
            *EVENT_HEADER_COLUMNS
        )
        return first_copies(headers, self.warehouse.locations.read(), "arrived_at")

    def process(self, batch: DataFrame, batch_id: int) -> dict[str, int]:
        with cached(batch):
            daily_counts = append_new_events(self.warehouse.unique_events, batch)
        return {"events": sum(daily_counts.values())}


class HourlyRollup(StreamingJob):
    """Keeps `hourly_rollup` up to date, counting each event once in the hour it was polled.

    Each hour affected by a batch is recomputed from its stored events, so the aggregates stay correct
    after replays and late events.
    """

    name = "hourly_rollup"
    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = with_latest_observation(filter_valid_events(decode_events(stream)))
        readings = events.select(
            *EVENT_HEADER_COLUMNS, f"newest.{TEMPERATURE}", f"newest.{WIND_SPEED}"
        )
        return first_copies(readings, self.warehouse.locations.read(), "ingested_at")

    def process(self, batch: DataFrame, batch_id: int) -> dict[str, int]:
        table = self.warehouse.counted_events
        window_cols = {"window_start": floor_time("ingested_at", HOUR)}
        with cached(batch):
            daily_counts = append_new_events(table, batch)
            hours = batch.withColumns(window_cols).select("location_id", "window_start")
            if bounds := get_time_bounds(hours, "window_start"):
                # Events are stored sorted by poll time, so this filter lets the scan skip the rest of each day.
                in_range = in_time_range(
                    "ingested_at",
                    bounds[0],
                    bounds[1].replace(minute=59, second=59, microsecond=999_999),
                )
                events = (
                    table.read_days(daily_counts)
                    .filter(in_range)
                    .withColumns(window_cols)
                    .join(hours, hours.columns, "semi")
                )
                self.warehouse.hourly_rollup.upsert_days(
                    daily_counts, aggregate_hourly_totals(events)
                )
        return {"events": sum(daily_counts.values())}
