"""Throttle event series so that fired events are at least one cooldown apart.

The first event fires, followed by the first event at least one cooldown after the last *fired* event.
Each decision depends on the previous one, so this cannot be expressed as a window function.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    floor,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from vanecast.functions.times import MINUTE, add_seconds, seconds_between, slot
from vanecast.operators.keyed import first_per_key
from vanecast.operators.series import asof_join_bidirectional
from vanecast.runtime import broadcast_if_small, materialize

# Maximum series length to fold as a single array; enough for a year of hourly breaches.
FOLD_LIMIT = 10_000
_FOLD_CHUNK_SIZE = 64


def is_cooldown_elapsed(
    time: Column, last_fired: Column, cooldown_seconds: Column | int
) -> Column:
    """Return whether `last_fired` is null or at least one cooldown before `time`."""
    return last_fired.isNull() | (time >= add_seconds(last_fired, cooldown_seconds))


def firing_events(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    cooldown_seconds: Column | int,
    already_fired: DataFrame | None = None,
    fold_limit: int = FOLD_LIMIT,
) -> DataFrame:
    """Return the rows of `events` that fire, breaking timestamp ties by the other columns in ascending order.

    `cooldown_seconds` is a positive number or an expression over the keys. `already_fired` holds the
    `keys` and `time_col` of existing firings, each of which unconditionally starts its own cooldown.

    Short series are folded in one step. Longer series use a few distributed joins, with the same result.
    """
    if isinstance(cooldown_seconds, int) and cooldown_seconds <= 0:
        raise ValueError(f"a cooldown must be positive, not {cooldown_seconds}")
    keys = list(keys)
    event = struct(*(name for name in events.columns if name not in keys)).alias(
        "_event"
    )
    timeline = events.select(*keys, col(time_col).alias("_at"), event)
    if already_fired is not None:
        existing_firings = already_fired.select(*keys, col(time_col).alias("_at"))
        timeline = timeline.unionByName(existing_firings, allowMissingColumns=True)

    hot_keys = timeline.groupBy(*keys).count().filter(col("count") > fold_limit)
    if hot_keys.isEmpty():
        fired = _fire_by_fold(timeline, keys, cooldown_seconds)
    else:
        hot_keys = broadcast_if_small(materialize(hot_keys))
        short_series, long_series = (
            timeline.join(hot_keys, keys, how) for how in ("left_anti", "left_semi")
        )
        fired = _fire_by_fold(short_series, keys, cooldown_seconds).unionByName(
            _fire_by_pointer_doubling(long_series, keys, cooldown_seconds)
        )
    return fired.select(*keys, "_event.*").select(*events.columns)


def _fire_by_fold(
    timeline: DataFrame, keys: list[str], cooldown_seconds: Column | int
) -> DataFrame:
    """Fold each series in time order. Existing firings have a null `_event`, so they sort first on ties.

    Appending to an array copies it, so firings are accumulated in one small array per chunk of the series.
    Each array is seeded with the last firing before its chunk.
    """

    def append_if_fired(acc: Column, entry: Column) -> Column:
        is_due = is_cooldown_elapsed(
            entry["_at"], element_at(acc, -1)["_at"], cooldown_seconds
        )
        return when(
            is_due | entry["_event"].isNull(), concat(acc, array(entry))
        ).otherwise(acc)

    def fold_chunk(acc: Column, start: Column) -> Column:
        last_fired = F.slice(element_at(acc, -1), -1, 1)
        return concat(
            acc,
            array(
                aggregate(
                    F.slice("_all", start, _FOLD_CHUNK_SIZE),
                    last_fired,
                    append_if_fired,
                )
            ),
        )

    series = timeline.groupBy(*keys).agg(
        sort_array(collect_list(struct("_at", "_event"))).alias("_all")
    )
    first = F.slice("_all", 1, 1)
    chunks = aggregate(
        sequence(lit(1), size("_all"), lit(_FOLD_CHUNK_SIZE)), array(first), fold_chunk
    )
    fired = concat(
        first,
        flatten(transform(chunks, lambda chunk: F.slice(chunk, 2, _FOLD_CHUNK_SIZE))),
    )
    return series.select(*keys, inline(fired)).filter("_event IS NOT NULL")


def _fire_by_pointer_doubling(
    timeline: DataFrame, keys: list[str], cooldown_seconds: Column | int
) -> DataFrame:
    """Drop events suppressed by existing firings, then traverse the firing chain through the remaining events."""
    event_key = [*keys, "_at"]
    candidates = materialize(
        first_per_key(
            _drop_suppressed_events(timeline, keys, cooldown_seconds),
            event_key,
            ["_event"],
        )
    )
    return candidates.join(
        _traverse_firing_chain(candidates.select(*event_key), keys, cooldown_seconds),
        event_key,
        "left_semi",
    )


def _drop_suppressed_events(
    timeline: DataFrame, keys: list[str], cooldown_seconds: Column | int
) -> DataFrame:
    """Return the events that fall outside the cooldown of every existing firing.

    Time is bucketed by cooldown length. A bucket's first firing suppresses the rest of that bucket, and its
    last firing's cooldown extends furthest into the next. The join therefore needs only two timestamps per bucket.
    """
    bucket_key = [*keys, "_period"]
    bucketed = timeline.withColumn("_period", slot("_at", cooldown_seconds))
    bounds = (
        bucketed.filter("_event IS NULL")
        .withColumn("_ahead", explode(lit([0, 1])))
        .withColumn("_period", col("_period") + col("_ahead"))
        .groupBy(*bucket_key)
        .agg(
            F.min(when(col("_ahead") == 0, col("_at"))).alias("_first_within"),
            F.max(when(col("_ahead") == 1, col("_at"))).alias("_last_before"),
        )
    )
    return (
        bucketed.filter("_event IS NOT NULL")
        .join(bounds, bucket_key, "left")
        .filter("_first_within IS NULL OR _at < _first_within")
        .filter(is_cooldown_elapsed(col("_at"), col("_last_before"), cooldown_seconds))
        .select(*timeline.columns)
    )


def _traverse_firing_chain(
    event_times: DataFrame, keys: list[str], cooldown_seconds: Column | int
) -> DataFrame:
    """Link each timestamp to the one that would fire next, then traverse the links by pointer doubling.

    Each iteration doubles both the resolved part of the chain and the link length. A chain has at most one
    link per cooldown in its series' time span, so n links take log2(n) iterations of joins on (key, timestamp).
    """
    spans = event_times.groupBy(*keys).agg(
        F.min("_at").alias("_at"), F.max("_at").alias("_last")
    )
    (max_links,) = spans.agg(
        F.max(floor(seconds_between("_at", "_last") / cooldown_seconds))
    ).first()
    fired, links = spans.drop("_last"), None
    for _ in range((max_links or 0).bit_length()):
        links = materialize(
            _build_successor_links(event_times, keys, cooldown_seconds)
            if links is None
            else _double_links(links, keys)
        )
        reached = explode(array_compact(array("_at", "_next"))).alias("_at")
        fired = fired.join(links, [*keys, "_at"], "left").select(*keys, reached)
    return fired


def _build_successor_links(
    event_times: DataFrame, keys: list[str], cooldown_seconds: Column | int
) -> DataFrame:
    cooldown_ends = event_times.withColumn("_due", add_seconds("_at", cooldown_seconds))
    successors = asof_join_bidirectional(
        cooldown_ends, event_times, keys, "_due", "_at", MINUTE
    ).filter("after IS NOT NULL")
    return successors.select(*keys, "_at", col("after._at").alias("_next"))


def _double_links(links: DataFrame, keys: list[str]) -> DataFrame:
    next_links = links.select(
        *keys, col("_at").alias("_next"), col("_next").alias("_beyond")
    )
    return links.join(next_links, [*keys, "_next"]).select(
        *keys, "_at", col("_beyond").alias("_next")
    )
