"""Skew-aware ordered operations on time series.

A window partitioned by location alone would sort all rows of a skewed location in a single task. Each
operator here splits such a series into time slices, processes the slices in parallel, and exchanges only
a few boundary rows per slice. Results are exact and independent of the slice boundaries. When no
series is skewed, the optimiser prunes the cross-slice steps, leaving a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    floor,
    lead,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    unix_micros,
    unix_seconds,
    xxhash64,
    zeroifnull,
)

from vanecast.functions.times import DAY, MICROS_PER_SECOND, WEEK, add_seconds
from vanecast.runtime import (
    materialize,
    get_shuffle_partitions,
    scale_shuffle_partitions,
)

# A series is skewed if it has at least this many rows and at least 1/16 of the average rows per task.
BUSY_ROWS = 10_000
_SKEWED_SERIES_PER_TASK = 16

# Approximate number of rows that a slice exchanges with the other slices of its series.
_BOUNDARY_ROWS = 32


def get_time_bounds(df: DataFrame, time_col: str) -> tuple[datetime, datetime] | None:
    """Return whole-second bounds enclosing `time_col`, or None if `df` is empty. Triggers a Spark job."""
    start, end = df.agg(
        unix_seconds(F.min(time_col)), unix_seconds(F.max(time_col)) + 1
    ).first()
    return (
        None
        if start is None
        else (datetime.fromtimestamp(start, UTC), datetime.fromtimestamp(end, UTC))
    )


def with_time_slice(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    slice_seconds: int,
    busy_rows: int | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add `_slice`, a chronological time slice index for skewed series and null for all other series.

    If `df` is expensive to compute, detect skew on `sized_by`, a cheaper DataFrame with one row per row of `df`.
    """
    skewed_df = find_skewed_series(
        df if sized_by is None else sized_by, keys, time_col, slice_seconds, busy_rows
    )
    return _assign_slices(df, keys, time_col, skewed_df)


def find_skewed_series(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    slice_seconds: int,
    busy_rows: int | None = None,
) -> DataFrame | None:
    """Return the `keys` and slice `_length` of each skewed series, or None if there are none. Triggers a Spark job.

    A series is skewed if it has at least `busy_rows` rows and a significant fraction of the average rows per
    task. This bounds the number of skewed series regardless of table size, so the result can be broadcast.

    Slices span at most `slice_seconds`. Dense series get shorter slices, sized so that one slice has roughly
    as many rows as the boundaries of all slices combined.

    Scans `df` once and materializes one row per series. Also scales up the shuffle partitions for the total row count.
    """
    epoch_micros = unix_micros(time_col)
    row_count = count("*")
    balanced_length = ceil(
        (F.max(epoch_micros) - F.min(epoch_micros) + 1)
        / sqrt(row_count / _BOUNDARY_ROWS)
    )
    slice_length = least(balanced_length, lit(slice_seconds * MICROS_PER_SECOND))
    series_stats = materialize(
        df.groupBy(*keys).agg(row_count.alias("_size"), slice_length.alias("_length"))
    )
    total_rows, max_series_rows = series_stats.agg(
        zeroifnull(F.sum("_size")), zeroifnull(F.max("_size"))
    ).first()
    scale_shuffle_partitions(df, total_rows)
    max_skewed_series = _SKEWED_SERIES_PER_TASK * get_shuffle_partitions(
        df.sparkSession
    )
    skew_threshold = max(busy_rows or BUSY_ROWS, total_rows / max_skewed_series)
    return (
        series_stats.filter(col("_size") >= skew_threshold)
        if max_series_rows >= skew_threshold
        else None
    )


def repartition_by_slice(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition `df` by `keys` and `_slice`.

    A window normally triggers this shuffle itself, unless the data is already partitioned by the keys alone,
    e.g. after a join. Spark would reuse that partitioning and process all slices of a key in one task.
    """
    return df.repartition(*keys, "_slice")


def repartition_by_series(
    df: DataFrame, keys: Sequence[str], time_col: str, slice_seconds: int = DAY
) -> DataFrame:
    """Repartition `df` by a new column `_part`, a hash of the series keys and, for skewed series, the slice.

    Aggregations and windows that have `_part` among their keys need no further shuffle.
    """
    sliced_df = with_time_slice(df, keys, time_col, slice_seconds)
    return sliced_df.select(
        *df.columns, xxhash64(*keys, "_slice").alias("_part")
    ).repartition("_part")


def with_trailing_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    slice_seconds: int = WEEK,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add window columns that look back at most `lookback` rows. Timestamps must be unique within a series.

    Only the first `lookback` rows of a slice depend on earlier slices. They are computed in a
    second window over just the head and tail rows of every slice, which includes their preceding
    rows regardless of gaps in time.
    """
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    series_window = Window.partitionBy(*keys).orderBy(time_col)
    sliced_df = repartition_by_slice(
        with_time_slice(df, keys, time_col, slice_seconds, sized_by=sized_by), keys
    )
    is_head = row_number().over(slice_window) <= lookback
    is_tail = lead(time_col, lookback).over(slice_window).isNull()
    interior_df = sliced_df.withColumns(
        {**build_columns(slice_window), "_opens": is_head}
    ).filter("_slice IS NULL OR NOT _opens")
    boundary_df = (
        _filter_skewed(sliced_df)
        .withColumns({"_opens": is_head, "_closes": is_tail})
        .filter("_opens OR _closes")
    )
    head_df = (
        boundary_df.withColumns(dict(build_columns(series_window)))
        .filter("_opens")
        .drop("_closes")
    )
    return interior_df.unionByName(head_df).drop("_slice", "_opens")


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    slice_seconds: int = DAY,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add `position`, the 1-based row number within the series, and `total`, the series row count.

    `order_cols` must start with the time column. The position is the row number within the slice plus the row
    counts of earlier slices. If `df` is expensive to compute, pass `sized_by`, a cheaper DataFrame with one row
    per row of `df`. Skew is then detected on `sized_by`, and `df` is computed only once.
    """
    skewed_df = find_skewed_series(
        df if sized_by is None else sized_by, keys, order_cols[0], slice_seconds
    )
    if skewed_df is None:
        series_window = Window.partitionBy(*keys).orderBy(*order_cols)
        position = row_number().over(series_window).cast("bigint")
        return df.withColumns(
            {
                "position": position,
                "total": count("*").over(_unbounded_frame(series_window)),
            }
        )
    sliced_df = _assign_slices(
        df if sized_by is None else materialize(df), keys, order_cols[0], skewed_df
    )
    offset_window = Window.partitionBy(*keys).orderBy("_slice")
    slice_counts = _filter_skewed(sliced_df).groupBy(*keys, "_slice").count()
    slice_offsets = slice_counts.select(
        *keys,
        "_slice",
        (F.sum("count").over(offset_window) - col("count")).alias("_offset"),
        F.sum("count").over(_unbounded_frame(offset_window)).alias("_total"),
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_cols)
    position = zeroifnull("_offset") + row_number().over(slice_window)
    total = coalesce("_total", count("*").over(_unbounded_frame(slice_window)))
    joined_df = repartition_by_slice(sliced_df, keys).join(
        slice_offsets, [*keys, "_slice"], "left"
    )
    return joined_df.select(
        *df.columns, position.alias("position"), total.alias("total")
    )


def asof_join_bidirectional(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    slice_seconds: int = DAY,
) -> DataFrame:
    """Perform a backward and forward as-of join with no tolerance limit, avoiding a range join.

    Adds the structs `before` and `after` to each left row: the last right row with the same key at or before
    its timestamp, and the first at or after it, or null if there is no match. The structs hold the non-key
    columns of `right_df`. A direction that the caller does not use is optimised away.
    """
    right_struct = struct(
        right_time_col,
        *(name for name in right_df.columns if name not in (*keys, right_time_col)),
    )
    combined_df = left_df.withColumns(
        {"_moment": col(left_time_col), "_is_probe": lit(True)}
    ).unionByName(
        right_df.select(
            *keys,
            col(right_time_col).alias("_moment"),
            right_struct.alias("before"),
            right_struct.alias("after"),
        ),
        allowMissingColumns=True,
    )
    sliced_df = with_time_slice(combined_df, keys, "_moment", slice_seconds)

    # Add one boundary row per slice with the nearest right rows from the other slices. Its timestamp is
    # null, so it sorts first in both directions.
    cross_slice_window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundary_df = (
        _filter_skewed(sliced_df)
        .groupBy(*keys, "_slice")
        .agg(F.max("before").alias("before"), F.min("after").alias("after"))
        .withColumn(
            "before", F.max("before").over(cross_slice_window.orderBy("_slice"))
        )
        .withColumn(
            "after", F.min("after").over(cross_slice_window.orderBy(desc("_slice")))
        )
    )

    running_window = Window.partitionBy(*keys, "_slice").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        repartition_by_slice(
            sliced_df.unionByName(boundary_df, allowMissingColumns=True), keys
        )
        .withColumn(
            "before",
            F.max("before").over(
                running_window.orderBy(asc_nulls_first("_moment"), "_is_probe")
            ),
        )
        .withColumn(
            "after",
            F.min("after").over(
                running_window.orderBy(desc_nulls_first("_moment"), "_is_probe")
            ),
        )
        .filter("_is_probe")
        .drop("_moment", "_slice", "_is_probe")
    )


def with_island_id(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, gap_seconds: int
) -> DataFrame:
    """Add `island`, a gaps-and-islands ID per key that groups consecutive intervals at most `gap_seconds` apart.

    The window is partitioned by key alone, so callers should pre-aggregate events into intervals per calendar period.
    """
    series_window = Window.partitionBy(*keys).orderBy(start, end)
    previous_max_end = F.max(end).over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_detached", col(start) > add_seconds(previous_max_end, gap_seconds)
        )
        .withColumn("island", count_if("_detached").over(series_window))
        .drop("_detached")
    )


def _assign_slices(
    df: DataFrame, keys: Sequence[str], time_col: str, skewed_df: DataFrame | None
) -> DataFrame:
    if skewed_df is None:
        return df.withColumn("_slice", lit(None).cast("bigint"))
    joined_df = df.join(broadcast(skewed_df), list(keys), "left")
    return joined_df.select(
        *df.columns, floor(unix_micros(time_col) / col("_length")).alias("_slice")
    )


def _filter_skewed(sliced_df: DataFrame) -> DataFrame:
    return sliced_df.filter(col("_slice").isNotNull())


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
