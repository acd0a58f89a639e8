"""Lag, rolling-mean and difference features of observation series.

Windows are row-based, not time-based, so gaps are not filled. The first row of a series has no features.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from vanecast.functions.times import timestamp_literal
from vanecast.operators.keyed import top_n_per_key
from vanecast.operators.observations import SERIES_KEY, get_latest_observations
from vanecast.operators.series import with_trailing_windows
from vanecast.runtime import materialize
from vanecast.schemas import FEATURE_COLUMNS, OBSERVATIONS, WINDOW_FEATURES

# Number of rows that a feature row depends on, including the current row.
HISTORY_ROWS = max(
    n_rows if kind == "roll" else n_rows + 1
    for windows in WINDOW_FEATURES.values()
    for kind, n_rows in windows
)


def compute_features(
    observations: DataFrame,
    keep: Sequence[str] = (),
    sized_by: DataFrame | None = None,
    with_first: bool = False,
) -> DataFrame:
    """Compute the feature row for each observation, appending the observation columns listed in `keep`.

    `sized_by` optionally supplies a cheaper source of the observation keys for detecting skewed series.
    `with_first` also includes the first observation of each series, flagged `is_first` and with null features.
    """

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return {**_window_features(window), "is_first": row_number().over(window) == 1}

    features = with_trailing_windows(
        observations,
        SERIES_KEY,
        "time",
        HISTORY_ROWS - 1,
        build_columns,
        sized_by=sized_by,
    )
    return _select_feature_rows(features, *keep, with_first=with_first)


def compute_latest_features(
    observations: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Like `compute_features`, but for each series' latest observation. Only the trailing rows are shuffled."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("time")
    features = get_latest_observations(observations, HISTORY_ROWS).withColumns(
        {**_window_features(window), "_is_newest": lead("time").over(window).isNull()}
    )
    return _select_feature_rows(features.filter("_is_newest"), *keep)


def compute_affected_features(
    stored: DataFrame, changes: DataFrame, since: datetime
) -> DataFrame:
    """Compute the feature rows affected by upserting `changes` into `stored`.

    `directly_changed` flags the upserted rows themselves. No change may be older than `since`.
    Of the earlier history, only the rows within the lookback window are shuffled.
    """

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        lookback_window = window.rowsBetween(1 - HISTORY_ROWS, Window.currentRow)
        return {
            **_window_features(window),
            "_is_affected": F.max("directly_changed").over(lookback_window),
        }

    is_older = col("time") < timestamp_literal(since)
    lookback_rows = top_n_per_key(
        stored.filter(is_older), SERIES_KEY, [desc("time")], HISTORY_ROWS - 1, "_age"
    )
    unchanged = stored.filter(~is_older).join(
        changes, list(OBSERVATIONS.key), "left_anti"
    )
    merged = (
        unchanged.unionByName(lookback_rows.drop("_age"))
        .select(*changes.columns, lit(False).alias("directly_changed"))
        .unionByName(changes.withColumn("directly_changed", lit(True)))
    )
    features = with_trailing_windows(
        materialize(merged), SERIES_KEY, "time", HISTORY_ROWS - 1, build_columns
    )
    return _select_feature_rows(features.filter("_is_affected"), "directly_changed")


def get_latest_feature_times(observations: DataFrame) -> DataFrame:
    """Return the `time` of each `compute_latest_features` row without computing the features."""
    series_stats = observations.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_rows"), F.max("time").alias("time")
    )
    return series_stats.filter(col("n_rows") > 1).drop("n_rows")


def _window_features(window: WindowSpec) -> dict[str, Column]:
    def build_feature(variable: str, kind: str, n_rows: int) -> Column:
        if kind == "roll":
            return avg(variable).over(window.rowsBetween(1 - n_rows, Window.currentRow))
        lagged = lag(variable, n_rows).over(window)
        return lagged if kind == "lag" else col(variable) - lagged

    feature_cols = {
        f"{variable}_{kind}_{n_rows}": build_feature(variable, kind, n_rows)
        for variable, windows in WINDOW_FEATURES.items()
        for kind, n_rows in windows
    }
    return {**feature_cols, "_has_history": lag("time").over(window).isNotNull()}


def _select_feature_rows(
    features: DataFrame, *extra_cols: str, with_first: bool = False
) -> DataFrame:
    if with_first:
        feature_cols = (
            when(col("_has_history"), col(name)).alias(name) for name in FEATURE_COLUMNS
        )
        return features.select(
            *SERIES_KEY, "time", *feature_cols, *extra_cols, "is_first"
        )
    return features.filter("_has_history").select(
        *SERIES_KEY, "time", *FEATURE_COLUMNS, *extra_cols
    )
