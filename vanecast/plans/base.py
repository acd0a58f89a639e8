"""Table access helpers and the default reference time shared by all plans."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from vanecast.functions.times import is_on_days
from vanecast.jobs.intake import LoadResult
from vanecast.operators.keyed import only
from vanecast.sources.tables import Table
from vanecast.warehouse import Warehouse

DataSource = str | Warehouse

# Plans never read the system clock, which keeps their results deterministic. This is the
# default for `now`; the CLI passes the current time instead.
SNAPSHOT_TIME = datetime(2024, 10, 26, 12, tzinfo=UTC)

# Lookback window for the live dashboard panels.
PANEL_RANGE = timedelta(hours=24)


def open_tables(spark: SparkSession, data: DataSource) -> Warehouse:
    """Return `data` if it is a `Warehouse`, otherwise open a private copy of the tables in that directory."""
    return data if isinstance(data, Warehouse) else Warehouse.copy_of(spark, str(data))


def read_scoring_window(
    tables: Warehouse, hours: int, now: datetime, location_id: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read predictions (by valid time, regardless of issue time) and observations from `hours` before `now` onwards."""
    start = now - timedelta(hours=hours)
    predictions = only(tables.predictions.read(), location_id=location_id).filter(
        col("valid_time") >= start
    )
    return predictions, only(
        tables.observations.read(since=start), location_id=location_id
    )


def mark_loaded_rows(
    table: Table,
    load_result: LoadResult,
    col_name: str,
    marker: Column,
    default: str | bool,
) -> DataFrame:
    """Return `table` with `col_name` appended, set to `marker` for rows in `load_result` and `default` otherwise.

    The join is limited to the days affected by the load.
    """
    join_keys = list(table.spec.key)
    affected_df = table.read_days(load_result.per_day).join(
        load_result.rows.select(*join_keys, marker.alias(col_name)), join_keys, "left"
    )
    unaffected_df = table.read().filter(
        ~is_on_days(table.spec.time, load_result.per_day)
    )
    return unaffected_df.unionByName(affected_df, allowMissingColumns=True).fillna(
        {col_name: default}
    )
