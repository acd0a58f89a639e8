"""Incrementally maintain the serving and live-scoring tables from the prediction log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, inline, lit, sort_array, struct

from vanecast.domain import VARIABLES
from vanecast.operators.forecasts import latest_forecasts, get_served_forecasts
from vanecast.operators.keyed import only
from vanecast.operators.serving import ANY_VERSION, resolve_forecast_requests
from vanecast.schemas import PREDICTIONS, SERVED_ISSUES
from vanecast.warehouse import Warehouse


def upsert_served_rows(
    warehouse: Warehouse, predictions: DataFrame, synced_version: int | None = None
) -> None:
    """Upsert `predictions` into the serving table, replacing older rows. Tolerates out-of-order and duplicate input.

    `synced_version` is the prediction log version up to which the table is complete after this write.
    """
    table = warehouse.served_issues
    issue_key = [*SERVED_ISSUES.key, "created_at"]
    latest = get_served_forecasts(predictions, every_hour=True)
    # The hours of one issue may be split across two batches.
    existing = _explode_to_predictions(
        table.read().join(latest, issue_key, "left_semi")
    )
    hours = sort_array(collect_set(struct("valid_time", *VARIABLES))).alias("hours")
    label = table.last_label() if synced_version is None else str(synced_version)
    table.upsert(latest.unionByName(existing).groupBy(*issue_key).agg(hours), label)


def refresh_served(warehouse: Warehouse) -> None:
    """Incrementally refresh the serving table. Only the first run reads the full prediction log."""
    log_version = warehouse.predictions.version
    synced_version = warehouse.served_issues.last_label()
    if synced_version != str(log_version):
        upsert_served_rows(
            warehouse, _read_appended_since(warehouse, synced_version), log_version
        )


def refresh_latest_forecasts(warehouse: Warehouse) -> None:
    """Incrementally refresh each model version's latest forecast for every hour."""
    log_version = warehouse.predictions.version
    synced_version = warehouse.latest_forecasts.last_label()
    if synced_version != str(log_version):
        new_predictions = _read_appended_since(warehouse, synced_version)
        table = warehouse.latest_forecasts
        # The full log yields complete daily partitions, so overwrite them to avoid a merge on read.
        write = table.replace_days if synced_version is None else table.upsert_days
        write(
            table.count_by_day(new_predictions),
            latest_forecasts(new_predictions),
            str(log_version),
        )


def read_servable_predictions(
    warehouse: Warehouse,
    location_id: str | None = None,
    model_version: str | None = None,
) -> DataFrame:
    """Read a superset of the served predictions, optionally filtered by location and model version.

    Once `refresh_served` has run, this reads the serving table plus later appends. Until then, it reads the full log.
    """
    synced_version = warehouse.served_issues.last_label()
    predictions = _read_appended_since(warehouse, synced_version)
    if synced_version is not None:
        predictions = predictions.unionByName(
            _explode_to_predictions(warehouse.served_issues.read())
        )
    return only(predictions, location_id=location_id, model_version=model_version)


def serve_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Run `resolve_forecast_requests` against the serving table only."""
    return resolve_forecast_requests(
        requests, _explode_to_predictions(warehouse.served_issues.read())
    )


def look_up(
    warehouse: Warehouse, location_id: str, model_version: str | None = None
) -> DataFrame:
    """Look up a location's forecast in the serving table, for `model_version` or else the latest of any version."""
    request_cols = lit(location_id).alias("location_id"), lit(
        model_version or ANY_VERSION
    ).alias("requested_version")
    issues = only(
        warehouse.served_issues.read(),
        location_id=location_id,
        model_version=model_version or None,
    )
    return resolve_forecast_requests(
        warehouse.spark.range(1, numPartitions=1).select(*request_cols),
        _explode_to_predictions(issues),
    )


def _read_appended_since(warehouse: Warehouse, synced_version: str | None) -> DataFrame:
    return (
        warehouse.predictions.read()
        if synced_version is None
        else warehouse.predictions.added_after(int(synced_version))
    )


def _explode_to_predictions(issues: DataFrame) -> DataFrame:
    return issues.select("*", inline("hours")).select(*PREDICTIONS.columns)
