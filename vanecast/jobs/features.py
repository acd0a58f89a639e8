"""Jobs that keep the feature tables in sync with the observations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from vanecast.operators.feature_audit import audit_features
from vanecast.operators.features import (
    HISTORY_ROWS,
    compute_features,
    compute_latest_features,
)
from vanecast.operators.grid_features import with_grid_forecast
from vanecast.operators.keyed import top_n_per_key
from vanecast.operators.observations import SERIES_KEY, primary
from vanecast.warehouse import Warehouse

# Refresh the `observation_tails` snapshot once it is this many commits behind the observations table.
TAIL_COMMITS = 16


def observation_tails(warehouse: Warehouse) -> DataFrame:
    """Return at least the latest `HISTORY_ROWS` rows of each series, enough to compute its latest features.

    The rows are cached in a snapshot table labelled with the observations version it reflects. Only the
    first call scans the full history; later calls incrementally read the rows any job has upserted since.
    """
    observations = warehouse.observations
    snapshot = warehouse.observation_tails
    current_version = observations.version
    snapshot_version = snapshot.last_label()
    df = (
        None
        if snapshot_version is None
        else observations.changes_after(int(snapshot_version), snapshot.read())
    )
    if df is not None and current_version - int(snapshot_version) < TAIL_COMMITS:
        return df
    df = observations.read() if df is None else df
    snapshot.replace(
        top_n_per_key(df, SERIES_KEY, [desc("time")], HISTORY_ROWS, "age"),
        label=str(current_version),
    )
    return snapshot.read()


def refresh_features(warehouse: Warehouse, locations: DataFrame) -> DataFrame:
    """Upsert and return the latest feature row for each `location_id` in `locations`."""
    features = compute_latest_features(
        primary(observation_tails(warehouse)).join(
            locations, "location_id", "left_semi"
        )
    )
    warehouse.features.upsert(features)
    return features


def audit_stored_features(warehouse: Warehouse) -> DataFrame:
    """Report missing, lagging or stale features without modifying any table."""
    stored_features = warehouse.features.read()
    observations = warehouse.observations
    return audit_features(
        stored_features,
        observations.read(),
        warehouse.locations.read(),
        observations.stored_keys(),
    )


def rebuild_features(warehouse: Warehouse) -> DataFrame:
    """Recompute the features table from all primary observations, and return it."""
    warehouse.features.replace(compute_features(primary(warehouse.observations.read())))
    return warehouse.features.read()


def rebuild_grid_features(warehouse: Warehouse) -> DataFrame:
    """Recompute and return the table of features enriched with the grid model's short-range forecast."""
    features = compute_features(primary(warehouse.observations.read()))
    warehouse.grid_features.replace(
        with_grid_forecast(features, warehouse.nwp_forecasts.read())
    )
    return warehouse.grid_features.read()
