"""Explicit schemas and keys for every table. Schemas are never inferred from data."""

from vanecast.domain import MEASURES, PRECIPITATION, TEMPERATURE, VARIABLES, WIND_SPEED
from vanecast.sources.tables import TableSpec


def _double_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")


# Configuration

LOCATIONS = TableSpec(
    "locations",
    {
        "id": "string",
        "name": "string",
        **_double_columns("latitude", "longitude"),
        "timezone": "string",
    },
    key=("id",),
)
ALERT_RULES = TableSpec(
    "alert_rules",
    {
        "id": "string",
        "metric": "string",
        "operator": "string",
        "threshold": "double",
        "severity": "string",
        "message": "string",
    },
    key=("id",),
)

# Input tables written by the fetchers

_FETCH_METADATA_FIELDS = {
    "source": "string",
    "location_id": "string",
    "fetched_at": "timestamp",
}
_SOURCE_LOCATION_COLUMNS = ("source", "location_id")

API_PAYLOADS = TableSpec(
    "api_payloads",
    {
        "payload_id": "bigint",
        "kind": "string",
        **_FETCH_METADATA_FIELDS,
        "body": "string",
    },
    key=("payload_id",),
    time="fetched_at",
    sort_by=("kind",),
)
GRID_FILES = TableSpec(
    "grid_files",
    {
        "file_id": "bigint",
        **_FETCH_METADATA_FIELDS,
        "ext": "string",
        "content": "binary",
    },
    key=("file_id",),
    time="fetched_at",
)

# Temperature, humidity, pressure, precipitation, cloud cover, and eastward and northward wind components.
GRID_FIELDS = ("t2m", "r2", "sp", "tp", "tcc", "u10", "v10")
GRID_CELLS = TableSpec(
    "grid_cells",
    {
        "run_time": "timestamp",
        "horizon_hours": "int",
        **_double_columns("lat", "lon"),
        "layer": "int",
        **_double_columns(*GRID_FIELDS),
    },
    key=("run_time", "horizon_hours", "lat", "lon", "layer"),
    time="run_time",
    sort_by=("run_time", "horizon_hours"),
)
TOPIC_MESSAGES = TableSpec(
    "topic_messages",
    {
        "message_id": "bigint",
        "message_key": "string",
        "arrived_at": "timestamp",
        "body": "string",
    },
    key=("message_id", "message_key", "arrived_at"),
    time="arrived_at",
    sort_by=("arrived_at", "message_id"),
)

# Raw store and quarantine

RAW_PAYLOADS = TableSpec(
    "raw_payloads",
    {"object_key": "string", **API_PAYLOADS.columns},
    key=("object_key", "payload_id"),
    time="fetched_at",
    sort_by=_SOURCE_LOCATION_COLUMNS,
)
RAW_FILES = TableSpec(
    "raw_files",
    {"object_key": "string", **GRID_FILES.columns},
    key=("object_key", "file_id"),
    time="fetched_at",
    sort_by=_SOURCE_LOCATION_COLUMNS,
)
RAW_RUNS = TableSpec(
    "raw_runs",
    {
        "object_key": "string",
        "payload_id": "bigint",
        **_FETCH_METADATA_FIELDS,
        "body": "string",
    },
    key=("object_key", "payload_id"),
    time="fetched_at",
    sort_by=_SOURCE_LOCATION_COLUMNS,
)
QUARANTINED_PAYLOADS = TableSpec(
    "quarantined_payloads",
    {**API_PAYLOADS.columns, "reason": "string"},
    key=("payload_id",),
    time="fetched_at",
)
QUARANTINED_MESSAGES = TableSpec(
    "quarantined_messages",
    {**TOPIC_MESSAGES.columns, "n_deliveries": "bigint", "status": "string"},
    key=("message_id",),
    time="arrived_at",
)

# Observations and features

_OBSERVATION_FIELDS = {
    "time": "timestamp",
    "location_id": "string",
    "source": "string",
    **_double_columns(*MEASURES),
}
OBSERVATION_COLUMNS = tuple(_OBSERVATION_FIELDS)

# Identifies the source message of a streamed row; null for rows written by a batch job.
_ARRIVAL_FIELDS = {"arrived_at": "timestamp", "message_id": "bigint"}
ARRIVAL_ORDER_COLUMNS = tuple(_ARRIVAL_FIELDS)

OBSERVATIONS = TableSpec(
    "observations",
    {**_OBSERVATION_FIELDS, **_ARRIVAL_FIELDS},
    key=("location_id", "source", "time"),
    time="time",
    sort_by=("source", "location_id", "time"),
    newest_by=ARRIVAL_ORDER_COLUMNS,
)

# The latest rows of each time series, so that a feature refresh avoids scanning the full history.
OBSERVATION_TAILS = TableSpec(
    "observation_tails", OBSERVATIONS.columns, OBSERVATIONS.key
)

# The window features of each variable, as (feature type, window size in rows).
WINDOW_FEATURES = {
    TEMPERATURE: (("lag", 1), ("lag", 4), ("roll", 3), ("roll", 12), ("diff", 1)),
    PRECIPITATION: (("lag", 1), ("roll", 3), ("roll", 12)),
    WIND_SPEED: (("lag", 1), ("roll", 3), ("roll", 12), ("diff", 1)),
}
FEATURE_COLUMNS = (
    *(
        f"{variable}_{kind}_{size}"
        for variable, windows in WINDOW_FEATURES.items()
        for kind, size in windows
    ),
    "humidity_pct",
    "pressure_hpa",
)
FEATURES = TableSpec(
    "features",
    {"time": "timestamp", "location_id": "string", **_double_columns(*FEATURE_COLUMNS)},
    key=("location_id", "time"),
    time="time",
    sort_by=("location_id", "time"),
)
GRID_FEATURES = TableSpec(
    "grid_features",
    {
        **FEATURES.columns,
        "gfs_run_time": "timestamp",
        **{f"gfs_{variable}": "array<double>" for variable in VARIABLES},
        "n_covered": "int",
    },
    FEATURES.key,
    FEATURES.time,
    FEATURES.sort_by,
)

# Forecasts and models

NWP_FORECASTS = TableSpec(
    "nwp_forecasts",
    {
        "run_time": "timestamp",
        "valid_time": "timestamp",
        "location_id": "string",
        "model": "string",
        "horizon_hours": "int",
        **_double_columns(*MEASURES),
    },
    key=("location_id", "model", "run_time", "valid_time"),
    time="run_time",
    sort_by=("model", "location_id", "run_time"),
)

# The key identifies one horizon of an issued forecast and is appended only once. It is unique except for the
# ensemble, which inherits each hour's horizon from a member, so its rows may differ only by `valid_time`.
PREDICTIONS = TableSpec(
    "predictions",
    {
        "created_at": "timestamp",
        "valid_time": "timestamp",
        "location_id": "string",
        "horizon_hours": "int",
        **_double_columns(*VARIABLES),
        "model_version": "string",
    },
    key=("location_id", "model_version", "created_at", "horizon_hours"),
    time="created_at",
    sort_by=("model_version", "location_id", "valid_time"),
    issue=("location_id", "model_version", "created_at"),
)

# Materialized from the prediction log so that serving and live scoring do not have to scan it.
_HOURLY_FORECAST_STRUCT = f"struct<valid_time: timestamp, {', '.join(f'{name}: double' for name in VARIABLES)}>"
SERVED_ISSUES = TableSpec(
    "served_issues",
    {
        "location_id": "string",
        "model_version": "string",
        "horizon_hours": "int",
        "created_at": "timestamp",
        "hours": f"array<{_HOURLY_FORECAST_STRUCT}>",
    },
    key=("location_id", "model_version", "horizon_hours"),
    sort_by=("location_id", "model_version"),
    newest_by=("created_at", "size(hours)"),
)
LATEST_FORECASTS = TableSpec(
    "latest_forecasts",
    PREDICTIONS.columns,
    key=("location_id", "model_version", "valid_time"),
    time="valid_time",
    sort_by=("location_id", "valid_time"),
    newest_by=("created_at", "-bigint(horizon_hours)"),
)

MODEL_CHAMPIONS = TableSpec(
    "model_champions",
    {
        "location_id": "string",
        "variable": "string",
        "model_version": "string",
        "mae": "double",
        "n_scored": "int",
        "window_hours": "int",
        "evaluated_at": "timestamp",
    },
    key=("location_id", "variable"),
    sort_by=("location_id",),
)

# `benchmark` names the reference the model had to outperform on the holdout set. Models saved by other
# tools may lack `input_names` and the columns after it.
_LINEAR_MODEL_FIELDS = {
    "model_key": "string",
    "members": "array<string>",
    "weights": "array<double>",
    "fill_values": "array<double>",
    "intercept": "double",
    "n_samples": "int",
    "updated_at": "timestamp",
    "input_names": "array<string>",
    "alpha": "double",
    "n_holdout": "bigint",
    "holdout_mae": "double",
    "benchmark": "string",
    "benchmark_mae": "double",
}
MODEL_ARTIFACTS = TableSpec(
    "model_artifacts", _LINEAR_MODEL_FIELDS, key=("model_key",), sort_by=("model_key",)
)
UNGATED_BLENDS = TableSpec(
    "ungated_blends", _LINEAR_MODEL_FIELDS, key=("model_key",), sort_by=("model_key",)
)
NOWCAST_MODELS = TableSpec(
    "nowcast_models",
    {
        "variable": "string",
        "horizon_hours": "int",
        "input_names": "array<string>",
        "weights": "array<double>",
        "fill_values": "array<double>",
        **_double_columns("intercept", "alpha"),
        "n_train": "bigint",
        "n_holdout": "bigint",
        **_double_columns("mae_persistence", "mae_model"),
        "updated_at": "timestamp",
    },
    key=("variable", "horizon_hours"),
)
TREE_GATES = TableSpec(
    "tree_gates",
    {
        "location_id": "string",
        "variable": "string",
        "n_samples": "bigint",
        "n_holdout": "bigint",
        **_double_columns("mae_raw", "mae_corrected"),
        "deployed": "boolean",
        "model_path": "string",
        "updated_at": "timestamp",
    },
    key=("location_id", "variable"),
)

# Alerts

ALERTS = TableSpec(
    "alerts",
    {
        "id": "string",
        "triggered_at": "timestamp",
        "location_id": "string",
        "rule_id": "string",
        "severity": "string",
        "metric": "string",
        **_double_columns("value", "threshold"),
        "message": "string",
        "observation_time": "timestamp",
    },
    key=("id",),
    time="triggered_at",
    sort_by=("location_id", "triggered_at"),
)
ALERT_EPISODES = TableSpec(
    "alert_episodes",
    {
        "location_id": "string",
        "rule_id": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "n_alerts": "bigint",
        **_double_columns("min_value", "max_value"),
    },
    key=("location_id", "rule_id", "started_at"),
    time="ended_at",
    sort_by=("location_id",),
)

# Tables maintained by the streaming consumers

_EVENT_HEADER_FIELDS = {
    "event_id": "string",
    "message_id": "bigint",
    "arrived_at": "timestamp",
    "location_id": "string",
    "source": "string",
    "ingested_at": "timestamp",
    "n_observations": "int",
}
EVENT_HEADER_COLUMNS = tuple(_EVENT_HEADER_FIELDS)
_OBSERVATION_STRUCT = f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in _OBSERVATION_FIELDS.items())}>"

ACCEPTED_EVENTS = TableSpec(
    "accepted_events",
    {
        **_EVENT_HEADER_FIELDS,
        "n_deliveries": "bigint",
        "observations": f"array<{_OBSERVATION_STRUCT}>",
    },
    key=("message_id",),
    time="arrived_at",
    sort_by=("location_id",),
)
CONSUMED_EVENTS = TableSpec(
    "consumed_events", _EVENT_HEADER_FIELDS, key=("message_id",), time="arrived_at"
)
UNIQUE_EVENTS = TableSpec(
    "unique_events", _EVENT_HEADER_FIELDS, key=("event_id",), time="arrived_at"
)
COUNTED_EVENTS = TableSpec(
    "counted_events",
    {**_EVENT_HEADER_FIELDS, **_double_columns(TEMPERATURE, WIND_SPEED)},
    key=("event_id",),
    time="ingested_at",
    sort_by=("ingested_at",),
)
HOURLY_ROLLUP = TableSpec(
    "hourly_rollup",
    {
        "location_id": "string",
        "window_start": "timestamp",
        "n_events": "bigint",
        "n_late": "bigint",
        **_double_columns("max_delay_seconds", "temp_mean", "wind_max"),
    },
    key=("location_id", "window_start"),
    time="window_start",
    sort_by=("location_id",),
)
LIVE_FEATURES = TableSpec(
    "live_features",
    {
        "location_id": "string",
        "source": "string",
        "time": "timestamp",
        **_double_columns(*FEATURE_COLUMNS),
    },
    key=("location_id", "source"),
    sort_by=("location_id",),
)
LIVE_TRUTH = TableSpec(
    "live_truth",
    OBSERVATIONS.columns,
    OBSERVATIONS.key,
    "time",
    ("location_id", "time"),
    OBSERVATIONS.newest_by,
)
DAILY_ERRORS = TableSpec(
    "daily_errors",
    {
        "day_start": "timestamp",
        "location_id": "string",
        "model_version": "string",
        "variable": "string",
        "n": "bigint",
        **_double_columns("error_sum", "absolute_error_sum"),
    },
    key=("day_start", "location_id", "model_version", "variable"),
    time="day_start",
)
LIVE_SCORES = TableSpec(
    "live_scores",
    {
        "location_id": "string",
        "model_version": "string",
        "variable": "string",
        "n": "bigint",
        **_double_columns("mae", "bias"),
    },
    key=("location_id", "model_version", "variable"),
    sort_by=("location_id",),
)
