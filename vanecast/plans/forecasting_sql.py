"""DuckDB reference queries for the forecasting plans."""

from vanecast.domain import ENSEMBLE_MEMBERS, VARIABLES
from vanecast.plans.base_sql import (
    VARIABLES_SUBQUERY,
    CYCLICAL_HOUR_FEATURES,
    IS_CONFIGURED,
    IS_USABLE,
    LATEST_PREDICTIONS,
    MEASURE_LIST,
    MEMBER_LIST,
    NOW,
    PAYLOAD_CTES,
    VARIABLE_LIST,
    column_by_name_sql,
)

_FORECAST_KEY = "run_time, valid_time, location_id, model"
_PREDICTION_KEY = "created_at, location_id, horizon_hours, model_version"
_PREDICTION_COLUMNS = f"created_at, valid_time, location_id, horizon_hours, {VARIABLE_LIST}, model_version"
_VARIABLE_PIVOT_COLUMNS = ", ".join(
    f"max(value) FILTER (variable = '{name}') AS {name}" for name in VARIABLES
)
_MEMBER_PIVOT_COLUMNS = ", ".join(
    f"max(value) FILTER (model_version = '{name}') AS {name}"
    for name in ENSEMBLE_MEMBERS
)
_GRID_FIELDS = ", ".join(
    f"first(if(isnan({field}), NULL, {field}) ORDER BY layer) FILTER ({field} IS NOT NULL) AS {field}"
    for field in ("t2m", "r2", "sp", "tp", "tcc", "u10", "v10")
)
_LINEAR_PREDICTION = "intercept + list_sum([weights[i] * coalesce(inputs[i], fill_values[i]) FOR i IN range(1, 9)])"


def _clamp_sql(value: str) -> str:
    return (
        f"CASE WHEN variable <> 'temperature_c' AND {value} < 0 THEN 0 ELSE {value} END"
    )


def _resolve_run_sql(expected_run: str) -> str:
    """Build a SQL expression that selects `expected_run`, falling back to an earlier run if it is unavailable."""
    return f"""coalesce(
        (SELECT max(run_time) FROM grid_cells WHERE horizon_hours = 1
         AND run_time IN ({expected_run}, {expected_run} - INTERVAL 6 HOUR, {expected_run} - INTERVAL 12 HOUR)),
        {expected_run} - INTERVAL 18 HOUR)"""


# The forecast table after upserting the `submitted` CTE, which must be defined first.
_MERGED_CTE = f"""
merged AS (
    SELECT *, 'untouched' AS outcome FROM nwp_forecasts ANTI JOIN submitted USING ({_FORECAST_KEY})
    UNION ALL SELECT *, 'inserted' FROM submitted ANTI JOIN nwp_forecasts USING ({_FORECAST_KEY})
    UNION ALL SELECT *, 'replaced' FROM submitted SEMI JOIN nwp_forecasts USING ({_FORECAST_KEY}))"""


def _corrections_sql(forecast_table: str) -> str:
    """Build CTEs ending in `issued`: raw and corrected predictions from the latest grid runs in `forecast_table`."""
    return f"""
    newest AS (
        SELECT *, {NOW} AS created_at, {CYCLICAL_HOUR_FEATURES},
               [{VARIABLE_LIST}, humidity_pct, pressure_hpa, horizon_hours, hour_sin, hour_cos] AS inputs
        FROM {forecast_table} WHERE model = 'gfs' AND {IS_CONFIGURED}
        QUALIFY run_time = max(run_time) OVER (PARTITION BY location_id)),
    corrected AS (
        SELECT *, CASE WHEN model_key IS NULL OR model_version = 'gfs_raw' THEN raw
                       ELSE {_clamp_sql(f"raw + {_LINEAR_PREDICTION}")} END AS value
        FROM (SELECT *, {column_by_name_sql("newest")} AS raw, unnest(['gfs_raw', 'gfs_corrected']) AS model_version
              FROM newest, {VARIABLES_SUBQUERY})
        LEFT JOIN model_artifacts ON model_key = location_id || '/gfs_correction_' || variable AND {IS_USABLE}),
    issued AS (
        SELECT created_at, valid_time, location_id, horizon_hours, {_VARIABLE_PIVOT_COLUMNS}, model_version,
               run_time, count(model_key) > 0 AS correction_active
        FROM corrected GROUP BY ALL)"""


GRID_POINT_EXTRACTION = f"""
WITH sites AS (
    SELECT id, floor(latitude * 4 + 0.5) / 4 AS lat,
           least(floor((longitude - 360 * floor(longitude / 360)) * 4 + 0.5) / 4, 359.75) AS lon
    FROM locations),
fields AS (
    SELECT id, run_time, horizon_hours, {_GRID_FIELDS}
    FROM sites JOIN grid_cells USING (lat, lon) WHERE horizon_hours BETWEEN 1 AND 48 GROUP BY ALL)
SELECT run_time, run_time + to_hours(horizon_hours) AS valid_time, id AS location_id, 'gfs' AS model,
    horizon_hours, t2m - 273.15 AS temperature_c, tp AS precipitation_mm,
    sqrt(u10 * u10 + v10 * v10) AS wind_speed_ms,
    CASE WHEN NOT (u10 = 0 AND v10 = 0) THEN (270 - degrees(atan2(v10, u10))) % 360 END AS wind_direction_deg,
    r2 AS humidity_pct, sp / 100 AS pressure_hpa, tcc AS cloud_cover_pct
FROM fields"""

GRID_RUN_RESOLUTION = f"""
WITH fetches AS (
    SELECT fetch_time, time_bucket(INTERVAL 6 HOUR, fetch_time - INTERVAL 5 HOUR) AS expected_run
    FROM generate_series(TIMESTAMPTZ '2024-10-16 17:30:00+00', {NOW}, INTERVAL 6 HOUR) times(fetch_time)),
resolved AS (SELECT *, {_resolve_run_sql("expected_run")} AS resolved_run FROM fetches)
SELECT fetch_time, expected_run, resolved_run,
    (date_diff('hour', resolved_run, expected_run) // 6)::INT AS steps_back,
    count(*) FILTER (horizon_hours = 1) > 0 AS available,
    count(DISTINCT horizon_hours) AS n_horizons,
    count(DISTINCT (lat, lon)) FILTER (lat IS NOT NULL) AS n_cells
FROM resolved LEFT JOIN grid_cells ON run_time = resolved_run AND horizon_hours BETWEEN 1 AND 48
GROUP BY ALL"""

_MIDNIGHT_RUNS = """generate_series(
    TIMESTAMPTZ '2024-10-18 00:00:00+00', TIMESTAMPTZ '2024-10-25 00:00:00+00', INTERVAL 24 HOUR) runs(wanted)"""

MISSING_FORECAST_CYCLES = f"""
SELECT location_id, run_time, count(*)::INT AS n_missing,
       list(horizon_hours ORDER BY horizon_hours) AS missing_horizons
FROM (SELECT id AS location_id, wanted AS run_time, 'gfs' AS model, unnest(range(1, 25))::INT AS horizon_hours
      FROM locations, {_MIDNIGHT_RUNS})
ANTI JOIN nwp_forecasts USING (location_id, run_time, model, horizon_hours)
GROUP BY ALL"""

BACKFILL_GRID_FORECASTS = f"""
WITH submitted AS (
    FROM ({GRID_POINT_EXTRACTION})
    WHERE horizon_hours <= 24 AND run_time IN (SELECT {_resolve_run_sql("wanted")} FROM {_MIDNIGHT_RUNS})),
{_MERGED_CTE}
SELECT * EXCLUDE (outcome), outcome <> 'untouched' AS backfilled FROM merged"""

GRID_FORECAST_CYCLE = f"""
WITH submitted AS (FROM ({GRID_POINT_EXTRACTION}) WHERE run_time = {_resolve_run_sql(f"({NOW} - INTERVAL 6 HOUR)")}),
{_MERGED_CTE}, {_corrections_sql("merged")}
SELECT {_PREDICTION_COLUMNS}, run_time FROM issued ANTI JOIN predictions USING ({_PREDICTION_KEY})"""

_POINT_MODEL_CTES = f"""
{PAYLOAD_CTES},
runs AS (
    SELECT *, fetched_at AS created_at, time AS valid_time, fetched_from AS model,
        fetched_from || '_raw' AS model_version,
        round_even((epoch(time) - epoch(run_time)) / 3600, 0)::INT AS horizon_hours
    FROM (SELECT *, first(time) OVER (PARTITION BY payload_id ORDER BY position) AS run_time
          FROM entries WHERE kind = 'model' AND {IS_CONFIGURED})),
submitted AS (
    SELECT {_FORECAST_KEY}, horizon_hours, {MEASURE_LIST} FROM runs
    QUALIFY row_number() OVER (
        PARTITION BY {_FORECAST_KEY} ORDER BY fetched_at DESC, payload_id DESC, position DESC) = 1),
{_MERGED_CTE},
appended AS (
    FROM (SELECT {_PREDICTION_COLUMNS}, run_time FROM runs
          QUALIFY row_number() OVER (PARTITION BY created_at, location_id, horizon_hours, model_version
                                     ORDER BY payload_id DESC, position DESC) = 1)
    ANTI JOIN predictions USING (created_at, location_id, horizon_hours, model_version))"""

FORECAST_UPSERT = f"WITH {_POINT_MODEL_CTES} SELECT * FROM merged"

POINT_MODEL_CYCLE = f"WITH {_POINT_MODEL_CTES} SELECT * FROM appended"

FETCH_AND_CORRECT_CYCLE = f"""
WITH {_POINT_MODEL_CTES}, {_corrections_sql("merged")}
SELECT 'fetch' AS stage, * FROM appended
UNION ALL
SELECT 'correct', {_PREDICTION_COLUMNS}, run_time
FROM issued ANTI JOIN predictions USING ({_PREDICTION_KEY}) ANTI JOIN appended USING ({_PREDICTION_KEY})"""

CORRECTION_PREDICT = f"WITH {_corrections_sql('nwp_forecasts')} SELECT {_PREDICTION_COLUMNS}, correction_active FROM issued"

MEMBER_FORECASTS = f"""(
    SELECT location_id, variable, valid_time, {_MEMBER_PIVOT_COLUMNS},
           arg_min(horizon_hours, model_version) AS horizon_hours, {CYCLICAL_HOUR_FEATURES}
    FROM (SELECT *, {column_by_name_sql("l")} AS value FROM {LATEST_PREDICTIONS} l, {VARIABLES_SUBQUERY} WHERE model_version IN {ENSEMBLE_MEMBERS})
    GROUP BY location_id, variable, valid_time)"""

ENSEMBLE_PREDICT = f"""
WITH blends AS (
    SELECT *, {_clamp_sql(_LINEAR_PREDICTION)} AS value
    FROM (SELECT *, [{MEMBER_LIST}, horizon_hours, hour_sin, hour_cos] AS inputs FROM {MEMBER_FORECASTS})
    JOIN model_artifacts ON model_key = location_id || '/ensemble_' || variable AND {IS_USABLE}
    WHERE valid_time > {NOW} AND {IS_CONFIGURED} AND coalesce({MEMBER_LIST}) IS NOT NULL)
SELECT {NOW} AS created_at, valid_time, location_id, horizon_hours, {_VARIABLE_PIVOT_COLUMNS},
       'ensemble' AS model_version
FROM blends GROUP BY valid_time, location_id, horizon_hours"""
