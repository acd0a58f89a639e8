"""DuckDB SQL equivalents of the training plans that do not fit a model."""

from vanecast.domain import ENSEMBLE_MEMBERS
from vanecast.plans.base_sql import (
    VARIABLES_SUBQUERY,
    CYCLICAL_HOUR_FEATURES,
    IS_USABLE,
    MEMBER_LIST,
    forecast_pairs_sql,
    column_by_name_sql,
)
from vanecast.plans.forecasting_sql import MEMBER_FORECASTS

CORRECTION_TRAINING_SET = f"""
SELECT location_id, variable, run_time, valid_time, temperature_c AS nwp_temperature_c,
    precipitation_mm AS nwp_precipitation_mm, wind_speed_ms AS nwp_wind_speed_ms,
    humidity_pct AS nwp_humidity_pct, pressure_hpa AS nwp_pressure_hpa, horizon_hours, {CYCLICAL_HOUR_FEATURES},
    observed - forecast AS residual,
    row_number() OVER (series ORDER BY valid_time, run_time) <= count(*) OVER series * 4 // 5 AS is_train
FROM {forecast_pairs_sql("nwp_forecasts")}
WHERE model = 'gfs'
WINDOW series AS (PARTITION BY location_id, variable)
QUALIFY residual IS NOT NULL"""

ENSEMBLE_TRAINING_SET = f"""
SELECT f.*, {column_by_name_sql("o")} AS observed,
       row_number() OVER (series ORDER BY valid_time) <= count(*) OVER series * 4 // 5 AS is_train
FROM {MEMBER_FORECASTS} f
JOIN observations o ON o.location_id = f.location_id AND time = valid_time AND source = 'primary'
WHERE observed IS NOT NULL AND coalesce({MEMBER_LIST}) IS NOT NULL
WINDOW series AS (PARTITION BY f.location_id, variable)"""

TRAINING_READINESS = f"""
SELECT location_id, variable, coalesce(pairs, 0) AS n_pairs,
    coalesce(complete_pairs, 0) AS correction_samples, correction_samples >= 300 AS correction_ready,
    coalesce(hours, 0) AS ensemble_samples, ensemble_samples >= 100 AS ensemble_ready
FROM (SELECT id AS location_id, variable FROM locations, {VARIABLES_SUBQUERY})
LEFT JOIN (SELECT location_id, variable, count(*) AS pairs, count(error) AS complete_pairs
           FROM {forecast_pairs_sql("nwp_forecasts")} WHERE model = 'gfs' GROUP BY ALL) USING (location_id, variable)
LEFT JOIN (SELECT location_id, variable, count(*) AS hours
           FROM ({ENSEMBLE_TRAINING_SET}) GROUP BY ALL) USING (location_id, variable)"""

BEST_MEMBER_HOLDOUT = f"""
WITH holdout AS (FROM ({ENSEMBLE_TRAINING_SET}) WHERE NOT is_train),
best AS (
    SELECT location_id, variable, member AS best_member, avg(abs(value - observed)) AS best_member_mae,
           count(value) AS n_scored
    FROM (SELECT *, unnest({list(ENSEMBLE_MEMBERS)}) AS member, unnest([{MEMBER_LIST}]) AS value FROM holdout)
    GROUP BY location_id, variable, member HAVING count(value) >= 20
    QUALIFY row_number() OVER (PARTITION BY location_id, variable
                               ORDER BY round(best_member_mae, 9), list_position({list(ENSEMBLE_MEMBERS)}, member)) = 1)
SELECT * FROM (SELECT location_id, variable, count(*) AS n_holdout FROM holdout GROUP BY ALL)
LEFT JOIN best USING (location_id, variable)"""

MODEL_STORE_STATUS = f"""
SELECT id AS location_id, kind, variable,
    CASE WHEN model_key IS NULL THEN 'cold_start' WHEN {IS_USABLE} THEN 'active' ELSE 'incompatible' END
        AS status,
    n_samples, updated_at
FROM (SELECT id, variable, unnest(['gfs_correction', 'ensemble']) AS kind FROM locations, {VARIABLES_SUBQUERY})
LEFT JOIN model_artifacts ON model_key = id || '/' || kind || '_' || variable"""
