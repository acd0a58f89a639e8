"""DuckDB reference queries for the diagnostic plans with exact results."""

from vanecast.domain import ENSEMBLE_MEMBERS
from vanecast.plans.base_sql import (
    VARIABLES_SUBQUERY,
    LATEST_PREDICTIONS,
    NOW,
    TIME_ZONE_OR_UTC,
    is_breach_sql,
    forecast_pairs_sql,
    column_by_name_sql,
)

PREDICTION_COUNTS = """
SELECT model_version, count(*) AS n_predictions, count(DISTINCT location_id) AS n_locations,
       max(created_at) AS last_created_at
FROM predictions GROUP BY model_version"""

SKILL_BY_LEAD_TIME = f"""
SELECT model_version, horizon_hours, variable, count(*) AS n, count(DISTINCT location_id) AS n_locations,
       avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, avg(error) AS bias
FROM {forecast_pairs_sql("predictions")}
WHERE error IS NOT NULL
GROUP BY ALL"""

BIAS_BY_LOCAL_HOUR = f"""
SELECT location_id, variable, hour(timezone(zone, valid_time))::INT AS local_hour, count(*) AS n,
       avg(error) AS bias, avg(abs(error)) AS mae
FROM {forecast_pairs_sql("nwp_forecasts")} JOIN (SELECT id, {TIME_ZONE_OR_UTC} AS zone FROM locations) ON id = location_id
WHERE model = 'gfs' AND error IS NOT NULL
GROUP BY ALL"""

CORRECTION_GAIN = f"""
WITH pairs AS (FROM {forecast_pairs_sql(LATEST_PREDICTIONS)} WHERE error IS NOT NULL AND valid_time >= {NOW} - INTERVAL 336 HOUR)
SELECT location_id, variable, count(*) AS n, count(*) FILTER (r.forecast <> c.forecast) AS n_changed,
    avg(abs(r.error)) AS mae_raw, avg(abs(c.error)) AS mae_corrected,
    CASE WHEN mae_raw - mae_corrected > 1e-9 THEN 'better'
         WHEN mae_corrected - mae_raw > 1e-9 THEN 'worse' ELSE 'same' END AS verdict
FROM pairs r JOIN pairs c USING (location_id, variable, valid_time)
WHERE r.model_version = 'gfs_raw' AND c.model_version = 'gfs_corrected'
GROUP BY location_id, variable"""

THRESHOLD_FORECAST_SKILL = f"""
SELECT model_version, rule_id,
    count(*) FILTER (foreseen AND happened) AS hits,
    count(*) FILTER (NOT foreseen AND happened) AS misses,
    count(*) FILTER (foreseen AND NOT happened) AS false_alarms,
    count(*) FILTER (NOT foreseen AND NOT happened) AS correct_negatives,
    hits / nullif(hits + misses, 0) AS detection_rate,
    false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio
FROM (SELECT model_version, r.id AS rule_id, {is_breach_sql("forecast")} AS foreseen, {is_breach_sql("observed")} AS happened
      FROM {forecast_pairs_sql(LATEST_PREDICTIONS)} JOIN alert_rules r ON metric = variable
      WHERE error IS NOT NULL)
GROUP BY model_version, rule_id"""

FORECAST_REVISIONS = f"""
WITH issues AS (
    FROM predictions
    QUALIFY row_number() OVER (
        PARTITION BY location_id, model_version, valid_time, created_at ORDER BY horizon_hours) = 1),
sizes AS (
    SELECT *, abs(value - lag(value) OVER (
        PARTITION BY location_id, model_version, valid_time, variable ORDER BY created_at)) AS size
    FROM (SELECT *, {column_by_name_sql("issues")} AS value FROM issues, {VARIABLES_SUBQUERY})
    WHERE value IS NOT NULL)
SELECT location_id, model_version, variable, count(*) AS n_revisions, count(*) FILTER (size <> 0) AS n_changed,
       avg(size) AS mean_size, max(size) AS max_size
FROM sizes WHERE size IS NOT NULL GROUP BY ALL"""

MEMBER_ERROR_CORRELATION = f"""
WITH errors AS (FROM {forecast_pairs_sql(LATEST_PREDICTIONS)} WHERE error IS NOT NULL AND model_version IN {ENSEMBLE_MEMBERS})
SELECT location_id, variable, a.model_version AS member_a, b.model_version AS member_b, count(*) AS n,
    CASE WHEN least(stddev_pop(a.error), stddev_pop(b.error)) >= 1e-6
         THEN corr(a.error, b.error) END AS correlation,
    avg(abs(a.error)) AS mae_a, avg(abs(b.error)) AS mae_b,
    avg(abs((a.forecast + b.forecast) / 2 - a.observed)) AS mae_mean
FROM errors a JOIN errors b USING (location_id, variable, valid_time)
WHERE a.model_version < b.model_version
GROUP BY ALL HAVING count(*) >= 20"""
