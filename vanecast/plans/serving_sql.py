"""DuckDB reference queries for the serving plans."""

from vanecast.domain import ENSEMBLE_MEMBERS
from vanecast.plans.base_sql import (
    VARIABLES_SUBQUERY,
    NOW,
    SERVED,
    TIME_ZONE_OR_UTC,
    column_by_name_sql,
)

CHAMPION_VALUES = f"""(
    SELECT location_id, variable, model_version, valid_time, min(horizon_hours) AS horizon_hours,
           first({column_by_name_sql("s")} ORDER BY horizon_hours DESC) AS value
    FROM model_champions JOIN {VARIABLES_SUBQUERY} USING (variable) JOIN {SERVED} s USING (location_id, model_version)
    GROUP BY location_id, variable, model_version, valid_time)"""

BEST_FORECAST = f"""
WITH v AS {CHAMPION_VALUES}
SELECT location_id, valid_time, coalesce(p.horizon_hours, t.horizon_hours, w.horizon_hours) AS horizon_hours,
    t.value AS temperature_c, p.value AS precipitation_mm, w.value AS wind_speed_ms,
    t.model_version AS temperature_source, p.model_version AS precipitation_source,
    w.model_version AS wind_source
FROM (FROM v WHERE variable = 'temperature_c') t
FULL JOIN (FROM v WHERE variable = 'precipitation_mm') p USING (location_id, valid_time)
FULL JOIN (FROM v WHERE variable = 'wind_speed_ms') w USING (location_id, valid_time)"""

RAW_VS_CORRECTED = f"""
SELECT *, bool_or(differs) OVER (PARTITION BY location_id) AS correction_active
FROM (
    SELECT location_id, horizon_hours,
        r.valid_time AS raw_valid_time, r.temperature_c AS raw_temperature_c,
        r.precipitation_mm AS raw_precipitation_mm, r.wind_speed_ms AS raw_wind_speed_ms,
        c.valid_time AS corrected_valid_time, c.temperature_c AS corrected_temperature_c,
        c.precipitation_mm AS corrected_precipitation_mm, c.wind_speed_ms AS corrected_wind_speed_ms,
        c.valid_time IS NOT NULL AND (
            r.valid_time IS NULL OR r.temperature_c IS DISTINCT FROM c.temperature_c
            OR r.precipitation_mm IS DISTINCT FROM c.precipitation_mm
            OR r.wind_speed_ms IS DISTINCT FROM c.wind_speed_ms) AS differs
    FROM (FROM {SERVED} WHERE model_version = 'gfs_raw') r
    FULL JOIN (FROM {SERVED} WHERE model_version = 'gfs_corrected') c USING (location_id, horizon_hours))"""

SERVED_PREDICTIONS = """
SELECT p.*, (SELECT CASE WHEN count(*) >= 2 THEN max(time) END FROM observations o
             WHERE o.location_id = p.location_id AND source = 'primary') AS features_as_of
FROM predictions p
QUALIFY row_number() OVER (
    PARTITION BY location_id, horizon_hours ORDER BY created_at DESC, model_version) = 1"""

SERVED_PREDICTIONS_BY_MODEL = f"""
SELECT s.*, created_at = newest AS from_newest_batch
FROM {SERVED} s
JOIN (SELECT location_id, model_version, max(created_at) AS newest FROM predictions GROUP BY ALL)
USING (location_id, model_version)"""

LATEST_MODEL_RUN = """
SELECT * FROM nwp_forecasts QUALIFY run_time = max(run_time) OVER (PARTITION BY location_id, model)"""

FORECAST_COMPARISON_SERIES = f"""
WITH points AS (
    SELECT s.*, variable, {column_by_name_sql("s")} AS value, {TIME_ZONE_OR_UTC} AS zone
    FROM {SERVED} s JOIN locations ON id = location_id, {VARIABLES_SUBQUERY})
SELECT location_id, variable, model_version, horizon_hours, valid_time,
    strftime(timezone(zone, valid_time), '%Y-%m-%d %H:%M') AS local_time, value,
    row_number() OVER (
        PARTITION BY location_id, variable, model_version ORDER BY valid_time, horizon_hours)::INT AS point_no,
    evaluated_at IS NOT NULL AS is_champion
FROM points LEFT JOIN model_champions USING (location_id, variable, model_version)
WHERE value IS NOT NULL AND valid_time > {NOW}
    AND (model_version IN ('ensemble', 'gfs_corrected', 'aifs_raw', 'gfs_raw')
         OR model_version IN ('icon_raw', 'primary_baseline_v0') AND evaluated_at IS NOT NULL)"""

NEAREST_FORECAST_POINT = f"""
WITH series AS ({FORECAST_COMPARISON_SERIES}),
targets AS (
    SELECT location_id, variable, min(valid_time) AS chart_start,
        unnest(generate_series(date_trunc('hour', min(valid_time)), max(valid_time), INTERVAL 1 HOUR))
            AS target_time
    FROM series GROUP BY location_id, variable)
SELECT location_id, variable, target_time, model_version, valid_time, value,
       (epoch_us(valid_time) - epoch_us(target_time)) // 1000000 AS offset_seconds
FROM targets JOIN series USING (location_id, variable)
WHERE target_time >= chart_start
QUALIFY row_number() OVER (
    PARTITION BY location_id, variable, target_time, model_version
    ORDER BY abs(epoch_us(valid_time) - epoch_us(target_time)), valid_time, horizon_hours) = 1"""

PREDICTION_LOOKUP = f"""
WITH requests AS (SELECT id AS location_id, unnest({[*ENSEMBLE_MEMBERS, "ensemble", ""]}) AS requested_version FROM locations),
newest AS (
    FROM requests JOIN predictions USING (location_id) WHERE requested_version IN (model_version, '')
    QUALIFY row_number() OVER (PARTITION BY location_id, requested_version, horizon_hours
                               ORDER BY created_at DESC, model_version) = 1)
SELECT location_id, requested_version, count(horizon_hours) > 0 AS found,
    coalesce(list(struct_pack(horizon_hours, valid_time, temperature_c, precipitation_mm, wind_speed_ms, model_version,
                              created_at) ORDER BY horizon_hours) FILTER (horizon_hours IS NOT NULL), []) AS forecast
FROM requests LEFT JOIN newest USING (location_id, requested_version)
GROUP BY ALL"""
