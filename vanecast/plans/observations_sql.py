"""DuckDB reference queries for the observation plans."""

from vanecast.domain import VARIABLES
from vanecast.plans.base_sql import (
    VARIABLES_SUBQUERY,
    FEATURE_LIST,
    IS_CONFIGURED,
    MEASURE_LIST,
    NOW,
    TIME_ZONE_OR_UTC,
    features_sql,
    column_by_name_sql,
)

LATEST_OBSERVATION = """
SELECT * FROM observations WHERE source = 'primary' QUALIFY time = max(time) OVER (PARTITION BY location_id)"""

RECENT_OBSERVATION_HISTORY = """
SELECT *, row_number() OVER (PARTITION BY location_id, source ORDER BY time)::INT AS position
FROM (FROM observations QUALIFY row_number() OVER (PARTITION BY location_id, source ORDER BY time DESC) <= 72)"""

DASHBOARD_SERIES = f"""
SELECT location_id, variable, time, {column_by_name_sql("o")} AS value,
       row_number() OVER (PARTITION BY location_id, variable ORDER BY time)::INT AS point_no
FROM observations o, {VARIABLES_SUBQUERY}
WHERE source = 'primary' AND time BETWEEN {NOW} - INTERVAL 24 HOUR AND {NOW}"""

DAILY_WEATHER_SUMMARY = f"""
SELECT location_id, timezone(zone, time)::DATE AS local_date, count(*) AS n_rows,
    min(temperature_c) AS temp_min, max(temperature_c) AS temp_max, avg(temperature_c) AS temp_mean,
    sum(precipitation_mm) AS precipitation_total, max(wind_speed_ms) AS wind_max
FROM observations JOIN (SELECT id, {TIME_ZONE_OR_UTC} AS zone FROM locations) ON id = location_id
WHERE source = 'primary'
GROUP BY ALL"""

LOCATION_DIRECTORY = """
SELECT coalesce(id, o.location_id) AS location_id, id IS NOT NULL AS configured, name, latitude, longitude,
    CASE WHEN id IS NOT NULL THEN coalesce(l.timezone, 'UTC') END AS timezone,
    count(time) AS n_observations, min(time) AS first_time, max(time) AS last_time
FROM locations l FULL JOIN observations o ON id = o.location_id
GROUP BY ALL"""

FEATURE_HISTORY = f"""
SELECT time, location_id, {FEATURE_LIST} FROM {features_sql("observations")}
WHERE source = 'primary' AND row_no > 1"""

CURRENT_FEATURES = f"{FEATURE_HISTORY} AND is_newest"

OBSERVATION_GAPS = f"""
WITH stored AS (SELECT location_id, time FROM observations WHERE source = 'primary' AND {IS_CONFIGURED}),
due AS (
    SELECT location_id, min(stored.time) AS earliest,
        unnest(range(date_trunc('hour', min(stored.time)), {NOW}, INTERVAL 1 HOUR)) AS time
    FROM stored GROUP BY location_id),
missing AS (
    SELECT *, epoch(time) - 3600 * row_number() OVER (PARTITION BY location_id ORDER BY time) AS gap
    FROM due ANTI JOIN stored USING (location_id, time)
    WHERE time >= earliest)
SELECT location_id, min(time) AS gap_start, max(time) AS gap_end, count(*) AS n_hours,
       min(time) < {NOW} - INTERVAL 48 HOUR AS needs_archive
FROM missing GROUP BY location_id, gap"""

OBSERVATION_RANGE_AUDIT = f"""
SELECT location_id, source, count(*) AS n_rows,
    count(*) FILTER (bad_temperature) AS n_bad_temperature,
    count(*) FILTER (bad_wind) AS n_bad_wind,
    count(*) FILTER (bad_temperature OR bad_wind) AS n_invalid,
    count(*) FILTER (coalesce({MEASURE_LIST}) IS NULL) AS n_empty,
    max(time) FILTER (bad_temperature OR bad_wind) AS last_invalid_time
FROM (SELECT *, temperature_c NOT BETWEEN -80 AND 60 AS bad_temperature, wind_speed_ms < 0 AS bad_wind
      FROM observations)
GROUP BY ALL"""

SOURCE_AGREEMENT = f"""
WITH matches AS (
    SELECT b.location_id, p.time AS matched_time, b, p
    FROM observations b
    LEFT JOIN observations p ON p.location_id = b.location_id AND p.source = 'primary'
        AND abs(epoch_us(p.time) - epoch_us(b.time)) <= 3600000000
    WHERE b.source = 'backup'
    QUALIFY row_number() OVER (
        PARTITION BY b.location_id, b.time ORDER BY abs(epoch_us(p.time) - epoch_us(b.time)), p.time) = 1)
SELECT location_id, variable, count(*) AS n_backup, count(matched_time) AS n_matched,
       count(difference) AS n_compared, avg(difference) AS bias, avg(abs(difference)) AS mae
FROM (SELECT *, {column_by_name_sql("b")} - {column_by_name_sql("p")} AS difference FROM matches, {VARIABLES_SUBQUERY})
GROUP BY ALL"""

_GFS_FORECAST_AGGREGATES = ", ".join(
    f"list(n.{name} ORDER BY step) AS gfs_{name}" for name in VARIABLES
)

FEATURES_WITH_GRID_FORECAST = f"""
WITH grid AS (FROM nwp_forecasts WHERE model = 'gfs'),
known AS (
    SELECT *, (SELECT max(run_time) FROM grid g
               WHERE g.location_id = f.location_id AND run_time + INTERVAL 5 HOUR <= f.time) AS gfs_run_time
    FROM ({FEATURE_HISTORY}) f)
SELECT k.*, {_GFS_FORECAST_AGGREGATES}, count(n.valid_time)::INT AS n_covered
FROM known k CROSS JOIN range(1, 7) steps(step)
LEFT JOIN grid n
    ON n.location_id = k.location_id AND n.run_time = gfs_run_time AND n.valid_time = k.time + to_hours(step)
GROUP BY ALL"""
