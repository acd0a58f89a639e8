"""DuckDB SQL equivalents of the verification plans."""

from vanecast.plans.base_sql import (
    VARIABLES_SUBQUERY,
    IS_CONFIGURED,
    LATEST_PREDICTIONS,
    NOW,
    forecast_pairs_sql,
    round_sql,
    column_by_name_sql,
)

LATEST_FORECAST_PER_HOUR = f"""
SELECT l.*, n_issued
FROM {LATEST_PREDICTIONS} l
JOIN (SELECT location_id, model_version, valid_time, count(*) AS n_issued FROM predictions GROUP BY ALL)
USING (location_id, model_version, valid_time)"""

MODEL_LEADERBOARD = f"""
SELECT location_id, model_version, count(DISTINCT valid_time) AS scored,
    avg(abs(error)) FILTER (variable = 'temperature_c') AS temp_mae,
    sqrt(avg(error * error) FILTER (variable = 'temperature_c')) AS temp_rmse,
    avg(error) FILTER (variable = 'temperature_c') AS temp_bias,
    count(error) FILTER (variable = 'temperature_c') AS temp_n,
    avg(abs(error)) FILTER (variable = 'wind_speed_ms') AS wind_mae,
    count(error) FILTER (variable = 'wind_speed_ms') AS wind_n,
    avg(abs(error)) FILTER (variable = 'precipitation_mm') AS precip_mae,
    count(error) FILTER (variable = 'precipitation_mm') AS precip_n
FROM {forecast_pairs_sql(LATEST_PREDICTIONS)}
WHERE valid_time >= {NOW} - INTERVAL 168 HOUR
GROUP BY ALL"""

LEADERBOARD_BY_SOURCE = f"""
WITH pairs AS (
    SELECT f.location_id, o.source, variable, model_version, {column_by_name_sql("f")} - {column_by_name_sql("o")} AS error,
           {column_by_name_sql("f")} - {column_by_name_sql("p")} AS primary_error
    FROM {LATEST_PREDICTIONS} f
    JOIN observations o ON o.location_id = f.location_id AND o.time = valid_time
    LEFT JOIN observations p ON p.location_id = f.location_id AND p.time = valid_time AND p.source = 'primary',
    {VARIABLES_SUBQUERY}
    WHERE valid_time >= {NOW} - INTERVAL 168 HOUR),
scores AS (
    SELECT location_id, source, variable, model_version, count(*) AS n, avg(abs(error)) AS mae, avg(error) AS bias,
           count(primary_error) AS n_primary, avg(abs(primary_error)) AS mae_primary
    FROM pairs WHERE error IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE least_mae, model_version = min(model_version) FILTER (mae <= least_mae + 1e-9) OVER w AS is_best
FROM (SELECT *, min(mae) OVER (PARTITION BY location_id, source, variable) AS least_mae FROM scores)
WINDOW w AS (PARTITION BY location_id, source, variable)"""

LEADERBOARD_REPORT = f"""
SELECT location_id, 168 AS window_hours,
    first(model_version ORDER BY round(temp_mae, 9), model_version) FILTER (temp_n > 0) AS best_model,
    list(struct_pack(
        model_version, scored,
        temperature := struct_pack(mae := {round_sql("temp_mae", 3)}, rmse := {round_sql("temp_rmse", 3)},
                                   bias := {round_sql("temp_bias", 3)}, n := temp_n),
        wind_speed := struct_pack(mae := {round_sql("wind_mae", 3)}, n := wind_n),
        precipitation := struct_pack(mae := {round_sql("precip_mae", 3)}, n := precip_n)
    ) ORDER BY round(temp_mae, 9) NULLS LAST, model_version) AS models
FROM ({MODEL_LEADERBOARD})
GROUP BY location_id"""

_TWO_WEEK_SCORES = f"""(
    SELECT location_id, variable, model_version, count(error) AS n, avg(abs(error)) AS exact_mae,
        max(CASE WHEN variable = 'temperature_c' THEN round(avg(abs(error)), 9) END)
            OVER (PARTITION BY location_id, model_version) AS temp_mae
    FROM {forecast_pairs_sql(LATEST_PREDICTIONS)}
    WHERE valid_time >= {NOW} - INTERVAL 336 HOUR
    GROUP BY location_id, variable, model_version)"""

VARIABLE_RANKING = f"""
SELECT location_id, variable, model_version, n, {round_sql("exact_mae", 3)} AS mae,
    row_number() OVER (
        PARTITION BY location_id, variable ORDER BY mae, temp_mae NULLS LAST, model_version)::INT AS position
FROM {_TWO_WEEK_SCORES}
WHERE n > 0"""

HORIZON_COVERAGE = f"""
SELECT location_id, model_version, max(horizon_hours) AS max_horizon, max(horizon_hours) >= 24 AS eligible
FROM predictions
WHERE created_at >= {NOW} - INTERVAL 48 HOUR
GROUP BY ALL"""

CHAMPION_SELECTION = f"""
WITH winners AS (
    SELECT location_id, variable, model_version, {round_sql("exact_mae", 4)} AS mae, n::INT AS n_scored,
           336 AS window_hours, {NOW} AS evaluated_at
    FROM {_TWO_WEEK_SCORES} JOIN ({HORIZON_COVERAGE}) USING (location_id, model_version)
    WHERE eligible AND n >= 10 AND {IS_CONFIGURED}
    QUALIFY row_number() OVER (
        PARTITION BY location_id, variable ORDER BY round(exact_mae, 9), temp_mae NULLS LAST, model_version) = 1)
SELECT * FROM winners
UNION ALL
SELECT * FROM model_champions ANTI JOIN winners USING (location_id, variable)"""

CHAMPIONS_BY_LOCATION = """
SELECT location_id,
    list(struct_pack(variable, model_version, mae, n_scored, window_hours, evaluated_at) ORDER BY variable)
        AS champions,
    list(DISTINCT model_version ORDER BY model_version) AS versions
FROM model_champions
GROUP BY location_id"""

CHAMPION_BACKTEST = f"""
WITH known AS (
    SELECT * FROM predictions
    JOIN generate_series(TIMESTAMPTZ '2024-10-19 06:20:00+00', TIMESTAMPTZ '2024-10-25 06:20:00+00',
                         INTERVAL 24 HOUR) decisions(decided_at) ON created_at <= decided_at
    WHERE {IS_CONFIGURED}),
latest_known AS (
    SELECT * FROM known
    QUALIFY row_number() OVER (PARTITION BY decided_at, location_id, model_version, valid_time
                               ORDER BY created_at DESC, horizon_hours) = 1),
errors AS (
    SELECT *,
        CASE WHEN valid_time BETWEEN decided_at - INTERVAL 336 HOUR AND decided_at THEN abs(error) END AS past,
        CASE WHEN valid_time > decided_at AND valid_time <= decided_at + INTERVAL 24 HOUR
             THEN abs(error) END AS coming
    FROM {forecast_pairs_sql("latest_known")}),
scores AS (
    SELECT decided_at, location_id, variable, model_version, count(past) AS n, avg(past) AS past_mae,
        count(coming) AS n_next, avg(coming) AS next_mae,
        max(CASE WHEN variable = 'temperature_c' THEN round(avg(past), 9) END)
            OVER (PARTITION BY decided_at, location_id, model_version) AS temp_mae
    FROM errors GROUP BY decided_at, location_id, variable, model_version),
winners AS (
    SELECT * FROM scores
    SEMI JOIN (SELECT * FROM known WHERE horizon_hours >= 24 AND created_at >= decided_at - INTERVAL 48 HOUR)
    USING (decided_at, location_id, model_version)
    WHERE n >= 10
    QUALIFY row_number() OVER (PARTITION BY decided_at, location_id, variable
                               ORDER BY round(past_mae, 9), temp_mae NULLS LAST, model_version) = 1)
SELECT w.decided_at, w.location_id, w.variable, w.model_version, w.past_mae, w.n_next, w.next_mae,
       w.model_version <> day_before.model_version AS changed
FROM winners w
LEFT JOIN winners day_before ON day_before.location_id = w.location_id AND day_before.variable = w.variable
    AND day_before.decided_at = w.decided_at - INTERVAL 24 HOUR"""
