"""DuckDB SQL equivalents of the streaming plans, evaluated over the whole topic as a single batch."""

from vanecast.plans.base_sql import (
    VARIABLES_SUBQUERY,
    EVENT_BREACH_CTES,
    EVENT_CTES,
    FEATURE_LIST,
    LATEST_PREDICTIONS,
    MEASURE_LIST,
    features_sql,
    column_by_name_sql,
)

EVENT_VALIDATION = f"""
WITH {EVENT_CTES}
SELECT m.message_id, m.n_deliveries, m.status, v.event_id, v.location_id, v.ingested_at, v.n_observations
FROM messages m
LEFT JOIN messages v ON v.message_id = m.message_id AND v.status IN ('accepted', 'unknown_location')"""

_MERGED_OBSERVATIONS_CTES = f"""
{EVENT_CTES},
streamed AS (
    SELECT time, location_id, source, {MEASURE_LIST}, message_id FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY time, location_id, source ORDER BY arrived_at DESC, message_id DESC, position DESC) = 1),
merged AS (
    SELECT * FROM streamed
    UNION ALL SELECT *, NULL FROM observations ANTI JOIN streamed USING (time, location_id, source))"""

STREAM_INGEST_OBSERVATIONS = f"WITH {_MERGED_OBSERVATIONS_CTES} SELECT * FROM merged"

STREAM_FEATURE_REFRESH = f"""
WITH {_MERGED_OBSERVATIONS_CTES}
SELECT location_id, source, time, {FEATURE_LIST}
FROM {features_sql("merged")} SEMI JOIN streamed USING (location_id, source)
WHERE is_newest AND row_no > 1"""

STREAM_ALERTS_COOLDOWN = rf"""
WITH RECURSIVE {EVENT_CTES}, {EVENT_BREACH_CTES},
candidates AS (FROM checked_breaches WHERE NOT suppressed),
fired AS (
    SELECT location_id, rule_id, min(arrived_at) AS arrived_at FROM candidates GROUP BY ALL
    UNION ALL
    SELECT location_id, rule_id, min(c.arrived_at) FROM fired JOIN candidates c USING (location_id, rule_id)
    WHERE c.arrived_at >= fired.arrived_at + INTERVAL 1800 SECOND
    GROUP BY ALL)
SELECT regexp_replace(sha256(to_json([location_id, rule_id, epoch_us(arrived_at)::VARCHAR])::VARCHAR),
                      '^(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}}).*', '\1-\2-8\3-8\4-\5') AS id,
    arrived_at AS triggered_at, location_id, rule_id, coalesce(severity, 'warning') AS severity, metric,
    value, threshold, message, observation_time
FROM fired JOIN candidates USING (location_id, rule_id, arrived_at) JOIN alert_rules r ON r.id = rule_id
QUALIFY message_id = min(message_id) OVER (PARTITION BY location_id, rule_id, arrived_at)"""

STREAM_ALERT_EPISODES = """
WITH marked AS (
    SELECT *, coalesce(triggered_at > lag(triggered_at) OVER w + INTERVAL 3600 SECOND, true) AS starts
    FROM alerts WINDOW w AS (PARTITION BY location_id, rule_id ORDER BY triggered_at)),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY location_id, rule_id ORDER BY triggered_at) AS episode
    FROM marked)
SELECT location_id, rule_id, min(triggered_at) AS started_at, max(triggered_at) AS ended_at,
       count(*) AS n_alerts, min(value) AS min_value, max(value) AS max_value
FROM numbered GROUP BY location_id, rule_id, episode"""

_DEDUPLICATED_EVENTS_CTES = f"""
{EVENT_CTES},
first_copies AS (
    SELECT event_id, message_id, arrived_at, location_id, source, ingested_at, n_observations FROM accepted
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, message_id) = 1)"""

STREAM_DEDUP_EVENTS = f"WITH {_DEDUPLICATED_EVENTS_CTES} SELECT * FROM first_copies"

STREAM_HOURLY_ROLLUP = f"""
WITH {_DEDUPLICATED_EVENTS_CTES}
SELECT e.location_id, date_trunc('hour', ingested_at) AS window_start, count(*) AS n_events,
    count(*) FILTER (delay > 900) AS n_late, max(delay) AS max_delay_seconds,
    avg(temperature_c) AS temp_mean, max(wind_speed_ms) AS wind_max
FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(ingested_at)) / 1e6 AS delay FROM first_copies) e
LEFT JOIN newest_readings USING (message_id)
GROUP BY ALL"""

STREAM_FORECAST_SCORING = f"""
WITH {_MERGED_OBSERVATIONS_CTES}
SELECT location_id, model_version, variable, count(*) AS n, avg(abs(error)) AS mae, avg(error) AS bias
FROM (SELECT f.location_id, model_version, variable, {column_by_name_sql("f")} - {column_by_name_sql("o")} AS error
      FROM {LATEST_PREDICTIONS} f JOIN streamed o ON o.location_id = f.location_id AND time = valid_time, {VARIABLES_SUBQUERY}
      WHERE source = 'primary')
WHERE error IS NOT NULL
GROUP BY ALL"""
