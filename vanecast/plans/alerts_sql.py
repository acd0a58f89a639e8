"""DuckDB reference queries for the alert plans."""

from vanecast.domain import MEASURES
from vanecast.plans.base_sql import (
    EVENT_BREACH_CTES,
    EVENT_CTES,
    IS_CONFIGURED,
    NOW,
    is_breach_sql,
    column_by_name_sql,
)
from vanecast.plans.serving_sql import CHAMPION_VALUES

RECENT_ALERTS = """
SELECT *, row_number() OVER (ORDER BY triggered_at DESC, id)::INT AS position FROM alerts
QUALIFY position <= 50"""

LOCATION_ALERT_PANEL = f"""
SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY triggered_at DESC, id)::INT AS position
FROM alerts
WHERE triggered_at BETWEEN {NOW} - INTERVAL 24 HOUR AND {NOW}
QUALIFY position <= 50"""

RULE_MATCHES = f"""
SELECT time, location_id, source, r.id AS rule_id, metric, {column_by_name_sql("o", "metric", MEASURES)} AS value,
       threshold, coalesce(severity, 'warning') AS severity
FROM observations o, alert_rules r
WHERE {is_breach_sql("value")}"""

COOLDOWN_CHECK = (
    f"WITH {EVENT_CTES}, {EVENT_BREACH_CTES} SELECT * FROM checked_breaches"
)

ALERT_COOLDOWN_BACKTEST = f"""
WITH RECURSIVE breaches AS (FROM ({RULE_MATCHES}) WHERE source = 'primary' AND {IS_CONFIGURED}),
fired AS (
    SELECT location_id, rule_id, cooldown_seconds, count(*) AS n_breaches, min(time) AS fired_at
    FROM breaches, (SELECT unnest([1800, 10800, 43200, 86400]) AS cooldown_seconds)
    GROUP BY ALL
    UNION ALL
    SELECT location_id, rule_id, cooldown_seconds, n_breaches, min(time)
    FROM fired JOIN breaches USING (location_id, rule_id)
    WHERE time >= fired_at + to_seconds(cooldown_seconds)
    GROUP BY ALL)
SELECT location_id, rule_id, cooldown_seconds, n_breaches, count(*) AS n_fired,
       min(fired_at) AS first_fired_at, max(fired_at) AS last_fired_at
FROM fired GROUP BY ALL"""

FORECAST_ALERT_OUTLOOK = f"""
SELECT location_id, r.id AS rule_id, coalesce(severity, 'warning') AS severity, model_version,
    count(*) AS n_hours, min(valid_time) AS first_time, max(valid_time) AS last_time,
    CASE WHEN r.operator IN ('gt', 'gte') THEN max(value) ELSE min(value) END AS peak_value
FROM {CHAMPION_VALUES} JOIN alert_rules r ON metric = variable
WHERE valid_time > {NOW} AND {is_breach_sql("value")}
GROUP BY location_id, r.id, severity, model_version, r.operator"""
