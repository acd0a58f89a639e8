"""DuckDB reference queries for the recovery drills, giving the expected results of an uninterrupted run."""

from vanecast.plans.base_sql import (
    FEATURE_LIST,
    IS_CONFIGURED,
    PAYLOAD_CTES,
    features_sql,
)
from vanecast.plans.ingest_sql import OBSERVATIONS_AFTER_RECENT_POLLS
from vanecast.plans.streams_sql import (
    EVENT_VALIDATION,
    STREAM_ALERTS_COOLDOWN,
    STREAM_INGEST_OBSERVATIONS,
)
from vanecast.schemas import FEATURE_COLUMNS

INGEST_RESUME_AFTER_STOP = f"""
WITH {PAYLOAD_CTES},
cycles AS (
    SELECT DISTINCT location_id, time_bucket(INTERVAL 6 HOUR, fetched_at) + INTERVAL 6 HOUR AS cycle_end
    FROM payloads WHERE kind = 'recent' AND readable AND {IS_CONFIGURED}),
after_each_cycle AS (
    FROM (FROM cycles JOIN entries USING (location_id) WHERE kind = 'recent' AND fetched_at < cycle_end
          UNION ALL BY NAME
          FROM cycles JOIN observations USING (location_id) WHERE source = 'primary')
    QUALIFY row_number() OVER (PARTITION BY cycle_end, location_id, time
                               ORDER BY fetched_at DESC NULLS LAST, payload_id DESC, position DESC) = 1)
SELECT time, location_id, {FEATURE_LIST}
FROM {features_sql("after_each_cycle", "cycle_end, location_id")}
WHERE is_newest AND row_no > 1
QUALIFY cycle_end = max(cycle_end) OVER (PARTITION BY location_id, time)"""

_FEATURES_DIFFER = " OR ".join(
    f"(s.{name} IS NULL) <> (f.{name} IS NULL) OR abs(s.{name} - f.{name}) > 1e-9"
    for name in FEATURE_COLUMNS
)

FEATURE_STORE_AUDIT = f"""
WITH polled AS ({OBSERVATIONS_AFTER_RECENT_POLLS}),
final AS (WITH observations AS (FROM polled) FROM ({STREAM_INGEST_OBSERVATIONS}) WHERE source = 'primary'),
checked AS (
    SELECT location_id, time, coalesce({_FEATURES_DIFFER}, false) AS outdated
    FROM ({INGEST_RESUME_AFTER_STOP}) s LEFT JOIN {features_sql("final")} f USING (location_id, time))
SELECT location_id, features_as_of, newest_time, date_sub('second', features_as_of, newest_time) AS lag_seconds,
    coalesce(n_stored, 0) AS n_stored, coalesce(n_outdated, 0) AS n_outdated,
    CASE WHEN coalesce(n_readings, 0) < 2 THEN 'cold_start' WHEN features_as_of IS NULL THEN 'missing'
         WHEN newest_time > features_as_of THEN 'behind' WHEN newest_is_outdated THEN 'outdated'
         ELSE 'current' END AS status
FROM (SELECT id AS location_id FROM locations)
LEFT JOIN (SELECT location_id, max(time) AS features_as_of, count(*) AS n_stored,
                  count(*) FILTER (outdated) AS n_outdated, arg_max(outdated, time) AS newest_is_outdated
           FROM checked GROUP BY ALL) USING (location_id)
LEFT JOIN (SELECT location_id, max(time) AS newest_time, count(*) AS n_readings FROM final GROUP BY ALL)
    USING (location_id)"""

STREAM_CONSUMERS_RESTART = f"""
WITH fired AS ({STREAM_ALERTS_COOLDOWN})
SELECT location_id, coalesce(n_messages, 0) AS n_messages, coalesce(n_observations, 0) AS n_observations,
    newest_time, temperature_c, coalesce(n_fired, 0) AS n_alerts, last_alert_at,
    coalesce(n_fired, 0) AS n_published
FROM (SELECT id AS location_id FROM locations)
LEFT JOIN (SELECT location_id, count(*) AS n_messages FROM ({EVENT_VALIDATION})
           WHERE status = 'accepted' GROUP BY ALL) USING (location_id)
LEFT JOIN (SELECT location_id, count(*) AS n_observations, max(time) FILTER (source = 'primary') AS newest_time,
                  first(temperature_c ORDER BY time DESC) FILTER (source = 'primary') AS temperature_c
           FROM ({STREAM_INGEST_OBSERVATIONS}) GROUP BY ALL) USING (location_id)
LEFT JOIN (SELECT location_id, count(*) AS n_fired, max(triggered_at) AS last_alert_at
           FROM fired GROUP BY ALL) USING (location_id)"""
