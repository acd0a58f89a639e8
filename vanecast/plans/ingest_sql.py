"""DuckDB reference queries for the ingest plans."""

from vanecast.plans.base_sql import (
    FEATURE_LIST,
    IS_CONFIGURED,
    MEASURE_LIST,
    PAYLOAD_CTES,
    VARIABLE_LIST,
    features_sql,
)

_OBSERVATION_COLUMNS = f"time, location_id, source, {MEASURE_LIST}"
_OBJECT_KEY_PREFIX = "source || '/' || location_id || strftime(fetched_at, '/year=%Y/month=%m/day=%d/%Y%m%dT%H%M%SZ.')"


def _merged(condition: str) -> str:
    """Build CTEs ending in `merged`: observations and their `outcome` after upserting entries matching `condition`."""
    return f"""
    winners AS (
        SELECT {_OBSERVATION_COLUMNS} FROM entries WHERE {condition} AND {IS_CONFIGURED}
        QUALIFY row_number() OVER (PARTITION BY time, location_id, source
                                   ORDER BY fetched_at DESC, payload_id DESC, position DESC) = 1),
    merged AS (
        SELECT *, 'untouched' AS outcome FROM observations ANTI JOIN winners USING (time, location_id, source)
        UNION ALL
        SELECT *, 'inserted' FROM winners ANTI JOIN observations USING (time, location_id, source)
        UNION ALL
        SELECT *, 'same' FROM (FROM winners INTERSECT FROM observations)
        UNION ALL
        SELECT *, 'updated' FROM (FROM winners EXCEPT FROM observations)
        SEMI JOIN observations USING (time, location_id, source))"""


_BASELINE_CTE = f"""
    baseline AS (
        FROM (
            SELECT fetched_at AS created_at, time AS valid_time, location_id, position + 1 AS horizon_hours,
                   {VARIABLE_LIST}, 'primary_baseline_v0' AS model_version
            FROM entries WHERE kind = 'forecast' AND position < 6 AND {IS_CONFIGURED}
            QUALIFY payload_id = max(payload_id) OVER (PARTITION BY fetched_at, location_id, position))
        ANTI JOIN predictions USING (created_at, location_id, horizon_hours, model_version))"""

BRONZE_LANDING = f"""
SELECT {_OBJECT_KEY_PREFIX} || 'json' AS object_key, payload_id, source, location_id,
       fetched_at::DATE AS landed_date, body
FROM api_payloads WHERE body IS NOT NULL AND kind <> 'forecast'
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY fetched_at DESC, payload_id DESC) = 1"""

BRONZE_BINARY_LANDING = f"""
SELECT {_OBJECT_KEY_PREFIX} || coalesce(ext, 'bin') AS object_key, file_id, source, location_id,
       octet_length(content) AS n_bytes, sha256(content) AS checksum
FROM grid_files
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY fetched_at DESC, file_id DESC) = 1"""

HOURLY_PAYLOAD_ROWS = f"""
WITH {PAYLOAD_CTES} SELECT payload_id, position, {_OBSERVATION_COLUMNS} FROM entries WHERE kind IN ('recent', 'archive')"""

CURRENT_PAYLOAD_ROWS = f"WITH {PAYLOAD_CTES} SELECT payload_id, {_OBSERVATION_COLUMNS} FROM entries WHERE kind = 'current'"

_POLL_FILTER = "kind IN ('recent', 'current')"

OBSERVATION_UPSERT = (
    f"WITH {PAYLOAD_CTES}, {_merged(_POLL_FILTER)} SELECT * FROM merged"
)

_ARCHIVE_FILTER = (
    "kind = 'archive' AND time::DATE BETWEEN DATE '2024-08-27' AND DATE '2024-10-26'"
)

BACKFILL_OBSERVATIONS = f"""
WITH {PAYLOAD_CTES}, {_merged(_ARCHIVE_FILTER)} SELECT {_OBSERVATION_COLUMNS}, outcome <> 'untouched' AS backfilled FROM merged"""

BASELINE_NOWCAST = f"WITH {PAYLOAD_CTES}, {_BASELINE_CTE} SELECT * FROM baseline"

INGEST_CYCLE = f"""
WITH {PAYLOAD_CTES}, {_merged(_POLL_FILTER)}, {_BASELINE_CTE}
SELECT id AS location_id,
    (SELECT count(*) FROM entries e WHERE e.location_id = id AND {_POLL_FILTER}) AS n_submitted,
    (SELECT count(*) FROM payloads p
     WHERE p.location_id = id AND NOT readable AND kind IN ('recent', 'current', 'forecast')) AS n_rejected,
    (SELECT count(*) FROM merged m WHERE m.location_id = id) AS n_stored,
    (SELECT count(*) FROM baseline b WHERE b.location_id = id) AS n_predictions,
    f.time AS features_time, temperature_c_roll_12
FROM locations
LEFT JOIN {features_sql("merged")} f ON f.location_id = id AND source = 'primary' AND is_newest AND row_no > 1"""

OBSERVATIONS_AFTER_RECENT_POLLS = f"""WITH {PAYLOAD_CTES}, {_merged("kind = 'recent'")} SELECT {_OBSERVATION_COLUMNS} FROM merged"""

FEATURE_REPAIR = f"""
WITH {PAYLOAD_CTES}, {_merged("kind = 'recent'")}
SELECT time, location_id, {FEATURE_LIST}, outcome IN ('inserted', 'updated') AS directly_changed
FROM {features_sql("merged")}
WHERE source = 'primary'
QUALIFY bool_or(directly_changed) OVER (PARTITION BY location_id ORDER BY time ROWS 11 PRECEDING)
    AND row_no > 1"""
