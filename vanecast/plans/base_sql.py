"""Shared SQL fragments for the DuckDB reference queries that the plans are tested against.

The `*_sql` modules define each plan's expected output in simple SQL that is not designed to scale. The
library never runs them. They assume the default `now`, a UTC session, and a view for each table.
"""

from vanecast.domain import MEASURES, ENSEMBLE_MEMBERS, VARIABLES

NOW = "TIMESTAMPTZ '2024-10-26 12:00:00+00'"
MEASURE_LIST = ", ".join(MEASURES)
VARIABLE_LIST = ", ".join(VARIABLES)
MEMBER_LIST = ", ".join(ENSEMBLE_MEMBERS)

# Cross join with `FROM t, {VARIABLES_SUBQUERY}` to repeat every row once per `variable`.
VARIABLES_SUBQUERY = f"(SELECT unnest({list(VARIABLES)}) AS variable)"

IS_CONFIGURED = "location_id IN (SELECT id FROM locations)"
TIME_ZONE_OR_UTC = "CASE WHEN timezone IN (SELECT name FROM pg_timezone_names()) THEN timezone ELSE 'UTC' END"


def column_by_name_sql(
    table_alias: str, name_expr: str = "variable", columns: tuple[str, ...] = VARIABLES
) -> str:
    """Build a CASE expression that selects the column of `table_alias` named by `name_expr`."""
    cases = " ".join(
        f"WHEN '{column}' THEN {table_alias}.{column}" for column in columns
    )
    return f"CASE {name_expr} {cases} END"


def is_breach_sql(value: str) -> str:
    """Build a predicate that checks whether `value` breaches the rule aliased as `r`."""
    return f"""CASE r.operator WHEN 'gt' THEN {value} > r.threshold WHEN 'gte' THEN {value} >= r.threshold
               WHEN 'lt' THEN {value} < r.threshold ELSE {value} <= r.threshold END"""


def round_sql(value: str, decimals: int) -> str:
    """Build an expression that rounds `value` to nine decimal places and then to `decimals`, half away from zero."""
    return f"round(({value})::DECIMAL(30, 9), {decimals})::DOUBLE"


def forecast_pairs_sql(forecasts: str) -> str:
    """Build a subquery of `forecasts` per observed hour and variable, with `forecast`, `observed` and `error`."""
    return f"""(
        SELECT f.*, variable, {column_by_name_sql("f")} AS forecast, {column_by_name_sql("o")} AS observed,
               forecast - observed AS error
        FROM {forecasts} f
        JOIN observations o ON o.location_id = f.location_id AND o.time = f.valid_time AND o.source = 'primary',
        {VARIABLES_SUBQUERY})"""


def features_sql(readings: str, partition_by: str = "location_id, source") -> str:
    """Build a subquery that adds window features, `row_no` and `is_newest` to each series in `readings`."""
    return f"""(
        SELECT *,
            lag(temperature_c) OVER w AS temperature_c_lag_1,
            lag(temperature_c, 4) OVER w AS temperature_c_lag_4,
            avg(temperature_c) OVER (w ROWS 2 PRECEDING) AS temperature_c_roll_3,
            avg(temperature_c) OVER (w ROWS 11 PRECEDING) AS temperature_c_roll_12,
            temperature_c - lag(temperature_c) OVER w AS temperature_c_diff_1,
            lag(precipitation_mm) OVER w AS precipitation_mm_lag_1,
            avg(precipitation_mm) OVER (w ROWS 2 PRECEDING) AS precipitation_mm_roll_3,
            avg(precipitation_mm) OVER (w ROWS 11 PRECEDING) AS precipitation_mm_roll_12,
            lag(wind_speed_ms) OVER w AS wind_speed_ms_lag_1,
            avg(wind_speed_ms) OVER (w ROWS 2 PRECEDING) AS wind_speed_ms_roll_3,
            avg(wind_speed_ms) OVER (w ROWS 11 PRECEDING) AS wind_speed_ms_roll_12,
            wind_speed_ms - lag(wind_speed_ms) OVER w AS wind_speed_ms_diff_1,
            row_number() OVER w AS row_no,
            lead(time) OVER w IS NULL AS is_newest
        FROM {readings}
        WINDOW w AS (PARTITION BY {partition_by} ORDER BY time))"""


FEATURE_LIST = "COLUMNS('_(lag|roll|diff)_'), humidity_pct, pressure_hpa"

LATEST_PREDICTIONS = """(
    SELECT * FROM predictions
    QUALIFY row_number() OVER (
        PARTITION BY location_id, model_version, valid_time ORDER BY created_at DESC, horizon_hours) = 1)"""

SERVED = """(
    SELECT * FROM predictions
    QUALIFY created_at = max(created_at) OVER (PARTITION BY location_id, model_version, horizon_hours))"""

CYCLICAL_HOUR_FEATURES = """sin(2 * pi() * hour(valid_time) / 24) AS hour_sin,
                cos(2 * pi() * hour(valid_time) / 24) AS hour_cos"""

IS_USABLE = f"""(
    len(weights) = 8 AND list_count(weights) = 8 AND len(fill_values) = 8 AND list_count(fill_values) = 8
    AND (NOT regexp_matches(model_key, '/ensemble_[^/]*$') OR members IS NOT DISTINCT FROM {list(ENSEMBLE_MEMBERS)}))"""


def _parse_timestamp_sql(text: str, apply_offset: bool) -> str:
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?"
    )
    naive_timestamp = (
        f"try_cast(regexp_replace({text}, '(Z|[+-]..:..)$', '') AS TIMESTAMP)"
    )
    offset = f"""coalesce(try_cast(regexp_extract({text}, '([+-])..:..$', 1) || '1' AS INT)
                 * try_cast(regexp_extract({text}, '[+-](..:..)$', 1) || ':00' AS INTERVAL), INTERVAL 0 SECOND)"""
    timestamp = f"{naive_timestamp} - {offset}" if apply_offset else naive_timestamp
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN ({timestamp})::TIMESTAMPTZ END"


_NULLABLE_NUMERIC_TYPES = "('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')"


def _has_numbers_sql(document: str, *paths: str) -> str:
    return " AND ".join(
        f"coalesce(json_type({document}, '$.{p}'), 'NULL') IN {_NULLABLE_NUMERIC_TYPES}"
        for p in paths
    )


def _has_strings_sql(document: str, *paths: str) -> str:
    return " AND ".join(
        f"json_type({document}, '$.{path}') IS NOT DISTINCT FROM 'VARCHAR'"
        for path in paths
    )


def _extract_number_sql(document: str, path: str) -> str:
    return f"try_cast(json_extract_string({document}, {path}) AS DOUBLE)"


# Array fields of an hourly API response, in the same order as MEASURES.
_HOURLY_FIELDS = (
    "temperature_2m",
    "precipitation",
    "windspeed_10m",
    "winddirection_10m",
    "relative_humidity_2m",
    "surface_pressure",
    "cloud_cover",
)
_HOURLY_FIELDS_ARE_NUMERIC = " AND ".join(
    f"""coalesce(json_type(doc, '$.hourly.{name}'), 'NULL') IN ('NULL', 'ARRAY')
        AND [t FOR t IN json_type(doc, '$.hourly.{name}[*]') IF t NOT IN {_NULLABLE_NUMERIC_TYPES}] = []"""
    for name in _HOURLY_FIELDS
)
_HOURLY_MEASURES = ", ".join(
    _extract_number_sql("doc", f"'$.hourly.{name}[' || position || ']'")
    + f" AS {measure}"
    for name, measure in zip(_HOURLY_FIELDS, MEASURES)
)
_CURRENT_FIELDS = (
    "main.temp",
    "main.humidity",
    "main.pressure",
    "wind.speed",
    "wind.deg",
    "clouds.all",
    "rain.1h",
    "rain.3h",
)
_CURRENT_FIELD_EXPRS = {
    field: _extract_number_sql("doc", f"'$.{field}'") for field in _CURRENT_FIELDS
}

# `payloads` has one row per payload with a `readable` flag; `entries` has the readings from readable payloads.
PAYLOAD_CTES = f"""
documents AS (
    SELECT DISTINCT ON (payload_id) *, CASE WHEN json_valid(body) THEN body END AS doc FROM api_payloads),
payloads AS (
    SELECT *, [{_parse_timestamp_sql("t", False)} FOR t IN json_extract_string(doc, '$.hourly.time[*]')] AS times,
        coalesce(CASE WHEN kind = 'current'
            THEN {_extract_number_sql("doc", "'$.dt'")} % 1 = 0 AND {_has_numbers_sql("doc", "dt", *_CURRENT_FIELDS)}
                AND json_type(doc, '$.main') = 'OBJECT' AND json_type(doc, '$.wind') = 'OBJECT'
            ELSE json_type(doc, '$.hourly.time') = 'ARRAY' AND [t FOR t IN times IF t IS NULL] = []
                AND {_HOURLY_FIELDS_ARE_NUMERIC}
        END, false) AS readable
    FROM documents),
entries AS (
    SELECT payload_id, kind, source AS fetched_from, location_id, fetched_at, position::INT AS position,
           times[position + 1] AS time, 'primary' AS source, {_HOURLY_MEASURES}
    FROM (SELECT *, unnest(range(len(times))) AS position FROM payloads WHERE readable AND kind <> 'current')
    UNION ALL
    SELECT payload_id, kind, source, location_id, fetched_at, 0,
           to_timestamp({_extract_number_sql("doc", "'$.dt'")}), 'backup', {_CURRENT_FIELD_EXPRS["main.temp"]},
           coalesce({_CURRENT_FIELD_EXPRS["rain.1h"]}, {_CURRENT_FIELD_EXPRS["rain.3h"]} / 3, 0), {_CURRENT_FIELD_EXPRS["wind.speed"]},
           {_CURRENT_FIELD_EXPRS["wind.deg"]}, {_CURRENT_FIELD_EXPRS["main.humidity"]}, {_CURRENT_FIELD_EXPRS["main.pressure"]},
           {_CURRENT_FIELD_EXPRS["clouds.all"]}
    FROM payloads WHERE readable AND kind = 'current')"""

_EVENT_MEASURES = ", ".join(
    _extract_number_sql("item", f"'$.{name}'") + f" AS {name}" for name in MEASURES
)

# `messages` has one row per message with its `status`. `readings` has the observations from accepted
# events, and `newest_readings` has the latest observation per event.
EVENT_CTES = f"""
deliveries AS (
    SELECT message_id, arrived_at, CASE WHEN json_valid(body) THEN body END AS doc, count(*) AS n_deliveries
    FROM topic_messages GROUP BY ALL),
items AS (
    SELECT message_id, arrived_at, position, {_parse_timestamp_sql("(item ->> '$.time')", True)} AS time,
           item ->> '$.location_id' AS location_id, item ->> '$.source' AS source, {_EVENT_MEASURES},
           {_has_strings_sql("item", "location_id", "source")} AND {_has_numbers_sql("item", *MEASURES)} AS is_typed
    FROM (SELECT message_id, arrived_at, unnest(list) AS item, generate_subscripts(list, 1) AS position
          FROM (SELECT *, json_extract(doc, '$.observations[*]') AS list FROM deliveries))),
messages AS (
    SELECT message_id, arrived_at, n_deliveries, doc ->> '$.event_id' AS event_id,
        doc ->> '$.location_id' AS location_id, doc ->> '$.source' AS source,
        {_parse_timestamp_sql("(doc ->> '$.ingested_at')", True)} AS ingested_at,
        json_array_length(doc, '$.observations')::INT AS n_observations,
        CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'undecodable'
            WHEN NOT ({_has_strings_sql("doc", "event_id", "location_id", "source")}) OR ingested_at IS NULL
                OR json_type(doc, '$.observations') IS DISTINCT FROM 'ARRAY'
                OR message_id IN (SELECT message_id FROM items WHERE time IS NULL OR NOT is_typed)
                THEN 'bad_shape'
            WHEN message_id IN (
                SELECT message_id FROM items WHERE temperature_c NOT BETWEEN -80 AND 60 OR wind_speed_ms < 0)
                THEN 'out_of_range'
            WHEN (doc ->> '$.location_id') NOT IN (SELECT id FROM locations) THEN 'unknown_location'
            ELSE 'accepted'
        END AS status
    FROM deliveries),
accepted AS (SELECT * FROM messages WHERE status = 'accepted'),
readings AS (SELECT * FROM items WHERE message_id IN (SELECT message_id FROM accepted)),
newest_readings AS (
    SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY time DESC, position) = 1)"""

# Must follow EVENT_CTES. Produces one row per accepted message and rule breached by its latest observation.
EVENT_BREACH_CTES = f"""
breaches AS (
    SELECT e.message_id, r.id AS rule_id, e.location_id, e.arrived_at, o.time AS observation_time,
           {column_by_name_sql("o", "r.metric", MEASURES)} AS value
    FROM accepted e JOIN newest_readings o USING (message_id), alert_rules r
    WHERE {is_breach_sql("value")}),
checked_breaches AS (
    SELECT *, coalesce(last_alert_at > arrived_at - INTERVAL 1800 SECOND, false) AS suppressed
    FROM (SELECT b.*, (SELECT max(triggered_at) FROM alerts a
                       WHERE a.location_id = b.location_id AND a.rule_id = b.rule_id
                         AND a.triggered_at <= b.arrived_at) AS last_alert_at
          FROM breaches b))"""
