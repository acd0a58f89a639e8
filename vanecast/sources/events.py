"""Serialization, deserialization and validation of messages on the observation and alert topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    desc,
    first,
    forall,
    get,
    lit,
    posexplode,
    struct,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from vanecast.domain import MEASURES, PRIMARY_SOURCE
from vanecast.functions.identifiers import stable_id
from vanecast.functions.json_text import (
    is_object,
    to_json_text,
    parse_object,
    string_value,
    with_raw_field,
)
from vanecast.functions.limits import has_invalid_reading
from vanecast.functions.times import is_in_calendar_range, parse_iso_timestamp
from vanecast.operators.keyed import first_per_key
from vanecast.operators.locations import filter_configured, get_location_ids
from vanecast.operators.reshape import with_column_evaluated_once
from vanecast.runtime import repartition_for_parallelism
from vanecast.schemas import ARRIVAL_ORDER_COLUMNS, OBSERVATIONS, TOPIC_MESSAGES

# Message validation statuses, in the order the checks are applied.
UNDECODABLE = "undecodable"
BAD_SHAPE = "bad_shape"
OUT_OF_RANGE = "out_of_range"
UNKNOWN_LOCATION = "unknown_location"
ACCEPTED = "accepted"

# Identifiers are parsed as variants because a string field would also accept a number or an object.
_MEASURE_FIELDS = ", ".join(f"{name}: double" for name in MEASURES)
EVENT_SCHEMA = f"""
    event_id: variant,
    location_id: variant,
    source: variant,
    ingested_at: string,
    observations: array<struct<time: string, location_id: variant, source: variant, {_MEASURE_FIELDS}>>
"""
_EVENT_FIELDS = ("event_id", "location_id", "source", "ingested_at", "observations")

ALERT_FIELDS = {
    "alert_id": "string",
    "triggered_at": "timestamp",
    "location_id": "string",
    "rule_id": "string",
    "severity": "string",
    "metric": "string",
    "value": "double",
    "threshold": "double",
    "message": "string",
    "observation_time": "timestamp",
}


def encode_events(polls: DataFrame) -> DataFrame:
    """Serialize each parsed poll as a message keyed by location, embedding its original body as `raw_payload`."""

    def build_observation(entry: Column) -> Column:
        measures = (entry[name].alias(name) for name in MEASURES)
        return struct(
            entry["time"].alias("time"),
            "location_id",
            lit(PRIMARY_SOURCE).alias("source"),
            *measures,
        )

    event = struct(
        stable_id(
            col("payload_id"), col("location_id"), unix_micros("fetched_at")
        ).alias("event_id"),
        "location_id",
        lit(PRIMARY_SOURCE).alias("source"),
        col("fetched_at").alias("ingested_at"),
        transform("entries", build_observation).alias("observations"),
    )
    return polls.select(
        col("payload_id").alias("message_id"),
        col("location_id").alias("message_key"),
        col("fetched_at").alias("arrived_at"),
        with_raw_field(to_json_text(event), "raw_payload", col("body")).alias("body"),
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Add typed event fields and a `fault` column with the rejection reason. Supports streaming DataFrames.

    Event fields are null for rejected messages. A single invalid observation rejects the whole event.
    """
    decoded = with_column_evaluated_once(
        repartition_for_parallelism(messages),
        "_json",
        parse_object(col("body"), EVENT_SCHEMA),
    )
    decoded = with_column_evaluated_once(
        decoded, "_event", _cast_event_fields(col("_json"))
    )
    decoded = with_column_evaluated_once(
        decoded, "fault", _get_rejection_reason(col("body"), col("_event"))
    )
    valid_event = when(col("fault").isNull(), col("_event"))
    return decoded.select(
        *messages.columns,
        "fault",
        *(valid_event[name].alias(name) for name in _EVENT_FIELDS),
        array_size(valid_event["observations"]).alias("n_observations"),
    )


def filter_valid_events(decoded: DataFrame) -> DataFrame:
    """Return the events from `decode_events` with a null `fault`. Redeliveries are not deduplicated."""
    return decoded.filter(col("fault").isNull()).drop("fault", "message_key", "body")


def accepted_events(decoded: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the events from `filter_valid_events` that belong to configured locations."""
    return filter_configured(filter_valid_events(decoded), locations)


def validate_messages(decoded: DataFrame, locations: DataFrame) -> DataFrame:
    """Deduplicate decoded messages and add `n_deliveries` and `status`. Only rejected messages keep their body."""
    known_locations = (
        get_location_ids(locations).toDF("_site").withColumn("_verdict", lit(ACCEPTED))
    )
    # Invalid messages have a null location. Fall back to the message ID to avoid skew on the join key.
    join_key = coalesce("location_id", col("message_id").cast("string"))
    validated = (
        decoded.withColumn("_site", join_key)
        .join(known_locations, "_site", "left")
        .withColumn("status", coalesce("fault", "_verdict", lit(UNKNOWN_LOCATION)))
        .withColumn("body", when(col("status") != ACCEPTED, col("body")))
        .drop("fault", "_verdict", "_site")
    )
    first_values = (
        first(name).alias(name) for name in validated.columns if name != "message_id"
    )
    return validated.groupBy("message_id").agg(
        count("*").alias("n_deliveries"), *first_values
    )


def extract_latest_observations(events: DataFrame) -> DataFrame:
    """Return the most recently received observation per key, with its message ID and arrival time.

    An observation is keyed by its own location and source, even if they differ from the event's.
    """
    exploded = events.select(
        *ARRIVAL_ORDER_COLUMNS, posexplode("observations").alias("position", "_row")
    )
    observations = exploded.select("_row.*", *ARRIVAL_ORDER_COLUMNS, "position")
    latest_first = [desc(name) for name in (*ARRIVAL_ORDER_COLUMNS, "position")]
    return first_per_key(observations, OBSERVATIONS.key, latest_first).drop("position")


def get_latest_observation(observations: Column) -> Column:
    """Return the observation with the latest time (the first on a tie), or null for an empty array."""
    times = observations["time"]
    return get(observations, array_position(times, array_max(times)).cast("int") - 1)


def with_latest_observation(events: DataFrame) -> DataFrame:
    """Replace the `observations` array with a `newest` struct holding the latest observation."""
    return events.withColumn(
        "newest", get_latest_observation(col("observations"))
    ).drop("observations")


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Serialize each alert as a message keyed by location."""
    return alerts.withColumnRenamed("id", "alert_id").select(
        xxhash64("alert_id").alias("message_id"),
        col("location_id").alias("message_key"),
        col("triggered_at").alias("arrived_at"),
        to_json_text(struct(*ALERT_FIELDS)).alias("body"),
    )


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Deserialize alert messages into the alert fields, followed by the original message columns."""
    schema = ", ".join(f"{name}: {dtype}" for name, dtype in ALERT_FIELDS.items())
    decoded = with_column_evaluated_once(
        messages, "_alert", parse_object(col("body"), schema)
    )
    return decoded.select("_alert.*", *TOPIC_MESSAGES.columns)


def _cast_event_fields(event: Column) -> Column:
    def cast_observation(observation: Column) -> Column:
        return struct(
            parse_iso_timestamp(observation["time"], apply_offset=True).alias("time"),
            *(
                string_value(observation[name]).alias(name)
                for name in ("location_id", "source")
            ),
            *(observation[name].alias(name) for name in MEASURES),
        )

    return struct(
        *(
            string_value(event[name]).alias(name)
            for name in ("event_id", "location_id", "source")
        ),
        parse_iso_timestamp(event["ingested_at"], apply_offset=True).alias(
            "ingested_at"
        ),
        transform(event["observations"], cast_observation).alias("observations"),
    )


def _get_rejection_reason(body: Column, event: Column) -> Column:
    def has_valid_key(observation: Column) -> Column:
        return _has_required_fields(
            observation, OBSERVATIONS.key
        ) & is_in_calendar_range(observation["time"])

    has_valid_header = _has_required_fields(
        event, _EVENT_FIELDS
    ) & is_in_calendar_range(event["ingested_at"])
    is_well_formed = has_valid_header & forall(event["observations"], has_valid_key)
    return (
        when(
            is_well_formed,
            when(has_invalid_reading(event["observations"]), OUT_OF_RANGE),
        )
        .when(is_object(body), BAD_SHAPE)
        .otherwise(UNDECODABLE)
    )


def _has_required_fields(record: Column, fields: tuple[str, ...]) -> Column:
    return array_min(array(*(record[name].isNotNull() for name in fields)))
