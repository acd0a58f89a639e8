"""Parsing of weather API responses into observations, model runs and predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    forall,
    get,
    lit,
    posexplode,
    rint,
    struct,
    timestamp_seconds,
    transform,
    when,
)

from vanecast.domain import BACKUP_SOURCE, BASELINE_VERSION, MEASURES, PRIMARY_SOURCE
from vanecast.functions.binding import bind_once
from vanecast.functions.json_text import parse_optional_object, parse_object
from vanecast.functions.times import HOUR, parse_iso_timestamp, seconds_between
from vanecast.functions.units import hourly_rain
from vanecast.operators.keyed import first_per_key
from vanecast.operators.reshape import with_column_evaluated_once
from vanecast.runtime import repartition_for_parallelism
from vanecast.schemas import API_PAYLOADS, PREDICTIONS
from vanecast.sources.tables import TableSpec

# Payload kinds. All except CURRENT contain parallel hourly arrays.
RECENT = "recent"
FORECAST = "forecast"
ARCHIVE = "archive"
MODEL = "model"
CURRENT = "current"
PAYLOAD_KINDS = (RECENT, FORECAST, ARCHIVE, MODEL, CURRENT)

# Maps each measure to its array field in an hourly response.
HOURLY_FIELD_MAPPING = {
    "temperature_c": "temperature_2m",
    "precipitation_mm": "precipitation",
    "wind_speed_ms": "windspeed_10m",
    "wind_direction_deg": "winddirection_10m",
    "humidity_pct": "relative_humidity_2m",
    "pressure_hpa": "surface_pressure",
    "cloud_cover_pct": "cloud_cover",
}
_HOURLY_ARRAY_FIELDS = ", ".join(
    f"{name}: array<double>" for name in HOURLY_FIELD_MAPPING.values()
)
HOURLY_SCHEMA = f"hourly: struct<time: array<string>, {_HOURLY_ARRAY_FIELDS}>"
CURRENT_SCHEMA = """
    dt: double,
    main: struct<temp: double, humidity: double, pressure: double>,
    wind: struct<speed: double, deg: double>,
    clouds: variant,
    rain: variant
"""

# Optional sections of a current-conditions response. Values that are not JSON objects are treated as missing.
CLOUDS_SCHEMA = "all: double"
RAIN_SCHEMA = "`1h`: double, `3h`: double"

# Epoch seconds of the years 1 through 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

BASELINE_HOURS = 6


def parse_payloads(payloads: DataFrame, *, keep_bodies: bool = False) -> DataFrame:
    """Parse each payload into an `entries` array of time and measure structs, deduplicating by `payload_id`.

    A malformed payload gets null `entries` instead of failing the job. Unless `keep_bodies` is set,
    only malformed payloads keep their body, which reduces shuffle size.
    """
    body = col("body")
    is_current = col("kind") == CURRENT
    response = struct(
        when(is_current, parse_object(body, CURRENT_SCHEMA)).alias("current"),
        when(~is_current, parse_object(body, HOURLY_SCHEMA)["hourly"]).alias("hourly"),
    )
    entries = when(
        is_current, _parse_current_entries(col("_answer.current"))
    ).otherwise(_parse_hourly_entries(col("_answer.hourly")))
    parsed = with_column_evaluated_once(
        with_column_evaluated_once(
            repartition_for_parallelism(payloads), "_answer", response
        ),
        "entries",
        entries,
    )
    is_valid = coalesce(
        forall("entries", lambda entry: entry["time"].isNotNull()), lit(False)
    )
    return (
        parsed.withColumn("entries", when(is_valid, col("entries")))
        .withColumn(
            "body", body if keep_bodies else when(col("entries").isNull(), body)
        )
        .select(*API_PAYLOADS.columns, "entries")
        .dropDuplicates(["payload_id"])
    )


def is_valid_payload() -> Column:
    """Return a predicate that matches successfully parsed payloads."""
    return col("entries").isNotNull()


def extract_observations(parsed: DataFrame) -> DataFrame:
    """Return one observation per entry, without deduplicating. CURRENT payloads map to the backup source."""
    return _explode_entries(parsed).withColumn(
        "source", when(col("kind") == CURRENT, BACKUP_SOURCE).otherwise(PRIMARY_SOURCE)
    )


def extract_forecasts(parsed: DataFrame) -> DataFrame:
    """Return one forecast per entry of a model response, using the first entry's time as `run_time`."""
    runs = parsed.withColumn("run_time", get("entries", 0)["time"])
    return (
        _explode_entries(runs)
        .withColumnsRenamed({"time": "valid_time", "source": "model"})
        .withColumn(
            "horizon_hours",
            rint(seconds_between("run_time", "valid_time") / HOUR).cast("int"),
        )
    )


def deduplicate_by_latest_fetch(entries: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep the most recently fetched entry per table key, breaking ties by highest payload ID, then position."""
    return first_per_key(
        entries, spec.key, [desc("fetched_at"), desc("payload_id"), desc("position")]
    )


def build_raw_predictions(forecasts: DataFrame) -> DataFrame:
    """Convert `extract_forecasts` output to predictions with version '<model>_raw', issued at fetch time."""
    return _to_predictions(
        forecasts.withColumn("model_version", concat("model", lit("_raw")))
    )


def build_baseline_predictions(
    parsed: DataFrame, hours: int = BASELINE_HOURS
) -> DataFrame:
    """Build the baseline nowcast from the first `hours` entries of the primary source's forecast."""
    entries = _explode_entries(parsed).filter(col("position") < hours)
    return _to_predictions(
        entries.withColumnRenamed("time", "valid_time").withColumns(
            {
                "horizon_hours": col("position") + 1,
                "model_version": lit(BASELINE_VERSION),
            }
        )
    )


def _to_predictions(entries: DataFrame) -> DataFrame:
    predictions = entries.withColumn("created_at", col("fetched_at"))
    return deduplicate_by_latest_fetch(predictions, PREDICTIONS)


def _explode_entries(parsed: DataFrame) -> DataFrame:
    metadata_columns = [
        name for name in parsed.columns if name not in ("body", "entries")
    ]
    exploded = parsed.select(
        *metadata_columns, posexplode("entries").alias("position", "_entry")
    )
    return exploded.select(*metadata_columns, "position", "_entry.*")


def _parse_hourly_entries(hourly: Column) -> Column:
    """Build one entry per element of the `time` array. Missing or shorter measure arrays yield nulls."""

    def build_entry(iso_time: Column, position: Column) -> Column:
        measures = (
            get(hourly[HOURLY_FIELD_MAPPING[name]], position).alias(name)
            for name in MEASURES
        )
        return struct(
            parse_iso_timestamp(iso_time, apply_offset=False).alias("time"), *measures
        )

    return transform(hourly["time"], build_entry)


def _parse_current_entries(response: Column) -> Column:
    optional_sections = struct(
        parse_optional_object(response["clouds"], CLOUDS_SCHEMA).alias("clouds"),
        parse_optional_object(response["rain"], RAIN_SCHEMA).alias("rain"),
    )
    return bind_once(
        optional_sections,
        lambda sections: _build_single_entry_array(
            response, sections["clouds"], sections["rain"]
        ),
    )


def _build_single_entry_array(response: Column, clouds: Column, rain: Column) -> Column:
    epoch_seconds = response["dt"]
    main = response["main"]
    wind = response["wind"]
    is_valid_timestamp = epoch_seconds.between(*_EPOCH_SECONDS_RANGE) & (
        epoch_seconds == rint(epoch_seconds)
    )
    entry = struct(
        timestamp_seconds(epoch_seconds.cast("bigint")).alias("time"),
        main["temp"].alias("temperature_c"),
        hourly_rain(rain["1h"], rain["3h"]).alias("precipitation_mm"),
        wind["speed"].alias("wind_speed_ms"),
        wind["deg"].alias("wind_direction_deg"),
        main["humidity"].alias("humidity_pct"),
        main["pressure"].alias("pressure_hpa"),
        clouds["all"].alias("cloud_cover_pct"),
    )
    has_sections = (
        main.isNotNull() & wind.isNotNull() & clouds.isNotNull() & rain.isNotNull()
    )
    return when(is_valid_timestamp & has_sections, array(entry))
