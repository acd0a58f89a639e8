"""Predicates for validating reading ranges and checking alert thresholds."""

from pyspark.sql import Column
from pyspark.sql.functions import exists, when

# Valid range for air temperature readings, in degrees Celsius (inclusive).
MIN_TEMPERATURE_C = -80
MAX_TEMPERATURE_C = 60


def is_invalid_temperature(celsius: Column) -> Column:
    """Return whether a temperature is out of range. Nulls are treated as valid."""
    return celsius.isNotNull() & ~celsius.between(MIN_TEMPERATURE_C, MAX_TEMPERATURE_C)


def is_invalid_wind_speed(speed: Column) -> Column:
    """Return whether a wind speed is negative. Nulls are treated as valid."""
    return speed.isNotNull() & (speed < 0)


def has_invalid_reading(readings: Column | str) -> Column:
    """Return whether an array of readings contains an invalid temperature or wind speed."""
    return exists(
        readings,
        lambda reading: is_invalid_temperature(reading.temperature_c)
        | is_invalid_wind_speed(reading.wind_speed_ms),
    )


def breaches(value: Column, operator: Column, threshold: Column) -> Column:
    """Return whether `value` breaches `threshold` under `operator`. Unknown operators fall back to 'lte'."""
    return (
        when(operator == "gt", value > threshold)
        .when(operator == "gte", value >= threshold)
        .when(operator == "lt", value < threshold)
        .otherwise(value <= threshold)
    )


def is_upper_limit(operator: Column) -> Column:
    """Return whether a rule with this operator alerts on high values rather than low ones."""
    return operator.isin("gt", "gte")
