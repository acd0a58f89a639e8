"""Conversions from model and API units to station units. Nulls propagate unless otherwise noted."""

from pyspark.sql import Column
from pyspark.sql.functions import atan2, coalesce, degrees, lit, pmod, sqrt, when

ZERO_CELSIUS_IN_KELVIN = 273.15


def kelvin_to_celsius(kelvin: Column) -> Column:
    """Convert a temperature from kelvin to degrees Celsius."""
    return kelvin - ZERO_CELSIUS_IN_KELVIN


def pascal_to_hectopascal(pascal: Column) -> Column:
    """Convert a pressure from pascals to hectopascals."""
    return pascal / 100


def normalize_longitude(longitude: Column) -> Column:
    """Normalize a signed longitude to the 0..360 range used by global grids."""
    remainder = longitude % 360
    return when(remainder < 0, remainder + 360).otherwise(remainder)


def wind_speed(eastward: Column, northward: Column) -> Column:
    """Return the magnitude of the wind vector."""
    return sqrt(eastward * eastward + northward * northward)


def wind_direction(eastward: Column, northward: Column) -> Column:
    """Return the compass bearing the wind blows from, in [0, 360), or null if the wind speed is zero."""
    bearing = pmod(270 - degrees(atan2(northward, eastward)), lit(360.0))
    return when((eastward != 0) | (northward != 0), bearing)


def hourly_rain(last_hour: Column, last_three_hours: Column) -> Column:
    """Return hourly rainfall from the 1-hour or 3-hour total. Defaults to 0, as the API omits both when dry."""
    return coalesce(last_hour, last_three_hours / 3, lit(0.0))
