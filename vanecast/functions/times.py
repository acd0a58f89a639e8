"""Timestamp arithmetic, UTC date parts and local time conversions.

Spark's built-in `hour`, `to_date` and `date_format` depend on the session time zone. These helpers use
epoch arithmetic instead, so results are the same regardless of the cluster's time zone.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    cos,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pi,
    pmod,
    regexp_extract,
    sin,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    try_reflect,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_EPOCH_NTZ_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Parquet predicate pushdown uses Java's legacy hybrid calendar, which omits the ten days before this date.
_GREGORIAN_START = date(1582, 10, 15)

# ISO 8601 with optional seconds, fraction and offset. Group 1 captures the date and time without the offset.
_ISO_TIMESTAMP_PATTERN = r"^(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
_MINUTE_TEXT_LENGTH = len("YYYY-MM-DDTHH:MM")

# IANA names that Spark accepts although java.time.ZoneId does not list them.
_SHORT_ZONE_NAMES = ("EST", "HST", "MST")


def timestamp_literal(time: datetime) -> Column:
    """Return `time` as a literal. `lit` alone uses Java's legacy calendar, which shifts or rejects early dates."""
    return timestamp_micros(lit((time - _EPOCH) // timedelta(microseconds=1)))


def is_in_calendar_range(time: Column) -> Column:
    """Return whether `time` is within years 1 through 9999, so that it maps to a valid day partition."""
    return time.between(
        *(
            timestamp_literal(bound.replace(tzinfo=UTC))
            for bound in (datetime.min, datetime.max)
        )
    )


def slot(time: Column | str, period_seconds: Column | int) -> Column:
    """Return the index of the fixed-length period containing `time`, counted from the epoch."""
    return floor(unix_seconds(time) / period_seconds)


def ceil_period_index(time: Column | str, period_seconds: int) -> Column:
    """Return the index of the first period that starts at or after `time`."""
    return slot(timestamp_micros(unix_micros(time) - 1), period_seconds) + 1


def period_index_to_timestamp(period_index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the period at `period_index`."""
    return timestamp_seconds(period_index * period_seconds)


def floor_time(time: Column | str, period_seconds: int) -> Column:
    """Truncate `time` to the start of its fixed-length period."""
    return period_index_to_timestamp(slot(time, period_seconds), period_seconds)


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to `time`."""
    return timestamp_micros(
        unix_micros(time) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of `time`."""
    return date_from_unix_date(slot(time, DAY).cast("int"))


def midnight(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(day, datetime.min.time(), UTC)


def in_time_range(time_col: str, start: datetime, end: datetime) -> Column:
    """Return whether `time_col` is between `start` and `end`, inclusive.

    Supports Parquet predicate pushdown unless `start` is before the Gregorian calendar cutover.
    """
    if start.date() < _GREGORIAN_START:
        return unix_micros(time_col).between(
            unix_micros(timestamp_literal(start)), unix_micros(timestamp_literal(end))
        )
    return col(time_col).between(timestamp_literal(start), timestamp_literal(end))


def is_on_days(time_col: str, days: Collection[date]) -> Column:
    """Return whether `time_col` falls on one of the UTC `days`. Adds a range filter for Parquet pushdown."""
    if not days:
        return lit(False)
    matches_day = slot(time_col, DAY).isin([(day - _EPOCH.date()).days for day in days])
    return (
        in_time_range(
            time_col,
            midnight(min(days)),
            datetime.combine(max(days), datetime.max.time(), UTC),
        )
        & matches_day
    )


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of `time`, from 0 to 23."""
    return pmod(slot(time, HOUR), lit(24)).cast("int")


def format_utc_timestamp(time: Column | str) -> Column:
    """Format `time` as 'YYYY-MM-DD HH:MM:SS' in UTC, truncated to whole seconds."""
    return timestamp_add("SECOND", unix_seconds(time), expr(_EPOCH_NTZ_SQL)).cast(
        "string"
    )


def encode_cyclical_hour(time: Column | str) -> dict[str, Column]:
    """Encode the UTC hour as sine and cosine features, so that models treat 23:00 and 00:00 as adjacent."""
    angle = 2 * pi() * utc_hour(time) / 24
    return {"hour_sin": sin(angle), "hour_cos": cos(angle)}


def parse_iso_timestamp(text: Column, *, apply_offset: bool) -> Column:
    """Parse an ISO 8601 string into a timestamp, returning null if it is malformed or not a valid date.

    Strings without an offset are treated as UTC. If `apply_offset` is false, any offset is ignored
    and the wall-clock time is also treated as UTC.
    """
    timestamp_ntz = regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    as_utc = timestamp_seconds(
        (timestamp_ntz - expr(_EPOCH_NTZ_SQL)).cast("decimal(18,6)")
    )
    if not apply_offset:
        return as_utc
    sign = substring(text, -len("+HH:MM"), 1)
    hours, minutes = (
        substring(text, -len(suffix), 2).try_cast("int") for suffix in ("HH:MM", "MM")
    )
    offset = hours * HOUR + minutes * MINUTE
    return add_seconds(
        as_utc, when(sign == "+", -offset).when(sign == "-", offset).otherwise(0)
    )


def timezone_or_utc(zone: Column) -> Column:
    """Return `zone` if it is a region-based time zone ID that Spark supports, otherwise 'UTC'."""
    is_valid_zone = try_reflect(lit("java.time.ZoneId"), lit("of"), zone).isNotNull()
    is_fixed_offset = zone.rlike(r"^(UTC?|GMT)?[+-]")
    return when(
        (is_valid_zone & ~is_fixed_offset) | zone.isin(*_SHORT_ZONE_NAMES), zone
    ).otherwise("UTC")


def local_date(time: Column | str, zone: Column) -> Column:
    """Return the local date of `time` in `zone`."""
    return utc_date(from_utc_timestamp(time, zone))


def local_hour(time: Column | str, zone: Column) -> Column:
    """Return the local hour of `time` in `zone`."""
    return utc_hour(from_utc_timestamp(time, zone))


def format_local_minute(time: Column | str, zone: Column) -> Column:
    """Format `time` as 'YYYY-MM-DD HH:MM' in `zone`."""
    return substring(
        format_utc_timestamp(from_utc_timestamp(time, zone)), 1, _MINUTE_TEXT_LENGTH
    )
