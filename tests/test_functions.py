"""Test column functions against hand-computed values."""

import json
import uuid
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array, lit, struct

from tests.support import collect_rows
from vanecast.functions import limits, numeric, times, units
from vanecast.functions.identifiers import stable_id
from vanecast.functions.json_text import (
    is_object,
    to_json_text,
    parse_object,
    with_raw_field,
)


@pytest.fixture
def evaluate(spark):
    return lambda column: collect_rows(spark.range(1).select(column.alias("value")))[0][
        "value"
    ]


def number(value):
    return lit(value).cast("double")


def text(value):
    return lit(value).cast("string")


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


@pytest.mark.parametrize(
    ("east", "north", "speed", "direction"),
    [
        (0, -2, 2, 0),
        (-2, 0, 2, 90),
        (0, 2, 2, 180),
        (2, 0, 2, 270),
        (3, 4, 5, 216.86989764584402),
        (0, 0, 0, None),
        (None, 2, None, None),
    ],
)
def test_wind_speed_and_direction(evaluate, east, north, speed, direction):
    assert evaluate(units.wind_speed(number(east), number(north))) == speed
    assert evaluate(units.wind_direction(number(east), number(north))) == pytest.approx(
        direction
    )


@pytest.mark.parametrize(
    ("signed", "east"), [(27.5, 27.5), (-0.25, 359.75), (-180, 180), (360, 0), (0, 0)]
)
def test_normalize_longitude(evaluate, signed, east):
    assert evaluate(units.normalize_longitude(number(signed))) == east


@pytest.mark.parametrize(
    ("one", "three", "hourly"),
    [(0, 9, 0), (None, 9, 3), (None, None, 0), (1.5, None, 1.5)],
)
def test_hourly_rain(evaluate, one, three, hourly):
    assert evaluate(units.hourly_rain(number(one), number(three))) == hourly


@pytest.mark.parametrize(
    ("written", "with_offset", "without_offset"),
    [
        (
            "2024-10-06T02:15",
            utc_datetime(2024, 10, 6, 2, 15),
            utc_datetime(2024, 10, 6, 2, 15),
        ),
        (
            "2024-10-06T02:15:07.1234567Z",
            utc_datetime(2024, 10, 6, 2, 15, 7, 123456),
            utc_datetime(2024, 10, 6, 2, 15, 7, 123456),
        ),
        (
            "2024-02-29T00:00+05:45",
            utc_datetime(2024, 2, 28, 18, 15),
            utc_datetime(2024, 2, 29),
        ),
        (
            "1969-12-31T23:59:59.5+23:59",
            utc_datetime(1969, 12, 31, 0, 0, 59, 500000),
            utc_datetime(1969, 12, 31, 23, 59, 59, 500000),
        ),
        (
            "2024-02-29T23:00:00.5-03:30",
            utc_datetime(2024, 3, 1, 2, 30, 0, 500000),
            utc_datetime(2024, 2, 29, 23, 0, 0, 500000),
        ),
    ],
)
def test_parse_iso_timestamp(evaluate, written, with_offset, without_offset):
    assert (
        evaluate(times.parse_iso_timestamp(text(written), apply_offset=True))
        == with_offset
    )
    assert (
        evaluate(times.parse_iso_timestamp(text(written), apply_offset=False))
        == without_offset
    )


@pytest.mark.parametrize(
    "written",
    [
        None,
        "",
        "2024-10-06",
        "2024-10-06 02:15",
        "2023-02-29T00:00",
        "2024-10-06T24:00",
        "2024-10-06T02:15:60",
        "2024-10-06T02:15+0300",
        "2024-10-06T02:15\n",
        " 2024-10-06T02:15",
    ],
)
def test_parse_iso_timestamp_returns_null_for_invalid_input(evaluate, written):
    assert evaluate(times.parse_iso_timestamp(text(written), apply_offset=True)) is None


def test_utc_functions_ignore_session_timezone(evaluate):
    """This wall-clock time falls in a daylight saving gap in the session time zone."""
    timestamp = lit(utc_datetime(2024, 10, 6, 2, 15, 7, 999999))
    assert evaluate(times.format_utc_timestamp(timestamp)) == "2024-10-06 02:15:07"
    assert evaluate(times.utc_hour(timestamp)) == 2
    assert evaluate(
        times.utc_date(lit(utc_datetime(1969, 12, 31, 23, 59, 59, 500000)))
    ) == date(1969, 12, 31)


@pytest.mark.parametrize(
    ("zone", "hour", "shown"),
    [
        ("Europe/Paris", 0, "2024-10-27 02:00"),
        ("Europe/Paris", 1, "2024-10-27 02:00"),
        ("Asia/Kathmandu", 0, "2024-10-27 05:45"),
        ("Etc/GMT+3", 0, "2024-10-26 21:00"),
        ("EST", 0, "2024-10-26 19:00"),
        ("europe/paris", 0, "2024-10-27 00:00"),
        ("+03:00", 0, "2024-10-27 00:00"),
        ("", 0, "2024-10-27 00:00"),
        (None, 0, "2024-10-27 00:00"),
    ],
)
def test_format_local_minute_with_utc_fallback(evaluate, zone, hour, shown):
    assert (
        evaluate(
            times.format_local_minute(
                lit(utc_datetime(2024, 10, 27, hour)), times.timezone_or_utc(text(zone))
            )
        )
        == shown
    )


@pytest.mark.parametrize(
    ("value", "shown"),
    [(0.12349999999999, 0.124), (-0.1235, -0.124), (0.123499, 0.123)],
)
def test_rounds_half_away_from_zero_despite_float_error(evaluate, value, shown):
    assert evaluate(numeric.stable_round(number(value), 3)) == shown


@pytest.mark.parametrize(
    ("variable", "value", "bounded"),
    [
        ("wind_speed_ms", -1, 0),
        ("precipitation_mm", None, None),
        ("temperature_c", -1, -1),
    ],
)
def test_clamp_to_physical_bounds(evaluate, variable, value, bounded):
    assert (
        evaluate(numeric.clamp_to_physical_bounds(variable, number(value))) == bounded
    )


@pytest.mark.parametrize(
    ("operator", "outcomes"),
    [
        ("gt", [False, False, True, None]),
        ("gte", [False, True, True, None]),
        ("lt", [True, False, False, None]),
        ("lte", [True, True, False, None]),
        ("near", [True, True, False, None]),
    ],
)
def test_threshold_operators(evaluate, operator, outcomes):
    conditions = (
        limits.breaches(number(value), text(operator), number(2))
        for value in (1, 2, 3, None)
    )
    assert evaluate(array(*conditions)) == outcomes


def test_valid_temperature_range_is_inclusive(evaluate):
    conditions = (
        limits.is_invalid_temperature(number(value))
        for value in (-80.1, -80, 60, 60.1, None)
    )
    assert evaluate(array(*conditions)) == [True, False, False, True, False]


# These inputs are intentionally invalid.
@pytest.mark.parametrize(
    "written",
    [
        None,
        "",
        "null",
        "1",
        "[]",
        '[{"x":1}]',
        '{"x":1',
        '{"x":1} x',
        '{"x":1}]}',
        "{},{}",
        "{'x':1}",
    ],
)
def test_rejects_input_that_is_not_a_single_json_object(evaluate, written):
    assert evaluate(is_object(text(written))) is False
    assert evaluate(parse_object(text(written), "x: double")) is None


# These suffixes are crafted to escape any array or object that wraps the input during parsing.
@pytest.mark.parametrize(
    "ending",
    [
        '],"x":[1',
        '],"closed":true} junk',
        '],"values":[{},{"x":2}',
        ',{"_seal":""}]} junk',
        ',{"y":"',
        ",null",
    ],
)
def test_rejects_json_injection_into_envelope(evaluate, ending):
    json_col = text('{"x":1}' + ending)
    assert evaluate(
        struct(
            is_object(json_col).alias("whole"),
            parse_object(json_col, "x: double").alias("read"),
        )
    ) == {
        "whole": False,
        "read": None,
    }


@pytest.mark.parametrize(
    "written", ['{"x":"1"}', '{"x":"NaN"}', '{"x":true}', '{"x":[1]}']
)
def test_parse_object_returns_null_on_field_type_mismatch(evaluate, written):
    assert evaluate(is_object(text(written))) is True
    assert evaluate(parse_object(text(written), "x: double")) is None


def test_parse_object_ignores_extra_fields_and_whitespace(evaluate):
    assert evaluate(
        parse_object(text(' {"y": {"x": "]"}, "x": 1}\n'), "x: double, z: int")
    ) == {"x": 1.0, "z": None}


def test_json_serialization_preserves_microseconds_nulls_and_raw_fields(evaluate):
    record = to_json_text(
        struct(
            lit(utc_datetime(2024, 10, 6, 2, 15, 0, 1)).alias("t"),
            number(None).alias("n"),
        )
    )
    serialized = evaluate(with_raw_field(record, "raw", text('{"a": "$1}"}')))
    assert json.loads(serialized) == {
        "t": "2024-10-06T02:15:00.000001Z",
        "n": None,
        "raw": {"a": "$1}"},
    }


def test_stable_id_is_a_deterministic_uuid_that_respects_part_boundaries(evaluate):
    first_id, repeated_id, other_id = (
        evaluate(stable_id(text(a), text(b)))
        for a, b in [("a", "bc"), ("a", "bc"), ("ab", "c")]
    )
    assert first_id == repeated_id != other_id
    assert uuid.UUID(first_id).version == 8
