"""Strict JSON parsing and lossless JSON serialization built on `from_json` and `to_json`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    sha2,
    to_json,
    when,
)

from vanecast.functions.binding import bind_once

_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}
_SENTINEL_FIELD = "_seal"


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse `text` into a struct, or return null unless it is a single JSON object matching `fields_ddl`."""
    # dropFields reads each remaining field separately, so without bind_once Spark would reparse the text per field.
    return bind_once(
        _parse_with_sentinels(text, f"{fields_ddl}, {_SENTINEL_FIELD}: string"),
        lambda parsed: parsed.dropFields(_SENTINEL_FIELD),
    )


def is_object(text: Column) -> Column:
    """Return whether `text` is a single complete JSON object, regardless of its fields."""
    return _parse_with_sentinels(text, f"{_SENTINEL_FIELD}: string").isNotNull()


def parse_optional_object(variant: Column, fields_ddl: str) -> Column:
    """Parse a variant with `parse_object`, treating any non-object value as an empty object."""

    def parse(text: Column) -> Column:
        return parse_object(
            when(text.startswith("{"), text).otherwise("{}"), fields_ddl
        )

    return bind_once(to_json(variant), parse)


def string_value(variant: Column) -> Column:
    """Return the value of a JSON string, or null for other types, which a string field would coerce to text."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def to_json_text(value: Column) -> Column:
    """Serialize `value` to JSON with explicit nulls and microsecond-precision UTC timestamps."""
    return to_json(value, _WRITE_OPTIONS)


def with_raw_field(json_object: Column, name: str, raw_json: Column) -> Column:
    """Append the field `name` to a non-empty JSON object, inserting `raw_json` verbatim as its value."""
    object_prefix = regexp_replace(json_object, r"\}\z", "")
    return concat(object_prefix, lit(f',"{name}":'), raw_json, lit("}"))


def _parse_with_sentinels(text: Column, fields_ddl: str) -> Column:
    """Parse `text` as exactly one JSON object, returning null on trailing content or a type mismatch.

    `from_json` alone stops after the first object and turns mistyped fields into nulls. To detect this, the
    text is wrapped in an array between two sentinel objects containing its hash. An input cannot contain its
    own hash, so one that closes the array early or adds elements cannot leave exactly one value between the
    sentinels. Type mismatches are detected through the corrupt record column.
    """

    def parse(digest: Column) -> Column:
        sentinel = concat(lit(f'{{"{_SENTINEL_FIELD}":"'), digest, lit('"}'))
        envelope = from_json(
            concat(
                lit('{"values":['),
                sentinel,
                lit(","),
                text,
                lit(","),
                sentinel,
                lit("]}"),
            ),
            f"values array<struct<{fields_ddl}>>, corrupt string",
            _READ_OPTIONS,
        )

        def is_valid(parsed: Column) -> Column:
            first_matches, last_matches = (
                get(parsed["values"], index)[_SENTINEL_FIELD] == digest
                for index in (0, 2)
            )
            return first_matches & last_matches & parsed["corrupt"].isNull()

        return get(get(F.filter(array(envelope), is_valid), 0)["values"], 1)

    return bind_once(sha2(text, 256), parse)
