"""Deterministic identifiers that are stable across task retries and job reruns."""

from pyspark.sql import Column
from pyspark.sql.functions import array, regexp_replace, sha2, to_json


def stable_id(*parts: Column) -> Column:
    """Return a name-based UUID (version 8) derived from the SHA-256 hash of `parts`."""
    digest = sha2(to_json(array(*(part.cast("string") for part in parts))), 256)
    return regexp_replace(
        digest, r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )
