"""Readers for location and alert rule settings in YAML or JSON.

These files are meant to be small enough to edit by hand. Load larger sets of locations directly into
the `locations` table.
"""

import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from vanecast.schemas import ALERT_RULES, LOCATIONS
from vanecast.sources.tables import TableSpec

OPERATORS = ("gt", "gte", "lt", "lte")


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """Read the `locations` section of a settings file using the locations table schema."""
    return _entries_to_dataframe(
        spark, LOCATIONS, _read_yaml_section(path, "locations"), optional="timezone"
    )


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read the `rules` section of a settings file using the alert rules table schema."""
    rules = _read_yaml_section(path, "rules")
    if invalid_rule_ids := [
        rule.get("id") for rule in rules if rule.get("operator") not in OPERATORS
    ]:
        raise ValueError(
            f"the rules {invalid_rule_ids} need one of the operators {OPERATORS}"
        )
    return _entries_to_dataframe(spark, ALERT_RULES, rules, optional="severity")


def _read_yaml_section(path: str, section: str) -> list[dict]:
    text = Path(path).read_text(encoding="utf-8")
    if path.endswith(".json"):
        return json.loads(text).get(section) or []
    try:
        import yaml
    except ImportError as exc:
        raise ImportError(
            f"reading {path} needs PyYAML; install it or give the settings as JSON"
        ) from exc
    return (yaml.safe_load(text) or {}).get(section) or []


def _entries_to_dataframe(
    spark: SparkSession, spec: TableSpec, entries: list[dict], optional: str
) -> DataFrame:
    def parse_field(entry: dict, name: str, dtype: str) -> float | str | None:
        if entry.get(name) is None:
            if name == optional:
                return None
            raise ValueError(f"an entry for {spec.name} lacks {name!r}: {entry}")
        return float(entry[name]) if dtype == "double" else str(entry[name])

    rows = [
        tuple(parse_field(entry, *column) for column in spec.columns.items())
        for entry in entries
    ]
    if len({row[0] for row in rows}) < len(rows):
        raise ValueError(f"an id is listed twice in {spec.name}")
    return spark.createDataFrame(rows, spec.schema)
