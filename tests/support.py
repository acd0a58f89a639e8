"""Helpers for building small test tables and comparing results."""

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from vanecast import schemas
from vanecast.plans.base import SNAPSHOT_TIME as NOW
from vanecast.sources.tables import TableSpec

INPUT_TABLES = (
    schemas.LOCATIONS,
    schemas.ALERT_RULES,
    schemas.API_PAYLOADS,
    schemas.TOPIC_MESSAGES,
    schemas.GRID_CELLS,
    schemas.GRID_FILES,
    schemas.OBSERVATIONS,
    schemas.NWP_FORECASTS,
    schemas.PREDICTIONS,
    schemas.MODEL_CHAMPIONS,
    schemas.MODEL_ARTIFACTS,
    schemas.ALERTS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def at(hours: float = 0, seconds: float = 0) -> datetime:
    """Return a timestamp offset from the plans' default `now`."""
    return NOW + timedelta(hours=hours, seconds=seconds)


def site(
    location_id: str,
    latitude: float = 0.0,
    longitude: float = 0.0,
    timezone: str | None = None,
) -> dict:
    return {
        "id": location_id,
        "name": "Mast",
        "latitude": latitude,
        "longitude": longitude,
        "timezone": timezone,
    }


def rule(
    rule_id: str,
    metric: str,
    operator: str,
    threshold: float,
    severity: str | None = None,
) -> dict:
    condition = {"metric": metric, "operator": operator, "threshold": threshold}
    return {
        "id": rule_id,
        **condition,
        "severity": severity,
        "message": f'Look out: "{rule_id}"\n\\ ü',
    }


def reading(
    time: datetime, location_id: str = "a", source: str = "primary", **measures
) -> dict:
    return {"time": time, "location_id": location_id, "source": source, **measures}


def prediction(
    version: str,
    issue_offset: float,
    valid_offset: float,
    horizon: int,
    location_id: str = "a",
    **values,
) -> dict:
    """Build a prediction log row. Both offsets are in hours from `now`."""
    times = {
        "created_at": at(issue_offset),
        "valid_time": at(valid_offset),
        "horizon_hours": horizon,
    }
    return {"location_id": location_id, "model_version": version, **times, **values}


def champion(variable: str, version: str, location_id: str = "a") -> dict:
    return {"location_id": location_id, "variable": variable, "model_version": version}


def event_body(
    *readings: dict, event_id: str = "e", location_id: str = "a", **fields
) -> str:
    header = {
        "event_id": event_id,
        "location_id": location_id,
        "source": "primary",
        "ingested_at": at(-1),
    }
    return json.dumps(
        {**header, "observations": readings, **fields}, default=datetime.isoformat
    )


def message(message_id: int, arrived_at: datetime, body: str | None) -> dict:
    return {
        "message_id": message_id,
        "message_key": "a",
        "arrived_at": arrived_at,
        "body": body,
    }


def payload(
    payload_id: int, body: dict | str | None, kind: str = "recent", **fields
) -> dict:
    text = (
        json.dumps(body, default=datetime.isoformat) if isinstance(body, dict) else body
    )
    metadata = {"source": "primary", "location_id": "a", "fetched_at": at(-1)}
    return {"payload_id": payload_id, "kind": kind, **metadata, "body": text, **fields}


def make_arrow_table(spec: TableSpec, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}),
    )


def make_df(spark: SparkSession, spec: TableSpec, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's full schema, filling columns missing from a row with null."""
    return spark.createDataFrame(make_arrow_table(spec, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table into `folder`, empty unless rows are given for it."""
    for spec in INPUT_TABLES:
        table = make_arrow_table(spec, tables.pop(spec.name, []))
        if spec is schemas.OBSERVATIONS:
            table = table.select(schemas.OBSERVATION_COLUMNS)
        pq.write_table(table, folder / f"{spec.name}.parquet")
    assert not tables, f"not input tables: {sorted(tables)}"
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view on each input table in `folder`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for spec in INPUT_TABLES:
        connection.read_parquet(f"{folder}/{spec.name}.parquet").create_view(spec.name)
    return connection


def run_duckdb_query(folder: str, query: str) -> pa.Table:
    with connect_duckdb(folder) as connection:
        return connection.sql(query).to_arrow_table()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of the stages run inside the block.

    Spark retains at most 1,000 stages. It evicts skipped stages first, regardless of age, and then the oldest.
    """
    context, stages = spark.sparkContext._jsc.sc(), []
    first_stage_id = context.dagScheduler().nextStageId()
    yield stages
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    assert len(stage_ids) < 800, "stages that ran may have been forgotten"
    for stage_id in stage_ids:
        try:
            stages.append(context.statusStore().lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                != "java.util.NoSuchElementException"
            ):
                raise


def count_shuffled_rows(stages: list) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)


def count_input_rows(stages: list) -> int:
    return sum(stage.inputRecords() for stage in stages)


def collect_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Collect rows as dicts with UTC timestamps, sorted in an engine-independent order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = result if isinstance(result, list) else result.to_pylist()
    return sorted(map(_normalize_value, rows), key=_sort_key)


def collect_values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column or SQL expression, or sorted tuples for several. Nulls sort first."""
    rows = [tuple(row.values()) for row in collect_rows(df.selectExpr(*columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows in any order, comparing doubles within `tolerance`."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def _normalize_value(value):
    if isinstance(value, dict):
        return {name: _normalize_value(item) for name, item in value.items()}
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_values = [
        str(value)
        for value in values
        if value is not None and not isinstance(value, float | list | dict)
    ]
    return exact_values, [
        round(value, 6) for value in values if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[name], expected[name], tolerance) for name in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
