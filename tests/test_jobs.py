"""Test the warehouse state after batch jobs, including interrupted runs and reruns."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tests.support import (
    NOW,
    assert_same_rows,
    at,
    make_df,
    payload,
    reading,
    collect_rows,
    site,
    run_duckdb_query,
    collect_values,
)
from vanecast.jobs import features, ingest, messages, runbook
from vanecast.operators.features import compute_features
from vanecast.operators.observations import primary
from vanecast.plans import alerts, drills_sql, ingest_sql
from vanecast.plans.drills import PlannedStop, FailOnceCallback
from vanecast.plans.observations import current_features
from vanecast.schemas import API_PAYLOADS, FEATURES, OBSERVATION_COLUMNS
from vanecast.warehouse import Warehouse

TODAY = NOW.date()


@pytest.fixture
def tables(spark, awkward_tables) -> Warehouse:
    return Warehouse.copy_of(spark, awkward_tables)


def read_written_tables(warehouse: Warehouse) -> dict[str, list[dict]]:
    return {
        name: collect_rows(table.read())
        for name, table in warehouse.tables.items()
        if table.version
    }


def test_ingest_cycle_populates_every_layer(spark, tables, awkward_tables):
    report = collect_rows(ingest.run_cycle(tables))
    expected_observations = run_duckdb_query(
        awkward_tables, ingest_sql.OBSERVATION_UPSERT
    ).drop_columns("outcome")
    assert_same_rows(
        tables.observations.read().select(*OBSERVATION_COLUMNS), expected_observations
    )
    assert_same_rows(
        tables.predictions.added_after(0),
        run_duckdb_query(awkward_tables, ingest_sql.BASELINE_NOWCAST),
    )

    configured_ids = {row["location_id"] for row in report}
    expected_features = [
        row
        for row in collect_rows(current_features(spark, tables))
        if row["location_id"] in configured_ids
    ]
    assert_same_rows(tables.features.read(), expected_features)
    assert set(collect_values(tables.raw_payloads.read(), "kind")) == {
        "recent",
        "current",
    }
    assert (
        tables.quarantined_payloads.read().count()
        == sum(row["n_rejected"] for row in report)
        > 0
    )


@pytest.mark.parametrize("stop_in_cycle", [1, 4])
def test_catch_up_reruns_only_incomplete_cycles(tables, awkward_tables, stop_in_cycle):
    with pytest.raises(PlannedStop):
        ingest.catch_up(tables, FailOnceCallback(stop_in_cycle))
    assert (
        ingest.catch_up(tables)
        == [at(-24), at(-18), at(-12), at(-6)][stop_in_cycle - 1 :]
    )
    assert ingest.catch_up(tables) == []
    assert_same_rows(
        tables.features.read(),
        run_duckdb_query(awkward_tables, drills_sql.INGEST_RESUME_AFTER_STOP),
    )


def test_late_arriving_payload_triggers_cycle_reprocessing(spark, warehouse_with):
    def make_payload(
        payload_id: int, fetched_at: datetime, hour: int, temperature: float
    ) -> dict:
        return payload(
            payload_id,
            {"hourly": {"time": [at(hour)], "temperature_2m": [temperature]}},
            fetched_at=fetched_at,
        )

    payloads = [
        make_payload(1, at(-18), -20, 1),
        make_payload(2, at(-12), -19, 2),
        make_payload(3, at(-6), -19, 3),
    ]
    warehouse = warehouse_with(locations=[site("a")], api_payloads=payloads)
    ingest.catch_up(warehouse)
    warehouse.api_payloads.append(
        make_df(spark, API_PAYLOADS, [make_payload(4, at(-11), -20, 4)])
    )
    assert ingest.catch_up(warehouse) == [at(-12), at(-6)]
    assert collect_values(warehouse.observations.read(), "time", "temperature_c") == [
        (at(-20), 4.0),
        (at(-19), 3.0),
    ]


def test_repaired_features_match_full_rebuild(tables):
    features.rebuild_features(tables)
    ingest.repair_features(tables)
    expected_df = compute_features(primary(tables.observations.read())).select(
        *FEATURES.columns
    )
    assert_same_rows(tables.features.read(), expected_df)


def test_backfill_loads_full_days_and_counts_submitted_rows(warehouse_with):
    times = [
        "2024-10-19T23:00",
        "2024-10-20T00:00",
        "2024-10-21T23:00",
        "2024-10-21T23:00",
        "2024-10-22T00:00",
    ]
    archive_payload = payload(
        1, {"hourly": {"time": times, "temperature_2m": [1, 2, 3, 4, 5]}}, "archive"
    )
    warehouse = warehouse_with(
        locations=[site("a")],
        api_payloads=[archive_payload],
        observations=[reading(at(0))],
    )
    assert (
        ingest.backfill(
            warehouse, end=date(2024, 10, 21), start=date(2024, 10, 20)
        ).n_submitted
        == 3
    )
    assert collect_values(warehouse.observations.read(), "temperature_c") == [
        None,
        2.0,
        4.0,
    ]
    assert collect_values(warehouse.raw_payloads.read(), "body") == [
        archive_payload["body"]
    ]
    with pytest.raises(ValueError, match="after its end"):
        ingest.backfill(warehouse, end=date(2024, 10, 20), start=date(2024, 10, 21))


def test_exported_alerts_round_trip_and_are_published_once(spark, tables):
    messages.export_alerts(tables)
    exported_df = alerts.alert_topic_export(spark, tables)
    assert_same_rows(
        exported_df.drop("message_key", "body"),
        tables.alerts.read().withColumnRenamed("id", "alert_id"),
    )
    for row in collect_rows(exported_df):
        fields = json.loads(row.pop("body"))
        timestamps = {
            name: datetime.fromisoformat(fields[name])
            for name in ("triggered_at", "observation_time")
        }
        assert row.pop("message_key") == row["location_id"]
        assert fields | timestamps == row


def test_bootstrap_serves_new_forecasts_from_newly_selected_champions(
    spark, sample_tables
):
    warehouse = Warehouse.copy_of(spark, sample_tables)
    best_forecasts = collect_rows(runbook.bootstrap(warehouse, NOW))
    champions = collect_rows(
        warehouse.model_champions.read().filter("variable = 'temperature_c'")
    )
    assert any(row["evaluated_at"] == NOW for row in champions)
    champion_by_location = {
        row["location_id"]: row["model_version"] for row in champions
    }
    assert all(
        row["temperature_source"]
        in (None, champion_by_location.get(row["location_id"]))
        for row in best_forecasts
    )
    assert any(
        row["valid_time"] > at(24) and row["temperature_c"] is not None
        for row in best_forecasts
    )
    served_keys = {
        (row["location_id"], row["temperature_source"], row["valid_time"])
        for row in best_forecasts
    }
    new_predictions_df = warehouse.predictions.added_after(0).filter(
        col("created_at") == NOW
    )
    new_keys = collect_values(
        new_predictions_df, "location_id", "model_version", "valid_time"
    )
    expected_keys = {
        (location_id, version, time)
        for location_id, version, time in new_keys
        if champion_by_location.get(location_id) == version
    }
    assert (
        any(version == "ensemble" for _, version, _ in expected_keys)
        and expected_keys <= served_keys
    )
    issued_versions = set(
        collect_values(warehouse.predictions.added_after(0), "model_version")
    )
    assert {
        "gfs_raw",
        "gfs_corrected",
        "aifs_raw",
        "primary_baseline_v0",
        "ensemble",
    } <= issued_versions


def test_bootstrap_runs_on_warehouse_without_tables(spark, tmp_path):
    assert runbook.bootstrap(Warehouse(spark, str(tmp_path)), NOW).isEmpty()
