"""Test that jobs running after a backfill do not repeatedly merge its upserts."""

import pytest

from tests.support import (
    NOW,
    at,
    make_df,
    payload,
    reading,
    count_shuffled_rows,
    site,
    stages_run,
    collect_values,
)
from vanecast.jobs import runbook
from vanecast.schemas import NWP_FORECASTS, TREE_GATES


def run(run_hour: int, temperature: float = 1.0) -> list[dict]:
    base_row = {
        "location_id": "a",
        "model": "gfs",
        "run_time": at(run_hour),
        "temperature_c": temperature,
    }
    return [
        {**base_row, "valid_time": at(run_hour + horizon), "horizon_hours": horizon}
        for horizon in range(1, 11)
    ]


def test_stored_keys_are_read_without_shuffle(spark, warehouse_with):
    table = warehouse_with(nwp_forecasts=run(-72) + run(-48) + run(-24)).nwp_forecasts
    table.replace_days([at(-48).date()], make_df(spark, NWP_FORECASTS, run(-47)))
    table.upsert(make_df(spark, NWP_FORECASTS, run(-24) + run(0)))
    with stages_run(spark) as stages:
        keys = collect_values(table.stored_keys(), *NWP_FORECASTS.key)
    assert sorted(set(keys)) == collect_values(table.read(), *NWP_FORECASTS.key)
    assert count_shuffled_rows(stages) == 0


def test_bootstrap_trains_on_compacted_history(warehouse_with):
    archive_payload = payload(
        1,
        {"hourly": {"time": ["2024-10-21T12:00"], "temperature_2m": [7.0]}},
        "archive",
    )
    existing_rows = [
        reading(at(-120), temperature_c=1.0),
        reading(at(-119), temperature_c=2.0),
    ]
    tables = warehouse_with(
        locations=[site("a")],
        api_payloads=[archive_payload],
        observations=existing_rows,
    )
    runbook.bootstrap(tables, NOW)
    assert collect_values(tables.observations.read(), "temperature_c") == [2.0, 7.0]
    assert tables.observations.fragmented_days() == []


@pytest.fixture
def revised_history(spark, warehouse_with):
    """Build a warehouse of 3,000 forecasts, with one run per day (including the latest) updated to 5 degrees."""
    history = [row for run_hour in range(-300, 0) for row in run(run_hour)]
    tables = warehouse_with(locations=[site("a")], nwp_forecasts=history)
    updates = [row for run_hour in range(-1, -300, -24) for row in run(run_hour, 5.0)]
    tables.nwp_forecasts.upsert(make_df(spark, NWP_FORECASTS, updates))
    return tables
