"""Tests for the stored feature audit: how many rows it scans and how it reports edge cases."""

import pytest

from tests.support import (
    at,
    make_df,
    reading,
    count_input_rows,
    site,
    stages_run,
    collect_values,
)
from vanecast.jobs.features import audit_stored_features
from vanecast.operators.feature_audit import audit_features
from vanecast.schemas import FEATURES, LOCATIONS, OBSERVATIONS

HOURS = 1000


def test_audit_merges_observation_upserts_only_once(spark, warehouse_with):
    history = [reading(at(-hour), humidity_pct=50.0) for hour in range(HOURS)]
    tables = warehouse_with(locations=[site("a")], observations=history)
    tables.features.upsert(
        make_df(spark, FEATURES, [reading(at(0), humidity_pct=50.0)])
    )
    tables.observations.upsert(
        make_df(spark, OBSERVATIONS, [reading(at(0), humidity_pct=60.0)])
    )
    with stages_run(spark) as single_read_stages:
        tables.observations.read().toArrow()
    with stages_run(spark) as audit_stages:
        actual = collect_values(
            audit_stored_features(tables),
            "newest_time",
            "n_stored",
            "n_outdated",
            "status",
        )
    assert actual == [(at(0), 1, 1, "outdated")]
    assert (
        count_input_rows(audit_stages)
        < count_input_rows(single_read_stages) + 1.1 * HOURS
    )


@pytest.mark.parametrize("busy_rows", [3, 10_000])
def test_audit_handles_null_duplicate_and_unmatched_rows(spark, monkeypatch, busy_rows):
    monkeypatch.setattr("vanecast.operators.series.BUSY_ROWS", busy_rows)
    # Location ID -> (observed hours, stored feature hours, expected audit result).
    cases = {
        "empty": ([], [], (None, None, 0, 0, "cold_start")),
        "first_hour_stored": ([0, 1, 2], [0, 2], (at(2), at(2), 2, 1, "current")),
        "never_observed": ([], [0], (at(0), None, 1, 1, "cold_start")),
        "null_time": ([None, 0], [None, 0], (at(0), at(0), 2, 2, "outdated")),
        "observed_twice": ([0, 0], [], (None, at(0), 0, 0, "missing")),
        "observed_twice_and_stored": ([0, 1, 1], [1], (at(1), at(1), 2, 0, "current")),
        "one_reading": ([0], [], (None, at(0), 0, 0, "cold_start")),
        "stalled": ([0, 1, 500], [1], (at(1), at(500), 1, 0, "behind")),
        "stored_ahead": ([0, 1], [1, 2], (at(2), at(1), 2, 1, "outdated")),
        "stored_twice": ([0], [0, 0], (at(0), at(0), 2, 2, "cold_start")),
    }

    def make_rows(location_id: str | None, hours: list[int | None]) -> list[dict]:
        return [
            reading(None if hour is None else at(hour), location_id, humidity_pct=50.0)
            for hour in hours
        ]

    observation_rows = [
        *make_rows(None, [0, 1]),
        reading(at(9), "one_reading", "backup"),
    ]
    feature_rows = make_rows(None, [1])
    for name, (observed_hours, stored_hours, _) in cases.items():
        observation_rows += make_rows(name, observed_hours)
        feature_rows += make_rows(name, stored_hours)
    locations_df = make_df(spark, LOCATIONS, list(map(site, cases)))
    audit_df = audit_features(
        make_df(spark, FEATURES, feature_rows),
        make_df(spark, OBSERVATIONS, observation_rows),
        locations_df,
    )
    actual = collect_values(
        audit_df,
        "location_id",
        "features_as_of",
        "newest_time",
        "n_stored",
        "n_outdated",
        "status",
    )
    assert actual == [(name, *expected) for name, (_, _, expected) in cases.items()]
