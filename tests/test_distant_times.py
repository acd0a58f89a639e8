"""Tests that extreme timestamps, such as the zero value many clients send, do not fail any job."""

import pytest

from tests.support import (
    at,
    event_body,
    message,
    payload,
    reading,
    site,
    collect_values,
)
from vanecast.plans import forecasting, ingest, streams

# Synthetic values: the minimum and maximum supported hours, and two where the Julian and Gregorian calendars differ.
HOURS = ["0001-01-01T00", "1500-03-01T05", "1582-10-10T05", "9999-12-31T23"]


@pytest.fixture
def tables(warehouse_with):
    def make_event(message_id: int, times: list[str], ingested_at: str) -> dict:
        body = event_body(
            *map(reading, times), event_id=str(message_id), ingested_at=ingested_at
        )
        return message(message_id, at(0, message_id), body)

    extreme_events = [
        make_event(i, [f"{hour}:0{i}" for hour in HOURS], f"{HOURS[i]}:00")
        for i in range(4)
    ]
    out_of_range_events = [
        make_event(4, ["0001-01-01T00:00+01:00"], "2024-10-26T11:00"),
        make_event(5, [], "9999-12-31T23:00-01:00"),
    ]
    response = {
        "hourly": {
            "time": [f"{hour}:00" for hour in HOURS],
            "temperature_2m": [1, 2, 3, 4],
        }
    }
    payloads = [payload(1, response), payload(2, response, "model")]
    return warehouse_with(
        locations=[site("a")],
        topic_messages=extreme_events + out_of_range_events,
        api_payloads=payloads,
    )


def test_consumer_keeps_extreme_timestamps_and_quarantines_out_of_range(spark, tables):
    assert streams.stream_feature_refresh(spark, tables).count() == 1
    assert tables.observations.read().count() == 4 * len(HOURS)
    assert collect_values(
        tables.quarantined_messages.read(), "message_id", "status"
    ) == [(4, "bad_shape"), (5, "bad_shape")]


def test_rollup_counts_extreme_timestamps_in_separate_hourly_windows(spark, tables):
    assert collect_values(streams.stream_hourly_rollup(spark, tables), "n_events") == [
        1
    ] * len(HOURS)


def test_second_load_matches_existing_rows_with_extreme_timestamps(spark, tables):
    assert collect_values(
        ingest.feature_repair(spark, tables), "temperature_c_lag_1"
    ) == [1.0, 2.0, 3.0]
    assert collect_values(ingest.observation_upsert(spark, tables), "outcome") == [
        "same"
    ] * len(HOURS)
    for outcome in ("inserted", "replaced"):
        assert collect_values(
            forecasting.forecast_upsert(spark, tables), "outcome"
        ) == [outcome] * len(HOURS)
