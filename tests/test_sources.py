"""Test payloads, events, grids, raw objects, topics and settings files with handwritten inputs."""

import json
from datetime import UTC, datetime

import pytest

from tests.support import (
    at,
    event_body,
    make_df,
    message,
    payload,
    reading,
    collect_rows,
    site,
    collect_values,
)
from vanecast.jobs import intake
from vanecast.schemas import API_PAYLOADS, GRID_CELLS, LOCATIONS, TOPIC_MESSAGES
from vanecast.sources import events, grid, object_tree, payloads, settings_files
from vanecast.sources.folders import Folder
from vanecast.sources.topics import KafkaTopic, from_kafka_records


def parse_payload_rows(spark, *rows: dict):
    return payloads.parse_payloads(make_df(spark, API_PAYLOADS, list(rows)))


def test_time_array_length_determines_row_count(spark):
    hourly = {
        "time": [at(0), at(1)],
        "temperature_2m": [1, 2, 3],
        "precipitation": [0.5],
        "windspeed_10m": None,
    }
    observations_df = payloads.extract_observations(
        parse_payload_rows(
            spark, payload(1, {"hourly": hourly}), payload(1, {"hourly": hourly})
        )
    )
    assert collect_values(
        observations_df,
        "time",
        "temperature_c",
        "precipitation_mm",
        "wind_speed_ms",
        "humidity_pct",
    ) == [
        (at(0), 1.0, 0.5, None, None),
        (at(1), 2.0, None, None, None),
    ]


def test_horizons_round_half_to_even(spark):
    response = {"hourly": {"time": [at(hours) for hours in (0, 0.5, 1.5, 2.5, -1.5)]}}
    forecasts_df = payloads.extract_forecasts(
        parse_payload_rows(spark, payload(1, response, "model"))
    )
    assert collect_values(forecasts_df, "position", "horizon_hours") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 2),
        (4, -2),
    ]


def test_malformed_payloads_are_quarantined_once_with_their_bodies(warehouse_with):
    # Synthetic API responses, intentionally malformed.
    invalid_payloads = [
        payload(1, None),
        payload(2, '{"hourly": {"time": ["2024-10-26T00:00"'),
        payload(3, {"error": True}),
        payload(4, {"hourly": {"time": [None]}}),
        payload(5, {"hourly": {"time": [], "cloud_cover": ["n/a"]}}),
        payload(6, {"dt": 1.5, "main": {}, "wind": {}}, "current"),
        payload(7, {"dt": 10**18, "main": {}, "wind": {}}, "current"),
        payload(8, {"dt": 1, "main": {}}, "current"),
    ]
    valid_payloads = [
        payload(9, {"hourly": {"time": []}}),
        payload(10, {"dt": 1, "main": {}, "wind": {}}, "current"),
    ]
    tables = warehouse_with(
        api_payloads=invalid_payloads + invalid_payloads + valid_payloads
    )
    for _ in range(2):
        intake.parse_and_quarantine_payloads(tables, tables.api_payloads.read())
    quarantined = collect_values(
        tables.quarantined_payloads.read(), "payload_id", "body", "reason"
    )
    assert quarantined == [
        (row["payload_id"], row["body"], "unreadable") for row in invalid_payloads
    ]


def test_validation_assigns_first_matching_status(spark):
    too_hot = reading(at(0), temperature_c=60.5)
    # Synthetic messages, most of them intentionally invalid.
    cases = [
        (event_body()[:-1], "undecodable"),
        (event_body() + event_body(), "undecodable"),
        (event_body(too_hot, event_id=5), "bad_shape"),
        (event_body(too_hot, reading("noon")), "bad_shape"),
        (event_body(reading(at(0), location_id=None)), "bad_shape"),
        (event_body(reading(at(0), pressure_hpa="1000")), "bad_shape"),
        (event_body(None), "bad_shape"),
        (event_body(observations=None), "bad_shape"),
        (event_body(reading(at(0)), too_hot, location_id="b"), "out_of_range"),
        (event_body(reading(at(0), wind_speed_ms=-0.1)), "out_of_range"),
        (event_body(location_id="A"), "unknown_location"),
        (
            event_body(reading(at(0), "b", temperature_c=-80), raw_payload=[1]),
            "accepted",
        ),
        (event_body(event_id=""), "accepted"),
    ]
    messages_df = make_df(
        spark,
        TOPIC_MESSAGES,
        [
            message(message_id, at(0), body)
            for message_id, (body, _) in enumerate(cases)
        ],
    )
    validated_df = events.validate_messages(
        events.decode_events(messages_df), make_df(spark, LOCATIONS, [site("a")])
    )
    assert [
        status for _, status in collect_values(validated_df, "message_id", "status")
    ] == [status for _, status in cases]


def test_latest_observation_tie_resolves_to_first_array_element(spark):
    observations = [
        reading(at(hour), temperature_c=value)
        for hour, value in [(0, 1), (2, 2), (1, 3), (2, 4)]
    ]
    messages = [
        message(1, at(0), event_body(*observations)),
        message(2, at(0), event_body()),
    ]
    decoded_df = events.decode_events(make_df(spark, TOPIC_MESSAGES, messages))
    latest_df = decoded_df.withColumn(
        "newest", events.get_latest_observation(decoded_df.observations)
    )
    assert collect_values(latest_df, "message_id", "newest.temperature_c") == [
        (1, 2.0),
        (2, None),
    ]


def test_nearest_cell_rounds_ties_up_without_longitude_wraparound(spark):
    locations = [
        site("tie", 10.125, 20.125),
        site("south", -10.125, -20.125),
        site("west", 0.1, -0.05),
    ]
    assert collect_values(
        grid.find_nearest_cells(make_df(spark, LOCATIONS, locations)),
        "location_id",
        "lat",
        "lon",
    ) == [
        ("south", -10.0, 340.0),
        ("tie", 10.25, 20.25),
        ("west", 0.0, 359.75),
    ]


@pytest.mark.parametrize(
    ("fetch_time", "run"), [(at(-1), at(-6)), (at(-1, -1), at(-12)), (at(4.99), at(-6))]
)
def test_model_run_is_expected_five_hours_after_start(fetch_time, run):
    assert grid.expected_run(fetch_time) == run


def test_late_model_run_falls_back_at_most_three_cycles(spark):
    cells = [
        {"run_time": at(-12), "horizon_hours": 1},
        {"run_time": at(-6), "horizon_hours": 2},
    ]
    selected_runs = grid.select_runs(
        make_df(spark, GRID_CELLS, cells), [at(-12), at(0), at(6), at(12)]
    )
    assert [run[1:] for run in selected_runs] == [
        (at(-12), 0, True),
        (at(-12), 2, True),
        (at(-12), 3, True),
        (at(-6), 3, False),
    ]


def test_raw_objects_are_ingested_once_and_read_by_source_location_and_day(
    warehouse_with,
):
    payload_rows = [
        payload(1, "first", fetched_at=at(0, 0.1)),
        payload(2, "same second", fetched_at=at(0, 0.2)),
        payload(3, "yesterday", fetched_at=at(-24)),
        payload(4, "other place", location_id="A"),
        payload(5, "other source", source="backup"),
        payload(6, "not kept", "forecast"),
    ]
    tables = warehouse_with(api_payloads=payload_rows * 2)
    for _ in range(2):
        intake.land_everything(tables)
    assert collect_values(tables.raw_payloads.table.read(), "payload_id") == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert collect_values(
        tables.raw_payloads.read("primary", "a", at(0).date()), "object_key", "body"
    ) == [("primary/a/year=2024/month=10/day=26/20241026T120000Z.json", "same second")]


def test_object_metadata_is_parsed_from_file_paths(spark, tmp_path):
    partition_dir = tmp_path / "gfs" / "Ä b%20" / "year=2024" / "month=10" / "day=26"
    partition_dir.mkdir(parents=True)
    (partition_dir / "20241026T120000Z.json").write_text(
        '{"note": "ü"}', encoding="utf-8"
    )
    (partition_dir / "20241026T120001Z.grib2").write_bytes(b"\x00\xff")
    (partition_dir / "notes.txt").write_text("not an object")
    payloads_df = object_tree.read_payload_files(spark, str(tmp_path), "gfs", "model")
    assert collect_values(
        payloads_df, "source", "location_id", "fetched_at", "body"
    ) == [("gfs", "Ä b%20", at(0), '{"note": "ü"}')]
    binary_files_df = object_tree.read_binary_files(spark, str(tmp_path), "gfs")
    assert collect_values(binary_files_df, "fetched_at", "ext", "content") == [
        (at(0, 1), "grib2", b"\x00\xff")
    ]


def test_kafka_records_convert_to_messages_ordered_by_partition_and_offset(spark):
    sent_at = datetime(2024, 10, 26, tzinfo=UTC)
    records = [
        ("ä".encode(), b"{}", partition, offset, sent_at)
        for partition, offset in [(0, 5), (0, 6), (1, 5)]
    ]
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    messages_df = from_kafka_records(spark.createDataFrame(records, schema))
    assert collect_values(messages_df, "message_id") == [5, 6, 2**47 + 5]
    assert set(collect_values(messages_df, "message_key", "arrived_at", "body")) == {
        ("ä", sent_at, "{}")
    }


def test_kafka_publish_is_idempotent(spark, tmp_path):
    sent_records = []

    class RecordingTopic(KafkaTopic):
        def send(self, records):
            sent_records.extend(collect_values(records, "key", "value"))

    topic = RecordingTopic("broker:9092", "events", Folder(spark, str(tmp_path)))
    topic.publish(make_df(spark, TOPIC_MESSAGES, [message(1, at(0), "one")]))
    topic.publish(
        make_df(
            spark, TOPIC_MESSAGES, [message(1, at(0), "one"), message(2, at(0), "two")]
        )
    )
    assert sent_records == [("a", "one"), ("a", "two")]
    assert (
        topic.read_options["startingOffsets"] == "earliest"
        and topic.write_options["kafka.acks"] == "all"
    )


def test_reads_locations_and_rules_from_settings_file(spark, tmp_path):
    path = tmp_path / "settings.yaml"
    path.write_text(
        "locations:\n  - {id: 7, name: Höhe, latitude: 50, longitude: -3.5}\n",
        encoding="utf-8",
    )
    assert collect_rows(settings_files.read_locations(spark, str(path))) == [
        {
            "id": "7",
            "name": "Höhe",
            "latitude": 50.0,
            "longitude": -3.5,
            "timezone": None,
        }
    ]
    assert settings_files.read_rules(spark, str(path)).isEmpty()


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"operator": "near"}, "operators"),
        ({"threshold": None}, "lacks"),
        ({}, "twice"),
    ],
)
def test_invalid_rules_are_rejected(spark, tmp_path, changes, complaint):
    rule = {
        "id": "r",
        "metric": "temperature_c",
        "operator": "lt",
        "threshold": 0,
        "message": "cold",
    }
    path = tmp_path / "rules.json"
    path.write_text(json.dumps({"rules": [rule, rule | changes]}))
    with pytest.raises(ValueError, match=complaint):
        settings_files.read_rules(spark, str(path))
