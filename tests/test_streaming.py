"""Test the streaming jobs with different micro-batch boundaries, across restarts, and chained together."""

import json
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    at,
    event_body,
    make_df,
    message,
    payload,
    prediction,
    reading,
    collect_rows,
    rule,
    site,
    run_duckdb_query,
    collect_values,
)
from vanecast.plans import streams, streams_sql
from vanecast.plans.base_sql import IS_CONFIGURED, PAYLOAD_CTES
from vanecast.plans.drills import FailOnceCallback, run_through_stop
from vanecast.schemas import (
    ALERTS,
    OBSERVATION_COLUMNS,
    OBSERVATIONS,
    PREDICTIONS,
    TOPIC_MESSAGES,
)
from vanecast.streaming.alerting import Alerter, EpisodeTracker
from vanecast.streaming.feed import EventDeduplicator, HourlyRollup
from vanecast.streaming.ingest import FeatureConsumer, ObservationConsumer
from vanecast.streaming.producer import EventProducer
from vanecast.streaming.replay import deliveries, replay
from vanecast.streaming.scoring import ForecastScorer, live_leaderboard
from vanecast.warehouse import Warehouse

FROST_RULE = rule("frost", "temperature_c", "lt", 0.0)

CONSUMER_OUTPUTS = {
    ObservationConsumer: (
        lambda tables: tables.observations.read().select(
            *OBSERVATION_COLUMNS, "message_id"
        ),
        streams_sql.STREAM_INGEST_OBSERVATIONS,
    ),
    FeatureConsumer: (
        lambda tables: tables.live_features.read(),
        streams_sql.STREAM_FEATURE_REFRESH,
    ),
    Alerter: (
        lambda tables: tables.alerts.added_after(0),
        streams_sql.STREAM_ALERTS_COOLDOWN,
    ),
    EpisodeTracker: (
        lambda tables: tables.alert_episodes.read(),
        streams_sql.STREAM_ALERT_EPISODES,
    ),
    EventDeduplicator: (
        lambda tables: tables.unique_events.read(),
        streams_sql.STREAM_DEDUP_EVENTS,
    ),
    HourlyRollup: (
        lambda tables: tables.hourly_rollup.read(),
        streams_sql.STREAM_HOURLY_ROLLUP,
    ),
    ForecastScorer: (live_leaderboard, streams_sql.STREAM_FORECAST_SCORING),
}


def make_frost_message(
    message_id: int, seconds: float, temperature: float = -1.0
) -> dict:
    return message(
        message_id,
        at(0, seconds),
        event_body(reading(at(0), temperature_c=temperature)),
    )


@pytest.mark.parametrize(
    "job_class", CONSUMER_OUTPUTS, ids=lambda job_class: job_class.name
)
def test_output_is_unaffected_by_batch_boundaries_and_retries(
    spark, awkward_tables, job_class
):
    tables = Warehouse.copy_of(spark, awkward_tables)
    batch_ids, fail_once = [], FailOnceCallback(3)

    def on_batch(report):
        batch_ids.append(report.batch_id)
        fail_once(report)

    for stream in deliveries(
        tables.alerts if job_class is EpisodeTracker else tables.topic_messages, count=5
    ):
        run_through_stop(job_class(tables, on_batch), stream)

    assert batch_ids == [0, 1, 2, 2, 3, 4]
    read_output, reference_sql = CONSUMER_OUTPUTS[job_class]
    assert_same_rows(
        read_output(tables), run_duckdb_query(awkward_tables, reference_sql)
    )


def test_consumer_quarantines_message_bodies_and_reports_batch_counts(
    spark, awkward_tables
):
    tables = Warehouse.copy_of(spark, awkward_tables)
    reports = []
    replay(tables.topic_messages, ObservationConsumer(tables, reports.append), count=2)

    from_clause = f"FROM ({streams_sql.EVENT_VALIDATION}) JOIN (SELECT DISTINCT * FROM topic_messages) USING (message_id)"
    rejected = run_duckdb_query(
        awkward_tables,
        f"SELECT message_id, status, body {from_clause} WHERE status <> 'accepted'",
    )
    assert_same_rows(
        tables.quarantined_messages.read().select("message_id", "status", "body"),
        rejected,
    )
    accepted = run_duckdb_query(
        awkward_tables,
        f"SELECT message_id, n_observations {from_clause} WHERE status = 'accepted'",
    )
    assert_same_rows(
        tables.consumed_events.read().select("message_id", "n_observations"), accepted
    )
    observation_counts = accepted["n_observations"].to_pylist()
    totals = {
        name: sum(report.counts[name] for report in reports)
        for name in reports[0].counts
    }
    assert totals == {
        "events": len(observation_counts),
        "observations": sum(observation_counts),
        "refused": rejected.num_rows,
    }


def test_backlog_validation_stores_accepted_events_with_observations(
    spark, awkward_tables
):
    tables = Warehouse.copy_of(spark, awkward_tables)
    accepted_df = streams.event_validation(spark, tables).filter("status = 'accepted'")
    stored_events = collect_values(
        tables.accepted_events.read(), "message_id", "size(observations)"
    )
    assert stored_events and stored_events == collect_values(
        accepted_df, "message_id", "n_observations"
    )


def test_upsert_keeps_latest_arrival_when_read_out_of_order(spark, warehouse_with):
    tables = warehouse_with(locations=[site("a")])
    for row in (make_frost_message(2, 60, -2.0), make_frost_message(1, 0, -1.0)):
        tables.observation_topic.publish(make_df(spark, TOPIC_MESSAGES, [row]))
        ObservationConsumer(tables).run(tables.observation_topic.stream())
    assert collect_values(
        tables.observations.read(), "temperature_c", "message_id"
    ) == [(-2.0, 2)]


def test_late_message_alerts_only_if_a_full_cooldown_before_next_alert(
    spark, warehouse_with
):
    tables = warehouse_with(locations=[site("a")], alert_rules=[FROST_RULE])
    for batch in (
        [make_frost_message(3, 1800)],
        [
            make_frost_message(2, 1790),
            make_frost_message(1, 1),
            make_frost_message(0, 0),
        ],
    ):
        tables.observation_topic.publish(make_df(spark, TOPIC_MESSAGES, batch))
        Alerter(tables).run(tables.observation_topic.stream())
    tables.observation_topic.publish(
        make_df(spark, TOPIC_MESSAGES, [make_frost_message(4, -10)])
    )
    Alerter(tables).run(tables.observation_topic.stream())
    assert collect_values(tables.alerts.read(), "triggered_at") == [at(0), at(0, 1800)]


def test_out_of_order_events_are_deduplicated_across_midnight(spark, warehouse_with):
    tables = warehouse_with(locations=[site("a")])
    for message_id, hours in [(2, -11), (1, -13)]:
        tables.observation_topic.publish(
            make_df(
                spark, TOPIC_MESSAGES, [message(message_id, at(hours), event_body())]
            )
        )
        EventDeduplicator(tables).run(tables.observation_topic.stream())
    assert collect_values(tables.unique_events.read(), "event_id", "message_id") == [
        ("e", 2)
    ]


def test_scorer_reads_predictions_incrementally_and_compacts_output(
    spark, warehouse_with, monkeypatch
):
    monkeypatch.setattr("vanecast.jobs.upkeep.WRITES_PER_COMPACTION", 2)
    tables = warehouse_with(
        locations=[site("a")],
        predictions=[prediction("v", -3, 0, 3, temperature_c=4.0)],
    )

    def publish_and_score(message_id: int, temperature: float | None) -> list[tuple]:
        tables.observation_topic.publish(
            make_df(
                spark, TOPIC_MESSAGES, [make_frost_message(message_id, 0, temperature)]
            )
        )
        ForecastScorer(tables).run(tables.observation_topic.stream())
        return collect_values(live_leaderboard(tables), "n", "bias")

    assert publish_and_score(1, 1.0) == [(1, 3.0)]
    new_predictions = [
        prediction("v", -2, 0, 2, temperature_c=2.5),
        prediction("v", -9, 0, 9, temperature_c=9.0),
    ]
    tables.predictions.append(make_df(spark, PREDICTIONS, new_predictions))
    monkeypatch.setattr(tables.predictions, "read", None)
    assert publish_and_score(2, 2.0) == [(1, 0.5)]
    assert tables.live_truth.fragmented_days() == []
    assert publish_and_score(3, None) == []


def test_json_body_with_trailing_content_is_quarantined_and_not_published(
    warehouse_with,
):
    # Intentionally malformed JSON.
    malformed_payloads = [
        payload(payload_id, '{"hourly":{"time":[]}}' + suffix)
        for payload_id, suffix in enumerate(['],"x":[1', "]} junk"])
    ]
    tables = warehouse_with(locations=[site("a")], api_payloads=malformed_payloads)
    EventProducer(tables).run(tables.api_payloads.stream())
    assert tables.observation_topic.read().isEmpty()
    assert (
        collect_values(tables.quarantined_payloads.read(), "reason")
        == ["unreadable"] * 2
    )


def test_live_features_reflect_batch_job_writes_between_micro_batches(
    spark, warehouse_with
):
    tables = warehouse_with(
        locations=[site("a")], observations=[reading(at(-100), temperature_c=5.0)]
    )
    consumer = FeatureConsumer(tables)
    for message_id, expected_lag in [(1, 5.0), (2, 7.0)]:
        tables.observation_topic.publish(
            make_df(spark, TOPIC_MESSAGES, [make_frost_message(message_id, message_id)])
        )
        consumer.run(tables.observation_topic.stream())
        assert collect_values(tables.live_features.read(), "temperature_c_lag_1") == [
            expected_lag
        ]
        assert collect_values(
            tables.features.read(), "time", "temperature_c_lag_1"
        ) == [(at(0), expected_lag)]
        tables.observations.upsert(
            make_df(spark, OBSERVATIONS, [reading(at(-50), temperature_c=7.0)])
        )


def test_cooldown_starts_at_last_fired_alert_across_batches(warehouse_with):
    existing_alert = {
        "id": "earlier",
        "triggered_at": at(0, -1000),
        "location_id": "a",
        "rule_id": "frost",
    }
    arrival_seconds = [0, 799.999999, 800, 800, 2599, 2600, 4399]
    messages = [
        make_frost_message(message_id, seconds, -1.0 - message_id)
        for message_id, seconds in enumerate(arrival_seconds)
    ]
    tables = warehouse_with(
        locations=[site("a")],
        alert_rules=[FROST_RULE],
        alerts=[existing_alert],
        topic_messages=messages,
    )
    replay(tables.topic_messages, Alerter(tables), count=2)
    fired_alerts = collect_values(
        tables.alerts.added_after(0), "triggered_at", "value", "severity"
    )
    assert fired_alerts == [
        (at(0, 800), -3.0, "warning"),
        (at(0, 2600), -6.0, "warning"),
    ]


def test_alert_is_delivered_exactly_once_after_failure_between_publish_and_append(
    warehouse_with, monkeypatch
):
    tables = warehouse_with(
        locations=[site("a")],
        alert_rules=[FROST_RULE],
        topic_messages=[make_frost_message(1, 0)],
    )

    def raise_storage_error(*_):
        raise OSError("storage is away")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is away"
    ):
        patch.setattr(tables.alerts, "append", raise_storage_error)
        Alerter(tables).run(tables.topic_messages.stream())
    Alerter(tables).run(tables.topic_messages.stream())
    published_ids = [
        json.loads(body)["alert_id"]
        for body in collect_values(tables.alert_topic.read(), "body")
    ]
    assert len(published_ids) == 1 and published_ids == collect_values(
        tables.alerts.read(), "id"
    )


def test_late_alert_merges_two_episodes_across_midnight(spark, warehouse_with):
    tables = warehouse_with()
    separate_episodes = [(at(-13), at(-13), 1), (at(-11), at(-11), 1)]
    merged_episodes = [(at(-13), at(-11), 3)]
    for hours, expected in [([-13, -11], separate_episodes), ([-12], merged_episodes)]:
        rows = [
            {
                "id": str(hour),
                "triggered_at": at(hour),
                "location_id": "a",
                "rule_id": "r",
            }
            for hour in hours
        ]
        tables.alerts.append(make_df(spark, ALERTS, rows))
        EpisodeTracker(tables).run(tables.alerts.stream())
        assert (
            collect_values(
                tables.alert_episodes.read(), "started_at", "ended_at", "n_alerts"
            )
            == expected
        )


PUBLISHED_POLLS_SQL = f"""
WITH {PAYLOAD_CTES}
SELECT payload_id, location_id, fetched_at, body,
       coalesce((SELECT list(e ORDER BY position) FROM entries e WHERE e.payload_id = p.payload_id), []) AS entries
FROM payloads p
WHERE kind = 'recent' AND readable AND {IS_CONFIGURED} AND payload_id NOT IN (
    SELECT payload_id FROM entries WHERE temperature_c NOT BETWEEN -80 AND 60 OR wind_speed_ms < 0)"""


@pytest.mark.parametrize("fixture", ["sample_tables", "awkward_tables", "empty_tables"])
def test_each_valid_poll_is_published_as_one_matching_event(spark, request, fixture):
    seed_dir = request.getfixturevalue(fixture)
    polls_by_id = {
        row["payload_id"]: row
        for row in collect_rows(run_duckdb_query(seed_dir, PUBLISHED_POLLS_SQL))
    }
    published = collect_rows(streams.publish_observation_events(spark, seed_dir))
    assert sorted(row["payload_id"] for row in published) == sorted(polls_by_id)
    assert len({row["event_id"] for row in published}) == len(polls_by_id)

    for row in published:
        poll, event = polls_by_id[row["payload_id"]], json.loads(row["body"])
        entries = [
            {name: entry[name] for name in OBSERVATION_COLUMNS}
            for entry in poll["entries"]
        ]
        assert [
            {**item, "time": datetime.fromisoformat(item["time"])}
            for item in event["observations"]
        ] == entries
        assert event["raw_payload"] == json.loads(poll["body"])
        assert row["message_key"] == event["location_id"] == poll["location_id"]
        assert (row["ingested_at"], row["n_observations"]) == (
            poll["fetched_at"],
            len(entries),
        )
        expected_summary = (
            (entries[0]["time"], entries[-1]["time"], entries[-1]["temperature_c"])
            if entries
            else (None,) * 3
        )
        assert (
            row["first_time"],
            row["last_time"],
            row["last_temperature_c"],
        ) == expected_summary


def test_producer_publishes_no_duplicates_after_checkpoint_loss(spark, awkward_tables):
    tables = Warehouse.copy_of(spark, awkward_tables)
    reports = []
    EventProducer(tables, reports.append).run(tables.api_payloads.stream())
    published = collect_rows(tables.observation_topic.read())
    assert reports[0].counts == {
        "events": len(published),
        "refused": tables.quarantined_payloads.read().count(),
    }
    assert set(collect_values(tables.quarantined_payloads.read(), "reason")) == {
        "unreadable",
        "out_of_range",
    }

    tables_without_checkpoint = Warehouse.copy_of(spark, awkward_tables)
    EventProducer(tables_without_checkpoint, topic=tables.observation_topic).run(
        tables_without_checkpoint.api_payloads.stream()
    )
    assert collect_rows(tables.observation_topic.read()) == published

    ObservationConsumer(tables).run(tables.observation_topic.stream())
    assert tables.consumed_events.read().count() == len(published)


def test_query_with_trigger_interval_stays_active(warehouse_with):
    tables = warehouse_with(
        locations=[site("a")], topic_messages=[make_frost_message(1, 0)]
    )
    query = ObservationConsumer(tables).start(
        tables.topic_messages.stream(), every_seconds=1
    )
    try:
        query.processAllAvailable()
        assert query.isActive and tables.observations.read().count() == 1
    finally:
        query.stop()
