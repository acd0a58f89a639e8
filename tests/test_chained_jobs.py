"""Tests for jobs run in sequence against a persistent warehouse, including reruns."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    NOW,
    assert_same_rows,
    at,
    event_body,
    make_df,
    message,
    payload,
    reading,
    collect_rows,
    site,
    run_duckdb_query,
    collect_values,
)
from vanecast.jobs import features, ingest, schedule
from vanecast.jobs.intake import new_payloads
from vanecast.operators.features import compute_latest_features
from vanecast.plans import forecasting_sql, ingest_sql
from vanecast.plans.training import scheduled_day_replay
from vanecast.schemas import API_PAYLOADS, OBSERVATIONS, PREDICTIONS
from vanecast.streaming.ingest import ObservationConsumer
from vanecast.warehouse import Warehouse


def make_poll(payload_id: int, hour: int, value: float, **fields) -> dict:
    return payload(
        payload_id,
        {"hourly": {"time": [at(hour)], "temperature_2m": [value]}},
        **fields,
    )


def count_reported_predictions(tables: Warehouse, job: str) -> int:
    reports = tables.folder / "reports" / job
    return sum(
        pq.read_table((reports / reports.names()[-1]).path)["n_predictions"].to_pylist()
    )


def test_ingest_preserves_streamed_revision_and_loads_late_payload(
    spark, warehouse_with
):
    revision = message(7, at(0), event_body(reading(at(-2), temperature_c=9.0)))
    tables = warehouse_with(
        locations=[site("a")],
        api_payloads=[make_poll(1, -2, 1.0)],
        topic_messages=[revision],
    )
    assert collect_values(ingest.run_cycle(tables), "n_submitted") == [1]
    ObservationConsumer(tables).run(tables.topic_messages.stream())
    tables.api_payloads.append(
        make_df(spark, API_PAYLOADS, [make_poll(2, -90, 2.0, fetched_at=at(-80))])
    )

    for n_submitted in (1, 0):
        assert collect_values(ingest.run_cycle(tables), "n_submitted") == [n_submitted]
        assert collect_values(
            tables.observations.read(), "temperature_c", "message_id"
        ) == [(2.0, None), (9.0, 7)]


def test_each_payload_is_consumed_once_across_time_bounds_and_failures(
    spark, warehouse_with
):
    tables = warehouse_with(
        locations=[site("a")],
        api_payloads=[make_poll(n, 0, 0, fetched_at=at(n)) for n in (1, 2, 3)],
    )

    def consume(**bounds) -> list[int]:
        with new_payloads(tables, ["recent"], **bounds) as payloads:
            return collect_values(payloads, "payload_id")

    assert consume(before=at(2)) == [1]
    tables.api_payloads.append(
        make_df(
            spark, API_PAYLOADS, [make_poll(n, 0, 0, fetched_at=at(n)) for n in (0, 4)]
        )
    )
    with pytest.raises(OSError), new_payloads(tables, ["recent"]):
        raise OSError("the job fails")
    assert [
        consume(before=at(3)),
        consume(),
        consume(),
        consume(since=at(3)),
        consume(),
    ] == [[0, 2], [3, 4], [], [3, 4], []]


def test_observation_tails_stay_current_after_upserts_refreshes_and_overwrites(
    spark, warehouse_with, monkeypatch
):
    monkeypatch.setattr(features, "TAIL_COMMITS", 2)
    tables = warehouse_with(
        observations=[reading(at(-hour), temperature_c=hour) for hour in range(30)]
    )

    def assert_tail_features_match_full_history() -> None:
        expected_df = compute_latest_features(tables.observations.read())
        assert_same_rows(
            compute_latest_features(features.observation_tails(tables)), expected_df
        )

    for message_id in (5, 3, 4):
        streamed_row = reading(
            NOW, temperature_c=message_id, arrived_at=NOW, message_id=message_id
        )
        tables.observations.upsert(make_df(spark, OBSERVATIONS, [streamed_row]))
        assert_tail_features_match_full_history()
    tables.observations.replace_days([NOW.date()], tables.observations.empty())
    assert_tail_features_match_full_history()


def test_due_jobs_are_ordered_across_midnight():
    due_jobs = [
        (start, job.name) for start, job in schedule.get_due_jobs(at(11.5), at(18))
    ]
    assert due_jobs == [
        (at(11.5), "grid_forecast_cycle"),
        (at(11.5, 300), "point_model_cycle"),
        (at(17), "ingest_cycle"),
        (at(17.5), "grid_forecast_cycle"),
        (at(17.5, 300), "point_model_cycle"),
        (at(18), "correction_retrain_cycle"),
    ]


def test_schedule_attributes_predictions_to_jobs_and_is_idempotent(spark, small_tables):
    tables = Warehouse.copy_of(spark, small_tables)
    appended_df = scheduled_day_replay(spark, tables)
    assert_same_rows(
        appended_df.select(*PREDICTIONS.columns), tables.predictions.added_after(0)
    )
    rows = collect_rows(appended_df)

    load_jobs = {
        "ingest_cycle": (0, ingest_sql.BASELINE_NOWCAST),
        "point_model_cycle": (35, forecasting_sql.POINT_MODEL_CYCLE),
    }
    for job, (minute, query) in load_jobs.items():
        expected = [
            {
                "job": job,
                "scheduled_at": at(
                    -7 if row["created_at"] < at(-6) else -1, 60 * minute
                ),
                **row,
            }
            for row in collect_rows(
                run_duckdb_query(small_tables, query).select(list(PREDICTIONS.columns))
            )
            if row["created_at"] < NOW
        ]
        assert expected
        assert_same_rows([row for row in rows if row["job"] == job], expected)
    assert all(
        row["created_at"] == row["scheduled_at"]
        for row in rows
        if row["job"] not in load_jobs
    )

    report = collect_rows(
        spark.read.parquet(f"{tables.folder.path}/reports/schedule/*")
    )
    assert len(report) == 8 and {row["job"] for row in rows} == {
        job.name for job in schedule.SCHEDULE
    }
    for report_row in report:
        assert report_row["n_appended"] == sum(
            row["scheduled_at"] == report_row["scheduled_at"] for row in rows
        )

    versions = [table.version for table in tables.tables.values()]
    assert scheduled_day_replay(spark, tables).isEmpty()
    assert [table.version for table in tables.tables.values()] == versions
