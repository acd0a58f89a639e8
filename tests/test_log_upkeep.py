"""Test that appending to and compacting the prediction log do not shuffle existing rows."""

from functools import partial

import pytest

from tests.support import (
    NOW,
    at,
    make_df,
    prediction,
    count_input_rows,
    count_shuffled_rows,
    stages_run,
    collect_values,
)
from vanecast.jobs.upkeep import compact_table
from vanecast.operators.keyed import prefilter_by_keys
from vanecast.runtime import run_concurrently
from vanecast.schemas import PREDICTIONS

YESTERDAY = [at(-24).date()]


def issue(version: str, horizons: range) -> list[dict]:
    return [
        prediction(version, -24, horizon - 24, horizon, temperature_c=horizon)
        for horizon in horizons
    ]


@pytest.mark.parametrize(
    ("version", "new_horizons"), [("new", [0, 1, 2, 3]), ("partly_stored", [2, 3])]
)
def test_append_does_not_shuffle_rows_from_other_forecast_runs(
    spark, warehouse_with, version, new_horizons
):
    table = warehouse_with(
        predictions=issue("other", range(2000)) + issue("partly_stored", range(2))
    ).predictions
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with stages_run(spark) as stages:
            appended_df = table.append(
                make_df(spark, PREDICTIONS, issue(version, range(4))), YESTERDAY
            )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert collect_values(appended_df, "horizon_hours") == new_horizons
    assert count_shuffled_rows(stages) < 50


def test_append_skips_existing_keys_but_keeps_null_keys_and_in_batch_duplicates(
    warehouse_with,
):
    def make_row(location_id: str | None, horizon: int | None) -> dict:
        return prediction("x", -24, 0, horizon, location_id)

    existing_rows = [
        make_row("", 1),
        make_row("ü", 1),
        make_row("ü", None),
        make_row(None, 1),
    ]
    table = warehouse_with(predictions=existing_rows).predictions
    batch_df = warehouse_with(
        predictions=[
            *existing_rows,
            make_row("", 1),
            make_row("ü", 2),
            make_row("ü", 2),
        ]
    ).predictions.read()
    appended_df = table.append(batch_df, YESTERDAY)
    assert collect_values(appended_df, "location_id", "horizon_hours") == [
        (None, 1),
        ("ü", None),
        ("ü", 2),
        ("ü", 2),
    ]
    assert table.append(batch_df.limit(0), YESTERDAY).isEmpty()
    assert table.read().count() == 8


def test_append_scans_source_once(spark, warehouse_with):
    source_df = warehouse_with(predictions=issue("new", range(2000))).predictions.read()
    table = warehouse_with(predictions=issue("other", range(2))).predictions
    with stages_run(spark) as stages:
        appended_df = table.append(
            source_df.filter("horizon_hours % 1000 = 0"), YESTERDAY
        )
    assert collect_values(appended_df, "horizon_hours") == [0, 1000]
    assert count_input_rows(stages) < 2100
    assert table.folder.names() == ["0000000001"]


def test_stream_reader_sees_no_duplicates_after_concurrent_appends(
    spark, warehouse_with, tmp_path
):
    table = warehouse_with(predictions=issue("x", range(1))).predictions
    streamed_horizons = []
    append = partial(
        table.append,
        warehouse_with(predictions=issue("x", range(3))).predictions.read(),
        YESTERDAY,
    )
    assert sorted(df.count() for df in run_concurrently(spark, append, append)) == [
        0,
        2,
    ]
    writer = (
        table.stream()
        .writeStream.option("checkpointLocation", str(tmp_path))
        .trigger(availableNow=True)
    )
    writer.foreachBatch(
        lambda batch_df, _: streamed_horizons.extend(
            collect_values(batch_df, "horizon_hours")
        )
    ).start().awaitTermination()
    assert (
        streamed_horizons == collect_values(table.read(), "horizon_hours") == [0, 1, 2]
    )


def test_large_daily_partition_is_compacted_without_shuffle(
    spark, monkeypatch, warehouse_with
):
    monkeypatch.setattr("vanecast.sources.tables._LARGE_DAY_ROWS", 100)
    table = warehouse_with().predictions
    for version in "xyz":
        table.append(
            make_df(
                spark,
                PREDICTIONS,
                [*issue(version, range(50)), prediction(version, -48, 0, 48)],
            )
        )
    rows_before = collect_values(table.read(), *PREDICTIONS.columns)
    with stages_run(spark) as stages:
        report = compact_table(table, NOW)
    assert [(day.files_before, day.files_after) for day in report] == [(3, 1), (3, 1)]
    assert collect_values(table.read(), *PREDICTIONS.columns) == rows_before
    assert count_shuffled_rows(stages) < 20


def test_bitmap_prefilter_has_no_false_negatives_under_hash_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr("vanecast.operators.keyed._FILTER_WORDS", 2)
    df = spark.range(1000).selectExpr("nullif(id, 0) AS key")
    retained_keys = collect_values(
        prefilter_by_keys(df, df.filter("key IS NULL OR key < 100"), ["key"]), "key"
    )
    assert (
        set(retained_keys) >= {None, *range(1, 100)}
        and len(set(retained_keys)) == len(retained_keys) < 1000
    )
