"""Test Parquet upserts and appends: keys, deduplication, failure handling and preservation of existing data."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.support import NOW, at, make_df, message, reading, collect_values
from vanecast.jobs.upkeep import compact_table
from vanecast.runtime import run_concurrently
from vanecast.schemas import MODEL_CHAMPIONS, OBSERVATIONS, TOPIC_MESSAGES
from vanecast.sources.folders import Folder
from vanecast.sources.tables import KeyedTable, LogTable
from vanecast.warehouse import Warehouse

DAY_1, DAY_2, DAY_3 = at(-48), at(-24), at(0)


@pytest.fixture
def table(warehouse_with):
    seed_rows = [
        reading(DAY_1, temperature_c=1.0),
        reading(DAY_2, temperature_c=2.0),
        reading(DAY_2, "b", temperature_c=3.0),
    ]
    return warehouse_with(observations=seed_rows).observations


@pytest.fixture
def log(warehouse_with):
    return warehouse_with(topic_messages=[message(1, DAY_1, "seeded")]).topic_messages


def content(table) -> list[tuple]:
    return collect_values(table.read(), "time", "location_id", "temperature_c")


def count_rows_by_partition_dir(table) -> dict[str, int]:
    root = Path(table.folder.path)
    return {
        str(partition_dir.relative_to(root)): pq.read_table(partition_dir).num_rows
        for partition_dir in root.glob("*/*=*")
    }


def test_upsert_replaces_matching_rows_and_preserves_others(spark, table):
    counts_by_day = table.upsert(
        make_df(
            spark, OBSERVATIONS, [reading(DAY_2), reading(DAY_3, temperature_c=4.0)]
        )
    )
    assert counts_by_day == {DAY_2.date(): 1, DAY_3.date(): 1}
    assert content(table) == [
        (DAY_1, "a", 1.0),
        (DAY_2, "a", None),
        (DAY_2, "b", 3.0),
        (DAY_3, "a", 4.0),
    ]


def test_upsert_writes_only_incoming_rows(spark, table):
    table.upsert(make_df(spark, OBSERVATIONS, [reading(DAY_2), reading(DAY_3)]))
    table.upsert(make_df(spark, OBSERVATIONS, [reading(DAY_3, "b")]))
    assert count_rows_by_partition_dir(table) == {
        "0000000001/changes=2024-10-25": 1,
        "0000000001/changes=2024-10-26": 1,
        "0000000002/changes=2024-10-26": 1,
    }
    assert table.superseded_paths() == []


@pytest.mark.parametrize("write", ["upsert", "append", "append_once"])
def test_skewed_partition_is_written_by_multiple_tasks_despite_outlier_dates(
    spark, tmp_path, write
):
    rows = [reading(at(0, second)) for second in range(4000)] + [
        reading(at(-24 * day)) for day in range(1, 21)
    ]
    table = (KeyedTable if write == "upsert" else LogTable)(
        OBSERVATIONS, Folder(spark, str(tmp_path))
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        getattr(table, write)(make_df(spark, OBSERVATIONS, rows))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert table.read().count() == len(rows)
    assert (
        table.count_files(DAY_3.date()) > 1 or spark.sparkContext.defaultParallelism < 3
    )


def test_compaction_preserves_rows_and_commit_label(spark, table):
    table.upsert(make_df(spark, OBSERVATIONS, [reading(DAY_2), reading(DAY_3)]))
    table.upsert(
        make_df(spark, OBSERVATIONS, [reading(DAY_3, temperature_c=7.0)]),
        label="progress",
    )
    rows_before = content(table)
    partition_dirs = set(count_rows_by_partition_dir(table))
    assert [
        (result.day, result.files_before) for result in compact_table(table, NOW)
    ] == [(DAY_2.date(), 1), (DAY_3.date(), 2)]
    assert (content(table), table.last_label()) == (rows_before, "progress")
    assert table.superseded_paths() == [
        f"{table.folder.path}/{partition_dir}"
        for partition_dir in sorted(partition_dirs)
    ]
    assert (compact_table(table, NOW), table.version) == ([], 3)
    assert collect_values(table.changes_after(1), "temperature_c") == [7.0]


def test_expiring_superseded_commit_loses_no_rows(spark, tmp_path):
    def upsert(location_id: str):
        table = Warehouse(spark, str(tmp_path)).observations
        table.upsert(make_df(spark, OBSERVATIONS, [reading(DAY_1, location_id)]))
        return table

    compact_table(upsert("a"), NOW)
    (expired_path,) = upsert("b").superseded_paths()
    shutil.rmtree(Path(expired_path).parent)
    assert collect_values(upsert("c").read(), "location_id") == ["a", "b", "c"]


def test_reading_compacted_log_skips_superseded_small_files(
    spark, tmp_path, monkeypatch
):
    log = Warehouse(spark, str(tmp_path)).topic_messages
    for message_id in range(3):
        log.append(
            make_df(
                spark,
                TOPIC_MESSAGES,
                [
                    message(message_id, DAY_2, "closed"),
                    message(message_id, DAY_3, "open"),
                ],
            )
        )
    assert [result[1:] for result in compact_table(log, NOW)] == [(DAY_2.date(), 3, 1)]

    listed_dirs, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_dirs.append(Path(folder.path).name)
        or original_names(folder),
    )
    df = Warehouse(spark, str(tmp_path)).topic_messages.read()
    assert listed_dirs == ["topic_messages", "0000000004"]
    assert (
        collect_values(df, "body") == ["closed"] * 3 + ["open"] * 3
        and len(df.inputFiles()) == 4
    )


def test_compaction_failure_or_write_conflict_does_not_lose_or_duplicate_rows(
    spark, log, monkeypatch
):
    log.append(make_df(spark, TOPIC_MESSAGES, [message(2, DAY_1, "early")]))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="could not commit"
    ):
        patch.setattr(Folder, "rename_to", lambda *_: False)
        compact_table(log, NOW)
    assert collect_values(log.read(), "body") == ["early", "seeded"]

    def simulate_concurrent_append(*_) -> None:
        monkeypatch.undo()
        log.append(make_df(spark, TOPIC_MESSAGES, [message(3, DAY_1, "late")]))

    # Intercept the index write, which runs after the compacted rows are written and just before the commit.
    monkeypatch.setattr(Folder, "write_file", simulate_concurrent_append)
    compact_table(log, NOW)
    assert (
        collect_values(log.read(), "body") == ["early", "late", "seeded"]
        and log.fragmented_days() == []
    )


def test_read_returns_snapshot_isolated_from_later_writes(spark, table):
    table.upsert(make_df(spark, OBSERVATIONS, [reading(DAY_1, temperature_c=5.0)]))
    snapshot_df = table.read()
    table.upsert(make_df(spark, OBSERVATIONS, [reading(DAY_1, temperature_c=6.0)]))
    assert collect_values(snapshot_df, "temperature_c") == [2.0, 3.0, 5.0]


def test_upsert_keeps_highest_version_regardless_of_write_order(spark, table):
    for message_id in (2, 3, 1):
        row = reading(
            DAY_1,
            temperature_c=10.0 * message_id,
            arrived_at=DAY_3,
            message_id=message_id,
        )
        table.upsert(make_df(spark, OBSERVATIONS, [row]))
    assert content(table)[0] == (DAY_1, "a", 30.0)


def test_upsert_uses_last_write_wins_when_either_row_is_unversioned(spark, table):
    for value, message_id in [(5.0, 5), (0.0, None), (1.0, 1)]:
        version_fields = (
            {"arrived_at": DAY_3, "message_id": message_id} if message_id else {}
        )
        table.upsert(
            make_df(
                spark,
                OBSERVATIONS,
                [reading(DAY_1, temperature_c=value, **version_fields)],
            )
        )
        assert content(table)[0] == (DAY_1, "a", value)


def test_failed_write_leaves_table_unchanged(spark, table):
    rows_before = content(table)
    failing_expr = when(col("location_id") == "b", raise_error("disk full")).otherwise(
        0.0
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(table.read().withColumn("temperature_c", failing_expr))
    assert (table.version, content(table)) == (0, rows_before)

    table.upsert(make_df(spark, OBSERVATIONS, [reading(DAY_3)]))
    assert content(table) == [*rows_before, (DAY_3, "a", None)]


def test_concurrent_upserts_to_same_partition_lose_no_rows(spark, table):
    dfs = [
        make_df(spark, OBSERVATIONS, [reading(DAY_1, location_id)])
        for location_id in "xyz"
    ]
    run_concurrently(spark, *(partial(table.upsert, df) for df in dfs))
    assert table.version == 3
    assert collect_values(table.read_days([DAY_1.date()]), "location_id") == [
        "a",
        "x",
        "y",
        "z",
    ]


def test_concurrent_appends_of_same_key_are_deduplicated(spark, log):
    df = make_df(spark, TOPIC_MESSAGES, [message(2, DAY_2, "x")])
    appended_dfs = run_concurrently(
        spark, *[partial(log.append, df, [DAY_2.date()])] * 3
    )
    assert sorted(appended_df.count() for appended_df in appended_dfs) == [0, 0, 1]
    assert collect_values(log.read(), "body") == ["seeded", "x"]


def test_replace_days_with_empty_input_clears_partition(spark, table):
    table.replace_days(
        [DAY_2.date()], make_df(spark, OBSERVATIONS, []), label="cleanup"
    )
    assert content(table) == [(DAY_1, "a", 1.0)]
    assert table.last_label() == "cleanup"
    table.upsert(make_df(spark, OBSERVATIONS, [reading(DAY_3)]))
    assert table.last_label() is None


def test_replace_drops_partitions_missing_from_input(spark, table):
    table.replace(make_df(spark, OBSERVATIONS, [reading(DAY_3)]))
    assert content(table) == [(DAY_3, "a", None)]


def test_time_range_read_prunes_partitions(spark, table):
    table.upsert(
        make_df(spark, OBSERVATIONS, [reading(DAY_1), reading(DAY_3), reading(at(1))])
    )
    recent_df = table.read(since=DAY_2, until=DAY_3)
    assert collect_values(recent_df, "time") == [DAY_2, DAY_2, DAY_3]
    assert not [path for path in recent_df.inputFiles() if "day=2024-10-24" in path]


def test_empty_upsert_creates_no_commit(spark, table):
    assert table.upsert(make_df(spark, OBSERVATIONS, [])) == {}
    assert table.version == 0


def test_row_outside_target_partitions_fails_write_without_data_loss(spark, table):
    rows_before = content(table)
    with pytest.raises(Exception, match="outside the days given"):
        table.upsert_days(
            [DAY_1.date()],
            make_df(spark, OBSERVATIONS, [reading(DAY_1), reading(DAY_2)]),
        )
    assert content(table) == rows_before


def test_upsert_rejects_input_missing_key_column(spark, table):
    with pytest.raises(ValueError, match="source"):
        table.upsert(make_df(spark, OBSERVATIONS, [reading(DAY_1)]).drop("source"))


def test_seed_directory_without_tables_is_rejected(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        Warehouse.copy_of(spark, str(tmp_path / "mistyped"))


def test_table_without_time_column_supports_upsert_and_replace(spark, warehouse_with):
    def make_champion(variable: str, version: str) -> dict:
        return {"location_id": "a", "variable": variable, "model_version": version}

    table = warehouse_with(
        model_champions=[make_champion("x", "old"), make_champion("y", "old")]
    ).model_champions
    table.upsert(
        make_df(
            spark,
            MODEL_CHAMPIONS,
            [make_champion("y", "new"), make_champion("z", "new")],
        )
    )
    assert collect_values(table.read(), "variable", "model_version") == [
        ("x", "old"),
        ("y", "new"),
        ("z", "new"),
    ]
    table.replace(make_df(spark, MODEL_CHAMPIONS, []))
    assert table.read().isEmpty()


def test_append_skips_existing_keys_and_returns_new_rows(spark, log):
    df = make_df(
        spark,
        TOPIC_MESSAGES,
        [message(1, DAY_1, "changed"), message(2, DAY_1, "x"), message(3, DAY_3, "y")],
    )
    assert collect_values(log.append(df), "body") == ["x", "y"]
    assert log.append(df).isEmpty()
    assert collect_values(log.read(), "body") == ["seeded", "x", "y"]
    assert collect_values(log.added_after(0), "body") == ["x", "y"]


@pytest.mark.parametrize("copies", [2, 1000])
def test_append_once_deduplicates_within_batch(spark, log, copies):
    rows = [message(1, DAY_1, "changed")] + [message(2, DAY_3, "x")] * copies
    assert log.append_once(make_df(spark, TOPIC_MESSAGES, rows)) == {
        DAY_1.date(),
        DAY_3.date(),
    }
    assert collect_values(log.read(), "body") == ["seeded", "x"]


def test_log_streams_seed_data_then_each_commit_once(spark, log, tmp_path):
    def consume_available() -> list[str]:
        bodies = []
        writer = (
            log.stream()
            .writeStream.option("checkpointLocation", str(tmp_path))
            .trigger(availableNow=True)
        )
        writer.foreachBatch(
            lambda batch_df, _: bodies.extend(collect_values(batch_df, "body"))
        ).start().awaitTermination()
        return bodies

    assert consume_available() == ["seeded"]
    log.append(
        make_df(spark, TOPIC_MESSAGES, [message(2, DAY_2, "x"), message(3, DAY_3, "y")])
    )
    assert compact_table(log, NOW)
    assert consume_available() == ["x", "y"]
    assert consume_available() == []
