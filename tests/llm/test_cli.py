"""Tests for the corpus operators' command-line interface."""

import pytest

from tests.llm.support import collect_sorted_tuples
from vanecast.llm import cli, plans


def test_command_writes_plan_output(spark, small_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output_path = str(tmp_path / "digests")
    cli.main(["bpe-round-trip", small_tables, output_path])
    assert collect_sorted_tuples(
        spark.read.parquet(output_path)
    ) == collect_sorted_tuples(plans.bpe_round_trip(spark, small_tables))


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    assert set(capsys.readouterr().out.split()) >= cli.COMMANDS.keys()
