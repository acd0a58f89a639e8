"""Shared fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame

from vanecast.llm import execution


@pytest.fixture(autouse=True)
def few_shuffle_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def unmerged_partitions(spark):
    """Disable AQE partition coalescing so that small tables span multiple tasks, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def all_plans_of(monkeypatch, capsys):
    """Return a function that captures the physical plans of a DataFrame and its checkpointed upstream steps."""
    original_materialize = execution.materialize

    def explain_and_materialize(df: DataFrame) -> DataFrame:
        df.explain()
        return original_materialize(df)

    def capture_plans(result_df: DataFrame) -> str:
        result_df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(execution, "materialize", explain_and_materialize)
    return capture_plans
