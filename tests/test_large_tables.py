"""Test physical plans under large-table conditions: nothing is small enough to broadcast, and every key is hot."""

import importlib
import re

import pytest

from tests.support import NOW
from vanecast.models import ensemble
from vanecast.operators import cooldown
from vanecast.plans.catalog import discover_plans
from vanecast.sources.events import decode_events
from vanecast.sources.payloads import parse_payloads
from vanecast.warehouse import Warehouse

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000
REPORT_MODULES = ("serving", "verification", "diagnostics", "observations")
REPORTS = [
    name
    for name, plan in discover_plans().items()
    if plan.__module__.endswith(REPORT_MODULES)
]


@pytest.fixture(autouse=True)
def without_automatic_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def physical_plan(spark, small_tables, capsys):
    def explain(name: str, **kwargs) -> str:
        discover_plans()[name](spark, small_tables, **kwargs).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_single_partitions_and_python_udfs(
    physical_plan, name
):
    plan = physical_plan(name)
    for node in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "SinglePartition",
        "EvalPython",
    ):
        assert node not in plan


def test_leaderboard_pushes_down_filters_and_prunes_columns(physical_plan):
    plan = physical_plan("model_leaderboard")
    pushed_filters = " ".join(
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    for predicate in (
        "GreaterThanOrEqual(valid_time",
        "GreaterThanOrEqual(time",
        "EqualTo(source,primary)",
    ):
        assert predicate in pushed_filters
    assert "humidity_pct" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "best_forecast",
        "raw_vs_corrected",
        "forecast_comparison_series",
        "model_leaderboard",
        "served_predictions",
    ],
)
def test_location_filter_is_pushed_down_to_every_scan(physical_plan, name):
    pushed_filters = [
        line
        for line in physical_plan(name, location_id="a").splitlines()
        if line.startswith("PushedFilters")
    ]
    assert pushed_filters and all(
        re.search(r"EqualTo\((location_)?id,a\)", line) for line in pushed_filters
    )


def test_model_version_filter_is_pushed_down_to_scan(physical_plan):
    plan = physical_plan("served_predictions_by_model", model_version="gfs_raw")
    assert (
        plan.count("PushedFilters") == plan.count("EqualTo(model_version,gfs_raw)") == 1
    )


@pytest.mark.parametrize(
    "name", ["best_forecast", "served_predictions", "forecast_comparison_series"]
)
def test_query_scans_prediction_log_once(physical_plan, name):
    assert physical_plan(name).count("/predictions.parquet") == 1


@pytest.mark.parametrize(
    ("read", "table", "fields"),
    [
        (decode_events, "topic_messages", ["event_id"]),
        (parse_payloads, "api_payloads", ["hourly", "dt", "all", "1h"]),
    ],
)
def test_json_body_is_parsed_once_regardless_of_fields_used(
    spark, small_tables, capsys, read, table, fields
):
    read(spark.read.parquet(f"{small_tables}/{table}.parquet")).explain()
    first_fields = re.findall(
        r"from_json\(.*?StructType\(StructField\((\w+)", capsys.readouterr().out
    )
    assert [first_fields.count(field) for field in fields] == [1] * len(fields)


@pytest.mark.parametrize("name", ["correction_training_set", "ensemble_training_set"])
def test_training_set_joins_observations_once(physical_plan, name):
    assert physical_plan(name).count("Join type") == 1


@pytest.mark.parametrize(("model", "forecasts"), [(ensemble, "predictions")])
def test_prediction_codegen_stays_below_jit_method_size_limit(
    spark, small_tables, capsys, model, forecasts
):
    warehouse = Warehouse.copy_of(spark, small_tables)
    predictions_df = model.predict(
        warehouse.tables[forecasts].read(), warehouse.model_artifacts.read(), NOW
    )
    assert predictions_df.collect()
    predictions_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
