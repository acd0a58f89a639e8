"""Test that every plan with a reference SQL query returns the same result as that query."""

import importlib
import inspect
import pkgutil

import pytest

from tests.support import assert_same_rows, run_duckdb_query
from vanecast import plans


def plans_with_sql():
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql"):
            sql_module = importlib.import_module(module.name)
            plan_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, plan in inspect.getmembers(plan_module, inspect.isfunction):
                if hasattr(sql_module, name.upper()):
                    yield pytest.param(plan, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize(("plan", "statement"), list(plans_with_sql()))
def test_plan_matches_reference_sql(spark, request, tables, plan, statement):
    tables_dir = request.getfixturevalue(tables)
    expected = run_duckdb_query(tables_dir, statement)
    actual = plan(spark, tables_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
    assert expected.num_rows > 0 or tables == "empty_tables"
