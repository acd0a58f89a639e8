"""Reshape between wide format (one column per variable) and long format (one row per variable)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, lit, struct

from vanecast.domain import VARIABLES

PerVariable = Callable[[str], Column]


def unpivot_variables(
    rows: DataFrame, keep: Sequence[Column | str], **column_builders: PerVariable
) -> DataFrame:
    """Unpivot to one row per input row and variable, with `keep`, `variable` and one column per builder."""
    return rows.select(*keep, inline(_variable_struct_array(column_builders)))


def aggregate_by_variable(
    rows: DataFrame, keys: Sequence[str], **aggregates: PerVariable
) -> DataFrame:
    """Compute `aggregates` for each variable, returning one row per key and variable.

    Variables are aggregated in wide format and unpivoted afterwards, when few rows remain.
    """
    grouped = rows.groupBy(*keys).agg(
        _variable_struct_array(aggregates).alias("_variables")
    )
    return grouped.select(*keys, inline("_variables"))


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like `withColumn`, but downstream filters reuse the value instead of re-evaluating an expensive `expr`.

    Catalyst inlines a projected expression into every filter that it pushes below the projection, but
    never pushes a filter below the generator that produces the filtered column.
    """
    return rows.withColumn(name, explode(array(expr)))


def _variable_struct_array(column_builders: dict[str, PerVariable]) -> Column:
    def build_struct(variable: str) -> Column:
        fields = (
            builder(variable).alias(name) for name, builder in column_builders.items()
        )
        return struct(lit(variable).alias("variable"), *fields)

    return array(*map(build_struct, VARIABLES))
