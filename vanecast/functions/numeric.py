"""Numeric helpers whose results must not depend on Spark's floating-point summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, when

from vanecast.domain import NON_NEGATIVE_VARIABLES

# Scores within this tolerance are ties, since floating-point sums vary slightly between runs.
TIE_DECIMALS = 9
TIE_TOLERANCE = 1e-9


def stable_round(value: Column | str, decimals: int) -> Column:
    """Round half away from zero, first removing floating-point error that could flip an exact tie."""
    return F.round(F.round(value, TIE_DECIMALS), decimals)


def is_lower_beyond_tolerance(value: Column, other: Column) -> Column:
    """Return whether `value` is less than `other` by more than `TIE_TOLERANCE`."""
    return other - value > TIE_TOLERANCE


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, because aggregates skip nulls but propagate NaN."""
    return when(~isnan(value), value)


def clamp_to_physical_bounds(variable: str, value: Column) -> Column:
    """Clamp a predicted `value` to a minimum of 0 if `variable` cannot be negative. Nulls are preserved."""
    return (
        when(value < 0, 0.0).otherwise(value)
        if variable in NON_NEGATIVE_VARIABLES
        else value
    )
