"""Let-binding for column expressions, to avoid evaluating a subexpression repeatedly."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it.

    Spark does not apply common subexpression elimination in generators, filters or lambdas. Binding the
    value to a lambda variable over a single-element array avoids re-evaluation in all three.
    """
    return transform(array(value), func)[0]
