"""Plan discovery for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from vanecast.plans import (
    alerts,
    diagnostics,
    drills,
    forecasting,
    ingest,
    observations,
    serving,
    streams,
    training,
    verification,
)

_PLAN_MODULES = (
    ingest,
    forecasting,
    training,
    verification,
    serving,
    observations,
    diagnostics,
    alerts,
    streams,
    drills,
)


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the plan modules whose first parameters are `(spark, data)`, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
    }
