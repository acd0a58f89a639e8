"""Bootstrap a new deployment by running each batch job once, in the order needed to serve a forecast."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from vanecast.jobs import forecasting, ingest, training, upkeep
from vanecast.operators.serving import get_champion_forecasts
from vanecast.runtime import run_concurrently
from vanecast.warehouse import Warehouse


def bootstrap(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Backfill history, run each cycle once, and return the best available forecast."""
    today = now.astimezone(UTC).date()

    def load_observations() -> None:
        ingest.backfill(warehouse, today)
        # A backfill touches most partitions. Compact now so that later steps don't each merge them on read.
        upkeep.compact_table(warehouse.observations, now)
        ingest.run_cycle(warehouse)

    def load_forecasts() -> None:
        forecasting.backfill_grid(warehouse, today)
        # The grid run is stored now but issued only after retraining. Predictions are append-only,
        # so issuing it twice with the same timestamp would leave the older corrections in effect.
        forecasting.store_newest_grid_run(warehouse, now)
        forecasting.run_point_model_cycle(warehouse)

    run_concurrently(warehouse.spark, load_observations, load_forecasts)
    training.run_correction_cycle(warehouse, now)
    training.run_ensemble_cycle(warehouse, now)
    return get_champion_forecasts(
        warehouse.model_champions.read(), warehouse.predictions.read()
    )
