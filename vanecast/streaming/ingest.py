"""Streaming jobs that ingest the observation topic into the observations and features tables."""

from pyspark.sql import DataFrame

from vanecast.jobs.features import observation_tails
from vanecast.jobs.messages import record_messages
from vanecast.operators.features import compute_latest_features
from vanecast.operators.observations import SERIES_KEY, primary
from vanecast.runtime import cached, run_concurrently
from vanecast.sources.events import (
    accepted_events,
    validate_messages,
    extract_latest_observations,
)
from vanecast.streaming.base import EventConsumer


class ObservationConsumer(EventConsumer):
    """Validates events, quarantines invalid ones and upserts the observations from valid ones.

    Each stored row records its source message, and the latest arrival takes precedence across batches.
    The result is thus independent of batch boundaries and replays, and no data is dropped for being late.
    """

    name = "observation_consumer"

    def process(self, batch: DataFrame, batch_id: int) -> dict[str, int]:
        warehouse = self.warehouse
        locations = self.warehouse.locations.read()
        with cached(batch), cached(
            validate_messages(batch.drop("observations"), locations)
        ) as headers:
            counts, _ = run_concurrently(
                warehouse.spark,
                lambda: record_messages(warehouse, headers, warehouse.consumed_events),
                lambda: self.store(
                    extract_latest_observations(accepted_events(batch, locations))
                ),
            )
        return counts

    def store(self, observations: DataFrame) -> None:
        """Upsert the observations from one batch."""
        self.warehouse.observations.upsert(observations)


class FeatureConsumer(ObservationConsumer):
    """An `ObservationConsumer` that also refreshes the latest feature row of each updated series.

    Upserts one row per location and source into `live_features`, and the primary-source rows into `features`.
    """

    name = "feature_consumer"

    def store(self, observations: DataFrame) -> None:
        super().store(observations)
        updated_series = observations.select(*SERIES_KEY).distinct()
        history = observation_tails(self.warehouse).join(
            updated_series, list(SERIES_KEY), "left_semi"
        )
        with cached(compute_latest_features(history)) as features:
            run_concurrently(
                self.warehouse.spark,
                lambda: self.warehouse.live_features.upsert(features),
                lambda: self.warehouse.features.upsert(primary(features)),
            )
