"""Live leaderboard that scores stored forecasts against streaming observations."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from vanecast.functions.times import DAY, floor_time
from vanecast.jobs.serving import refresh_latest_forecasts
from vanecast.operators.forecasts import error, join_observations
from vanecast.operators.observations import primary
from vanecast.operators.reshape import aggregate_by_variable
from vanecast.operators.verification import pair_count
from vanecast.runtime import cached
from vanecast.schemas import LIVE_SCORES
from vanecast.sources.events import accepted_events, extract_latest_observations
from vanecast.streaming.base import EventConsumer
from vanecast.warehouse import Warehouse


def live_leaderboard(warehouse: Warehouse) -> DataFrame:
    """Return the live scores, excluding rows with no forecast-observation pairs left after revisions."""
    return warehouse.live_scores.read().filter(col("n") > 0)


class ForecastScorer(EventConsumer):
    """Incrementally updates `live_scores` from the primary observations on the topic.

    Errors are stored as sums per location and day. Each batch recomputes the affected sums, which
    replaces the previous contribution of any revised hour. Forecasts come from `latest_forecasts`, which
    is partitioned by valid time, so a batch only reads new rows from the prediction log.
    """

    name = "forecast_scorer"

    def process(self, batch: DataFrame, batch_id: int) -> dict[str, int]:
        warehouse = self.warehouse
        with cached(
            primary(
                extract_latest_observations(
                    accepted_events(batch, warehouse.locations.read())
                )
            )
        ) as observations:
            counts_by_day = warehouse.live_truth.upsert(observations)
            if counts_by_day:
                refresh_latest_forecasts(warehouse)
                warehouse.daily_errors.upsert_days(
                    counts_by_day, self._daily_errors(observations, counts_by_day)
                )
                warehouse.live_scores.upsert(
                    _aggregate_scores(
                        warehouse.daily_errors.read().join(
                            observations, "location_id", "semi"
                        )
                    )
                )
        return {"observations": sum(counts_by_day.values())}

    def _daily_errors(
        self, observations: DataFrame, days: Collection[date]
    ) -> DataFrame:
        """Recompute the error sums for the locations and days in `observations`.

        Groups with no valid pairs are kept to overwrite stale sums when hours are revised to null.
        """
        day_column = {"day_start": floor_time("time", DAY)}
        stored_truth = self.warehouse.live_truth.read_days(days).withColumns(day_column)
        affected_truth = stored_truth.join(
            observations.withColumns(day_column),
            ["location_id", "day_start"],
            "left_semi",
        )
        forecast_keys = affected_truth.select(
            "location_id", col("time").alias("valid_time")
        )
        pairs = join_observations(
            self.warehouse.latest_forecasts.read_among(forecast_keys, days),
            affected_truth,
        )
        return aggregate_by_variable(
            pairs.withColumn("day_start", floor_time("valid_time", DAY)),
            ["day_start", "location_id", "model_version"],
            n=pair_count,
            error_sum=lambda variable: F.sum(error(variable)),
            absolute_error_sum=lambda variable: F.sum(F.abs(error(variable))),
        )


def _aggregate_scores(daily_errors: DataFrame) -> DataFrame:
    return daily_errors.groupBy(*LIVE_SCORES.key).agg(
        F.sum("n").alias("n"),
        try_divide(F.sum("absolute_error_sum"), F.sum("n")).alias("mae"),
        try_divide(F.sum("error_sum"), F.sum("n")).alias("bias"),
    )
