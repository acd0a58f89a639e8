"""Streaming jobs that raise alerts from the observation topic and sessionize them into episodes."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from vanecast.functions.times import midnight
from vanecast.operators import alerts
from vanecast.operators.series import get_time_bounds
from vanecast.runtime import cached
from vanecast.sources.events import accepted_events, encode_alerts
from vanecast.sources.topics import Topic
from vanecast.streaming.base import BatchReport, EventConsumer, StreamingJob
from vanecast.warehouse import Warehouse


class Alerter(EventConsumer):
    """Evaluates alert rules against each event's latest observation, firing at most once per cooldown.

    The alerts table holds the cooldown state, so the state survives restarts and includes alerts from
    other writers. Cooldowns use message arrival time, so a replay fires the same alerts.
    An out-of-order message fires only if it is a full cooldown away from both the previous and next alerts.
    """

    name = "alerter"

    def __init__(
        self,
        warehouse: Warehouse,
        on_batch: Callable[[BatchReport], None] | None = None,
        topic: Topic | None = None,
        cooldown_seconds: int = alerts.COOLDOWN_SECONDS,
    ):
        super().__init__(warehouse, on_batch)
        self.topic = topic or warehouse.alert_topic
        self.cooldown_seconds = cooldown_seconds

    def process(self, batch: DataFrame, batch_id: int) -> dict[str, int]:
        events = accepted_events(batch, self.warehouse.locations.read())
        with cached(
            alerts.find_event_breaches(events, self.warehouse.alert_rules.read())
        ) as breaches:
            bounds = get_time_bounds(breaches, "arrived_at")
            return {"alerts": self._fire(breaches, *bounds) if bounds else 0}

    def _fire(
        self, breaches: DataFrame, first_arrival: datetime, last_arrival: datetime
    ) -> int:
        table = self.warehouse.alerts
        cooldown = timedelta(seconds=self.cooldown_seconds)
        recent_alerts = table.read(first_arrival - cooldown, last_arrival + cooldown)
        with cached(
            alerts.fire_alerts(breaches, recent_alerts, self.cooldown_seconds)
        ) as new_alerts:
            daily_counts = table.count_by_day(new_alerts)
            # Publish first: once the alerts are stored, the cooldown suppresses them if this batch is replayed.
            self.topic.publish(encode_alerts(new_alerts), daily_counts)
            table.append(new_alerts, daily_counts)
        return sum(daily_counts.values())


class EpisodeTracker(StreamingJob):
    """Reads a stream of alerts and keeps the `alert_episodes` table up to date.

    A session window would require a watermark and therefore drop late alerts. Instead, each batch is
    merged with all stored episodes that end late enough to be affected, with no limit on lateness.
    """

    name = "episode_tracker"

    def process(self, batch: DataFrame, batch_id: int) -> dict[str, int]:
        table = self.warehouse.alert_episodes
        # Merging sums counts and is not idempotent, so replayed batches must be detected and skipped.
        label = f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        daily_counts = self.warehouse.alerts.count_by_day(batch)
        if daily_counts and table.last_label() != label:
            episodes = table.read(since=midnight(min(daily_counts) - timedelta(days=1)))
            table.replace_days(
                daily_counts | table.count_by_day(episodes),
                alerts.sessionize_alerts(batch, episodes),
                label,
            )
        return {"alerts": sum(daily_counts.values())}
