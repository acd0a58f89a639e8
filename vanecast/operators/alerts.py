"""Threshold rules applied to observations, events and forecasts. Rules are data, not code."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from vanecast.domain import MEASURES
from vanecast.functions.identifiers import stable_id
from vanecast.functions.limits import breaches, is_upper_limit
from vanecast.functions.times import MICROS_PER_SECOND, MINUTE, slot
from vanecast.operators.cooldown import firing_events, is_cooldown_elapsed
from vanecast.operators.series import with_island_id, asof_join_bidirectional
from vanecast.operators.serving import get_champion_values
from vanecast.runtime import BROADCAST_ROW_LIMIT, is_small, materialize
from vanecast.schemas import ALERTS
from vanecast.sources.events import with_latest_observation

COOLDOWN_SECONDS = 1800
EPISODE_GAP_SECONDS = 2 * COOLDOWN_SECONDS
DEFAULT_SEVERITY = "warning"

# What a cooldown or an episode belongs to.
ALERT_KEY = ("location_id", "rule_id")


def join_rules(
    values: DataFrame, rules: DataFrame, n_rules: int | None = None
) -> DataFrame:
    """Each row of `values` beside every rule on its `metric`. The name must match exactly.

    A caller that has counted the rules passes `n_rules` and saves a job.
    """
    usable = rules.withColumnRenamed("id", "rule_id").fillna(
        {"severity": DEFAULT_SEVERITY}
    )
    few = is_small(usable) if n_rules is None else n_rules <= BROADCAST_ROW_LIMIT
    return values.join(broadcast(usable) if few else usable, "metric")


def is_breach(value: str = "value") -> Column:
    """Whether the column `value` breaches the rule on a row of `with_rules`. Null never does."""
    return breaches(col(value), col("operator"), col("threshold"))


def find_reading_breaches(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per reading and rule that it breaches; the measures give way to `metric` and `value`.

    Most readings are unremarkable, so only values beyond some threshold are joined to the rules.
    """
    kept = [name for name in readings.columns if name not in MEASURES]
    rules = rules.filter(col("metric").isin(*MEASURES))
    values, n_rules = _build_breach_prefilter(rules)
    suspects = readings.withColumns(values).unpivot(
        kept, list(MEASURES), "metric", "value"
    )
    return join_rules(suspects.filter(col("value").isNotNull()), rules, n_rules).filter(
        is_breach()
    )


def find_event_breaches(events: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules that each event's newest observation breaches, once per message."""
    newest = with_latest_observation(events).select(
        "message_id",
        "location_id",
        "arrived_at",
        col("newest.time").alias("observation_time"),
        *(f"newest.{name}" for name in MEASURES),
    )
    return find_reading_breaches(newest.distinct(), rules)


def with_cooldown_state(
    breached: DataFrame, alerts: DataFrame, cooldown_seconds: int = COOLDOWN_SECONDS
) -> DataFrame:
    """Add to `event_breaches` the last alert not after each arrival, and whether it silences the breach."""
    earlier = alerts.select(*ALERT_KEY, "triggered_at")
    joined = asof_join_bidirectional(
        breached, earlier, ALERT_KEY, "arrived_at", "triggered_at", slice_seconds=MINUTE
    )
    last_alert_at = col("before.triggered_at")
    suppressed = ~is_cooldown_elapsed(
        col("arrived_at"), last_alert_at, cooldown_seconds
    )
    return joined.select(
        *breached.columns,
        last_alert_at.alias("last_alert_at"),
        suppressed.alias("suppressed"),
    )


def fire_alerts(
    breached: DataFrame, alerts: DataFrame, cooldown_seconds: int = COOLDOWN_SECONDS
) -> DataFrame:
    """The new alerts that `event_breaches` raise in arrival order, given the `alerts` fired before.

    A breach that is read late is also silenced by an alert that this function raised less than a cooldown
    after it. So its alerts are a cooldown apart in whatever order the messages come.
    """
    details = [name for name in ALERTS.columns if name != "id"]
    alert_id = stable_id(
        col("location_id"), col("rule_id"), unix_micros("triggered_at")
    )
    shadow_start = timestamp_micros(
        unix_micros("triggered_at") - cooldown_seconds * MICROS_PER_SECOND + 1
    )
    silences = array_compact(
        array("triggered_at", when(col("id") == alert_id, shadow_start))
    )
    earlier = alerts.select(*ALERT_KEY, explode(silences).alias("triggered_at"))
    events = breached.withColumnRenamed("arrived_at", "triggered_at").select(
        "message_id", *details
    )
    fired = firing_events(
        events, ALERT_KEY, "triggered_at", cooldown_seconds, already_fired=earlier
    )
    return fired.select(alert_id.alias("id"), *details)


def backtest_cooldowns(
    observations: DataFrame, rules: DataFrame, cooldowns: Sequence[int]
) -> DataFrame:
    """How many alerts each of the `cooldowns`, in seconds, would have fired on `observations`."""
    trial = [*ALERT_KEY, "cooldown_seconds"]
    breached = materialize(
        find_reading_breaches(observations, rules).select(*ALERT_KEY, "time")
    )
    trials = breached.withColumn("cooldown_seconds", explode(lit(list(cooldowns))))
    fired = (
        firing_events(trials, trial, "time", col("cooldown_seconds"))
        .groupBy(*trial)
        .agg(
            count("*").alias("n_fired"),
            F.min("time").alias("first_fired_at"),
            F.max("time").alias("last_fired_at"),
        )
    )
    totals = breached.groupBy(*ALERT_KEY).agg(count("*").alias("n_breaches"))
    return fired.join(totals, list(ALERT_KEY)).select(
        *trial, "n_breaches", "n_fired", "first_fired_at", "last_fired_at"
    )


def find_forecast_breaches(
    champions: DataFrame, predictions: DataFrame, rules: DataFrame, now: datetime
) -> DataFrame:
    """Per location and rule, the coming hours at which the best available forecast breaches it."""
    coming = get_champion_values(champions, predictions).filter(col("valid_time") > now)
    breached = join_rules(coming.withColumnRenamed("variable", "metric"), rules).filter(
        is_breach()
    )
    peak = when(is_upper_limit(col("operator")), F.max("value")).otherwise(
        F.min("value")
    )
    return (
        breached.groupBy(*ALERT_KEY, "severity", "model_version", "operator")
        .agg(
            count("*").alias("n_hours"),
            F.min("valid_time").alias("first_time"),
            F.max("valid_time").alias("last_time"),
            peak.alias("peak_value"),
        )
        .drop("operator")
    )


def sessionize_alerts(
    alerts: DataFrame,
    earlier: DataFrame | None = None,
    gap_seconds: int = EPISODE_GAP_SECONDS,
) -> DataFrame:
    """Chains of alerts at most `gap_seconds` apart, merged with the `earlier` episodes that they reach.

    All alerts inside one gap-long period belong together, so a storm of alerts shrinks to one row per
    period before anything is sorted.
    """
    spans = alerts.groupBy(
        *ALERT_KEY, slot("triggered_at", gap_seconds).alias("period")
    ).agg(
        F.min("triggered_at").alias("started_at"),
        F.max("triggered_at").alias("ended_at"),
        count("*").alias("n_alerts"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    spans = (
        spans.drop("period")
        if earlier is None
        else earlier.unionByName(spans.drop("period"))
    )
    return (
        with_island_id(spans, ALERT_KEY, "started_at", "ended_at", gap_seconds)
        .groupBy(*ALERT_KEY, "island")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_alerts").alias("n_alerts"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
        .drop("island")
    )


def _build_breach_prefilter(rules: DataFrame) -> tuple[dict[str, Column], int]:
    """Each measure, null where it is clear of all its thresholds, and the number of rules.

    One row per measure is collected.
    """
    is_upper = is_upper_limit(col("operator"))
    threshold = col("threshold")
    mildest = struct(
        F.max(when(~is_upper, threshold)), F.min(when(is_upper, threshold))
    )
    summary = (
        rules.groupBy("metric")
        .agg(mildest.alias("limits"), count("*").alias("n_rules"))
        .collect()
    )
    limits = {row.metric: row.limits for row in summary}

    def suspect(measure: str) -> Column:
        value, (lower, upper) = col(measure), limits.get(measure, (None, None))
        return when((value <= lower) | (value >= upper), value)

    return {measure: suspect(measure) for measure in MEASURES}, sum(
        row.n_rules for row in summary
    )
