"""The recurring batch job schedule, and a runner for the jobs that are due."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime, time, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from vanecast.jobs import forecasting, ingest, training
from vanecast.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Each grid run is published five hours after it starts.
CYCLE_HOURS = (5, 11, 17, 23)


class ScheduledJob(NamedTuple):
    """A job's name, its daily UTC start times, and a callable that runs it for a given start time."""

    name: str
    hours: tuple[int, ...]
    minute: int
    run: Callable[[Warehouse, datetime], object]


def _end_of_hour(start: datetime) -> datetime:
    return start.replace(minute=0) + timedelta(hours=1)


def _run_ingest_cycle(warehouse: Warehouse, start: datetime) -> None:
    ingest.run_cycle(warehouse, before=_end_of_hour(start))


def _load_point_models(warehouse: Warehouse, start: datetime) -> None:
    forecasting.run_point_model_cycle(warehouse, before=_end_of_hour(start))


SCHEDULE = (
    ScheduledJob("ingest_cycle", CYCLE_HOURS, 0, _run_ingest_cycle),
    ScheduledJob("grid_forecast_cycle", CYCLE_HOURS, 30, forecasting.run_grid_cycle),
    ScheduledJob("point_model_cycle", CYCLE_HOURS, 35, _load_point_models),
    ScheduledJob("correction_retrain_cycle", (6,), 0, training.run_correction_cycle),
    ScheduledJob("ensemble_daily_cycle", (6,), 20, training.run_ensemble_cycle),
)


def get_due_jobs(
    since: datetime, until: datetime
) -> list[tuple[datetime, ScheduledJob]]:
    """Return `(start, job)` for every scheduled run from `since` through `until`, in chronological order."""
    first_day = since.astimezone(UTC).date()
    last_day = until.astimezone(UTC).date()
    scheduled_runs = (
        (
            datetime.combine(
                first_day + timedelta(days=offset), time(hour, job.minute), UTC
            ),
            job,
        )
        for offset in range((last_day - first_day).days + 1)
        for job in SCHEDULE
        for hour in job.hours
    )
    return sorted(
        (start, job) for start, job in scheduled_runs if since <= start <= until
    )


def run_due_jobs(warehouse: Warehouse, since: datetime, until: datetime) -> DataFrame:
    """Run a period's pending jobs in order. Returns the appended predictions, with `job` and `scheduled_at`.

    Each job is checkpointed on completion, so a run can be interrupted at any point, and rerunning a period is
    a no-op. Row counts per job are saved as a report. No other writer should append predictions concurrently.
    """
    checkpoint_dir = warehouse.progress_folder("schedule")
    log = warehouse.predictions

    def add_job_columns(df: DataFrame, job_name: str, start: datetime) -> DataFrame:
        return df.select(
            lit(job_name).alias("job"), lit(start).alias("scheduled_at"), "*"
        )

    appended = [add_job_columns(log.empty(), "", since)]
    counts = []
    for start, job in get_due_jobs(since, until):
        success_marker = checkpoint_dir / f"{start:%Y%m%dT%H%M}-{job.name}"
        version = log.version
        if success_marker.exists():
            continue
        job.run(warehouse, start)
        success_marker.create()
        logger.info("finished %s of %s", job.name, start)
        new_predictions = log.added_after(version)
        appended.append(add_job_columns(new_predictions, job.name, start))
        counts.append(
            add_job_columns(
                new_predictions.agg(count("*").alias("n_appended")), job.name, start
            )
        )
    if counts:
        warehouse.save_report("schedule", reduce(DataFrame.union, counts))
    return reduce(DataFrame.union, appended)
