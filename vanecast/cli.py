"""Command-line interface with one schedulable subcommand per job, plus `show` for running plans."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vanecast.functions.times import midnight
from vanecast.jobs import (
    features,
    forecasting,
    ingest,
    intake,
    messages,
    runbook,
    schedule,
    serving,
    training,
    upkeep,
)
from vanecast.models.correction import Settings
from vanecast.models.trees import Boosting
from vanecast.operators.alerts import COOLDOWN_SECONDS
from vanecast.operators.champions import SCORING_WINDOW_HOURS
from vanecast.plans.catalog import discover_plans
from vanecast.runtime import build_session
from vanecast.sources import grid, object_tree, payloads, settings_files
from vanecast.sources.folders import Folder
from vanecast.sources.topics import FolderTopic, KafkaTopic, Topic
from vanecast.streaming.alerting import Alerter, EpisodeTracker
from vanecast.streaming.feed import EventDeduplicator, HourlyRollup
from vanecast.streaming.ingest import FeatureConsumer, ObservationConsumer
from vanecast.streaming.producer import POLL_INTERVAL_SECONDS, EventProducer
from vanecast.streaming.scoring import ForecastScorer
from vanecast.streaming.serving import ServedRowsUpdater
from vanecast.warehouse import Warehouse

CONSUMER_INTERVAL_SECONDS = 60
CONSUMERS = {
    "observations": ObservationConsumer,
    "features": FeatureConsumer,
    "unique-events": EventDeduplicator,
    "hourly-rollup": HourlyRollup,
    "scores": ForecastScorer,
}

# Jobs whose only required arguments are the warehouse and the current time.
SCHEDULED_JOBS = {
    "grid-cycle": forecasting.run_grid_cycle,
    "fetch-and-correct": forecasting.fetch_and_correct,
    "correct": forecasting.issue_corrections,
    "correct-with-trees": forecasting.issue_tree_corrections,
    "blend": forecasting.issue_ensemble,
    "nowcast": forecasting.issue_nowcasts,
    "train-blends": training.train_ensembles,
    "train-nowcasts": training.train_nowcasts,
    "ensemble-cycle": training.run_ensemble_cycle,
    "retrain": training.retrain_everything,
    "bootstrap": runbook.bootstrap,
    "compact": upkeep.compact_tables,
}

Action = Callable[[Warehouse, Namespace], object]
AddCommand = Callable[[str, object, Action], argparse.ArgumentParser]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("vanecast").setLevel(logging.INFO)
    result = options.action(
        Warehouse(build_session(options.master), options.warehouse, options.seed),
        options,
    )
    if isinstance(result, DataFrame) and options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        result.show(options.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand's help text is the first line of its job's docstring."""
    parser = argparse.ArgumentParser(
        prog="vanecast", description="Weather data jobs on Spark."
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--seed",
        help="a folder of <table>.parquet that the tables start from; never written",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    parser.add_argument(
        "--now",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="the time to take as the present",
    )
    parser.add_argument(
        "--output",
        help="write the whole result to this new folder instead of printing it",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, doc_source: object, action: Action
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(doc_source).splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(action=action)
        return command

    _add_setup_commands(add_command)
    _add_batch_commands(add_command)
    _add_streaming_commands(add_command)
    add_command(
        "sql", Warehouse.sql, lambda tables, options: tables.sql(options.statement)
    ).add_argument("statement")
    command = add_command("show", _show_plan_result, _show_plan_result)
    command.add_argument(
        "plan",
        choices=sorted(discover_plans()),
        metavar="plan",
        help="one of: %(choices)s",
    )
    command.add_argument("--location", help="only the rows of this location")
    command.add_argument(
        "--model-version", help="only this version, for plans that serve several"
    )
    command.add_argument(
        "--source", help="the observations to score against, for plans that score"
    )
    command.add_argument(
        "--hours", type=int, help="the scoring window, for plans that have one"
    )
    command.add_argument(
        "--limit", type=int, help="the list length, for plans that have one"
    )
    return parser


def _add_setup_commands(add_command: AddCommand) -> None:
    command = add_command("configure", _configure, _configure)
    command.add_argument(
        "--locations", help="a YAML or JSON file with a list 'locations'"
    )
    command.add_argument("--rules", help="a YAML or JSON file with a list 'rules'")

    command = add_command("import-files", _import_files, _import_files)
    command.add_argument(
        "root", help="the folder above <source>/<location>/year=.../month=.../day=..."
    )
    command.add_argument("source")
    command.add_argument(
        "--kind",
        choices=payloads.PAYLOAD_KINDS,
        help="what the JSON files are; omit for binary files",
    )


def _add_batch_commands(add_command: AddCommand) -> None:
    load_jobs = {
        "land": intake.land_everything,
        "ingest": ingest.run_cycle,
        "baseline": ingest.issue_baseline,
        "repair-features": ingest.repair_features,
        "point-models": forecasting.run_point_model_cycle,
    }
    for name, job in load_jobs.items():
        command = add_command(
            name, job, lambda tables, options, job=job: job(tables, options.since)
        )
        command.add_argument(
            "--since",
            type=_parse_timestamp,
            help="load again all that was fetched from this time on",
        )
    for name, job in SCHEDULED_JOBS.items():
        add_command(
            name, job, lambda tables, options, job=job: job(tables, options.now)
        )
    add_command("catch-up", ingest.catch_up, lambda tables, _: ingest.catch_up(tables))
    add_command(
        "rebuild-features",
        features.rebuild_features,
        lambda tables, _: features.rebuild_features(tables),
    )
    add_command(
        "audit-features",
        features.audit_stored_features,
        lambda tables, _: features.audit_stored_features(tables),
    )
    add_command(
        "refresh-served",
        serving.refresh_served,
        lambda tables, _: serving.refresh_served(tables),
    )

    command = add_command("run-schedule", schedule.run_due_jobs, _run_schedule)
    command.add_argument(
        "--since",
        type=_parse_timestamp,
        help="the start of the period; by default today's midnight",
    )

    command = add_command("look-up", serving.look_up, _look_up)
    command.add_argument("location")
    command.add_argument("--model-version", help="by default the newest of any version")

    correction_jobs = {
        "train-corrections": training.train_corrections,
        "correction-cycle": training.run_correction_cycle,
    }
    for name, job in correction_jobs.items():
        command = add_command(name, job, partial(_train_corrections, job))
        command.add_argument("--min-samples", type=int, default=Settings().min_samples)
        command.add_argument(
            "--holdout-percent", type=int, default=Settings().holdout_percent
        )

    command = add_command("train-trees", training.train_pooled_trees, _train_trees)
    for field in fields(Boosting):
        command.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=type(field.default),
            default=field.default,
        )

    command = add_command(
        "backfill-observations", ingest.backfill, _backfill_observations
    )
    command.add_argument("--start", type=date.fromisoformat)
    command.add_argument("--end", type=date.fromisoformat, help="by default today")
    command.add_argument(
        "--days", type=int, default=ingest.BACKFILL_DAYS, help="used without --start"
    )

    command = add_command("backfill-grid", forecasting.backfill_grid, _backfill_grid)
    command.add_argument("--days", type=int, default=forecasting.BACKFILL_DAYS)
    command.add_argument(
        "--cycle-hour",
        type=int,
        choices=grid.RUN_HOURS,
        default=forecasting.BACKFILL_CYCLE_HOUR,
    )
    command.add_argument("--horizons", type=int, default=forecasting.BACKFILL_HORIZONS)

    command = add_command(
        "select-champions", training.select_champions, _select_champions
    )
    command.add_argument(
        "--hours", type=int, default=SCORING_WINDOW_HOURS, help="the scoring window"
    )


def _add_streaming_commands(add_command: AddCommand) -> None:
    topic_help = (
        "kafka://<servers>/<name> or a folder; by default a folder in the warehouse"
    )

    def add_stream_command(
        name: str, doc_source: object, action: Action, interval_seconds: int
    ) -> argparse.ArgumentParser:
        command = add_command(name, doc_source, action)
        command.add_argument(
            "--every",
            type=int,
            default=interval_seconds,
            help="seconds between batches",
        )
        command.add_argument(
            "--once", action="store_true", help="process what is there, then stop"
        )
        return command

    command = add_stream_command(
        "produce", EventProducer, _produce, POLL_INTERVAL_SECONDS
    )
    command.add_argument("--topic", help=topic_help)

    command = add_stream_command(
        "consume", _consume, _consume, CONSUMER_INTERVAL_SECONDS
    )
    command.add_argument("into", choices=CONSUMERS)
    command.add_argument("--topic", help=topic_help)

    command = add_stream_command("alert", Alerter, _alert, CONSUMER_INTERVAL_SECONDS)
    command.add_argument("--topic", help=topic_help)
    command.add_argument("--alert-topic", help=topic_help)
    command.add_argument(
        "--cooldown", type=int, default=COOLDOWN_SECONDS, help="in seconds"
    )

    add_stream_command(
        "track-episodes", EpisodeTracker, _track_episodes, CONSUMER_INTERVAL_SECONDS
    )
    add_stream_command(
        "keep-served",
        ServedRowsUpdater,
        _maintain_served_rows,
        CONSUMER_INTERVAL_SECONDS,
    )
    add_command("export-alerts", messages.export_alerts, _export_alerts).add_argument(
        "--alert-topic", help=topic_help
    )


def _configure(tables: Warehouse, options: Namespace) -> None:
    """Overwrite the locations, the alert rules or both from config files."""
    if options.locations:
        tables.locations.replace(
            settings_files.read_locations(tables.spark, options.locations)
        )
    if options.rules:
        tables.alert_rules.replace(
            settings_files.read_rules(tables.spark, options.rules)
        )


def _import_files(tables: Warehouse, options: Namespace) -> None:
    """Import API responses or grid downloads from a directory tree, one record per file."""
    reader_args = tables.spark, options.root, options.source
    if options.kind:
        tables.api_payloads.append(
            object_tree.read_payload_files(*reader_args, options.kind)
        )
    else:
        tables.grid_files.append(object_tree.read_binary_files(*reader_args))


def _backfill_observations(tables: Warehouse, options: Namespace) -> None:
    ingest.backfill(
        tables, options.end or options.now.date(), options.start, options.days
    )


def _backfill_grid(tables: Warehouse, options: Namespace) -> None:
    forecasting.backfill_grid(
        tables, options.now.date(), options.days, options.cycle_hour, options.horizons
    )


def _run_schedule(tables: Warehouse, options: Namespace) -> DataFrame:
    return schedule.run_due_jobs(
        tables, options.since or midnight(options.now.date()), options.now
    )


def _look_up(tables: Warehouse, options: Namespace) -> DataFrame:
    return serving.look_up(tables, options.location, options.model_version)


def _train_corrections(
    job: Callable[..., object], tables: Warehouse, options: Namespace
) -> object:
    return job(
        tables,
        options.now,
        settings=Settings(options.min_samples, options.holdout_percent),
    )


def _train_trees(tables: Warehouse, options: Namespace) -> DataFrame:
    boosting = Boosting(
        **{field.name: getattr(options, field.name) for field in fields(Boosting)}
    )
    return training.train_pooled_trees(tables, options.now, boosting)


def _select_champions(tables: Warehouse, options: Namespace) -> DataFrame:
    return training.select_champions(tables, options.now, options.hours)


def _produce(tables: Warehouse, options: Namespace) -> None:
    producer = EventProducer(
        tables, topic=open_topic(tables, options.topic, tables.observation_topic)
    )
    producer.run(tables.api_payloads.stream(), _get_trigger_interval(options))


def _consume(tables: Warehouse, options: Namespace) -> None:
    """Stream the observation topic into one of its downstream tables."""
    topic = open_topic(tables, options.topic, tables.observation_topic)
    CONSUMERS[options.into](tables).run(topic.stream(), _get_trigger_interval(options))


def _alert(tables: Warehouse, options: Namespace) -> None:
    alert_topic = open_topic(tables, options.alert_topic, tables.alert_topic)
    alerter = Alerter(tables, topic=alert_topic, cooldown_seconds=options.cooldown)
    alerter.run(
        open_topic(tables, options.topic, tables.observation_topic).stream(),
        _get_trigger_interval(options),
    )


def _track_episodes(tables: Warehouse, options: Namespace) -> None:
    EpisodeTracker(tables).run(tables.alerts.stream(), _get_trigger_interval(options))


def _maintain_served_rows(tables: Warehouse, options: Namespace) -> None:
    ServedRowsUpdater(tables).run(
        tables.predictions.stream(), _get_trigger_interval(options)
    )


def _export_alerts(tables: Warehouse, options: Namespace) -> None:
    messages.export_alerts(
        tables, open_topic(tables, options.alert_topic, tables.alert_topic)
    )


def _show_plan_result(tables: Warehouse, options: Namespace) -> DataFrame:
    """Run a plan on the warehouse and print its result."""
    plan = discover_plans()[options.plan]
    plan_params = inspect.signature(plan).parameters
    optional_params = ("hours", "limit", "model_version", "source")
    plan_kwargs = {
        name: value
        for name in optional_params
        if (value := getattr(options, name)) is not None
    }
    if unsupported := plan_kwargs.keys() - plan_params.keys():
        raise SystemExit(
            f"{options.plan} takes no --{unsupported.pop().replace('_', '-')}"
        )
    context = {"now": options.now, "location_id": options.location}
    result = plan(
        tables.spark,
        tables,
        **plan_kwargs,
        **{name: context[name] for name in context.keys() & plan_params.keys()},
    )
    if options.location is None:
        return result
    if "location_id" not in result.columns:
        raise SystemExit(f"the rows of {options.plan} do not belong to locations")
    return result.filter(col("location_id") == options.location)


def open_topic(tables: Warehouse, uri: str | None, default: Topic) -> Topic:
    """Return the topic at `uri` (`kafka://<servers>/<name>` or a folder path), or `default` if it is None."""
    if uri is None:
        return default
    if not uri.startswith("kafka://"):
        return FolderTopic(Folder(tables.spark, uri))
    servers, _, name = uri.removeprefix("kafka://").partition("/")
    return KafkaTopic(servers, name, outbox=tables.folder / "outbox" / name)


def _get_trigger_interval(options: Namespace) -> int | None:
    return None if options.once else options.every


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)
