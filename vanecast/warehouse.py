"""Catalog of a deployment's tables, stored under a single root folder."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from vanecast import schemas
from vanecast.runtime import configure_session, scratch_folder
from vanecast.sources.folders import Folder
from vanecast.sources.raw_store import RawStore
from vanecast.sources.tables import KeyedTable, LogTable, Table, TableSpec
from vanecast.sources.topics import FolderTopic

_SEED_SUFFIX = ".parquet"


class Warehouse:
    """The tables that the jobs read and write.

    All data is written under `path`. Each table is seeded from `<seed_path>/<name>.parquet` if that
    exists, and starts empty otherwise. Seed data is read in place and never modified.
    """

    def __init__(self, spark: SparkSession, path: str, seed_path: str | None = None):
        configure_session(spark)
        self.spark = spark
        self.folder = Folder(spark, path)
        self._seeds = _find_seeds(Folder(spark, seed_path)) if seed_path else {}
        self.tables: dict[str, Table] = {}

        self.locations = self._keyed(schemas.LOCATIONS)
        self.alert_rules = self._keyed(schemas.ALERT_RULES)

        self.api_payloads = self._log(schemas.API_PAYLOADS)
        self.grid_files = self._log(schemas.GRID_FILES)
        self.grid_cells = self._log(schemas.GRID_CELLS)
        self.topic_messages = self._log(schemas.TOPIC_MESSAGES)

        self.raw_payloads = RawStore(self._log(schemas.RAW_PAYLOADS))
        self.raw_files = RawStore(self._log(schemas.RAW_FILES))
        self.raw_runs = RawStore(self._log(schemas.RAW_RUNS))
        self.quarantined_payloads = self._log(schemas.QUARANTINED_PAYLOADS)
        self.quarantined_messages = self._log(schemas.QUARANTINED_MESSAGES)

        self.observations = self._keyed(schemas.OBSERVATIONS)
        self.observation_tails = self._keyed(schemas.OBSERVATION_TAILS)
        self.features = self._keyed(schemas.FEATURES)
        self.grid_features = self._keyed(schemas.GRID_FEATURES)
        self.nwp_forecasts = self._keyed(schemas.NWP_FORECASTS)
        self.predictions = self._log(schemas.PREDICTIONS)
        self.served_issues = self._keyed(schemas.SERVED_ISSUES)
        self.latest_forecasts = self._keyed(schemas.LATEST_FORECASTS)

        self.model_champions = self._keyed(schemas.MODEL_CHAMPIONS)
        self.model_artifacts = self._keyed(schemas.MODEL_ARTIFACTS)
        self.ungated_blends = self._keyed(schemas.UNGATED_BLENDS)
        self.nowcast_models = self._keyed(schemas.NOWCAST_MODELS)
        self.tree_gates = self._keyed(schemas.TREE_GATES)

        self.alerts = self._log(schemas.ALERTS)
        self.alert_episodes = self._keyed(schemas.ALERT_EPISODES)

        self.accepted_events = self._log(schemas.ACCEPTED_EVENTS)
        self.consumed_events = self._log(schemas.CONSUMED_EVENTS)
        self.unique_events = self._log(schemas.UNIQUE_EVENTS)
        self.counted_events = self._log(schemas.COUNTED_EVENTS)
        self.hourly_rollup = self._keyed(schemas.HOURLY_ROLLUP)
        self.live_features = self._keyed(schemas.LIVE_FEATURES)
        self.live_truth = self._keyed(schemas.LIVE_TRUTH)
        self.daily_errors = self._keyed(schemas.DAILY_ERRORS)
        self.live_scores = self._keyed(schemas.LIVE_SCORES)

        self.observation_topic = FolderTopic(self.folder / "observation_topic")
        self.alert_topic = FolderTopic(self.folder / "alert_topic")
        self.tables |= {
            "observation_topic": self.observation_topic.log,
            "alert_topic": self.alert_topic.log,
        }

    @classmethod
    def copy_of(cls, spark: SparkSession, seed_path: str) -> Warehouse:
        """Create an isolated, writable, zero-copy clone of the tables in `seed_path`."""
        return cls(spark, scratch_folder(spark), seed_path)

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL statement with table names in braces, e.g. `SELECT count(*) FROM {predictions}`."""
        referenced_tables = {
            name: table.read()
            for name, table in self.tables.items()
            if f"{{{name}}}" in statement
        }
        return self.spark.sql(statement, **referenced_tables)

    def progress_folder(self, job: str) -> Folder:
        """Return the folder where `job` checkpoints its progress."""
        return self.folder / "progress" / job

    def new_run_folder(self, name: str) -> Folder:
        """Return a unique output folder for a run. Folder names sort chronologically."""
        return (
            self.folder
            / name
            / f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )

    def save_report(self, job: str, report: DataFrame) -> DataFrame:
        """Write a job's report under `reports/<job>` and return a DataFrame backed by the saved files."""
        path = self.new_run_folder(f"reports/{job}").path
        report.write.parquet(path)
        return self.spark.read.schema(report.schema).parquet(path)

    def _keyed(self, spec: TableSpec) -> KeyedTable:
        table = self.tables[spec.name] = KeyedTable(
            spec, self.folder / spec.name, self._seeds.get(spec.name)
        )
        return table

    def _log(self, spec: TableSpec) -> LogTable:
        table = self.tables[spec.name] = LogTable(
            spec, self.folder / spec.name, self._seeds.get(spec.name)
        )
        return table


def _find_seeds(folder: Folder) -> dict[str, Folder]:
    """Map table names to seed datasets in `folder`. Raise if none exist, since that indicates a wrong path."""
    filenames = [name for name in folder.names() if name.endswith(_SEED_SUFFIX)]
    if not filenames:
        raise FileNotFoundError(f"there is no <table>{_SEED_SUFFIX} in {folder.path}")
    return {name.removesuffix(_SEED_SUFFIX): folder / name for name in filenames}
