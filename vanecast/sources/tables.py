"""Upserts and idempotent appends on plain Parquet.

Parquet has neither keys nor MERGE, and overwriting a folder in place would expose partial writes to
readers. Each write therefore goes to a new numbered folder, committed by an atomic rename:

    observations/0000000001/day=2024-10-25/part-...parquet      base segment: all rows of that day
    observations/0000000002/changes=2024-10-25/...              delta segment: the rows of one upsert
    observations/0000000002/changes=2024-10-26/...

A daily partition consists of its latest base segment and any later deltas. Write cost thus scales with
batch size, and periodic compaction merges each partition back into one segment. Commits are immutable,
so a DataFrame remains a snapshot of the table at read time. A table may start from a *seed*:
existing Parquet data that is read in place and never modified.
"""

import json
import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import reduce
from itertools import filterfalse
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    lit,
    pmod,
    raise_error,
    substring_index,
    when,
    xxhash64,
)

from vanecast.functions.times import is_on_days, utc_date
from vanecast.operators.keyed import first_per_key, prefilter_by_keys
from vanecast.runtime import cached, materialize
from vanecast.sources.folders import Folder

_LABEL_PREFIX = "_label-"

# Compaction lists the active segments in this file, so opening a table can skip earlier commits.
_MANIFEST_FILE = "_pieces.json"

# The single partition used by tables without a time column.
_DEFAULT_PARTITION_DATE = date(1970, 1, 1)

# Limit on commit attempts when concurrent writers keep committing first.
_MAX_COMMIT_ATTEMPTS = 10

# Hash partitioning skews task sizes unless each task gets several buckets.
_BUCKETS_PER_TASK = 4

# Above this many rows per key, deduplicate first to avoid sending them all to a single task.
_HIGH_DUPLICATION_THRESHOLD = 100

# Log partitions of _LARGE_DAY_ROWS or more are compacted without a shuffle, at about _COMPACTED_FILE_ROWS per file.
_LARGE_DAY_ROWS = 100_000
_COMPACTED_FILE_ROWS = 3_000_000


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key, partitioning time column and sort order within files.

    `newest_by` holds SQL expressions that order the versions of a key when writes may arrive out of
    order. `issue` is the subset of a log table's key shared by the many small rows delivered together.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    time: str | None = None
    sort_by: tuple[str, ...] = ()
    newest_by: tuple[str, ...] = ()
    issue: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, rows: DataFrame) -> DataFrame:
        """Project and cast `rows` to the table's schema, filling missing non-key columns with null."""
        input_columns = set(rows.columns)
        if missing := set(self.key) - input_columns:
            raise ValueError(
                f"rows for {self.name} lack the key columns {sorted(missing)}"
            )
        exprs = {
            name: name if name in input_columns else "NULL" for name in self.columns
        }
        return rows.selectExpr(
            *(
                f"CAST({exprs[name]} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )


class _Segment(NamedTuple):
    """The data written by one commit to one daily partition."""

    commit: int
    kind: str
    day: date


class _Snapshot(NamedTuple):
    """A table version and the active segments of each daily partition, oldest first."""

    version: int
    days: dict[date, tuple[_Segment, ...]]


_RowFilter = Callable[[DataFrame], DataFrame]


def _identity_filter(rows: DataFrame) -> DataFrame:
    return rows


class Table(ABC):
    """Base class with the read, commit and compaction logic shared by log and keyed tables."""

    # Folder name prefixes for base segments (a whole day) and delta segments.
    _WHOLE: ClassVar[str]
    _ADDED: ClassVar[str]

    def __init__(self, spec: TableSpec, folder: Folder, seed: Folder | None = None):
        self.spec = spec
        self.folder = folder
        # Number of commits made through this instance since it last compacted the table.
        self.uncompacted_writes = 0
        self._seed = seed
        self._spark = folder.spark
        self._known: _Snapshot | None = None

    @property
    def version(self) -> int:
        """The latest commit number, or 0 if there are no commits."""
        return self._state().version

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the table, optionally from `since` through `until`. Other partitions are pruned before listing."""
        start_date = since.astimezone(UTC).date() if since else date.min
        end_date = until.astimezone(UTC).date() if until else date.max
        rows = self._scan(self._pieces(lambda day: start_date <= day <= end_date))
        if since:
            rows = rows.filter(F.col(self.spec.time) >= since)
        if until:
            rows = rows.filter(F.col(self.spec.time) <= until)
        return rows

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given UTC days."""
        return self._scan(self._pieces(lambda day: day in days)).filter(
            self._falls_on(days)
        )

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self._load([])

    def count_by_day(self, rows: DataFrame) -> dict[date, int]:
        """Count `rows` per table partition. Collects one row per day to the driver."""
        return dict(rows.groupBy(self._day).count().collect())

    def last_label(self) -> str | None:
        """Return the latest write's label. It is committed atomically with the rows, so it can track progress."""
        last_write_version = next(
            filterfalse(self._is_compaction, range(self.version, 0, -1)), 0
        )
        names = self._commit_folder(last_write_version).names()
        return next(
            (
                name.removeprefix(_LABEL_PREFIX)
                for name in names
                if name.startswith(_LABEL_PREFIX)
            ),
            None,
        )

    def fragmented_days(self, before: date = date.max) -> list[date]:
        """Return the days earlier than `before` that have uncompacted delta segments."""
        return sorted(
            {
                segment.day
                for segment in self._pieces(lambda day: day < before)
                if segment.kind == self._ADDED
            }
        )

    def count_files(self, day: date) -> int:
        """Count the data files that a read of `day` opens, excluding the seed."""
        folders = map(self._folder_of, self._state().days.get(day, ()))
        return sum(
            name.endswith(".parquet") for folder in folders for name in folder.names()
        )

    def compact(self, days: Collection[date]) -> None:
        """Rewrite each of `days` as one segment, without changing rows or affecting incremental readers."""
        if days:
            self._commit(
                self._WHOLE, lambda: self._merged(days), [_MANIFEST_FILE], days
            )
        self.uncompacted_writes = 0

    def superseded_paths(self) -> list[str]:
        """Return the paths of inactive segments. They may be deleted once all incremental readers are past them."""
        snapshot = self._state()
        versions = (
            version for version in self._commit_numbers() if version <= snapshot.version
        )
        segments = (
            segment for version in versions for segment in self._pieces_of(version)
        )
        return [
            self._folder_of(segment).path
            for segment in segments
            if segment not in snapshot.days[segment.day]
        ]

    @abstractmethod
    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        """Read the partitions made up of `segments`, plus all seed rows that have not been superseded."""

    @abstractmethod
    def _written_rows(self, days: Collection[date]) -> DataFrame:
        """Return the rows that base segments for `days` must contain."""

    def _merged(self, days: Collection[date]) -> DataFrame:
        """Return `_written_rows`, rebalanced to produce few output files."""
        return self._balanced(self._written_rows(days), 1)

    @property
    def _day(self) -> Column:
        return (
            utc_date(self.spec.time) if self.spec.time else lit(_DEFAULT_PARTITION_DATE)
        )

    def _falls_on(self, days: Collection[date]) -> Column:
        return (
            is_on_days(self.spec.time, days)
            if self.spec.time
            else lit(_DEFAULT_PARTITION_DATE in days)
        )

    def _commit_folder(self, version: int) -> Folder:
        return self.folder / f"{version:010d}"

    def _folder_of(self, segment: _Segment) -> Folder:
        return self._commit_folder(segment.commit) / f"{segment.kind}={segment.day}"

    def _commit_numbers(self) -> list[int]:
        return [int(name) for name in self.folder.names() if name.isdigit()]

    def _pieces_of(self, version: int) -> list[_Segment]:
        name_parts = (
            name.partition("=") for name in self._commit_folder(version).names()
        )
        kinds = (self._WHOLE, self._ADDED)
        return [
            _Segment(version, kind, date.fromisoformat(day))
            for kind, _, day in name_parts
            if kind in kinds
        ]

    def _is_compaction(self, version: int) -> bool:
        return (self._commit_folder(version) / _MANIFEST_FILE).exists()

    def _pieces(self, day_filter: Callable[[date], bool]) -> list[_Segment]:
        return [
            segment
            for day, segments in self._state().days.items()
            if day_filter(day)
            for segment in segments
        ]

    def _pieces_after(self, version: int) -> list[_Segment]:
        return [
            segment
            for commit in range(version + 1, self.version + 1)
            for segment in self._pieces_of(commit)
        ]

    def _state(self) -> _Snapshot:
        """Return the latest snapshot. Commits are immutable and sequential, so list once, then probe for the next."""
        snapshot = self._known or self._listed_state()
        while self._commit_folder(snapshot.version + 1).exists():
            snapshot = self._with_commit(snapshot, snapshot.version + 1)
        self._known = snapshot
        return snapshot

    def _listed_state(self) -> _Snapshot:
        versions = self._commit_numbers()
        snapshot = _Snapshot(0, {})
        if last_compaction := next(filter(self._is_compaction, reversed(versions)), 0):
            for commit, kind, day in json.loads(
                self._commit_folder(last_compaction).read_file(_MANIFEST_FILE)
            ):
                segment = _Segment(commit, kind, date.fromisoformat(day))
                snapshot.days[segment.day] = (
                    *snapshot.days.get(segment.day, ()),
                    segment,
                )
        for version in versions:
            if version >= last_compaction:
                snapshot = self._with_commit(snapshot, version)
        return snapshot

    def _with_commit(self, snapshot: _Snapshot, version: int) -> _Snapshot:
        updated_days = {
            segment.day: (
                (segment,)
                if segment.kind == self._WHOLE
                else (*snapshot.days.get(segment.day, ()), segment)
            )
            for segment in self._pieces_of(version)
        }
        return _Snapshot(version, snapshot.days | updated_days)

    def _load(self, segments: Sequence[_Segment]) -> DataFrame:
        rows = self._spark.read.schema(self.spec.schema).parquet(
            *(self._folder_of(segment).path for segment in segments)
        )
        # An explicitly empty relation lets the optimiser eliminate joins against it.
        return rows if segments else rows.filter(lit(False))

    def _with_seed(
        self, segments: Sequence[_Segment], seed_filter: Column
    ) -> DataFrame:
        if self._seed is None:
            return self._load(segments)
        seed = (
            self._spark.read.schema(self.spec.schema)
            .parquet(self._seed.path)
            .filter(seed_filter)
        )
        return seed.unionByName(self._load(segments)) if segments else seed

    def _placed(self, rows: DataFrame, n_buckets: float) -> DataFrame:
        """Conform `rows` and add the `day` and `_bucket` shuffle keys. Buckets are evenly sized."""
        bucket = pmod(xxhash64(*self.spec.key), lit(max(round(n_buckets), 1)))
        return self.spec.conform(rows).withColumns(
            {"day": self._day, "_bucket": bucket}
        )

    def _balanced(self, rows: DataFrame, n_buckets: float) -> DataFrame:
        """Rebalance `rows` for writing. Spark splits large days by size; buckets parallelise a few small ones."""
        return self._placed(rows, n_buckets).hint("rebalance", "day", "_bucket")

    def _cores_per_day(self, days: Collection[date]) -> float:
        return (
            self._spark.sparkContext.defaultParallelism
            * _get_max_partition_fraction(days)
        )

    def _stage(self, kind: str, rows: DataFrame) -> Folder:
        """Write `rows`, which must have a `day` column, to a new staging folder that is invisible to readers."""
        staging = self.folder / f"staging-{uuid.uuid4().hex}"
        sorted_rows = rows.sortWithinPartitions("day", *self.spec.sort_by)
        sorted_rows.select(
            *self.spec.columns, F.col("day").alias(kind)
        ).write.partitionBy(kind).parquet(staging.path)
        return staging

    def _commit(
        self,
        kind: str,
        build_rows: Callable[[], DataFrame],
        markers: Collection[str] = (),
        built_on: Collection[date] = (),
        revise: Callable[[Folder], Folder] | None = None,
    ) -> int:
        """Write the next commit and return its version. All `markers` are created, even those without rows.

        Uses optimistic concurrency: only one writer can rename its folder to a given version. The others retry
        with the next version, calling `build_rows` again if a concurrent commit modified a day in `built_on`.

        `revise` receives the staged folder and returns either that folder or a replacement to commit.
        """
        staging, read_version = None, 0
        for _ in range(_MAX_COMMIT_ATTEMPTS):
            # Losing a rename race can move the staging folder inside the winning commit, where readers ignore it.
            if staging is None or not staging.exists():
                read_version = self.version
                staging = self._stage(kind, build_rows())
                if revise:
                    staging = revise(staging)
                for name in set(markers).difference(staging.names(), [_MANIFEST_FILE]):
                    (staging / name).create()
            snapshot = self._state()
            if any(
                segment.day in built_on for segment in self._pieces_after(read_version)
            ):
                staging = None
                continue
            if _MANIFEST_FILE in markers:
                manifest = [
                    segment
                    for segments in snapshot.days.values()
                    for segment in segments
                ]
                staging.write_file(
                    _MANIFEST_FILE, json.dumps(manifest, default=str).encode()
                )
            if staging.rename_to(self._commit_folder(snapshot.version + 1)):
                self.uncompacted_writes += 1
                return snapshot.version + 1
        raise OSError(
            f"could not commit to {self.folder.path} in {_MAX_COMMIT_ATTEMPTS} attempts"
        )


class LogTable(Table):
    """An append-only table with idempotent writes: retries never create duplicate keys."""

    _WHOLE, _ADDED = "compacted", "day"

    def append(
        self, rows: DataFrame, days: Collection[date] | None = None
    ) -> DataFrame:
        """Append the rows whose keys are not in the table yet, and return them as written.

        Pass `days` if the possible partitions are known, to avoid an extra pass over `rows`.
        All of these partitions are checked for existing keys.

        If `spec.issue` is set, checking for existing keys takes a separate pass. Materialized rows are simply
        reread. Rows that would rescan their input files are staged first, and the check reads the staged data.
        The new rows are then rewritten only if an issue already exists in the table, such as after a retry.
        """
        if days is None:
            with cached(self.spec.conform(rows)) as batch:
                return self.append(batch, self.count_by_day(batch))
        if not days:
            return self.empty()
        n_buckets = self._cores_per_day(days)
        stage_first = bool(self.spec.issue and rows.inputFiles())

        def build_rows() -> DataFrame:
            return self._balanced(
                rows if stage_first else self.unseen(rows, days), n_buckets
            )

        def drop_existing(staging: Folder) -> Folder:
            staged_rows = self._spark.read.schema(self.spec.schema).parquet(
                staging.path
            )
            new_rows = self.unseen(staged_rows, days)
            return (
                staging
                if new_rows is staged_rows
                else self._stage(self._ADDED, self._balanced(new_rows, n_buckets))
            )

        version = self._commit(
            self._ADDED,
            build_rows,
            built_on=days,
            revise=drop_existing if stage_first else None,
        )
        return self._load(self._pieces_of(version))

    def append_once(self, rows: DataFrame) -> set[date]:
        """Like `append`, but also deduplicate `rows` by key. Return the days covered by `rows`.

        Deduplication reuses the write's shuffle, unless a heavily duplicated key requires a separate step first.
        """
        batch, newest_first = self.spec.conform(rows), [desc(self.spec.time)]
        key_counts = batch.groupBy(self._day.alias("day"), *self.spec.key).count()
        stats = (
            key_counts.groupBy("day")
            .agg(F.count("*").alias("n_keys"), F.max("count").alias("most_copies"))
            .collect()
        )
        if any(row.most_copies > _HIGH_DUPLICATION_THRESHOLD for row in stats):
            batch = first_per_key(batch, self.spec.key, newest_first)
        days = {row.day: row.n_keys for row in stats}

        def deduplicate() -> DataFrame:
            n_tasks = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
            bucketed = self._placed(
                self.unseen(batch, days),
                _BUCKETS_PER_TASK * n_tasks * _get_max_partition_fraction(days),
            )
            dedup_key = list(
                dict.fromkeys(["day", *self.spec.sort_by, *self.spec.key, "_bucket"])
            )
            return first_per_key(
                bucketed.repartition("day", "_bucket"), dedup_key, newest_first
            )

        if days:
            self._commit(self._ADDED, deduplicate, built_on=days)
        return set(days)

    def unseen(self, rows: DataFrame, days: Collection[date]) -> DataFrame:
        """Return the rows whose keys are not in the table. All `rows` must fall within `days`.

        If `spec.issue` is set, a Spark job compares the issues first. Row keys are then compared only for
        issues present on both sides, so an append does not shuffle all previously appended data.
        If no issues overlap, the `rows` object itself is returned.
        """
        existing = self.read_days(days)
        issue_key = list(self.spec.issue)
        if issue_key:
            overlap = materialize(
                existing.select(issue_key)
                .distinct()
                .join(rows.select(issue_key).distinct(), issue_key)
            )
            if overlap.isEmpty():
                return rows
            existing = prefilter_by_keys(existing, overlap, issue_key)
        return rows.join(existing, list(self.spec.key), "left_anti")

    def added_after(self, version: int) -> DataFrame:
        """Return the rows appended by commits after `version`."""
        return self._load(
            [
                segment
                for segment in self._pieces_after(version)
                if segment.kind == self._ADDED
            ]
        )

    def stream(self) -> DataFrame:
        """Stream all existing rows, followed by each append as it is committed."""
        reader = self._spark.readStream.schema(self.spec.schema)
        appended = reader.parquet(
            f"{self.folder.path}/[0-9]*/{self._ADDED}=*/*.parquet"
        )
        if self._seed is None:
            return appended
        # The file source requires a directory or a glob, but the seed may be a single file.
        parent, _, name = self._seed.path.rpartition("/")
        return reader.parquet(f"{parent}/{{{name}}}").unionByName(appended)

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        return self._with_seed(segments, lit(True))

    def _written_rows(self, days: Collection[date]) -> DataFrame:
        return self._load(self._pieces(lambda day: day in days))

    def _merged(self, days: Collection[date]) -> DataFrame:
        """Coalesce large partitions of small rows without a shuffle, as appends are already partitioned by day."""
        row_counts = (
            self.count_by_day(self._written_rows(days)) if self.spec.issue else {}
        )
        n_files = {
            day: math.ceil(n / _COMPACTED_FILE_ROWS)
            for day, n in row_counts.items()
            if n >= _LARGE_DAY_ROWS
        }
        coalesced = (
            self._placed(self._written_rows([day]).coalesce(count), 1)
            for day, count in n_files.items()
        )
        return reduce(
            DataFrame.union, coalesced, super()._merged(set(days) - n_files.keys())
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Upserts are stored as deltas and merged per daily partition."""

    _WHOLE, _ADDED = "day", "changes"

    def upsert(self, rows: DataFrame, label: str | None = None) -> dict[date, int]:
        """Insert or replace `rows` by key, without reading or rewriting existing data.

        `rows` must be unique by key unless `newest_by` is set. In that case the highest version of each key
        is kept, so writes may arrive in any order; a row with a null version replaces all earlier writes.
        Returns the number of input rows per day, or an empty dict if the table has no time column.
        """
        if not self.spec.time:
            self.upsert_days([_DEFAULT_PARTITION_DATE], rows, label)
            return {}
        with cached(rows) as batch:
            daily_counts = self.count_by_day(batch)
            self.upsert_days(daily_counts, batch, label)
        return daily_counts

    def upsert_days(
        self, days: Collection[date], rows: DataFrame, label: str | None = None
    ) -> None:
        """Upsert into known partitions, avoiding an extra pass over `rows`. `days` must cover every row."""
        range_error = raise_error(
            f"a row for {self.spec.name} lies outside the days given"
        )
        bucketed = self._placed(rows, self._cores_per_day(days))
        batch = bucketed.withColumn(
            "day", when(self._falls_on(days), F.col("day")).otherwise(range_error)
        )
        if days or label:
            self._commit(
                self._ADDED,
                lambda: batch.hint("rebalance", "day", "_bucket"),
                _get_label_markers(label),
            )

    def replace_days(
        self, days: Collection[date], rows: DataFrame, label: str | None = None
    ) -> None:
        """Overwrite the partitions for `days`, and any other partitions present in `rows`."""
        markers = [f"{self._WHOLE}={day}" for day in days] + _get_label_markers(label)
        self._commit(
            self._WHOLE,
            lambda: self._balanced(rows, self._cores_per_day(days)),
            markers,
        )

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the entire table with `rows`."""
        seed_days = (
            self.count_by_day(self._with_seed([], lit(True)))
            if self.spec.time
            else [_DEFAULT_PARTITION_DATE]
        )
        self.replace_days({*seed_days, *self._state().days}, rows, label)

    def stored_keys(self) -> DataFrame:
        """Return the table's keys, possibly with duplicates. Deltas are not merged, which avoids a shuffle."""
        segments = self._pieces(lambda _: True)
        replaced_days = {
            segment.day for segment in segments if segment.kind == self._WHOLE
        }
        return self._with_seed(segments, ~self._falls_on(replaced_days)).select(
            *self.spec.key
        )

    def read_among(
        self, keys: DataFrame, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read the table, or only `days`, applying `prefilter_by_keys` with `keys` before merging deltas."""
        if non_key_columns := set(keys.columns) - set(self.spec.key):
            raise ValueError(
                f"{sorted(non_key_columns)} are not key columns of {self.spec.name}"
            )
        segments = self._pieces(lambda day: days is None or day in days)
        rows = self._scan(
            segments, lambda df: prefilter_by_keys(df, keys, keys.columns)
        )
        return rows if days is None else rows.filter(self._falls_on(days))

    def changes_after(
        self, version: int, previous_rows: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the upserts after `version`, merged into `previous_rows` (a subset of that version) if given.

        Returns None if any partition has been overwritten since, as that may have deleted rows.
        """
        segments = self._pieces_after(version)
        if not all(
            map(
                self._is_compaction,
                {segment.commit for segment in segments if segment.kind == self._WHOLE},
            )
        ):
            return None
        base = self.empty() if previous_rows is None else previous_rows
        return self._settled(
            base, [segment for segment in segments if segment.kind == self._ADDED]
        )

    def _scan(
        self, segments: Sequence[_Segment], prefilter: _RowFilter = _identity_filter
    ) -> DataFrame:
        """Read `segments`, shuffling only partitions with deltas. Key filters are still pushed down to the files."""
        deltas = [segment for segment in segments if segment.kind == self._ADDED]
        bases = {
            segment.day: segment for segment in segments if segment.kind == self._WHOLE
        }
        changed = {segment.day for segment in deltas}
        unchanged_rows = self._with_seed(
            [bases[day] for day in bases.keys() - changed],
            ~self._falls_on(bases.keys() | changed),
        )
        if not changed:
            return prefilter(unchanged_rows)
        base_rows = self._with_seed(
            [bases[day] for day in bases.keys() & changed],
            self._falls_on(changed - bases.keys()),
        )
        return prefilter(unchanged_rows).unionByName(
            self._settled(base_rows, deltas, prefilter)
        )

    def _written_rows(self, days: Collection[date]) -> DataFrame:
        return self.read_days(days)

    def _settled(
        self,
        base: DataFrame,
        deltas: Sequence[_Segment],
        prefilter: _RowFilter = _identity_filter,
    ) -> DataFrame:
        if not deltas:
            return prefilter(base)
        commit = substring_index(
            substring_index("_metadata.file_path", "/", -3), "/", 1
        ).cast("bigint")
        candidates = base.withColumn("_commit", lit(0)).unionByName(
            self._load(deltas).withColumn("_commit", commit)
        )
        candidates = prefilter(candidates)
        version_cols = list(map(expr, self.spec.newest_by))
        if version_cols:
            last_unversioned = F.max(
                when(version_cols[0].isNull(), F.col("_commit")).otherwise(0)
            )
            candidates = candidates.withColumn(
                "_floor", last_unversioned.over(Window.partitionBy(*self.spec.key))
            )
            candidates = candidates.filter("_commit >= _floor")
        newest_first = [*(col.desc() for col in version_cols), desc("_commit")]
        return first_per_key(candidates, self.spec.key, newest_first).select(
            *self.spec.columns
        )


def _get_label_markers(label: str | None) -> list[str]:
    return [_LABEL_PREFIX + label] if label else []


def _get_max_partition_fraction(days: Collection[date]) -> float:
    """Return the largest day's fraction of rows. Uses counts if `days` has them, so sparse days do not dilute it."""
    sizes = list(days.values()) if isinstance(days, Mapping) else [1] * len(days)
    return max(sizes) / sum(sizes) if any(sizes) else 0.0
