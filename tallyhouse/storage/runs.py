"""An output directory in which each run's Parquet tables are committed atomically.

::

    <root>/attempts/<random id>/<table>/   tables written by one attempt of a run
    <root>/commits/<number>.json           identifies a run and the attempt that completed it
    <root>/volumes/<number>.json           100 consecutive commits, to load a long log faster

Readers rely only on the commit log, so files left by an aborted attempt are never visible. Commit
numbers are consecutive, which provides optimistic concurrency control: two writers that start from
the same history claim the same number, and the second fails instead of billing the same charges
again. Nothing is ever overwritten or deleted.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.algorithms.frames import create_empty_df, union_by_name
from tallyhouse.runtime.files import glob_names, write_text_atomically, read_text
from tallyhouse.runtime.session import run_concurrently

# The column with the ID of the attempt that wrote a row, and the partition column for buckets.
WRITTEN_BY_COLUMN = "written_by"
BUCKET_COLUMN = "bucket"

_COMMITS_PER_SEGMENT = 100


class ConcurrentRunError(RuntimeError):
    """Another run committed while this one was in progress, so this run must be restarted."""


@dataclass(frozen=True)
class Commit:
    """Metadata of a completed run: its attempt, its table schemas and the tables it replaces.

    For bucketed tables, it also records which ``buckets`` were written and which were replaced.
    """

    run_id: str
    attempt: str
    schemas: dict[str, dict]
    replaces: list[str]
    buckets: dict[str, list[int]] = field(default_factory=dict)
    replaced_buckets: dict[str, list[int]] = field(default_factory=dict)

    def schema(self, table: str) -> StructType:
        """Return the schema of ``table`` as written by this run."""
        return StructType.fromJson(self.schemas[table])

    def parts(self, table: str) -> list["Part"]:
        """Return the parts of ``table`` written by this run."""
        buckets = self.buckets.get(table, [None]) if table in self.schemas else []
        return [Part(self, bucket) for bucket in buckets]


class Part(NamedTuple):
    """One data directory of a table: a run's entire output, or a single ``bucket`` of it."""

    commit: Commit
    bucket: int | None


class RunStore:
    """The committed runs in an output directory, as of the time the store was opened."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits: list[Commit] = []
        while next_commits := self._following_commits():
            self.commits += [Commit(**commit) for commit in next_commits]

    def run_once(
        self, run_id: str, stage_tables: Callable[["Attempt"], object]
    ) -> dict[str, DataFrame]:
        """Call ``stage_tables`` on a new attempt and commit it, unless ``run_id`` is committed.

        In both cases, return the run's tables by name, read back from storage.
        """
        commit = next(
            (commit for commit in self.commits if commit.run_id == run_id), None
        )
        if commit is None:
            attempt = Attempt(self, run_id)
            stage_tables(attempt)
            commit = self.commit(attempt)
        return self.tables_of(commit)

    def tables_of(self, commit: Commit) -> dict[str, DataFrame]:
        """Return the rows written by one run, keyed by table name."""
        return {table: self.read_runs(table, [commit]) for table in commit.schemas}

    def commit(self, attempt: "Attempt") -> Commit:
        """Flush the attempt's pending writes and commit them atomically."""
        commit = attempt.flush()
        try:
            write_text_atomically(
                self.spark,
                self._commit_file(attempt.number),
                json.dumps(asdict(commit)),
            )
        except FileExistsError as error:
            raise ConcurrentRunError(
                f"run {commit.run_id} was overtaken in {self.root}"
            ) from error
        self.commits.append(commit)
        if len(self.commits) % _COMMITS_PER_SEGMENT == 0:
            volume_json = json.dumps(
                [asdict(entry) for entry in self.commits[-_COMMITS_PER_SEGMENT:]]
            )
            with suppress(FileExistsError):
                write_text_atomically(
                    self.spark, self._volume_file(len(self.commits)), volume_json
                )
        return commit

    def segments(self, table: str, skip: int = 0) -> list[Commit]:
        """Return the commits after the first ``skip`` that contain current rows of ``table``."""
        active_commits: list[Commit] = []
        for commit in self.commits[skip:]:
            if table in commit.replaces:
                active_commits.clear()
            if table in commit.schemas:
                active_commits.append(commit)
        return active_commits

    def parts(self, table: str, skip: int = 0) -> list[Part]:
        """Return the parts of the table's :meth:`segments`, excluding superseded buckets."""
        parts_by_bucket = defaultdict(list)
        for commit in self.segments(table, skip):
            for bucket in commit.replaced_buckets.get(table, ()):
                parts_by_bucket[bucket].clear()
            for part in commit.parts(table):
                parts_by_bucket[part.bucket].append(part)
        return [part for parts in parts_by_bucket.values() for part in parts]

    def read(
        self,
        table: str,
        base: DataFrame | None = None,
        skip: int = 0,
        buckets: Collection[int] | None = None,
        with_origin: bool = False,
    ) -> DataFrame:
        """Read the committed rows of ``table``, appended to ``base`` by column name if given.

        If ``buckets`` is given, all other bucket directories are pruned. ``with_origin`` adds
        :data:`WRITTEN_BY_COLUMN`.
        """
        if not self.segments(table, skip) and base is None:
            raise KeyError(f"no committed run in {self.root} has a table {table}")
        parts = self.parts(table, skip)
        if buckets is not None:
            parts = [
                part for part in parts if part.bucket is None or part.bucket in buckets
            ]
        scans = self._scans(table, parts, with_origin)
        return union_by_name(
            [base, *scans] if base is not None else scans or [self._nothing(table)]
        )

    def read_runs(self, table: str, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows of ``table`` written by ``commits``, including superseded rows."""
        parts = [part for commit in commits for part in commit.parts(table)]
        return union_by_name(
            self._scans(table, parts, with_origin=False) or [self._nothing(table)]
        )

    def superseded_folders(self) -> list[str]:
        """Return the directories superseded by later runs, which no current table references."""
        folders = set()
        for table in {table for commit in self.commits for table in commit.schemas}:
            all_parts = (
                part for commit in self.commits for part in commit.parts(table)
            )
            folders |= {self._folder(table, part) for part in all_parts}
            folders -= {self._folder(table, part) for part in self.parts(table)}
        return sorted(folders)

    def location(self, attempt_id: str, table: str) -> str:
        """Return the directory of ``table`` for the given attempt."""
        return f"{self.root}/attempts/{attempt_id}/{table}"

    def _folder(self, table: str, part: Part) -> str:
        table_path = self.location(part.commit.attempt, table)
        return (
            table_path
            if part.bucket is None
            else f"{table_path}/{BUCKET_COLUMN}={part.bucket}"
        )

    def _commit_file(self, number: int) -> str:
        return f"{self.root}/commits/{number:010d}.json"

    def _volume_file(self, last_number: int) -> str:
        return f"{self.root}/volumes/{last_number:010d}.json"

    def _following_commits(self) -> list[dict]:
        loaded_count = len(self.commits)
        if loaded_count % _COMMITS_PER_SEGMENT == 0:
            if volume_json := read_text(
                self.spark, self._volume_file(loaded_count + _COMMITS_PER_SEGMENT)
            ):
                return json.loads(volume_json)
        commit_json = read_text(self.spark, self._commit_file(loaded_count + 1))
        return [json.loads(commit_json)] if commit_json else []

    def _nothing(self, table: str) -> DataFrame:
        return create_empty_df(
            self.spark, self.segments(table)[-1].schema(table).toDDL()
        )

    def _scans(
        self, table: str, parts: Sequence[Part], with_origin: bool
    ) -> list[DataFrame]:
        """Build one scan per distinct schema, regardless of how many runs wrote to the table."""
        paths_by_schema = defaultdict(list)
        for part in parts:
            paths_by_schema[part.commit.schema(table)].append(self._folder(table, part))
        scans = [
            self.spark.read.schema(schema).parquet(*paths)
            for schema, paths in paths_by_schema.items()
        ]
        attempt_id = F.regexp_extract("_metadata.file_path", r".*/attempts/(\w+)/", 1)
        return [
            scan.withColumn(WRITTEN_BY_COLUMN, attempt_id) if with_origin else scan
            for scan in scans
        ]


class Attempt:
    """Staged writes for one attempt of a run. Readers see them only after the store commits."""

    def __init__(self, store: RunStore, run_id: str):
        self.store = store
        self.number = len(store.commits) + 1
        self._commit = Commit(run_id, uuid.uuid4().hex, schemas={}, replaces=[])
        self._unwritten: dict[str, DataFrame] = {}

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        """Stage rows to append to the named tables."""
        self._unwritten.update(tables)

    def replace(self, table: str, rows: DataFrame) -> None:
        """Stage ``rows`` as a full replacement of ``table``. Earlier runs keep their versions."""
        self._unwritten[table] = rows
        self._commit.replaces.append(table)

    def append_buckets(
        self, table: str, rows: DataFrame, replaced_buckets: Collection[int] = ()
    ) -> None:
        """Stage ``rows`` partitioned by :data:`BUCKET_COLUMN`, superseding ``replaced_buckets``."""
        self._unwritten[table] = rows
        self._commit.replaced_buckets[table] = sorted(replaced_buckets)

    def flush(self) -> Commit:
        """Write the staged tables concurrently and return commit metadata for all writes so far."""
        writes = [
            partial(self._write, table, rows) for table, rows in self._unwritten.items()
        ]
        run_concurrently(self.store.spark, *writes)
        self._unwritten.clear()
        return self._commit

    def _write(self, table: str, rows: DataFrame) -> None:
        location = self.store.location(self._commit.attempt, table)
        if table in self._commit.replaced_buckets:
            rows.hint("rebalance", BUCKET_COLUMN).write.parquet(
                location, partitionBy=BUCKET_COLUMN
            )
            partition_dirs = glob_names(
                self.store.spark, f"{location}/{BUCKET_COLUMN}=*"
            )
            self._commit.buckets[table] = sorted(
                int(name.partition("=")[2]) for name in partition_dirs
            )
            rows = rows.drop(BUCKET_COLUMN)
        else:
            rows.write.parquet(location)
        self._commit.schemas[table] = rows.schema.jsonValue()
