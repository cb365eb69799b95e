"""Run store tables that support upserts by key, so each run writes only its changes."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.algorithms.frames import create_empty_df
from tallyhouse.algorithms.skew import skew_lookup_join
from tallyhouse.runtime.scratch import checkpoint
from tallyhouse.storage.runs import BUCKET_COLUMN, Attempt, RunStore

DELETED_COLUMN = "_deleted"
_VERSION_COLUMN = "_version"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which a run's rows for a key replace all earlier rows for that key.

    Reads return the latest version of each key. The table is hash-partitioned into ``buckets`` by
    the first key column, and the bucket count must not change for the lifetime of a store. A batch
    reads only the buckets it affects. A bucket that spans ``max_segments`` runs is compacted on
    its next write, which keeps reads cheap for long-running streams.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    max_segments: int = 16
    buckets: int = 16

    def exists(self, store: RunStore) -> bool:
        """Return whether any run has written to the table."""
        return bool(store.segments(self.name))

    def read(
        self,
        store: RunStore,
        only: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered by a join on the key columns in ``only``.

        ``where`` is an additional join predicate that may use columns from both sides. If it is
        true for an old version of a key, it must also be true for all newer versions. Both filters
        are applied before the table is shuffled, so lookups for a small batch are cheap.
        """
        can_prune_buckets = (
            only is not None and self.keys[0] in only.columns and self.exists(store)
        )
        versions_df = self._versions(
            store, self._touched(only) if can_prune_buckets else None
        )
        if only is not None:
            join_keys = [key for key in self.keys if key in only.columns]
            matched_df = skew_lookup_join(
                versions_df, only.distinct(), join_keys, "inner"
            )
            versions_df = (
                matched_df if where is None else matched_df.filter(where)
            ).select(versions_df.columns)
        if len(store.segments(self.name)) > 1:
            versions_df = self._newest(versions_df)
        return versions_df.filter(~F.col(DELETED_COLUMN)).drop(
            DELETED_COLUMN, _VERSION_COLUMN
        )

    def upsert(self, attempt: Attempt, rows: DataFrame) -> None:
        """Upsert ``rows`` by key. A tombstone (``DELETED_COLUMN`` is true) deletes its key."""
        store = attempt.store
        is_deleted = (
            F.col(DELETED_COLUMN) if DELETED_COLUMN in rows.columns else F.lit(False)
        )
        versioned_df = rows.withColumns(
            {DELETED_COLUMN: is_deleted, _VERSION_COLUMN: F.lit(attempt.number)}
        )
        changes_df = versioned_df.select(*self._nothing(store).columns)

        segment_counts = Counter(part.bucket for part in store.parts(self.name))
        buckets_to_compact = {
            bucket
            for bucket, count in segment_counts.items()
            if count >= self.max_segments
        }
        if None in segment_counts:
            # Migrate an unbucketed table by rewriting it into buckets.
            attempt.replace(self.name, changes_df)
            buckets_to_compact = set(range(self.buckets))
        elif buckets_to_compact:
            changes_df = checkpoint(changes_df)
            buckets_to_compact &= self._touched(changes_df)
        if buckets_to_compact:
            merged_df = self._newest(
                self._versions(store, buckets_to_compact).unionByName(changes_df)
            )
            changes_df = merged_df.filter(
                ~(F.col(DELETED_COLUMN) & self._bucket().isin(buckets_to_compact))
            )
        attempt.append_buckets(
            self.name,
            changes_df.withColumn(BUCKET_COLUMN, self._bucket()),
            buckets_to_compact,
        )

    def merge(
        self,
        attempt: Attempt,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``rows`` (one per key), using ``combine`` to aggregate them with existing rows."""
        if self.exists(attempt.store):
            rows = checkpoint(rows)
            existing_df = self.read(attempt.store, only=rows.select(*self.keys))
            rows = combine(rows.unionByName(existing_df))
        self.upsert(attempt, rows)

    def _bucket(self) -> Column:
        first_key = StructType.fromDDL(self.schema)[self.keys[0]]
        return F.pmod(
            F.hash(F.col(first_key.name).cast(first_key.dataType)), self.buckets
        )

    def _touched(self, rows: DataFrame) -> set[int]:
        return {
            bucket for (bucket,) in rows.select(self._bucket()).distinct().collect()
        }

    def _nothing(self, store: RunStore) -> DataFrame:
        return create_empty_df(
            store.spark,
            f"{self.schema}, {DELETED_COLUMN} boolean, {_VERSION_COLUMN} int",
        )

    def _versions(self, store: RunStore, buckets: set[int] | None) -> DataFrame:
        return store.read(self.name, base=self._nothing(store), buckets=buckets)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(_VERSION_COLUMN))
        )
        return (
            versions_df.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )
