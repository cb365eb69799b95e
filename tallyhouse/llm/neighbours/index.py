"""An LSH vector index, searched by joining queries to the buckets they probe."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.algorithms.frames import union_by_name
from tallyhouse.algorithms.skew import skew_lookup_join, spread
from tallyhouse.functions.text import exact_column
from tallyhouse.llm.batches import (
    Batches,
    iter_groups,
    to_list_array,
    map_batches,
    map_values,
    slice_by_size,
)
from tallyhouse.llm.neighbours.cross_polytope import CrossPolytopes
from tallyhouse.llm.neighbours.ranking import (
    MATCH_SCHEMA,
    as_matrix,
    find_nearest_neighbours,
    get_top_matches,
)
from tallyhouse.runtime.scratch import materialize

_COMPONENTS_PER_BATCH = 500_000
_EXPANSION_FACTOR = 8


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index whose ``entries`` hold each valid vector's ``id``, ``vector`` and ``buckets``.

    Entries and queries are skipped if the id is null, or if the vector is null, empty, all zeros
    or contains a null or non-finite component. Shorter vectors are treated as zero-padded. Other
    columns are ignored, and duplicate rows count once.
    """

    entries: DataFrame
    hashes: CrossPolytopes
    key: str
    vector: str

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        *,
        key: str = "vec_id",
        vector: str = "embedding",
        tables: int = 4,
        bucket_rows: int = 256,
        seed: int = 0,
    ) -> "VectorIndex":
        """Index ``rows`` in ``tables`` hash tables, targeting ``bucket_rows`` rows per bucket."""
        valid_rows = _filter_valid_vectors(rows, key, vector)
        num_rows, dimensions = valid_rows.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        hashes = CrossPolytopes.sized(
            dimensions or 1, num_rows / bucket_rows, tables, seed
        )
        entries = materialize(
            valid_rows.withColumn("buckets", _get_probe_buckets(hashes, 1))
        )
        return cls(entries, hashes, key, vector)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        probes: int | None = None,
        tile_rows: int = 1_024,
    ) -> DataFrame:
        """Find ``k`` approximate nearest neighbours per query, ranked by exact Euclidean distance.

        Entries with the query's own id are excluded, and ties are broken by smallest id. Queries
        with fewer than ``k`` results are retried with more probes until they have ``k`` or have
        probed every bucket.

        Args:
            probes: Buckets to probe per table. Defaults to the :meth:`probes_for_recall` estimate.
            tile_rows: Buckets with more entries or queries than this are split into tiles with
                about this many rows per side.

        Returns:
            ``query_id``, a one-based ``rank``, the entry's key, and the distance as ``score``.
        """
        probes = probes or self.probes_for_recall(queries, k)
        # Among identical vectors, only those with the smallest ids can be in any query's top k.
        duplicate_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
        entries = self.entries.withColumn("place", duplicate_rank).filter(
            F.col("place") <= k + 1
        )
        entries = materialize(entries.drop("place").distinct())

        pending = _filter_valid_vectors(queries, self.key, self.vector)
        results = []
        while True:
            hashed_queries = materialize(
                pending.withColumn("buckets", _get_probe_buckets(self.hashes, probes))
            )
            matches = materialize(
                get_top_matches(
                    _search_buckets(hashed_queries, entries, k, tile_rows), k
                )
            )
            completed_ids = matches.filter(F.col("rank") == k).select("query_id")
            pending = hashed_queries.drop("buckets").join(
                completed_ids.toDF("id"), "id", "left_anti"
            )
            if probes >= self.hashes.buckets or pending.isEmpty():
                ranked = union_by_name([*results, matches]).withColumnRenamed(
                    "id", self.key
                )
                return ranked.select(
                    "query_id", "rank", exact_column(self.key), "score"
                )
            results.append(matches.join(completed_ids, "query_id", "left_semi"))
            probes *= _EXPANSION_FACTOR

    def probes_for_recall(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        recall: float = 0.97,
        sample: int = 200,
    ) -> int:
        """Estimate the minimum probes per table needed to reach the target ``recall`` at ``k``.

        Ground truth is computed by brute force over all entries, for at most ``sample`` queries.
        """
        sampled = (
            _filter_valid_vectors(queries, self.key, self.vector)
            .orderBy(F.xxhash64("id"))
            .limit(sample)
        )
        batches = sampled.toArrow().combine_chunks().to_batches()
        if not batches or not len(query_batch := batches[0]):
            return 1

        def scan_batches(batches: Batches) -> Iterator[tuple]:
            return (find_nearest_neighbours(query_batch, batch, k) for batch in batches)

        ground_truth = get_top_matches(
            map_batches(
                self.entries.select("id", "vector"), scan_batches, MATCH_SCHEMA
            ),
            k,
        )
        neighbour_buckets = self.entries.join(F.broadcast(ground_truth), "id").groupBy(
            "query_id"
        )
        neighbour_buckets = dict(
            neighbour_buckets.agg(F.collect_list("buckets")).collect()
        )
        vectors = dict(
            zip(query_batch["id"].to_pylist(), as_matrix(query_batch["vector"]))
        )
        probes, required_probes = 1, np.inf
        while required_probes > probes:
            probes *= _EXPANSION_FACTOR
            first_hits = [
                self._first_visits(vectors[id_], buckets, probes)
                for id_, buckets in neighbour_buckets.items()
            ]
            required_probes = np.quantile(
                np.concatenate(first_hits or [[1]]), recall, method="higher"
            )
        return int(required_probes)

    def _first_visits(
        self, query: np.ndarray, neighbour_buckets: list[list[int]], probes: int
    ) -> np.ndarray:
        """Return the probe count needed to find each neighbour, or ``probes + 1`` if not found."""
        probed_buckets = self.hashes.probes(query[None], probes)
        hits = (probed_buckets == np.array(neighbour_buckets)[:, :, None]).any(axis=1)
        return np.where(hits.any(axis=1), hits.argmax(axis=1), probes) + 1


def _filter_valid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    vectors = rows.select(exact_column(key).cast("bigint"), exact_column(vector)).toDF(
        "id", "vector"
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    return vectors.dropna().filter(
        is_finite & F.exists("vector", lambda component: component != 0)
    )


def _get_probe_buckets(hashes: CrossPolytopes, probes: int) -> Column:
    """Return a column of the buckets to probe for each row's ``vector``, across all tables."""
    probes = min(probes, hashes.buckets)

    def compute_buckets(vectors: pa.Array) -> pa.ListArray:
        chunks = slice_by_size(vectors, max(_COMPONENTS_PER_BATCH // probes, 1))
        buckets = [
            hashes.probes(as_matrix(vectors[chunk]), probes).ravel() for chunk in chunks
        ]
        return to_list_array(
            np.concatenate(buckets), [hashes.tables * probes] * len(vectors)
        )

    return map_values(F.col("vector"), compute_buckets, "array<bigint>")


def _search_buckets(
    queries: DataFrame, entries: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Return each query's top ``k`` entries per probed bucket tile, emitting no other pairs."""
    combined = union_by_name(
        [queries.withColumn("is_query", F.lit(True)), entries]
    ).fillna(False)
    exploded = combined.withColumn("bucket", F.explode("buckets")).drop("buckets")
    side_filters = {"query": F.col("is_query"), "entry": ~F.col("is_query")}
    split_counts = exploded.groupBy("bucket").agg(
        *(
            F.ceil(F.count_if(side_filters[side]) / tile_rows).alias(f"{side}_parts")
            for side in side_filters
        )
    )
    skewed_buckets = materialize(
        split_counts.filter(F.greatest("query_parts", "entry_parts") > 1)
    )

    # Each row gets one salt for its own side and is replicated for every salt of the other side.
    salted = skew_lookup_join(exploded, skewed_buckets, ["bucket"])
    for side in side_filters:
        num_salts = F.greatest(f"{side}_parts", F.lit(1))
        salt = F.array(F.pmod(F.xxhash64("id"), num_salts))
        all_salts = F.sequence(F.lit(0), num_salts - 1)
        salted = salted.withColumn(
            side, F.explode(F.when(side_filters[side], salt).otherwise(all_salts))
        )
    tiles = salted.select(
        F.xxhash64("bucket", *side_filters).alias("tile"), "is_query", "id", "vector"
    )

    def search_tiles(batches: Batches) -> Iterator[tuple]:
        for _, tile_batches in iter_groups(batches, "tile"):
            tile = pa.concat_batches(list(tile_batches))
            query_start = tile["is_query"].false_count
            if 0 < query_start < len(tile):
                yield find_nearest_neighbours(tile[query_start:], tile[:query_start], k)

    sorted_tiles = spread(tiles, "tile").sortWithinPartitions("tile", "is_query")
    return map_batches(sorted_tiles, search_tiles, MATCH_SCHEMA)
