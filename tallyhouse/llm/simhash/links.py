"""Self-join fingerprints on their Golay keys to produce spanning edges instead of all pairs."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.skew import skew_lookup_join, spread
from tallyhouse.llm.batches import Batches, map_batches
from tallyhouse.llm.simhash.golay import MAX_DISTANCE, generate_join_keys
from tallyhouse.runtime.scratch import materialize

_SAMPLES_PER_TILE_SIDE = 16
_FINGERPRINTS_PER_BATCH = 2_000
_ROWS_PER_BATCH = 200_000


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, tile_side: int = 1_024
) -> DataFrame:
    """Return ``(left, right)`` edges between distinct values of the ``fingerprint`` column.

    Two fingerprints are connected if and only if there is a path between them in which each step
    differs by at most ``max_distance`` bits. Each task reduces its verified pairs to a spanning
    forest, so thousands of near-duplicates produce thousands of edges rather than millions.

    A skewed key with more than ``2 * tile_side`` fingerprints is salted into parts of about
    ``tile_side`` each. Every pair of parts gets its own bucket, so no comparison is missed.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys guarantee distances from 0 to {MAX_DISTANCE}")
    buckets = _explode_join_keys(spread(fingerprints, "fingerprint"))
    skewed_keys = materialize(_estimate_skewed_keys(fingerprints, tile_side))
    if not skewed_keys.isEmpty():
        buckets = _salt_skewed_keys(buckets, skewed_keys)

    def verify_candidates(batches: Batches) -> Iterator[tuple]:
        return (
            _build_spanning_forest(keys, values, max_distance)
            for keys, values in _rebatch_on_key_boundaries(batches)
        )

    sorted_buckets = spread(buckets, "key").sortWithinPartitions("key")
    return map_batches(
        sorted_buckets, verify_candidates, "left bigint, right bigint"
    ).distinct()


def _explode_join_keys(fingerprints: DataFrame) -> DataFrame:
    def generate_key_batches(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _FINGERPRINTS_PER_BATCH):
                yield generate_join_keys(
                    batch[0][start : start + _FINGERPRINTS_PER_BATCH].to_numpy()
                )

    return map_batches(
        fingerprints.select("fingerprint"),
        generate_key_batches,
        "key bigint, fingerprint bigint",
    )


def _estimate_skewed_keys(fingerprints: DataFrame, tile_side: int) -> DataFrame:
    """Estimate skewed keys and their number of ``parts``. Errors affect only load balancing."""
    sampling_factor = max(1, tile_side // _SAMPLES_PER_TILE_SIDE)
    sample = fingerprints.filter(F.pmod(F.hash("fingerprint"), sampling_factor) == 0)
    num_parts = F.ceil(F.count("*") * sampling_factor / tile_side).alias("parts")
    return (
        _explode_join_keys(sample)
        .groupBy("key")
        .agg(num_parts)
        .filter(F.col("parts") > 2)
    )


def _salt_skewed_keys(buckets: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Replicate each row of a skewed key, with one salted key per pairing with another part."""
    salt = F.pmod(F.xxhash64("fingerprint"), "parts")
    other_salts = F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), salt)
    replicated = skew_lookup_join(buckets, skewed_keys, ["key"]).withColumn(
        "other", F.explode_outer(other_salts)
    )
    salted_key = F.xxhash64("key", F.least(salt, "other"), F.greatest(salt, "other"))
    return replicated.select(
        F.nvl2("other", salted_key, "key").alias("key"), "fingerprint"
    )


def _rebatch_on_key_boundaries(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch sorted rows as stacked (keys, fingerprints) arrays without splitting any key."""
    buffer = []
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(chunk.shape[1] for chunk in buffer) >= _ROWS_PER_BATCH:
            rows = np.hstack(buffer)
            last_key_start = np.searchsorted(rows[0], rows[0, -1])
            yield rows[:, :last_key_start]
            buffer = [rows[:, last_key_start:]]
    if buffer:
        yield np.hstack(buffer)


def _build_spanning_forest(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, ...]:
    """Compare ``fingerprints`` that share a key, and link each to the smallest in its component."""
    matches_next = keys[1:] == keys[:-1]
    candidates = np.flatnonzero(
        np.append(matches_next, False) | np.append(False, matches_next)
    )
    keys = keys[candidates]
    bits = fingerprints[candidates].view(np.uint64)
    distinct, nodes = np.unique(fingerprints[candidates], return_inverse=True)
    roots = np.arange(len(distinct))

    remaining_in_bucket = (
        np.searchsorted(keys, keys, "right") - np.arange(len(keys)) - 1
    )
    left = np.arange(len(keys))
    for offset in range(1, remaining_in_bucket.max(initial=0) + 1):
        left = left[remaining_in_bucket[left] >= offset]
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        edges = np.stack([nodes[matches], nodes[matches + offset]])
        while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
            np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
            while np.any((next_roots := roots[roots]) != roots):
                roots = next_roots
    is_linked = distinct[roots] != distinct
    return distinct[is_linked], distinct[roots][is_linked]
