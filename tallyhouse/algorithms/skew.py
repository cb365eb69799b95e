"""Joins and row expansion that stay parallel under heavy key skew."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.frames import (
    prevent_recomputation,
    estimate_size_bytes,
    union_by_name,
)
from tallyhouse.runtime.scratch import checkpoint

_HOT_KEY_ROWS = 100_000
_SAMPLED_ROWS_PER_HOT_KEY = 50
_MIN_SAMPLED_ROWS = 10
_SAMPLED_FILES = 64
# Any further key has at most 0.1% of the rows and is left to adaptive query execution (AQE).
_MAX_HOT_KEYS = 1_000
# A table below 100,000 times this size (4 MB) fits in a single task and isn't sampled.
_BYTES_PER_ROW = 40

_COPIES_PER_CHUNK = 10_000
_ROWS_PER_TILE_SIDE = 256
_JOIN_SIDES = ("_left", "_right")


def skew_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salted: Sequence[int] = (),
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` with one row per key.

    The join is null-safe. AQE splits a hot key's rows across tasks, but only if both sides come
    directly from a shuffle, and a plain join would not reshuffle a ``table`` already aggregated by
    ``keys``. The null-safe condition requires its own partitioning, so both sides are shuffled and
    the skew join optimization applies. Spark still decides whether ``table`` is small enough to
    broadcast instead.

    Keys whose hashes are in ``salted`` (see :func:`hot_keys`) are always split: their rows are
    salted with the source partition id, and the matching ``table`` row is replicated per salt.
    """
    if how == "inner":
        # A native inner join might broadcast `rows`, whose size is underestimated with duplicates.
        joined = skew_lookup_join(
            rows, table.withColumn("_found", F.lit(True)), keys, "left", salted
        )
        return prevent_recomputation(joined, "_found").filter("_found").drop("_found")
    if salted:
        num_salts = get_shuffle_partitions(rows)
        typed_keys = (F.col(key).cast(rows.schema[key].dataType) for key in keys)
        is_hot = F.xxhash64(*typed_keys).isin(*salted)
        row_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
        all_salts = F.explode(
            F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
        )
        rows, table = rows.withColumn("_salt", row_salt), table.withColumn(
            "_salt", all_salts
        )
        keys = [*keys, "_salt"]
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [F.equal_null(key, alias) for key, alias in aliases.items()]
    joined = rows.join(table.withColumnsRenamed(aliases), join_conditions, how)
    return joined.drop("_salt", *aliases.values())


def hot_keys(
    rows: DataFrame, *keys: Column | str, min_rows: int = _HOT_KEY_ROWS
) -> list[int]:
    """Return hashes of the most frequent ``keys`` estimated to have at least ``min_rows`` rows.

    AQE detects skew by compressed size, and duplicate rows compress to almost nothing. Sampling
    finds the hot keys that AQE would miss in such data. ``rows`` should be read directly from
    storage, so that the sample scans a bounded number of files.
    """
    if is_small(rows, min_rows):
        return []
    file_sample, file_fraction = _sample_files(rows)
    row_fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    counts = (
        file_sample.sample(row_fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias("hash"))
        .count()
    )
    return _collect_top_key_hashes(
        counts, max(file_fraction * row_fraction * min_rows, _MIN_SAMPLED_ROWS)
    )


def get_hot_keys_from_counts(
    key_counts: DataFrame, count: str, *keys: str
) -> list[int]:
    """Like :func:`hot_keys`, but use the precomputed ``count`` column instead of sampling."""
    counts = key_counts.select(F.xxhash64(*keys), count).toDF("hash", "count")
    return _collect_top_key_hashes(counts, _HOT_KEY_ROWS)


def is_small(rows: DataFrame, min_rows: int = _HOT_KEY_ROWS) -> bool:
    """Return whether the stored ``rows`` are estimated to be too small to need skew handling."""
    return estimate_size_bytes(rows) < min_rows * _BYTES_PER_ROW


def _collect_top_key_hashes(counts: DataFrame, min_count: float) -> list[int]:
    frequent_keys = counts.filter(F.col("count") >= min_count)
    return [
        row.hash for row in frequent_keys.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
    ]


def _sample_files(rows: DataFrame) -> tuple[DataFrame, float]:
    """Return the rows from a uniform sample of the input files, and the fraction of files sampled.

    Spark applies the filter during file listing. Plans with multiple scans can't be pruned this
    way and are returned unsampled.
    """
    modulus = len(rows.inputFiles()) // _SAMPLED_FILES
    if modulus < 2:
        return rows, 1.0
    try:
        file_name = rows.metadataColumn("_metadata")["file_name"]
    except AnalysisException:
        return rows, 1.0
    return rows.filter(F.pmod(F.hash(file_name), modulus) == 0), 1 / modulus


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition small but compute-heavy data across all shuffle partitions.

    The explicit partition count stops AQE from coalescing the partitions, and the hash stops Spark
    from eliminating the shuffle if the rows are already partitioned by the same ``keys``.
    """
    return rows.repartition(get_shuffle_partitions(rows), F.xxhash64(*keys))


def repeat_rows(
    rows: DataFrame, keys: Sequence[str], chunk_size: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``copies`` times, with a 1-based index in the ``copy`` column.

    This reverses a group-by count of identical rows. Large counts are split into chunks that are
    repartitioned by ``keys`` and chunk start, so no single task expands an entire group.
    """
    chunk_starts = F.sequence(
        F.lit(1).cast("bigint"), "copies", F.lit(chunk_size).cast("bigint")
    )
    chunks = spread(rows.withColumn("_first", F.explode(chunk_starts)), *keys, "_first")
    chunk_end = F.least(F.col("_first") + chunk_size - 1, F.col("copies"))
    numbered = chunks.withColumn("copy", F.explode(F.sequence("_first", chunk_end)))
    return numbered.drop("_first", "copies")


def skew_many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tile_size: int = _ROWS_PER_TILE_SIDE,
) -> DataFrame:
    """Run an inner or left join on keys that may be skewed on both sides. Null keys don't match.

    Such a key produces far more output than input, which AQE can't detect. Each side of a hot key
    is therefore salted into buckets of about ``tile_size`` rows, and every pair of buckets (a tile)
    gets its own join key. Other keys are neither salted nor replicated.

    Neither side is ever broadcast, because Spark's size estimates for checkpoints are unreliable.
    """
    keys = list(keys)
    # Duplicate rows need different salts. Checkpointing keeps the salts stable across retries.
    salt = F.xxhash64(F.monotonically_increasing_id())
    left = checkpoint(left.withColumn("_left", salt))
    right = checkpoint(right.dropna(subset=keys).withColumn("_right", salt))
    salt_counts = (
        union_by_name([left.select(*keys, "_left"), right.select(*keys, "_right")])
        .groupBy(*keys)
        .agg(
            *(
                F.ceil(F.count(side) / tile_size).alias(f"{side}_parts")
                for side in _JOIN_SIDES
            )
        )
    )
    skewed_keys = salt_counts.filter(F.col("_left_parts") * F.col("_right_parts") > 1)
    if skewed_keys.isEmpty():
        return left.join(right.hint("merge"), keys, how).drop(*_JOIN_SIDES)

    tile_keys = [*keys, *_JOIN_SIDES, "_is_tiled"]
    num_partitions = get_shuffle_partitions(left)

    def salt_and_replicate(
        rows: DataFrame, this_side: str, other_side: str
    ) -> DataFrame:
        num_salts, other_num_salts = (
            F.coalesce(f"{side}_parts", F.lit(1)) for side in (this_side, other_side)
        )
        salted_df = skew_lookup_join(rows, skewed_keys, keys).withColumns(
            {
                this_side: F.pmod(this_side, num_salts),
                "_is_tiled": F.isnotnull(f"{this_side}_parts"),
            }
        )
        replicated_df = salted_df.withColumn(
            other_side, F.explode(F.sequence(F.lit(0), other_num_salts - 1))
        )
        return replicated_df.drop("_left_parts", "_right_parts").repartition(
            num_partitions, *tile_keys
        )

    salted_right = salt_and_replicate(right, "_right", "_left").withColumn(
        "_is_matched", F.lit(True)
    )
    joined = salt_and_replicate(left, "_left", "_right").join(
        salted_right.hint("merge"), tile_keys, how
    )
    # A tiled key always has matches, so drop unmatched rows caused by an empty salt bucket.
    return joined.filter(F.col("_is_matched") | ~F.col("_is_tiled")).drop(
        *_JOIN_SIDES, "_is_tiled", "_is_matched"
    )
