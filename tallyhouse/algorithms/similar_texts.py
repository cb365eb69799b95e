"""Similarity self-join of short texts on their character trigrams.

Texts are deduplicated and bucketed with MinHash LSH, and exact similarity is computed only within
a bucket. A pair with similarity 0.8 shares a bucket with probability 99.2%, and a pair with
similarity 1 always does.

Before pairing, hot buckets are split with the prefix filter of Chaudhuri et al., "A Primitive
Operator for Similarity Joins" (2006), which introduces no false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.algorithms.frames import prevent_recomputation
from tallyhouse.algorithms.skew import skew_many_to_many_join, skew_lookup_join, spread
from tallyhouse.runtime.scratch import checkpoint, materialize

_NGRAM_SIZE = 3
_NUM_BANDS = 16
_HASHES_PER_BAND = 6
_HOT_BUCKET_THRESHOLD = 100


def find_similar_pairs(
    rows: DataFrame, threshold: float = 0.8, crowded_bucket: int = _HOT_BUCKET_THRESHOLD
) -> DataFrame:
    """Return pairs ``id_a < id_b`` whose ``text`` has a ``similarity`` of at least ``threshold``.

    The similarity is the Jaccard index of the trigram sets. The LSH bands are tuned for thresholds
    of 0.8 and above; lower thresholds have lower recall.
    """
    rows = checkpoint(rows.select("id", "text").filter(F.length("text") >= _NGRAM_SIZE))
    texts = rows.groupBy("text").agg(
        F.min("id").alias("text_id"), F.count("*").alias("copies")
    )
    texts = checkpoint(
        spread(texts, "text_id").withColumn("grams", _grams(F.col("text")))
    )
    # Spark estimates a checkpoint's size from its compressed source files, and would otherwise
    # broadcast all n-grams.
    texts = texts.hint("merge")

    pairs = _generate_candidate_pairs(texts, threshold, crowded_bucket)
    for side in "ab":
        suffixed_texts = texts.toDF(*(f"{name}_{side}" for name in texts.columns))
        pairs = skew_lookup_join(pairs, suffixed_texts, [f"text_id_{side}"], "inner")
    intersection_size = F.size(F.array_intersect("grams_a", "grams_b"))
    similarity = intersection_size / (
        F.size("grams_a") + F.size("grams_b") - intersection_size
    )
    scored = pairs.select("text_a", "text_b", similarity.alias("similarity"))
    similar = prevent_recomputation(scored, "similarity").filter(
        F.col("similarity") >= threshold
    )
    exact_duplicates = texts.filter(F.col("copies") > 1).select(
        "text", "text", F.lit(1.0)
    )
    return _expand_to_row_pairs(similar.union(exact_duplicates), rows)


def _expand_to_row_pairs(text_pairs: DataFrame, rows: DataFrame) -> DataFrame:
    pairs = skew_many_to_many_join(text_pairs, rows.toDF("first", "text_a"), ["text_a"])
    pairs = skew_many_to_many_join(pairs, rows.toDF("second", "text_b"), ["text_b"])
    is_canonical_pair = (F.col("text_a") != F.col("text_b")) | (
        F.col("first") < F.col("second")
    )
    return pairs.filter(is_canonical_pair).select(
        F.least("first", "second").alias("id_a"),
        F.greatest("first", "second").alias("id_b"),
        "similarity",
    )


def _grams(text: Column) -> Column:
    """Return the distinct trigrams of ``text`` as 64-bit hashes, which are faster to compare."""
    starts = F.sequence(F.lit(1), F.length(text) - _NGRAM_SIZE + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(text.substr(start, F.lit(_NGRAM_SIZE)))
    )
    return F.array_distinct(hashes)


def _assign_lsh_buckets(texts: DataFrame) -> DataFrame:
    """Assign each ``text_id`` to one ``bucket`` per LSH band.

    Multiplying by an odd number permutes the 64-bit n-gram hashes. Computing this many minima with
    Spark aggregations would require a shuffle and be many times slower.
    """
    multipliers = np.random.default_rng(0).integers(
        2**64, size=(_NUM_BANDS, _HASHES_PER_BAND), dtype="u8"
    )

    def hash_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams = batch["grams"].flatten().to_numpy().view("u8")
            offsets = batch["grams"].offsets.to_numpy()
            starts = offsets[:-1] - offsets[0]
            for band in multipliers | 1:
                bucket = sum(
                    np.minimum.reduceat(ngrams * multiplier, starts)
                    for multiplier in band
                )
                yield pa.record_batch(
                    {"text_id": batch["text_id"], "bucket": bucket.view("i8")}
                )

    return texts.select("text_id", "grams").mapInArrow(
        hash_bands, "text_id bigint, bucket bigint"
    )


def _generate_candidate_pairs(
    texts: DataFrame, threshold: float, crowded_bucket: int
) -> DataFrame:
    """Return the distinct candidate pairs ``text_id_a < text_id_b`` for exact comparison."""
    buckets = materialize(_assign_lsh_buckets(texts))
    bucket_sizes = buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    collisions = checkpoint(
        skew_lookup_join(buckets, bucket_sizes, ["bucket"], "inner")
    )

    def make_join_sides(members: DataFrame) -> list[DataFrame]:
        ids = members.select("bucket", "text_id")
        return [ids.toDF("bucket", f"text_id_{side}") for side in "ab"]

    left, right = make_join_sides(collisions.filter(F.col("count") <= crowded_bucket))
    pairs = left.join(right, "bucket")
    hot_buckets = collisions.filter(F.col("count") > crowded_bucket)
    if not hot_buckets.isEmpty():
        sub_buckets = checkpoint(
            _split_buckets_by_rare_ngrams(hot_buckets.join(texts, "text_id"), threshold)
        )
        pairs = pairs.unionByName(
            skew_many_to_many_join(*make_join_sides(sub_buckets), ["bucket"])
        )
    return (
        pairs.filter(F.col("text_id_a") < F.col("text_id_b")).drop("bucket").distinct()
    )


def _split_buckets_by_rare_ngrams(members: DataFrame, threshold: float) -> DataFrame:
    """Split each bucket by its least frequent n-grams (prefix filtering).

    Similar texts can differ in only a limited number of n-grams. When both n-gram lists are sorted
    in the same order, their prefixes must therefore share at least one.
    """
    ngrams = members.select(
        "bucket",
        "text_id",
        F.size("grams").alias("size"),
        F.explode("grams").alias("gram"),
    )
    with_counts = skew_lookup_join(
        ngrams, ngrams.groupBy("bucket", "gram").count(), ["bucket", "gram"]
    )
    rank = F.row_number().over(
        Window.partitionBy("bucket", "text_id").orderBy("count", "gram")
    )
    # The epsilon stops floating-point error from rounding up a product such as 0.8 * 35.
    prefix_length = F.col("size") - F.ceil(F.col("size") * threshold - 1e-9) + 1
    prefix_ngrams = with_counts.withColumn("rarity", rank).filter(
        F.col("rarity") <= prefix_length
    )
    return prefix_ngrams.filter(F.col("count") > 1).select(
        "text_id", F.xxhash64("bucket", "gram").alias("bucket")
    )
