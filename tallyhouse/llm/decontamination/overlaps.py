"""Detect benchmark contamination by joining on seed hashes and tiling the candidate pairs.

The corpus is scanned once, and the scan emits only seeds that pass the benchmark's Bloom filter.
Document text is never shuffled, and the benchmark can be of any size.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.frames import prevent_recomputation
from tallyhouse.algorithms.skew import skew_lookup_join
from tallyhouse.functions.text import exact_column
from tallyhouse.llm.batches import Batches, map_batches, slice_by_size, text_or_empty
from tallyhouse.llm.decontamination.seeds import (
    probe_bloom_filter,
    build_bloom_filter,
    compute_seed_hashes,
    word_hashes,
)
from tallyhouse.llm.decontamination.tiling import greedy_tiles
from tallyhouse.runtime.scratch import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5

_TILES_TYPE = "array<struct<item_start: int, doc_start: int, length: int>>"
_PAIRS_PER_BATCH = 500


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Find (document, item) pairs whose tiles cover at least ``min_coverage`` of the item.

    A tile is a matching run of at least ``min_match`` words. Matching ignores case and punctuation,
    and each word belongs to at most one tile. Null texts and texts shorter than ``min_match`` words
    never match. Items with identical words are deduplicated, keeping the smallest id. Documents
    with a null key are skipped, and rows with the same key are assumed to be duplicates. Other
    columns are ignored.

    Args:
        benchmark: Benchmark items, with an integer ``item_id`` column and a ``text`` column.

    Returns:
        ``key``, ``item_id``, ``coverage`` and ``tiles`` (zero-based word offsets, longest first).
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items = materialize(_prepare_benchmark_items(benchmark, min_match))
    exploded_seeds = F.posexplode("seeds").alias("start", "seed")
    item_seeds = items.select("item", exploded_seeds)
    texts = docs.select(exact_column(key).cast("bigint"), text_or_empty(text)).toDF(
        "doc", "text"
    )
    hits = materialize(_find_seed_hits(texts.dropna(), item_seeds, min_match))

    anchors = materialize(
        _select_anchor_seeds(item_seeds, hits, min_match, min_coverage)
    )
    candidates = hits.join(anchors, "seed").select("doc", "item").distinct()
    pair_seeds = skew_lookup_join(candidates, items, ["item"]).select(
        "doc", "item", exploded_seeds
    )
    shared_seeds = pair_seeds.join(hits, ["doc", "seed"]).groupBy("doc", "item")
    shared_seeds = shared_seeds.agg(
        F.collect_set(F.struct("start", "places")).alias("shared")
    )

    def tile_batches(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for offset in range(0, len(batch), _PAIRS_PER_BATCH):
                yield _tile_pairs(batch[offset : offset + _PAIRS_PER_BATCH], min_match)

    schema = f"doc bigint, item_id bigint, coverage double, tiles {_TILES_TYPE}"
    tiled = map_batches(
        skew_lookup_join(shared_seeds, items.drop("seeds"), ["item"]),
        tile_batches,
        schema,
    )
    return tiled.filter(F.col("coverage") >= min_coverage).withColumnRenamed("doc", key)


def flag_contaminated(
    docs: DataFrame, overlaps: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return each row's ``key``, a ``contaminated`` flag and its matched item count (``n_items``).

    ``item_id`` and ``coverage`` describe the item with the highest coverage, with ties broken by
    smallest id. Both are null for uncontaminated documents.
    """
    best_match = F.min(F.struct(-F.col("coverage"), "item_id", "coverage"))
    stats = overlaps.groupBy(exact_column(key)).agg(
        F.count("*").alias("n"), best_match.alias("best")
    )
    return (
        docs.select(exact_column(key))
        .join(stats, [key], "left")
        .select(
            exact_column(key),
            F.isnotnull("n").alias("contaminated"),
            F.coalesce("n", F.lit(0)).alias("n_items"),
            "best.item_id",
            "best.coverage",
        )
    )


def drop_contaminated(
    docs: DataFrame, overlaps: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Drop the rows of ``docs`` whose key appears in ``overlaps``, preserving the schema."""
    contaminated_keys = materialize(overlaps.select(exact_column(key)).distinct())
    return docs.join(contaminated_keys, [key], "left_anti").to(docs.schema)


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def hash_batches(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            item_words = list(map(word_hashes, batch["text"].to_pylist()))
            yield batch["item_id"], item_words, [
                compute_seed_hashes(words, min_match) for words in item_words
            ]

    texts = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    items = map_batches(
        texts, hash_batches, "item_id bigint, words array<bigint>, seeds array<bigint>"
    )
    deduplicated = items.groupBy("words", "seeds").agg(
        F.min("item_id").alias("item_id")
    )
    return deduplicated.withColumn("item", F.xxhash64("words"))


def _find_seed_hits(
    texts: DataFrame, item_seeds: DataFrame, min_match: int
) -> DataFrame:
    """Return each (``doc``, ``seed``) passing the Bloom filter, with its offsets in ``places``."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        build_bloom_filter(item_seeds)
    )

    def find_doc_hits(doc_id: int, text: str) -> Iterator[tuple]:
        seeds = compute_seed_hashes(word_hashes(text), min_match)
        positions_by_seed = defaultdict(list)
        hit_positions = probe_bloom_filter(seeds, broadcast_filter.value)
        for seed, position in zip(
            seeds[hit_positions].tolist(), hit_positions.tolist()
        ):
            positions_by_seed[seed].append(position)
        return ((doc_id, *hit) for hit in positions_by_seed.items())

    def scan_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for chunk in slice_by_size(batch["text"]):
                hits_per_doc = map(find_doc_hits, *batch[chunk].to_pydict().values())
                yield list(zip(*(hit for hits in hits_per_doc for hit in hits)))

    return map_batches(
        texts, scan_batches, "doc bigint, seed bigint, places array<int>"
    )


def _select_anchor_seeds(
    item_seeds: DataFrame, hits: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Select enough of each item's rarest seeds that every match must include at least one.

    The excluded seeds cannot reach ``min_coverage`` even when combined. This stops a common phrase
    from pairing every item and document that contains it, without losing any matches.
    """
    seed_counts = skew_lookup_join(
        item_seeds, hits.groupBy("seed").count(), ["seed"]
    ).fillna(0, ["count"])
    seeds = F.sort_array(F.collect_list(F.struct("start", "seed", "count")))
    items = seed_counts.groupBy("item").agg(seeds.alias("seeds"))
    items = prevent_recomputation(
        items.withColumn("counts", F.col("seeds.count")), "counts"
    )

    def get_max_seed_count(word_position: Column) -> Column:
        first_seed = F.greatest(word_position - min_match + 1, F.lit(1))
        return F.array_max(
            F.slice("counts", first_seed, word_position - first_seed + 1)
        )

    num_words = F.size("seeds") + min_match - 1
    max_counts = F.sort_array(
        F.transform(F.sequence(F.lit(1), num_words), get_max_seed_count), asc=False
    )
    min_words = F.greatest(F.floor(num_words * min_coverage), F.lit(1)).cast("int")
    with_threshold = prevent_recomputation(
        items.withColumn("bar", F.element_at(max_counts, min_words)), "bar"
    )
    exploded = with_threshold.select("item", "bar", F.inline("seeds"))
    return (
        exploded.filter(F.col("count").between(1, F.col("bar")))
        .select("item", "seed")
        .distinct()
    )


def _tile_pairs(pairs: pa.RecordBatch, min_match: int) -> tuple:
    coverages, all_tiles = [], []
    for words, shared_seeds in zip(
        pairs["words"].to_pylist(), pairs["shared"].to_pylist()
    ):
        positions, excerpt = _extract_excerpt(words, shared_seeds, min_match)
        tiles = greedy_tiles(words, excerpt, min_match)
        coverages.append(sum(tile.length for tile in tiles) / len(words))
        all_tiles.append(
            [(start, positions[offset], length) for start, offset, length in tiles]
        )
    return pairs["doc"], pairs["item_id"], coverages, all_tiles


def _extract_excerpt(
    words: list[int], shared_seeds: list[dict], min_match: int
) -> tuple[list, list]:
    """Return the document positions and words covered by shared seeds, with a gap after each run.

    Every word in a tile is covered by a shared seed, so tiling the excerpt is equivalent to tiling
    the full text.
    """
    word_by_position = {}
    for seed in shared_seeds:
        for position in seed["places"]:
            word_by_position.update(
                enumerate(words[seed["start"] : seed["start"] + min_match], position)
            )
    positions = sorted(
        word_by_position.keys() | {position + 1 for position in word_by_position}
    )
    return positions, [word_by_position.get(position) for position in positions]
