"""N-gram model training: count all n-grams in a corpus and write size-bounded trie shards."""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.skew import get_shuffle_partitions
from tallyhouse.llm.batches import (
    Batches,
    iter_groups,
    map_batches,
    slice_by_size,
    text_or_empty,
)
from tallyhouse.llm.ngrams.blocks import (
    BLOCK_SCHEMA,
    rebatch_blocks,
    pack_blocks,
    unpack_blocks,
)
from tallyhouse.llm.ngrams.model import CHUNK_BYTES, NgramModel
from tallyhouse.llm.ngrams.trie import Trie, count_ngrams, quantise
from tallyhouse.llm.ngrams.vocabulary import (
    BOUNDARY,
    FrequentWords,
    TokenBatch,
    tokenize,
)
from tallyhouse.runtime.files import glob_exists, get_qualified_uri
from tallyhouse.runtime.scratch import short_lived_shuffles, short_lived_tables

# A word is hot if it would fill more than this fraction of a shard. Hot words span all shards.
_HOT_WORD_SHARE = 1 / 64
# Shards whose partial counts exceed this multiple of the target size are pre-aggregated in parallel.
_HOT_SHARD_FACTOR = 4
_MAX_HOT_SHARDS = 1_000
_WORD_GROUPS_PER_PARTITION = 2


def train_ngram_model(
    docs: DataFrame,
    folder: str,
    *,
    text: str = "text",
    order: int = 3,
    discount: float = 0.75,
    shard_tokens: int = 1_500_000,
    ranked_words: int = 1 << 20,
) -> NgramModel:
    """Train a model on ``docs`` with interpolated absolute discounting and save it to ``folder``.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token.
    A null text is treated as empty and has only that token. Rows are not deduplicated and n-grams
    are not pruned. A model trained on empty input assigns probability 1 to every text.

    Args:
        order: Maximum n-gram length. Must be at least 2.
        discount: Amount subtracted from each n-gram count and reserved for unseen successors.
        shard_tokens: Training tokens per trie. Bounds task memory without affecting scores.
        ranked_words: Maximum number of words assigned a short code. Bounds the frequent-word table
            (20 bytes per word), which is collected to the driver and memory-mapped by every task.

    Raises:
        FileExistsError: if ``folder`` is not empty.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError("order must be at least 2, and discount between 0 and 1")
    spark = docs.sparkSession
    if glob_exists(spark, f"{folder}/*"):
        raise FileExistsError(folder)
    texts = docs.select(text_or_empty(text).alias("text"))

    with short_lived_shuffles(spark), short_lived_tables(spark) as materialise:
        word_counts = materialise(_count_words(texts, shard_tokens))
        num_tokens, vocab_size, frequent_words = _summarise_vocabulary(
            word_counts, ranked_words
        )
        is_hot = frequent_words.counts[BOUNDARY + 1 :] > shard_tokens * _HOT_WORD_SHARE
        backoffs = np.ones(BOUNDARY + 1 + is_hot.sum())
        num_shards = max(1, math.ceil(num_tokens / shard_tokens))
        uri = get_qualified_uri(spark, folder)
        model = NgramModel(
            uri, order, num_shards, num_tokens, vocab_size, quantise(backoffs)
        )
        model.save_frequent_words(frequent_words)
        blocks = _preaggregate_hot_shards(
            materialise(_compute_partial_counts(texts, model)), order, shard_tokens
        )
        successor_counts = _build_tries(blocks, model, discount, shard_tokens).toArrow()

    words = successor_counts["word"].to_numpy()
    backoffs[words] = (
        discount
        * successor_counts["successors"].to_numpy()
        / frequent_words.counts[words]
    )
    model = replace(model, spread_backoffs=quantise(backoffs))
    model.save()
    return model


def _chunks(batches: Batches) -> Iterator[TokenBatch]:
    for batch in batches:
        for part in slice_by_size(batch["text"], CHUNK_BYTES):
            yield tokenize(batch["text"][part])


def _repartition_by_destination(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("destination").sortWithinPartitions("destination")


def _count_words(texts: DataFrame, batch_size: int) -> DataFrame:
    num_groups = _WORD_GROUPS_PER_PARTITION * get_shuffle_partitions(texts)

    def count_per_chunk(batches: Batches) -> Iterator[list]:
        for chunk in _chunks(batches):
            sort_indices = np.argsort(chunk.words % num_groups)
            words = chunk.words[sort_indices]
            counts = np.bincount(chunk.indices)[sort_indices]
            yield pack_blocks(words % num_groups, [words, counts])

    def merge_counts(batches: Batches) -> Iterator[list]:
        return (
            _merge_partial_counts(group, 1, batch_size)
            for _, group in iter_groups(batches, "destination")
        )

    blocks = _repartition_by_destination(
        map_batches(texts, count_per_chunk, BLOCK_SCHEMA)
    )
    return map_batches(blocks, merge_counts, "word bigint, uses bigint")


def _summarise_vocabulary(
    word_counts: DataFrame, ranked_words: int
) -> tuple[int, int, FrequentWords]:
    """Return the total token count, the vocabulary size and the most frequent words.

    N tokens have fewer than sqrt(2 N) distinct frequencies, so the histogram is safe to collect.
    """
    is_word = F.col("word") != BOUNDARY
    histogram = (
        word_counts.groupBy(is_word, "uses")
        .count()
        .toArrow()
        .sort_by([("uses", "descending")])
    )
    is_word_bin, frequencies, bin_sizes = (
        column.to_numpy() for column in histogram.columns
    )
    is_unranked = is_word_bin & (np.cumsum(bin_sizes * is_word_bin) > ranked_words)
    ranked = word_counts.filter(
        is_word & (F.col("uses") > int(frequencies[is_unranked].max(initial=0)))
    ).toArrow()
    num_texts = int(frequencies[~is_word_bin].sum())
    frequent_words = FrequentWords.rank(
        ranked["word"].to_numpy(), ranked["uses"].to_numpy(), num_texts
    )
    return int(frequencies @ bin_sizes), int(bin_sizes.sum()), frequent_words


def _compute_partial_counts(texts: DataFrame, model: NgramModel) -> DataFrame:
    """Count the n-grams in each chunk and pack the counts into one block per shard."""

    def count_per_chunk(batches: Batches) -> Iterator[list]:
        frequent_words = model.frequent_words()
        for chunk in _chunks(batches):
            ngrams = frequent_words.grams(chunk, model.order)
            ngram_counts = count_ngrams(ngrams, np.ones(len(chunk.indices), np.int64))
            sort_indices, shards = model.route(ngram_counts)
            yield pack_blocks(shards, [column[sort_indices] for column in ngram_counts])

    return map_batches(texts, count_per_chunk, BLOCK_SCHEMA)


def _merge_partial_counts(
    blocks: Batches, order: int, batch_size: int
) -> list[np.ndarray]:
    """Sum partial counts incrementally, so memory scales with the number of distinct n-grams."""
    merged = [np.empty(0, np.int64)] * (order + 1)
    for batch in rebatch_blocks((batch.drop_null() for batch in blocks), batch_size):
        *words, counts = map(np.concatenate, zip(merged, unpack_blocks(batch)))
        merged = count_ngrams(words, counts)
    return merged


def _preaggregate_hot_shards(
    blocks: DataFrame, order: int, shard_tokens: int
) -> DataFrame:
    """Pre-aggregate, across multiple tasks, the blocks of shards skewed by very common bigrams."""
    shard_loads = blocks.groupBy("destination").agg(F.sum("size").alias("load"))
    overloaded = shard_loads.filter(
        F.col("load") > _HOT_SHARD_FACTOR * shard_tokens
    ).orderBy(F.desc("load"))
    hot_shards = [row.destination for row in overloaded.take(_MAX_HOT_SHARDS)]
    if not hot_shards:
        return blocks

    def merge_counts(batches: Batches) -> Iterator[list]:
        for shard, shard_blocks in iter_groups(batches, "destination"):
            merged = _merge_partial_counts(shard_blocks, order, shard_tokens)
            yield pack_blocks(np.full(len(merged[0]), shard), merged)

    is_hot = F.col("destination").isin(hot_shards)
    rebalanced = (
        blocks.filter(is_hot).hint("rebalance").sortWithinPartitions("destination")
    )
    return blocks.filter(~is_hot).unionByName(
        map_batches(rebalanced, merge_counts, BLOCK_SCHEMA)
    )


def _build_tries(
    blocks: DataFrame, model: NgramModel, discount: float, shard_tokens: int
) -> DataFrame:
    """Write every shard's trie and count the distinct successors of each hot word.

    A trie's content and file name are deterministic for a corpus, so task retries are idempotent.
    """

    def build_shards(batches: Batches) -> Iterator[tuple]:
        hot_words = np.arange(len(model.spread_backoffs))
        counts = model.frequent_words().counts[hot_words]
        successor_counts = np.zeros_like(hot_words)
        for shard, shard_blocks in iter_groups(batches, "destination"):
            trie = Trie.build(
                _merge_partial_counts(shard_blocks, model.order, shard_tokens),
                counts,
                discount,
            )
            trie.save(model.shard_uri(shard))
            successor_counts += trie.successor_counts(hot_words)
        yield hot_words[successor_counts > 0], successor_counts[successor_counts > 0]

    all_shards = blocks.sparkSession.range(model.shards).toDF("destination")
    partitioned = _repartition_by_destination(
        blocks.unionByName(all_shards, allowMissingColumns=True)
    )
    partial_counts = map_batches(partitioned, build_shards, "word bigint, n bigint")
    return partial_counts.groupBy("word").agg(F.sum("n").alias("successors"))
