"""Distributed scoring of texts against a sharded n-gram model.

Each chunk of texts routes its n-grams to their shards as lookup requests. The responses hold
quantised weights, which are shuffled back by chunk, interpolated and summed per text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyhouse.functions.text import exact_column
from tallyhouse.llm.batches import (
    Batches,
    iter_groups,
    map_batches,
    slice_by_size,
    find_run_starts,
    text_or_empty,
)
from tallyhouse.llm.ngrams.blocks import (
    BLOCK_SCHEMA,
    rebatch_blocks,
    pack_blocks,
    unpack_blocks,
)
from tallyhouse.llm.ngrams.model import CHUNK_BYTES, NgramModel
from tallyhouse.llm.ngrams.trie import IMPOSSIBLE, PROBABILITIES, Trie, quantise
from tallyhouse.llm.ngrams.vocabulary import FIRST_RARE_CODE, FrequentWords, tokenize

# The source is the chunk id for a request and the shard id for a response. A negative shard id
# marks a chunk's text metadata block, which passes through the lookup stage unread.
_MESSAGE_SCHEMA = f"{BLOCK_SCHEMA}, source bigint"
_SCORE_SCHEMA = (
    "id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_LOOKUPS_PER_BATCH = 500_000


def score_texts(
    docs: DataFrame, model: NgramModel, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the integer ``key`` and full-text log probability for each row of ``docs``.

    A null text is treated as empty and has only the end-of-text token. Rows with duplicate or null
    keys are scored independently. Other columns are ignored, and empty input returns no rows.

    Returns:
        ``key``; ``n_tokens``; ``n_known``, the number of in-vocabulary tokens; ``base_score``, the
        log10 probability from unigrams only; and ``score``, the full model's log10 probability.
    """
    texts = docs.select(exact_column(key).cast("bigint"), text_or_empty(text)).toDF(
        "id", "text"
    )
    # Sort so that a retried task produces the same chunks as the original attempt.
    texts = texts.sortWithinPartitions("id", "text")
    requests = map_batches(
        texts, partial(_build_lookup_requests, model), _MESSAGE_SCHEMA
    )
    # Any task can open any shard, so Spark can safely split skewed partitions.
    requests = requests.hint("rebalance", "destination").sortWithinPartitions(
        "destination"
    )
    responses = map_batches(
        requests, partial(_serve_lookup_requests, model), _MESSAGE_SCHEMA
    )
    responses = responses.repartition("destination").sortWithinPartitions(
        "destination", "source"
    )
    return map_batches(
        responses, partial(_aggregate_scores, model), _SCORE_SCHEMA
    ).withColumnRenamed("id", key)


def _build_lookup_requests(model: NgramModel, batches: Batches) -> Iterator[list]:
    frequent_words = model.frequent_words()
    chunks = (
        batch[part]
        for batch in batches
        for part in slice_by_size(batch["text"], CHUNK_BYTES)
    )
    for chunk_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
        tokens = tokenize(chunk["text"])
        ngrams = frequent_words.grams(tokens, model.order)
        sort_indices, shards = model.route(ngrams)
        deltas = np.diff(sort_indices, prepend=0)
        deltas[find_run_starts(shards)] = sort_indices[find_run_starts(shards)]
        requests = pack_blocks(
            shards, [deltas, *(column[sort_indices] for column in ngrams)]
        )
        yield [*requests, [chunk_id] * len(requests[0])]
        metadata = _build_text_metadata(
            model, frequent_words, chunk["id"], tokens.lengths, ngrams[0]
        )
        yield [*pack_blocks(np.full(len(chunk), -1 - chunk_id), metadata), [chunk_id]]


def _build_text_metadata(
    model: NgramModel,
    frequent_words: FrequentWords,
    ids: pa.Array,
    lengths: np.ndarray,
    codes: np.ndarray,
) -> list[np.ndarray]:
    """Return each text's key, token count and unigram statistics for its frequent words."""
    is_frequent = codes < FIRST_RARE_CODE
    counts = frequent_words.counts[codes * is_frequent]
    base_scores = _sum_per_text(
        np.log10(model.unigram_probability(counts)) * is_frequent, lengths
    )
    is_null_id = ids.is_null().to_numpy(zero_copy_only=False)
    known_counts = _sum_per_text(np.sign(counts), lengths)
    return [
        ids.fill_null(0).to_numpy(),
        is_null_id,
        lengths,
        known_counts,
        base_scores.view(np.int64),
    ]


def _serve_lookup_requests(model: NgramModel, batches: Batches) -> Iterator[list]:
    frequent_words = model.frequent_words()
    for shard, blocks in iter_groups(batches, "destination"):
        if shard < 0:
            for metadata in blocks:
                yield metadata.select(
                    ["source", "size", "columns", "destination"]
                ).columns
            continue
        trie = Trie.open(model.shard_uri(shard))
        for requests in rebatch_blocks(blocks, _LOOKUPS_PER_BATCH):
            deltas, *ngrams = unpack_blocks(requests)
            chunk_ids = np.repeat(
                requests["source"].to_numpy(), requests["size"].to_numpy()
            )
            responses = pack_blocks(
                chunk_ids,
                [deltas, *_look_up_ngrams(model, frequent_words, trie, ngrams)],
            )
            yield [*responses, [shard] * len(responses[0])]


def _look_up_ngrams(
    model: NgramModel,
    frequent_words: FrequentWords,
    trie: Trie,
    ngrams: list[np.ndarray],
) -> list[np.ndarray]:
    """Look up n-grams in the trie and apply the frequent-word statistics to the results.

    The first column is the first word's count plus one if it is rare, and zero otherwise. For a
    frequent second word, the interpolated probability replaces the discounted probability.
    """
    first, second = ngrams[:2]
    counts, backoff, discounted, *higher_orders = trie.look_up(ngrams)
    hot_rows = np.flatnonzero(first < len(model.spread_backoffs))
    backoff[hot_rows] = model.spread_backoffs[first[hot_rows]]
    is_frequent = second < FIRST_RARE_CODE
    unigram = model.unigram_probability(frequent_words.counts[second * is_frequent])
    interpolated = quantise(
        PROBABILITIES[discounted] + PROBABILITIES[backoff] * unigram
    )
    backoff = np.where(is_frequent, IMPOSSIBLE, backoff)
    discounted = np.where(is_frequent, interpolated, discounted)
    return [
        (counts + 1) * (first >= FIRST_RARE_CODE),
        backoff,
        discounted,
        *higher_orders,
    ]


def _aggregate_scores(model: NgramModel, batches: Batches) -> Iterator[tuple]:
    for _, blocks in iter_groups(batches, "destination"):
        blocks = pa.concat_batches(list(blocks))
        ids, is_null_id, lengths, known_counts, base_scores = unpack_blocks(blocks[:1])
        rare_counts, *weights = _restore_text_order(blocks[1:])
        unigram = model.unigram_probability(np.maximum(rare_counts - 1, 0))

        # Entry i is the probability of token i + 1. Longer contexts start at earlier positions.
        probability = np.roll(unigram, -1)
        token_offsets = np.arange(len(unigram)) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        for lag, codes in enumerate(zip(weights[::2], weights[1::2])):
            backoff, discounted = (
                PROBABILITIES[np.roll(column, lag)] for column in codes
            )
            probability = np.where(
                token_offsets >= lag, discounted + backoff * probability, probability
            )
        yield (
            pa.array(ids, mask=is_null_id > 0),
            lengths,
            known_counts + _sum_per_text((rare_counts > 1).astype(np.int64), lengths),
            base_scores.view(np.float64)
            + _sum_per_text(np.log10(unigram) * (rare_counts > 0), lengths),
            _sum_per_text(np.log10(probability), lengths),
        )


def _restore_text_order(responses: pa.RecordBatch) -> list[np.ndarray]:
    """Return a chunk's response columns in token order, using their delta-encoded positions."""
    deltas, *columns = unpack_blocks(responses)
    sizes = responses["size"].to_numpy()
    prefix_sums = np.cumsum(deltas)
    positions = prefix_sums - np.repeat(
        (prefix_sums - deltas)[np.cumsum(sizes) - sizes], sizes
    )
    sort_indices = np.empty_like(positions)
    sort_indices[positions] = np.arange(len(positions))
    return [column[sort_indices] for column in columns]


def _sum_per_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(lengths) - lengths)
