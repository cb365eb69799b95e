import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.ngrams import NgramModel, score_texts, train_ngram_model
from tallyhouse.llm.ngrams.blocks import pack_blocks, unpack_blocks
from tallyhouse.llm.ngrams.elias_fano import EliasFano
from tallyhouse.llm.queries import language_model_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_rows,
)

END_TOKEN = b""


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


class ReferenceNgramModel:
    """Reference n-gram model using interpolated absolute discounting on exact counts."""

    def __init__(self, texts, order=3):
        self.order = order
        longest_grams = (gram for text in texts for gram in self._grams(text))
        self.grams = Counter(
            gram[i:] for gram in longest_grams for i in range(len(gram))
        )
        self.totals = Counter()
        self.successors = Counter()
        for gram, count in self.grams.items():
            self.totals[gram[:-1]] += count
            self.successors[gram[:-1]] += 1

    def _grams(self, text):
        padded = (END_TOKEN, *tokenize_text(text))
        return [
            padded[max(0, end - self.order) : end] for end in range(2, len(padded) + 1)
        ]

    def probability(self, gram):
        total = self.totals[gram[:-1]]
        successors = self.successors[gram[:-1]]
        if len(gram) == 1:
            return (self.grams[gram] + 0.5) / (total + 0.5 * (successors + 1))
        backoff_prob = self.probability(gram[1:])
        if not total:
            return backoff_prob
        return (
            max(self.grams[gram] - 0.75, 0) + 0.75 * successors * backoff_prob
        ) / total

    def check(self, row, text):
        grams = self._grams(text)
        assert row["n_tokens"] == len(grams)
        assert row["n_known"] == sum(self.grams[gram[-1:]] > 0 for gram in grams)
        base_score = sum(math.log10(self.probability(gram[-1:])) for gram in grams)
        assert row["base_score"] == pytest.approx(base_score, rel=1e-10)
        score = sum(math.log10(self.probability(gram)) for gram in grams)
        quantization_tolerance = 0.01 * len(grams) + 0.05 * len(grams) ** 0.5
        assert row["score"] == pytest.approx(score, abs=quantization_tolerance)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    return [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(80), 300) for _ in range(150)),
    ] * 2


@settings(deadline=None)
@given(st.sets(st.integers(0, 300) | st.integers(0, 1 << 50), max_size=300))
def test_elias_fano_supports_lookup_by_index_and_value(values):
    values = np.array(sorted(values), np.int64)
    sequence = EliasFano.encode(values)
    assert sequence.at(np.arange(len(values))).tolist() == values.tolist()
    queries = np.concatenate([values, values + 1, [0, 1 << 55]])
    index_by_value = {value: i for i, value in enumerate(values.tolist()) if i}
    actual = sequence.find(
        queries, np.ones_like(queries), np.full(len(queries), len(values))
    )
    assert actual.tolist() == [
        index_by_value.get(value, -1) for value in queries.tolist()
    ]


def test_elias_fano_overhead_is_under_four_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 512, 100_000))
    assert 8 * sum(part.nbytes for part in EliasFano.encode(values)) < (8 + 4) * len(
        values
    )


@settings(deadline=None)
@given(st.lists(st.integers(-(1 << 63), (1 << 63) - 1), min_size=1, max_size=200))
def test_block_packing_round_trips_int64_values(values):
    destinations, _, columns = pack_blocks(
        np.arange(len(values)) // 90, [np.array(values)]
    )
    assert unpack_blocks(pa.record_batch({"columns": columns}))[0].tolist() == values
    assert destinations.tolist() == list(range(len(columns)))


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"order": 2, "shard_tokens": 900, "ranked_words": 0},
        {"order": 4, "shard_tokens": 500, "ranked_words": 20},
    ],
)
def test_scores_match_reference_model(spark, tmp_path, corpus, options):
    rng = random.Random(2)
    texts = [
        *corpus,
        *(generate_text(rng, 40, 600) for _ in range(50)),
        generate_text(rng, 30_000),
    ]
    train_ngram_model(make_documents(spark, corpus), str(tmp_path), **options)
    scores = collect_by_id(
        score_texts(make_documents(spark, texts), NgramModel.load(spark, str(tmp_path)))
    )
    reference = ReferenceNgramModel(corpus, options.get("order", 3))
    for doc_id, text in enumerate(texts):
        reference.check(scores[doc_id], text)


def test_counts_are_preserved_when_frequent_bigram_skews_shard(spark, tmp_path):
    texts = [
        " ".join(f"of the w{doc * 7 + i}" for i in range(30)) for doc in range(100)
    ]
    docs_df = make_documents(spark, texts)
    scores = collect_by_id(
        score_texts(
            docs_df, train_ngram_model(docs_df, str(tmp_path), shard_tokens=200)
        )
    )
    reference = ReferenceNgramModel(texts)
    for doc_id, text in enumerate(texts):
        reference.check(scores[doc_id], text)


def test_handles_empty_tables_and_edge_case_ids(spark, tmp_path):
    empty_df = make_documents(spark, [])
    model = train_ngram_model(empty_df, str(tmp_path))
    assert score_texts(empty_df, model).collect() == []
    rows = score_texts(
        make_documents(spark, ["a", "a", None], [-5, -5, None]), model
    ).collect()
    assert Counter(map(tuple, rows)) == {
        (-5, 2, 0, 0.0, 0.0): 2,
        (None, 1, 0, 0.0, 0.0): 1,
    }
    with pytest.raises(FileExistsError):
        train_ngram_model(empty_df, str(tmp_path))


def test_query_excludes_held_out_documents_from_training(spark, small_tables):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_tables, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceNgramModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids]
    )
    scores = collect_by_id(language_model_scores(spark, small_tables))
    assert {doc_id for doc_id, row in scores.items() if row["held_out"]} == held_out_ids
    assert {row["train_tokens"] for row in scores.values()} == {reference.totals[()]}
    for doc_id, text in texts.items():
        reference.check(scores[doc_id], text)
