import os
import random
import struct
from itertools import filterfalse
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tallyhouse.llm.pieces import PieceCoder, transducer
from tallyhouse.llm.pieces.model_file import PieceKind, PieceModel
from tallyhouse.llm.queries import PIECE_MODEL, piece_encodings
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_documents, read_rows

PRETRAINED_MODEL_BYTES = Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL).read_bytes()
FRAGMENTS = [*"abc   \n\t▁é字😀\0ﬁＡ ​", "é", "the", "ing", "<s>", "====", "123"]
# Synthetic user-defined pieces: one is a prefix of another, and one would change if normalized.
USER_DEFINED_SYMBOLS = ["<turn>", "<turn>>", "▁[é]", "<Ｂ>", "\n\t"]
FRAGMENTS += [*USER_DEFINED_SYMBOLS, "[é]", "<turn", ">"]


def encode_proto_field(field_number, content):
    length, varint_prefix = len(content), b""
    while length > 127:
        length, varint_prefix = length >> 7, varint_prefix + bytes([length & 127 | 128])
    return bytes([field_number << 3 | 2]) + varint_prefix + bytes([length]) + content


def serialize_piece(text, score=0.0, kind=PieceKind.NORMAL):
    return encode_proto_field(
        1,
        encode_proto_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, kind),
    )


def make_unigram_model():
    """Build a synthetic unigram model with standard normalization rules and no byte fallback."""
    rng = random.Random(12)
    vocab = [
        "▁",
        *"abcefiAé",
        "ab",
        "bc",
        "abc",
        "▁a",
        "▁the",
        "ing",
        "c▁",
        "a▁b",
        "fi",
        "==",
    ]
    normalization_rules = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    whitespace_options = encode_proto_field(3, b"\x18\x01\x20\x01\x28\x01")
    special_pieces = serialize_piece("<unk>", kind=PieceKind.UNKNOWN) + serialize_piece(
        "<s>", kind=PieceKind.CONTROL
    )
    pieces = b"".join(serialize_piece(text, -rng.uniform(1, 9)) for text in vocab)
    return special_pieces + pieces + normalization_rules + whitespace_options


@pytest.fixture(
    scope="module", params=["pairs", "unigram", "pairs+markers", "unigram+markers"]
)
def content(request):
    algorithm, _, has_markers = request.param.partition("+")
    markers = [
        serialize_piece(text, kind=PieceKind.USER_DEFINED)
        for text in USER_DEFINED_SYMBOLS
        if has_markers
    ]
    return (
        PRETRAINED_MODEL_BYTES if algorithm == "pairs" else make_unigram_model()
    ) + b"".join(markers)


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module")
def machine(content):
    return transducer.PieceTransducer(PieceModel.parse(content))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=8)
)
def test_transducer_encoding_matches_sentencepiece(machine, library, texts):
    assert machine.encode(texts).to_pylist() == [library.encode(text) for text in texts]


def test_encodes_piece_sequences_and_long_words_with_cache_eviction(monkeypatch):
    monkeypatch.setattr(transducer, "_MOST_ARCS", 100)
    model = PieceModel.parse(PRETRAINED_MODEL_BYTES)
    rng = random.Random(13)
    texts = [
        "".join(p.text for p in rng.choices(model.pieces, k=6)) for _ in range(2_000)
    ]
    texts += ["a" * 100_001, " " * 1_003, "".join(rng.choices("etaoin", k=5_000))]
    encoder = transducer.PieceTransducer(model)
    reference = SentencePieceProcessor(model_proto=PRETRAINED_MODEL_BYTES)
    for batch in (texts[::2], texts[1::2]):
        assert encoder.encode(batch).to_pylist() == reference.encode(batch)


def test_decoding_random_ids_matches_sentencepiece(spark, content, library):
    rng = random.Random(14)
    candidate_ids = [
        *range(min(len(library), 400)),
        *[library.piece_to_id("▁"), 1] * 20,
    ]
    id_lists = [rng.choices(candidate_ids, k=rng.randrange(6)) for _ in range(2_000)]
    ids_df = spark.createDataFrame(zip(id_lists), "ids array<int>")
    decoded = [
        text
        for (text,) in ids_df.select(PieceCoder(content).decode(F.col("ids"))).collect()
    ]
    assert decoded == [
        library.decode([*filterfalse(library.is_control, ids)]) for ids in id_lists
    ]


def test_edge_case_texts_round_trip_and_invalid_ids_decode_as_unknown(spark):
    coder = PieceCoder(PRETRAINED_MODEL_BYTES)
    docs_df = make_documents(spark, EDGE_CASE_TEXTS).withColumn(
        "back", coder.decode(coder.encode(F.col("text")))
    )
    assert all(
        row.back == (row.text or "").replace("▁", " ") for row in docs_df.collect()
    )
    invalid_df = spark.createDataFrame(
        [(None,), ([None, -1, 10**6],)], "ids array<int>"
    )
    assert [
        text for (text,) in invalid_df.select(coder.decode(invalid_df.ids)).collect()
    ] == ["", " ⁇ " * 3]
    assert make_documents(spark, []).select(coder.encode(F.col("text"))).collect() == []


@pytest.mark.parametrize(
    "extra", [b"{}", serialize_piece("<x>", kind=PieceKind.UNUSED)]
)
def test_rejects_malformed_or_unsupported_models(extra):
    with pytest.raises(ValueError):
        PieceModel.parse(PRETRAINED_MODEL_BYTES + extra)


def test_query_encodes_and_round_trips_every_document(spark, small_tables):
    rows = collect_by_id(piece_encodings(spark, small_tables))
    reference = SentencePieceProcessor(model_proto=PRETRAINED_MODEL_BYTES)
    for doc in read_rows(small_tables, "documents"):
        ids = reference.encode(doc["text"])
        row = rows[doc["doc_id"]]
        assert (row["token_ids"], row["n_tokens"], row["round_trip"]) == (
            ids,
            len(ids),
            True,
        )
