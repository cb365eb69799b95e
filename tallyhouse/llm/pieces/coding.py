"""Encoding and decoding of text columns. Rows are processed independently, without a shuffle."""

import re
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from tallyhouse.llm.batches import to_list_array, map_values
from tallyhouse.llm.pieces.model_file import (
    SPACE,
    PieceKind,
    Piece,
    PieceModel,
    piece_to_byte,
)
from tallyhouse.llm.pieces.transducer import PieceTransducer

_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceCoder:
    """Encoder and decoder for a model file's ``content``, compiled once per worker process."""

    content: bytes

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PieceCoder":
        """Load a coder from the ``.model`` file at ``path``, on any storage that Spark can read.

        Raises:
            ValueError: if the model isn't supported.
        """
        content = bytes(spark.read.format("binaryFile").load(path).first()["content"])
        PieceModel.parse(content)
        return cls(content)

    def encode(self, text: Column) -> Column:
        """Encode ``text`` as token ids, without BOS or EOS. Null or empty text gives an empty array."""
        return map_values(
            text.cast("string"), partial(_encode, self.content), "array<int>"
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ``ids`` to normalised text, inverting the transducer cascade.

        Null decodes to an empty string. Control ids are skipped, even within a multi-byte
        character. Null and out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8
        bytes as U+FFFD.
        """
        return map_values(
            ids.cast("array<int>"), partial(_decode, self.content), "string"
        )

    def encode_checked(self, text: Column) -> Column:
        """Return ``token_ids`` and a ``round_trip`` flag for whether they decode back to ``text``.

        Selecting both :meth:`encode` and its :meth:`decode` would make Spark encode twice.
        """

        def encode_and_check(texts: pa.Array) -> pa.StructArray:
            ids = _encode(self.content, texts)
            is_round_trip = pc.equal(_decode(self.content, ids), texts.fill_null(""))
            return pa.StructArray.from_arrays(
                [ids, is_round_trip], ["token_ids", "round_trip"]
            )

        schema = "struct<token_ids: array<int>, round_trip: boolean>"
        return map_values(text.cast("string"), encode_and_check, schema)


@lru_cache(maxsize=1)
def _load_transducer(content: bytes) -> PieceTransducer:
    return PieceTransducer(PieceModel.parse(content))


def _encode(content: bytes, texts: pa.Array) -> pa.ListArray:
    return _load_transducer(content).encode(texts.fill_null("").to_pylist())


@lru_cache(maxsize=1)
def _build_decode_table(content: bytes) -> tuple[pa.Array, np.ndarray]:
    """Build the id-to-bytes lookup table: mid-text forms first, then start-of-text forms.

    Also returns a mask of the ids that are skipped when locating the start of a text. The unknown
    piece is appended as the last id.
    """
    model = PieceModel.parse(content)
    pieces = [*model.pieces, Piece("", 0.0, PieceKind.UNKNOWN)]

    def decode_piece(piece: Piece, prefix: str) -> bytes:
        if piece.kind == PieceKind.BYTE:
            return bytes([piece_to_byte(piece)])
        if piece.kind in (PieceKind.NORMAL, PieceKind.USER_DEFINED):
            return piece.text.removeprefix(prefix).replace(SPACE, " ").encode()
        return model.unknown_text.encode() if piece.kind == PieceKind.UNKNOWN else b""

    prefixes = ("", SPACE if model.adds_prefix or model.trims_spaces else "")
    is_skippable = [
        p.kind == PieceKind.CONTROL or (model.trims_spaces and p.text == SPACE)
        for p in pieces
    ]
    return pa.array(
        [decode_piece(p, prefix) for prefix in prefixes for p in pieces]
    ), np.array(is_skippable)


def _decode(content: bytes, lists: pa.ListArray) -> pa.Array:
    decode_table, is_skippable = _build_decode_table(content)
    unknown_id = len(is_skippable) - 1
    ids = lists.flatten().fill_null(unknown_id).to_numpy()
    ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    num_emitted = np.append(0, np.cumsum(~is_skippable[ids], dtype=np.int32))
    ids[
        num_emitted[:-1]
        == np.repeat(num_emitted[np.cumsum(lengths) - lengths], lengths)
    ] += len(is_skippable)
    texts = pc.binary_join(to_list_array(decode_table.take(ids), lengths), b"")
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (text.decode(errors="surrogateescape") for text in texts.to_pylist())
        return pa.array(
            _ESCAPED_BYTE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
            for text in escaped
        )
