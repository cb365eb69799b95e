"""Parser for the SentencePiece ``.model`` file fields needed for encoding and decoding."""

import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers of the file's protocol buffer messages.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_TEXT = 44
_RULES = 2
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2

_VARINT, _DELIMITED = 0, 2
_FIXED_SIZES = {1: 8, 5: 4}


class PieceKind(IntEnum):
    """The type of a vocabulary entry."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its id is its position in the model."""

    text: str
    score: float
    kind: PieceKind


@dataclass(frozen=True)
class PieceModel:
    """A trained unigram or BPE model and its normaliser settings."""

    pieces: list[Piece]
    merges_pairs: bool
    byte_fallback: bool
    unknown_text: str
    rules: bytes
    adds_prefix: bool
    trims_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse the ``content`` of a model file.

        Raises:
            ValueError: if the model uses an unsupported feature that would be encoded incorrectly.
        """
        fields = list(_fields(content))
        trainer, normaliser = (
            dict(
                _fields(
                    b"".join(part for number, part in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALISER)
        )
        pieces = [
            _parse_piece(dict(_fields(value)))
            for number, value in fields
            if number == _PIECES
        ]
        kinds = {piece.kind for piece in pieces}
        algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
        if algorithm not in (_UNIGRAM, _BPE) or PieceKind.UNKNOWN not in kinds:
            raise ValueError("this isn't a unigram or byte-pair SentencePiece model")
        if PieceKind.UNUSED in kinds:
            raise ValueError("unused pieces aren't supported")
        if trainer.get(_SPACE_AS_SUFFIX) or not normaliser.get(_ESCAPE_SPACES, True):
            raise ValueError("spaces must be escaped, and must lead their pieces")
        return cls(
            pieces,
            merges_pairs=algorithm == _BPE,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_text=trainer.get(
                _UNKNOWN_TEXT, " \N{DOUBLE QUESTION MARK} ".encode()
            ).decode(),
            rules=normaliser.get(_RULES, b""),
            adds_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
            trims_spaces=bool(normaliser.get(_TRIM_SPACES, True)),
        )

    def ids_of(self, kind: PieceKind) -> dict[str, int]:
        """Return a text-to-id mapping for the pieces of ``kind`` that can occur in normalised text."""
        candidates = ((id_, p) for id_, p in enumerate(self.pieces) if p.kind == kind)
        return {
            p.text.replace(SPACE, " "): id_
            for id_, p in candidates
            if " " not in p.text
        }


def compile_longest_match_pattern(texts: Iterable[str]) -> re.Pattern[bytes] | None:
    """Compile a longest-match UTF-8 regex for ``texts``, or return ``None`` if there are none."""
    alternatives = sorted((text.encode() for text in texts), key=len, reverse=True)
    return re.compile(b"|".join(map(re.escape, alternatives))) if alternatives else None


def piece_to_byte(piece: Piece) -> int:
    """Return the byte value of a piece such as ``<0x0A>``."""
    return int(piece.text.strip("<>"), 16)


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return Piece(
        fields[_PIECE_TEXT].decode(),
        score,
        PieceKind(fields.get(_PIECE_KIND, PieceKind.NORMAL)),
    )


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 127) << 7 * i
        if byte < 128:
            return value, offset + i + 1
    raise ValueError("the model file is cut off")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        number, wire_type = divmod(tag, 8)
        if wire_type in (_VARINT, _DELIMITED):
            value, offset = _read_varint(message, offset)
        elif wire_type not in _FIXED_SIZES:
            raise ValueError("this isn't a SentencePiece model file")
        if wire_type != _VARINT:
            size = _FIXED_SIZES.get(wire_type) or value
            value = message[offset : offset + size]
            offset = offset + size
        yield number, value
