"""Text normalisation: the deterministic, unweighted first stage of the transducer cascade."""

import re
from array import array

from tallyhouse.llm.pieces.model_file import (
    SPACE,
    PieceKind,
    PieceModel,
    compile_longest_match_pattern,
)

_REPEATED_SPACES_PATTERN = re.compile(" {2,}")


class Normaliser:
    """Applies the model's character and whitespace rules, and converts ``SPACE`` markers to spaces.

    The rules are stored as a double-array automaton over UTF-8 bytes, whose final states point to
    their replacements. The longest matching rule is applied at each character. User-defined pieces
    are exempt from these rules.
    """

    def __init__(self, model: PieceModel):
        size = int.from_bytes(model.rules[:4], "little")
        self._units = array("I", model.rules[4 : 4 + size])
        self._replacements = model.rules[4 + size :]
        self._verbatim = compile_longest_match_pattern(
            p.text for p in model.pieces if p.kind == PieceKind.USER_DEFINED
        )
        self._prefix = " " if model.adds_prefix else ""
        self._trims_spaces = model.trims_spaces

    def __call__(self, text: str) -> str:
        if not text:
            return ""
        if self._units:
            text = self._rewrite(text.encode()).decode()
        if not self._trims_spaces:
            return self._prefix + text.replace(SPACE, " ")
        return (
            self._prefix
            + _REPEATED_SPACES_PATTERN.sub(" ", text).lstrip(" ").replace(SPACE, " ")
        ).rstrip(" ")

    def _rewrite(self, text: bytes) -> bytes:
        parts, last_end, pos = [], 0, 0
        while pos < len(text):
            end, replacement = self._longest_rule(text, pos)
            if end:
                parts += [text[last_end:pos], replacement]
                last_end = end
            pos = end or pos + 1
        return b"".join([*parts, text[last_end:]])

    def _longest_rule(self, text: bytes, start: int) -> tuple[int, bytes]:
        if self._verbatim and (piece_match := self._verbatim.match(text, start)):
            return piece_match.end(), piece_match[0]
        units, longest_match = self._units, (0, b"")
        state = _offset(units[0])
        for pos in range(start, len(text)):
            state ^= text[pos]
            unit = units[state]
            if unit & 0x800000FF != text[pos]:
                break
            state ^= _offset(unit)
            if unit & 0x100:
                value_start = units[state] & 0x7FFFFFFF
                longest_match = (
                    pos + 1,
                    self._replacements[
                        value_start : self._replacements.index(0, value_start)
                    ],
                )
        return longest_match


def _offset(unit: int) -> int:
    return unit >> 10 << (8 if unit & 0x200 else 0)
