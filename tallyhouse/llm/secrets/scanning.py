"""Scan whole texts for secrets. Rows are processed independently, so no shuffle is needed."""

import base64
import math
import re
from collections.abc import Callable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tallyhouse.functions.text import exact_column
from tallyhouse.llm.batches import map_values
from tallyhouse.llm.secrets.structures import (
    is_signed_token,
    detect_private_key,
    max_key_length,
)

# Secrets detected by regex alone: assigned values, access key ids and hex strings.
PATTERN_KINDS = ("assign", "access", "hex")

_KEYWORD_PATTERN = "(?i:password|passwd|secret|token|api_?key)"
_ASSIGNMENT_PATTERN = rf"""{_KEYWORD_PATTERN}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_STRING_PATTERN = r"[0-9a-f]{24,}"
_MIN_ASSIGNED_VALUE_LENGTH = 6

# Encoded keys may be line-wrapped, even inside string literals, and hex bytes may have separators.
_LINE_BREAK_PATTERN = r"(?:[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*| )"
_HEX_SEPARATOR_PATTERN = rf"(?::?{_LINE_BREAK_PATTERN}|:)"
_PEM_HEADER_PATTERN = re.compile(r"-----BEGIN [A-Z0-9 ]+-----(?:\s|\\[rn])*\Z")
_PEM_FOOTER_PATTERN = re.compile(r"(?:\s|\\[rn])*-----END [A-Z0-9 ]+-----")
_MAX_PEM_HEADER_LENGTH = 128
# "-----BEGIN" in base64. Cluster configs embed whole PEM files in a second layer of base64.
_BASE64_PEM_PREFIX = "LS0tLS1CRUdJTi"
_BYTES_PER_GROUP = 3
_LINE_ENDINGS_PATTERN = re.compile(r"(?:\r?\n)*")
# Characters allowed per byte in the widest layout, including line break and indentation overhead.
_CHARACTERS_PER_BYTE = 6

_JWT_PATTERN = r"(e[wy][A-Za-z0-9_-]{14,})\.[A-Za-z0-9_-]*\.([A-Za-z0-9_-]{43,})"


class Span(NamedTuple):
    """Location of a secret as code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


def _decode_base64(digits: str) -> bytes:
    trimmed = digits[:-1] if len(digits) % 4 == 1 else digits
    return base64.urlsafe_b64decode(trimmed + "==")


class _Encoding(NamedTuple):
    """A text encoding for keys. ``opening`` is the regex for a key's encoded leading bytes."""

    opening: str
    unit: str
    gap: str
    bits_per_unit: int
    decode: Callable[[str], bytes]

    @property
    def candidate(self) -> str:
        return rf"{self.opening}(?:{self.gap}?{self.unit}){{32}}"

    def keys_in(self, text: str) -> Iterator[Span]:
        """Decode each candidate and yield key spans, using a key's length fields to find its end."""
        pattern = re.compile(self.candidate)
        pos = 0
        while candidate := pattern.search(text, pos):
            start = candidate.start()
            pos = candidate.start() + 1
            max_chars = max_key_length(self._bytes_of(candidate)) * _CHARACTERS_PER_BYTE
            if max_chars and (
                key := detect_private_key(self.read(text, start, start + max_chars))
            ):
                kind, length = key
                pos = self.end_of(text, start, length)
                yield _extend_to_pem_boundaries(text, Span(kind, start, pos))

    def read(self, text: str, start: int, limit: int) -> bytes:
        """Decode ``text`` from ``start`` up to ``limit`` or the first invalid character."""
        body_pattern = re.compile(rf"(?:{self.gap}?(?:{self.unit})++)++")
        return self._bytes_of(body_pattern.match(text, start, limit))

    def end_of(self, text: str, start: int, length: int) -> int:
        """Return the end offset of the ``length`` bytes encoded at ``start``, including padding."""
        units = re.compile(rf"{self.gap}?{self.unit}=*").finditer(text, start)
        return next(
            islice(units, math.ceil(length * 8 / self.bits_per_unit) - 1, None)
        ).end()

    def _bytes_of(self, match: re.Match) -> bytes:
        return self.decode(re.sub(self.gap, "", match[0]))


# A key starts with an ASN.1 sequence followed by a version or a nested sequence, or with the
# OpenSSH magic bytes.
_BASE64 = _Encoding(
    r"(?:M[C-H][A-Za-z0-9+/_-](?:CAQ|w)|MI[GH][A-Za-z0-9+/_-](?:AgE|M)"
    r"|MII[A-Za-z0-9+/_-]{2}[AQgwDTjz]|b3BlbnNzaC1r)",
    r"[A-Za-z0-9+/_-]",
    _LINE_BREAK_PATTERN,
    6,
    _decode_base64,
)
_HEX = _Encoding(
    r"(?:30[: ]?(?:81[: ]?|82[: ]?[0-9a-fA-F]{2}[: ]?)?[0-9a-fA-F]{2}[: ]?(?:02[: ]?01|30)"
    r"|6[fF][: ]?70[: ]?65[: ]?6[eE][: ]?73[: ]?73)",
    r"[0-9a-fA-F]{2}",
    _HEX_SEPARATOR_PATTERN,
    8,
    bytes.fromhex,
)


def _extend_to_pem_boundaries(text: str, span: Span) -> Span:
    header = _PEM_HEADER_PATTERN.search(
        text, max(span.start - _MAX_PEM_HEADER_LENGTH, 0), span.start
    )
    footer = _PEM_FOOTER_PATTERN.match(text, span.end)
    return Span(
        span.kind,
        header.start() if header else span.start,
        footer.end() if footer else span.end,
    )


def _find_base64_pem_keys(text: str) -> Iterator[Span]:
    """Yield the span from the first to the last private key in each base64-encoded PEM file."""
    starts = [match.start() for match in re.finditer(_BASE64_PEM_PREFIX, text)]
    for start, limit in pairwise([*starts, len(text)]):
        pem_text = _BASE64.read(text, start, limit).decode("latin-1")
        if keys := list(_BASE64.keys_in(pem_text)):
            aligned_offset = keys[0].start - keys[0].start % _BYTES_PER_GROUP
            span_start = (
                _BASE64.end_of(text, start, aligned_offset) if aligned_offset else start
            )
            length = _LINE_ENDINGS_PATTERN.match(pem_text, keys[-1].end).end()
            yield Span(keys[0].kind, span_start, _BASE64.end_of(text, start, length))


def _find_secret_assignments(text: str) -> Iterator[Span]:
    for match in re.finditer(_ASSIGNMENT_PATTERN, text, re.ASCII):
        if len(match[1]) >= _MIN_ASSIGNED_VALUE_LENGTH:
            yield Span("assign", *match.span())


def _make_regex_finder(kind: str, pattern: str) -> Callable[[str], Iterator[Span]]:
    return lambda text: (
        Span(kind, *match.span()) for match in re.finditer(pattern, text)
    )


def _find_signed_tokens(text: str) -> Iterator[Span]:
    for match in re.finditer(rf"(?<![A-Za-z0-9_-])(?=({_JWT_PATTERN}))", text):
        if is_signed_token(_decode_base64(match[2]), _decode_base64(match[3])):
            yield Span("signed_token", *match.span(1))


# (prefilter, finder) pairs. A finder can only match texts that contain its prefilter pattern.
_FINDERS = (
    (_ASSIGNMENT_PATTERN, _find_secret_assignments),
    (_ACCESS_KEY_PATTERN, _make_regex_finder("access", _ACCESS_KEY_PATTERN)),
    (_HEX_STRING_PATTERN, _make_regex_finder("hex", _HEX_STRING_PATTERN)),
    (_BASE64.candidate, _BASE64.keys_in),
    (_HEX.candidate, _HEX.keys_in),
    (_BASE64_PEM_PREFIX, _find_base64_pem_keys),
    (_JWT_PATTERN, _find_signed_tokens),
)


def _find_secret_spans(texts: pa.Array) -> list[list[Span]]:
    """Return each text's spans. Arrow's linear-time regex prefilters the rows that Python scans."""
    spans_by_row = [[] for _ in range(len(texts))]
    for prefilter, finder in _FINDERS:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            spans_by_row[row] += finder(texts[row].as_py())
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def find_secrets(
    docs: DataFrame, *, text: str = "text", name: str = "secrets"
) -> DataFrame:
    """Add a column ``name`` with the ``kind``, ``start`` and ``end`` of every secret in ``text``.

    The :data:`PATTERN_KINDS` are leftmost matches that don't overlap within their kind. Private
    keys in base64 or hex, base64-encoded PEM files, and signed tokens are reported only if they
    decode and parse successfully. Spans are end-exclusive code point offsets, ordered by start and
    then by kind, with pattern kinds first. Spans of different kinds may overlap.

    Null and empty texts produce an empty array. All rows, including duplicates, and all columns
    are preserved, except that an existing column called ``name`` is replaced.
    """
    schema = "array<struct<kind: string, start: int, end: int>>"
    return docs.withColumn(
        name, map_values(exact_column(text).cast("string"), _find_secret_spans, schema)
    )


def redact_secrets(text: Column, mask: str = "[REDACTED]") -> Column:
    """Replace the secrets that :func:`find_secrets` detects in ``text`` with ``mask``.

    Overlapping spans share a single mask. Nulls and texts without secrets are returned unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_secret_spans(texts)
        masked = [
            _mask_spans(value.as_py(), spans, mask)
            for value, spans in zip(texts, spans_by_row)
            if spans
        ]
        has_secrets = pa.array(map(bool, spans_by_row), pa.bool_())
        return pc.replace_with_mask(texts, has_secrets, pa.array(masked, texts.type))

    return map_values(text.cast("string"), redact, "string")


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    unmasked_parts, pos = [], 0
    for span in spans:
        if span.start >= pos:
            unmasked_parts.append(text[pos : span.start])
        pos = max(pos, span.end)
    return mask.join([*unmasked_parts, text[pos:]])
