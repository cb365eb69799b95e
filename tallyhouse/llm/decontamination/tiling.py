"""Greedy string tiling with running Karp-Rabin matching, based on Wise (1993)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from typing import NamedTuple

_BASE, _MODULUS = 1_000_003, (1 << 61) - 1

# ``None`` never matches. It represents a gap or a token already marked by a tile.
Tokens = Sequence[int | None]


class Tile(NamedTuple):
    """A contiguous run of tokens that matches between the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(pattern: Tokens, text: Tokens, min_match: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked match of at least ``min_match`` tokens.

    Ties are broken by earliest position in the pattern, then in the text. Matches are found with
    rolling hashes, halving the window size on each pass.
    """
    pattern = list(pattern)
    text = list(text)
    tiles = []
    window = max(min(len(pattern), len(text)), min_match)
    while True:
        tiles += _mark_matches(pattern, text, window)
        if window == min_match or len(pattern) - pattern.count(None) < min_match:
            return tiles
        window = max(window // 2, min_match)


def _iter_rolling_hashes(tokens: Tokens, window: int) -> Iterator[tuple[int, int]]:
    """Yield the start position and rolling hash of each run of ``window`` unmarked tokens."""
    base_power = pow(_BASE, window, _MODULUS)
    window_hash = 0
    run_length = 0
    for position, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            tokens[position - window] * base_power if run_length > window else 0
        )
        window_hash = (window_hash * _BASE + token - outgoing_term) % _MODULUS
        if run_length >= window:
            yield position + 1 - window, window_hash


def _mark_matches(pattern: list, text: list, window: int) -> Iterator[Tile]:
    """Mark in place and yield all matches of at least ``window`` tokens, longest first.

    The heap holds an upper bound on the match length at each start position. A popped entry is
    marked if its match still reaches that bound. Otherwise it is requeued with its current length,
    provided that is at least ``window``.
    """
    hashes = dict(_iter_rolling_hashes(pattern, window))
    positions_by_hash = defaultdict(list)
    for position, hash_ in _iter_rolling_hashes(text, window) if hashes else ():
        positions_by_hash[hash_].append(position)
    heap = [
        (start - len(pattern), start)
        for start, hash_ in hashes.items()
        if hash_ in positions_by_hash
    ]
    heapify(heap)
    while heap:
        negated_bound, start = heappop(heap)
        tile = _find_longest_match(
            pattern, text, start, positions_by_hash[hashes[start]], -negated_bound
        )
        if tile.length == -negated_bound:
            marks = [None] * tile.length
            pattern[start : start + tile.length] = marks
            text[tile.text_start : tile.text_start + tile.length] = marks
            yield tile
        elif tile.length >= window:
            heappush(heap, (-tile.length, start))


def _find_longest_match(
    pattern: list, text: list, start: int, positions: list[int], max_length: int
) -> Tile:
    target = pattern[start : start + max_length]
    target = target[: target.index(None)] if None in target else target
    best = Tile(start, 0, 0)
    for position in positions:
        if best.length == len(target):
            break
        candidate = [*text[position : position + len(target)], None]
        length = next(
            (i for i, token in enumerate(target) if token != candidate[i]), len(target)
        )
        if length > best.length:
            best = Tile(start, position, length)
    return best
