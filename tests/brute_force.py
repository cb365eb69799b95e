"""Brute-force reference implementations for verifying the distributed algorithms."""

from collections.abc import Hashable, Iterable
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def levenshtein(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            substitution_cost = prev_row[j] + (left_char != right_char)
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, substitution_cost))
        prev_row = row
    return prev_row[-1]


def components(links: dict[int, Iterable[Hashable]]) -> dict[int, int]:
    """Map each node to the smallest node in its component. Nodes sharing a link are connected."""
    parent = {node: node for node in links}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    first_node_by_link = {}
    for node, node_links in links.items():
        for link in node_links:
            low, high = sorted(
                (find_root(node), find_root(first_node_by_link.setdefault(link, node)))
            )
            parent[high] = low
    return {node: find_root(node) for node in links}


def similar_pairs(texts: dict[int, str]) -> set[tuple[int, int, float]]:
    """Return all pairs whose trigram sets have a Jaccard similarity of at least 0.8."""
    trigrams = {
        key: {text[i : i + 3] for i in range(len(text) - 2)}
        for key, text in texts.items()
    }
    pairs = combinations(sorted(key for key in trigrams if trigrams[key]), 2)
    scored = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in pairs
    )
    return {pair for pair in scored if pair[2] >= 0.8}
