"""Approximate nearest neighbour search using multiprobe cross-polytope LSH."""

from tallyhouse.llm.neighbours.index import VectorIndex

__all__ = ["VectorIndex"]
