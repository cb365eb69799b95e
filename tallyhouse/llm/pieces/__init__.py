"""SentencePiece encoding and decoding using a weighted finite-state transducer."""

from tallyhouse.llm.pieces.coding import PieceCoder

__all__ = ["PieceCoder"]
