"""An n-gram language model stored in sharded Elias-Fano tries, trained and queried with Spark."""

from tallyhouse.llm.ngrams.model import NgramModel
from tallyhouse.llm.ngrams.scoring import score_texts
from tallyhouse.llm.ngrams.training import train_ngram_model

__all__ = ["NgramModel", "score_texts", "train_ngram_model"]
