"""Model metadata sent to every task, and routing of n-grams to shards."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from tallyhouse.llm.ngrams.vocabulary import FrequentWords
from tallyhouse.llm.shared_files import load_arrays, save_arrays
from tallyhouse.runtime.files import get_qualified_uri

# Bytes of text that a task converts to n-grams at a time.
CHUNK_BYTES = 4_000_000

_NUMERIC_FIELDS = ("order", "shards", "tokens", "distinct_tokens")
# 2 ** 64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NgramModel:
    """A trained model. Tasks memory-map its vocabulary and n-grams from ``folder`` as needed.

    Attributes:
        tokens: Number of training tokens, including end-of-text markers.
        spread_backoffs: Quantised backoff weights of the most frequent words, indexed by word code.
            To avoid skew, n-grams starting with these words are also sharded by their second word.
    """

    folder: str
    order: int
    shards: int
    tokens: int
    distinct_tokens: int
    spread_backoffs: np.ndarray

    def unigram_probability(self, counts: np.ndarray) -> np.ndarray:
        """Return add-half smoothed probabilities, with one extra vocabulary entry for unknowns."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.distinct_tokens + 1))

    def route(self, ngrams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that stably sort ``ngrams`` by shard, and the sorted shard ids."""
        first_word = ngrams[0].view(np.uint64)
        second_word = ngrams[1].view(np.uint64)
        shard_key = first_word * _HASH_MULTIPLIER + second_word * (
            first_word < len(self.spread_backoffs)
        )
        hashes = ((shard_key ^ shard_key >> 32) * _HASH_MULTIPLIER) >> 32
        shard_ids = (hashes * self.shards >> 32).astype(np.min_scalar_type(self.shards))
        order = np.argsort(shard_ids, kind="stable")
        return order, shard_ids[order]

    def shard_uri(self, shard: int) -> str:
        """Return the URI of the trie file for ``shard``."""
        return f"{self.folder}/shards/{shard}.trie"

    def frequent_words(self) -> FrequentWords:
        """Load the frequent words, which have short codes. Call this once per task."""
        return FrequentWords(**load_arrays(f"{self.folder}/frequent_words"))

    def save_frequent_words(self, words: FrequentWords) -> None:
        """Save ``words`` for :meth:`frequent_words` to load."""
        save_arrays(f"{self.folder}/frequent_words", words._asdict())

    def save(self) -> None:
        """Save the metadata, which marks the model in ``folder`` as complete."""
        numeric_values = np.array([getattr(self, name) for name in _NUMERIC_FIELDS])
        save_arrays(
            f"{self.folder}/model",
            {"numbers": numeric_values, "spread": self.spread_backoffs},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load a trained model from ``folder``."""
        folder = get_qualified_uri(spark, folder)
        metadata = load_arrays(f"{folder}/model")
        return cls(folder, *metadata["numbers"].tolist(), metadata["spread"])
