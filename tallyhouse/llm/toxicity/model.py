"""Score full texts by their most toxic words."""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallyhouse.llm.batches import map_values
from tallyhouse.llm.toxicity.gaps import find_split_toxic_words
from tallyhouse.llm.toxicity.kernel import CLEAN_MARGIN, WordSvm
from tallyhouse.llm.toxicity.words import split_words

_TOP_K_WORDS = 3
# Margins are capped at this value, so all words above it count as equally toxic.
_MAX_MARGIN = 1.0


def extract_text_features(svm: WordSvm, texts: pa.Array) -> np.ndarray:
    """Return each text's top three word margins, relative to ``CLEAN_MARGIN``, and an intercept.

    Texts are scored both as written and with split words rejoined. Each rank takes the higher value.
    """
    words, token_ids = split_words(texts)
    margins = svm.margins(words)[token_ids.values.to_numpy()]
    original_top_k = _top_k_margins(
        token_ids.value_parent_indices().to_numpy(), margins, len(texts)
    )
    toxic_words = find_split_toxic_words(svm, texts)
    rejoined_top_k = _top_k_margins(toxic_words.owners, toxic_words.margins, len(texts))
    return np.column_stack(
        [np.maximum(original_top_k, rejoined_top_k), np.ones(len(texts))]
    )


def _top_k_margins(
    text_indices: np.ndarray, margins: np.ndarray, num_texts: int
) -> np.ndarray:
    scores = np.minimum(margins, _MAX_MARGIN) - CLEAN_MARGIN
    text_indices = text_indices[scores > 0]
    scores = scores[scores > 0]
    scores = scores[np.lexsort((-scores, text_indices))]
    ranks = np.arange(len(text_indices)) - np.searchsorted(text_indices, text_indices)
    is_top_k = ranks < _TOP_K_WORDS
    top_k = np.zeros((num_texts, _TOP_K_WORDS))
    top_k[text_indices[is_top_k], ranks[is_top_k]] = scores[is_top_k]
    return top_k


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level ``svm`` and the ``calibration`` weights that map its margins to a probability.

    Model size depends on the number of landmarks, not the amount of training data, so it is small
    enough to ship with every task.
    """

    svm: WordSvm
    calibration: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full ``text`` is toxic, without a shuffle.

        Null and empty texts score the same as any text with no suspicious words. A toxic word
        contributes equally regardless of its position or the length of the text.
        """

        def predict_batch(texts: pa.Array) -> np.ndarray:
            return logistic(extract_text_features(self.svm, texts) @ self.calibration)

        return map_values(text.cast("string"), predict_batch, "double")

    def to_json(self) -> str:
        """Serialise the model to a JSON string that :meth:`from_json` can load."""
        params = vars(self.svm) | {"calibration": self.calibration}
        return json.dumps(params, default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> "ToxicityModel":
        """Load a model from a JSON string produced by :meth:`to_json`."""
        params = json.loads(text)
        svm = WordSvm(
            np.array(params["features"], int),
            np.array(params["weights"]),
            params["bias"],
        )
        return cls(svm, np.array(params["calibration"]))
