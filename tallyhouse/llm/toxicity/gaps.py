"""Detect toxic words split into fragments by whitespace or punctuation, as in "mo r on"."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.toxicity.kernel import WordSvm
from tallyhouse.llm.toxicity.words import (
    MAX_WORD_LENGTH,
    MIN_SUBWORD_LENGTH,
    split_fragments,
)


class ToxicWords(NamedTuple):
    """Toxic ``words`` and their ``margins``, sorted by source text index (``owners``)."""

    owners: np.ndarray
    words: pa.Array
    margins: np.ndarray


def find_split_toxic_words(svm: WordSvm, texts: pa.Array) -> ToxicWords:
    """Find runs of adjacent fragments that ``svm`` classifies as toxic when concatenated.

    Every run up to ``MAX_WORD_LENGTH`` characters is scored, regardless of its separators. When
    runs overlap, the one with the highest margin is kept, so each toxic word counts once.
    """
    fragments, text_indices = split_fragments(texts)
    lengths = pc.utf8_length(fragments).to_numpy()
    offsets = np.append(0, np.cumsum(lengths))
    max_ends_by_length = (
        np.searchsorted(offsets, offsets[:-1] + MAX_WORD_LENGTH, "right") - 1
    )
    max_ends = np.minimum(
        max_ends_by_length, np.cumsum(np.bincount(text_indices))[text_indices]
    )

    is_covered = bytearray(len(fragments))
    selected = []
    for margin, start, end, word in sorted(
        svm.toxic_runs(fragments, max_ends), reverse=True
    ):
        if (end - start > 1 or len(word) >= MIN_SUBWORD_LENGTH) and not any(
            is_covered[start:end]
        ):
            is_covered[start:end] = b"\1" * (end - start)
            selected.append((start, word, margin))
    starts, words, margins = zip(*sorted(selected)) if selected else ((), (), ())
    return ToxicWords(
        text_indices[list(starts)], pa.array(words, pa.string()), np.array(margins)
    )
