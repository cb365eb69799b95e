"""64-bit SimHash (Charikar) fingerprints of word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh64_intdigest

from tallyhouse.llm.batches import map_values

# Matches Spark's xxhash64 seed, so a shingle has the same hash here and in SQL.
_SEED = 42


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Return the SimHash fingerprint of the full ``text`` as a bigint.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set
    in more than half of the shingle hashes, including duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null and blank texts have fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> list[int]:
        return [
            _compute_simhash(text or b"", shingle_words) for text in texts.to_pylist()
        ]

    return map_values(text.cast("binary"), fingerprint_batch, "bigint")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )
