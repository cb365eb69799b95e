"""Near-duplicate detection using SimHash fingerprints, bucketed with the Golay code."""

from tallyhouse.llm.simhash.duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
)
from tallyhouse.llm.simhash.fingerprints import simhash
from tallyhouse.llm.simhash.links import link_fingerprints

__all__ = [
    "drop_near_duplicates",
    "link_fingerprints",
    "near_duplicate_groups",
    "simhash",
]
