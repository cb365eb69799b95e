"""Detect benchmark contamination in a corpus with greedy string tiling, even in reordered text."""

from tallyhouse.llm.decontamination.overlaps import (
    benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)

__all__ = ["benchmark_overlaps", "drop_contaminated", "flag_contaminated"]
