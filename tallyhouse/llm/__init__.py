"""LLM training data preparation: filtering, deduplication, scoring and encoding.

Nothing else in the library depends on this package. It requires the ``llm`` extra.
"""
