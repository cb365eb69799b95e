"""Detect and redact credentials in text, with structural validation of encoded keys."""

from tallyhouse.llm.secrets.scanning import PATTERN_KINDS, find_secrets, redact_secrets

__all__ = ["PATTERN_KINDS", "find_secrets", "redact_secrets"]
