"""Toxicity scores from a support vector machine with a subsequence string kernel."""

from tallyhouse.llm.toxicity.model import ToxicityModel
from tallyhouse.llm.toxicity.training import train_toxicity_model

__all__ = ["ToxicityModel", "train_toxicity_model"]
