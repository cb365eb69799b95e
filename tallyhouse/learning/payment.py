"""Predict the probability that a purchase is left unpaid and needs an invoice.

Paying at the counter is a personal habit, so the model estimates each payer's unpaid rate as a
beta-binomial posterior mean. The prior is the unpaid rate for the hour of the day, which is also
the prediction for unseen payers. The strength of the prior is estimated from the variance between
payers.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.skew import get_hot_keys_from_counts, skew_lookup_join
from tallyhouse.operators.filters import filter_sold, is_unpaid
from tallyhouse.operators.purchases import get_valid_purchases
from tallyhouse.runtime.scratch import checkpoint, materialize
from tallyhouse.schemas import PAYER_KEY

# Pseudo-count of purchases at the overall rate, added to each hour to stabilise low-volume hours.
_HOUR_SMOOTHING = 200
_MIN_CORRELATION = 0.001


@dataclass(frozen=True)
class PaymentModel:
    """A fitted model: per-payer counts, hourly prior rates and the prior's pseudo-count."""

    records: DataFrame
    hourly_shares: tuple[float, ...]
    prior_weight: float

    def predict(self, purchases: DataFrame) -> DataFrame:
        """Add the ``probability`` that each typed purchase is left unpaid."""
        prior = F.lit(list(self.hourly_shares))[F.hour("purchase_time")]
        hot_payer_keys = get_hot_keys_from_counts(self.records, "bought", *PAYER_KEY)
        with_counts = skew_lookup_join(
            purchases, self.records, PAYER_KEY, salted=hot_payer_keys
        )
        with_counts = with_counts.fillna(0, ["bought", "left_unpaid"])
        posterior_mean = (F.col("left_unpaid") + self.prior_weight * prior) / (
            F.col("bought") + self.prior_weight
        )
        return with_counts.select(
            *purchases.columns, F.round(posterior_mean, 8).alias("probability")
        )


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("bought", "left_unpaid")]


def fit_payment_model(history: DataFrame) -> PaymentModel:
    """Fit the model on typed purchases labelled by the ``unpaid`` column."""
    payer_hour_counts = checkpoint(
        history.groupBy(*PAYER_KEY, F.hour("purchase_time").alias("hour")).agg(
            F.count("*").alias("bought"), F.count_if("unpaid").alias("left_unpaid")
        )
    )
    hourly_rows = payer_hour_counts.groupBy("hour").agg(*_count_aggregates()).collect()
    counts_by_hour = {row.hour: (row.bought, row.left_unpaid) for row in hourly_rows}
    counts = [counts_by_hour.get(hour, (0, 0)) for hour in range(24)]
    overall_rate = (sum(unpaid for _, unpaid in counts) + 1) / (
        sum(total for total, _ in counts) + 2
    )
    hourly_shares = tuple(
        (unpaid + _HOUR_SMOOTHING * overall_rate) / (total + _HOUR_SMOOTHING)
        for total, unpaid in counts
    )
    payer_counts = materialize(
        payer_hour_counts.groupBy(*PAYER_KEY).agg(*_count_aggregates())
    )
    return PaymentModel(
        payer_counts, hourly_shares, _estimate_prior_weight(payer_counts)
    )


def _estimate_prior_weight(payer_counts: DataFrame) -> float:
    """Estimate the beta prior's strength from the within-payer correlation of unpaid purchases."""
    total = F.col("bought")
    unpaid = F.col("left_unpaid")
    unpaid_rate, both_unpaid_rate = (
        payer_counts.filter(total > 1)
        .agg(F.avg(unpaid / total), F.avg(unpaid / total * (unpaid - 1) / (total - 1)))
        .first()
    )
    if unpaid_rate in (None, 0, 1):
        return 1.0
    correlation = (both_unpaid_rate - unpaid_rate**2) / (
        unpaid_rate * (1 - unpaid_rate)
    )
    return 1 / min(max(correlation, _MIN_CORRELATION), 1 - _MIN_CORRELATION) - 1


def predict_unpaid_purchases(purchases: DataFrame, cutoff_date: date) -> DataFrame:
    """Score sales on or after ``cutoff_date`` with a model trained only on earlier sales."""
    sales = get_valid_purchases(filter_sold(purchases)).select(
        *PAYER_KEY, "purchase_time", "product", "price", is_unpaid().alias("unpaid")
    )
    is_training = F.col("purchase_time").cast("date") < F.lit(cutoff_date)
    return fit_payment_model(sales.filter(is_training)).predict(
        sales.filter(~is_training)
    )
