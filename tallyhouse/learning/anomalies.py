"""Detect likely data entry errors and misattributed open purchases before invoicing.

Payer profiles are built from all valid purchases. Scoring uses leave-one-out payer statistics so
that a purchase cannot mask its own anomaly, and short histories are smoothed toward club-wide
means. Paper tallies aggregate weeks of drinks and are entered in one batch, so they are only
compared with other tallies.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.frames import prevent_recomputation
from tallyhouse.algorithms.skew import (
    get_hot_keys_from_counts,
    hot_keys,
    skew_lookup_join,
)
from tallyhouse.learning.segments import TIMES_OF_DAY, time_of_day
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.session import run_concurrently
from tallyhouse.schemas import PAYER_KEY

# Each score is 1 at its threshold: a unit price off the product median by a factor of three, a log
# quantity four standard deviations above the payer's mean, a date 180 days outside the 1st to 99th
# percentile range, and a time of day that accounts for 0.5% of the payer's purchases.
_PRICE_FACTOR = 3.0
_QUANTITY_DEVIATIONS = 4.0
_DATE_OUTLIER_DAYS = 180
_RARE_SHARE = 0.005

# Smoothing pseudo-count: the number of club-average purchases added to each payer profile.
_PRIOR_PURCHASES = 2
_MIN_VARIANCE = 0.25

_OUTPUT_COLUMNS = (*PAYER_KEY, "purchase_time", "product", "quantity", "price")
_PROFILE_KEY = (*PAYER_KEY, "is_tally")
_PROFILE_FEATURES = ("size", "size_squared", *TIMES_OF_DAY)


def flag_unusual_purchases(purchases: DataFrame, tally_date: date) -> DataFrame:
    """Return the anomalous ``is_open`` purchases with their ``reasons`` and ``score``.

    ``purchases`` must be valid and typed. The score is the maximum over all checks and at least 1.
    """
    features = _add_features(
        materialize(purchases.select(*_OUTPUT_COLUMNS, "is_open")), tally_date
    )
    median_price = F.percentile_approx("unit_price", 0.5, 1_000).alias("usual_price")
    sales_count = F.count("*").alias("sales")
    profiles, product_stats = run_concurrently(
        purchases.sparkSession,
        lambda: materialize(_build_payer_profiles(features)),
        lambda: materialize(features.groupBy("product").agg(median_price, sales_count)),
    )
    open_purchases = features.filter("is_open")
    with_profiles = skew_lookup_join(
        open_purchases,
        profiles,
        _PROFILE_KEY,
        salted=hot_keys(open_purchases, *_PROFILE_KEY),
    )
    scores = _build_anomaly_scores()
    hot_product_keys = get_hot_keys_from_counts(product_stats, "sales", "product")
    with_prices = skew_lookup_join(
        with_profiles, product_stats, ["product"], salted=hot_product_keys
    )
    scored = prevent_recomputation(with_prices.withColumns(scores), *scores)

    max_score = F.greatest(*scores)
    reasons = F.concat_ws(", ", *(F.when(F.col(name) >= 1, name) for name in scores))
    return scored.filter(max_score >= 1).select(
        *_OUTPUT_COLUMNS, F.round(max_score, 2).alias("score"), reasons.alias("reasons")
    )


def _add_features(purchases: DataFrame, tally_date: date) -> DataFrame:
    purchase_date = F.col("purchase_time").cast("date")
    log_quantity = F.log(
        F.greatest(F.abs(F.col("quantity").cast("double")), F.lit(1.0))
    )
    return purchases.withColumns(
        {
            "is_tally": purchase_date == F.lit(tally_date),
            "day": F.unix_date(purchase_date),
            "unit_price": F.try_divide(F.col("price").cast("double"), "quantity"),
            "size": log_quantity,
            "size_squared": log_quantity * log_quantity,
            **{name: (time_of_day() == name).cast("int") for name in TIMES_OF_DAY},
        }
    )


def _build_payer_profiles(features: DataFrame) -> DataFrame:
    """Sum ``_PROFILE_FEATURES`` per payer profile and join the club-wide means and date range."""
    club_stats = features.groupBy("is_tally").agg(
        F.percentile("day", 0.01).alias("first_day"),
        F.percentile("day", 0.99).alias("last_day"),
        *(F.avg(feature).alias(f"mean_{feature}") for feature in _PROFILE_FEATURES),
    )
    payer_stats = features.groupBy(*_PROFILE_KEY).agg(
        F.count("*").alias("purchases"),
        *(F.sum(feature).alias(f"total_{feature}") for feature in _PROFILE_FEATURES),
    )
    # Safe to broadcast: the club statistics have at most two rows.
    return payer_stats.join(F.broadcast(club_stats), "is_tally")


def _leave_one_out_mean(feature: str) -> Column:
    """Return the payer's smoothed mean of ``feature``, excluding the current purchase."""
    smoothed_sum = (
        F.col(f"total_{feature}")
        - F.col(feature)
        + F.col(f"mean_{feature}") * _PRIOR_PURCHASES
    )
    return smoothed_sum / (F.col("purchases") - 1 + _PRIOR_PURCHASES)


def _build_anomaly_scores() -> dict[str, Column]:
    # The log ratio is undefined if one of price and quantity is zero or signs differ; always flag.
    price_ratio = F.try_divide("unit_price", "usual_price")
    sign_mismatch = F.signum("price") != F.signum("quantity") * F.signum("usual_price")
    variance = F.greatest(
        _leave_one_out_mean("size_squared") - _leave_one_out_mean("size") ** 2,
        F.lit(_MIN_VARIANCE),
    )
    days_outside = F.greatest(
        F.col("first_day") - F.col("day"), F.col("day") - F.col("last_day")
    )
    time_share = sum(F.col(name) * _leave_one_out_mean(name) for name in TIMES_OF_DAY)
    return {
        "odd_price": F.coalesce(
            F.abs(F.log(_PRICE_FACTOR, price_ratio)), sign_mismatch.cast("double")
        ),
        "odd_quantity": (F.col("size") - _leave_one_out_mean("size"))
        / F.sqrt(variance)
        / _QUANTITY_DEVIATIONS,
        "odd_date": days_outside / _DATE_OUTLIER_DAYS,
        "odd_time_for_payer": F.log(time_share) / math.log(_RARE_SHARE),
    }
