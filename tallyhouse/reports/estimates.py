"""Approximate aggregations using mergeable sketches whose size is independent of payer count.

``purchases_df`` contains valid, parsed purchases of any payment status.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_money
from tallyhouse.functions.times import month_start, format_month, format_year
from tallyhouse.operators.statements import PAYER_DAY_KEY
from tallyhouse.schemas import PAYER_KEY

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_active_payers(purchases_df: DataFrame) -> DataFrame:
    """Estimate each product's distinct payer count per month, per year and overall.

    Monthly sketches are merged for the longer periods, so the purchases are scanned only once.
    """
    monthly_df = purchases_df.groupBy(
        "product", month_start("purchase_date").alias("month")
    ).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(F.xxhash64(*PAYER_KEY), _HLL_LG_CONFIG_K).alias("payers"),
    )
    periods = F.array(format_month("month"), format_year("month"), F.lit("all"))
    return (
        monthly_df.withColumn("period", F.explode(periods))
        .groupBy("product", "period")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("payers")).alias("payers"),
        )
    )


def estimate_spend_quantiles(purchases_df: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of daily spend per payer for each month."""
    daily_spend_df = purchases_df.groupBy(*PAYER_DAY_KEY).agg(
        sum_money("price").alias("spent")
    )
    quantiles = F.percentile_approx(
        "spent", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        daily_spend_df.groupBy(month_start("purchase_date").alias("month"))
        .agg(
            F.count("*").alias("payer_days"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
        .withColumn("month", format_month("month"))
    )


def estimate_frequent_payers(
    purchases_df: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return all payers with at least ``min_share`` of a month's rows, and none below half that.

    A frequent-items sketch with k counters overestimates by at most 3.5 / k of the rows. It is
    sized to keep the error below ``min_share / 4``; the reporting cutoff is ``0.75 * min_share``.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(16 / min_share)
    # The sketch counts strings, so prefix the key with the first name's length to split it later.
    payer_key = F.concat_ws(":", F.length("first_name"), F.concat(*PAYER_KEY))
    monthly_df = (
        purchases_df.select(
            month_start("purchase_date").alias("month"), payer_key.alias("payer")
        )
        .groupBy("month")
        .agg(
            F.count("*").alias("month_rows"),
            F.expr(f"approx_top_k(payer, {top_k}, {num_counters})").alias("top"),
        )
    )
    length_prefix = F.substring_index("item", ":", 1)
    full_name = F.substr("item", F.length(length_prefix) + 2)
    return (
        monthly_df.select("month", "month_rows", F.inline("top"))
        .filter(F.col("count") >= F.col("month_rows") * (0.75 * min_share))
        .select(
            format_month("month").alias("month"),
            F.left(full_name, length_prefix.cast("int")).alias("first_name"),
            F.substr(full_name, length_prefix.cast("int") + 1).alias("last_name"),
            F.col("count").alias("estimated_rows"),
            "month_rows",
        )
    )
