"""Audit of purchase prices against the price list that invoices refer to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.skew import hot_keys, skew_lookup_join
from tallyhouse.functions.numbers import to_money
from tallyhouse.schemas import PAYER_KEY


def _build_price_histories(price_list: DataFrame) -> DataFrame:
    """Collect each product's history into ``prices``, keeping the highest price per day."""
    daily_prices = price_list.groupBy("product", "valid_from").agg(
        F.max("unit_price").alias("listed")
    )
    prices = F.collect_list(F.struct("valid_from", "listed"))
    return daily_prices.groupBy("product").agg(prices.alias("prices"))


def price_list_deviations(purchases: DataFrame, price_list: DataFrame) -> DataFrame:
    """Return the valid ``purchases`` that are unlisted or differ from that day's list price.

    The as-of lookup uses each product's price history array, which avoids sorting the purchases
    and allows hot product keys to be salted.
    """
    hot_products = hot_keys(purchases, "product")
    joined = skew_lookup_join(
        purchases, _build_price_histories(price_list), ["product"], salted=hot_products
    )
    prices_to_date = F.filter(
        "prices", lambda price: price["valid_from"] <= F.col("purchase_date")
    )
    difference = to_money(F.col("price") - F.col("quantity") * F.col("list_price"))
    finding = (
        F.when(F.isnull("list_price"), "unlisted")
        .when(F.col("difference") > 0, "above")
        .otherwise("below")
    )
    return (
        joined.withColumn("list_price", F.array_max(prices_to_date)["listed"])
        .withColumn("difference", difference)
        .filter(~F.col("difference").eqNullSafe(0))
        .select(
            *PAYER_KEY,
            "purchase_time",
            "product",
            "quantity",
            "price",
            "list_price",
            "difference",
            finding.alias("finding"),
        )
    )
