"""Parse and validate the drinks export. Raw columns are always preserved unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.frames import prevent_recomputation
from tallyhouse.functions.numbers import parse_price, parse_quantity
from tallyhouse.functions.times import parse_purchase_time
from tallyhouse.operators.filters import filter_valid

PARSED_COLUMNS = ("purchase_time", "purchase_date", "price", "quantity", "reason")


def parse_purchase_dates(purchases: DataFrame) -> DataFrame:
    """Add ``purchase_time`` and ``purchase_date``, parsed from ``purchased_at``."""
    parsed_df = purchases.withColumn(
        "purchase_time", parse_purchase_time(F.col("purchased_at"))
    )
    return parsed_df.withColumn("purchase_date", F.col("purchase_time").cast("date"))


def parse_prices(rows: DataFrame) -> DataFrame:
    """Add ``price``, which is the line total and is never multiplied by the quantity."""
    return rows.withColumn("price", parse_price(F.col("price_text")))


def parse_quantities(purchases: DataFrame) -> DataFrame:
    """Add ``quantity``, the number of units."""
    return purchases.withColumn("quantity", parse_quantity(F.col("quantity_text")))


def parse_purchases(purchases: DataFrame) -> DataFrame:
    """Add all typed columns and ``reason``, the first validation failure or null if valid."""
    parsed_df = parse_quantities(parse_prices(parse_purchase_dates(purchases)))
    has_missing_field = (
        F.isnull("first_name")
        | F.isnull("last_name")
        | F.isnull("purchased_at")
        | F.isnull("product")
    )
    reason = (
        F.when(has_missing_field, "missing_field")
        .when(F.isnull("purchase_time"), "bad_date")
        .when(F.isnull("price"), "bad_price")
        .when(F.isnull("quantity"), "bad_quantity")
    )
    parsed_df = prevent_recomputation(
        parsed_df, "purchase_time", "purchase_date", "price", "quantity"
    )
    return parsed_df.withColumn("reason", reason)


def get_valid_purchases(purchases: DataFrame) -> DataFrame:
    """Parse purchases and return the valid rows, regardless of payment status."""
    return filter_valid(parse_purchases(purchases))
