"""Reports on product sales, invoiced revenue and guest visits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import to_money, sum_money
from tallyhouse.functions.times import month_start, format_month, format_year
from tallyhouse.operators.bookings import get_valid_bookings
from tallyhouse.operators.filters import filter_sold, is_unpaid
from tallyhouse.operators.invoices import get_revenue_items
from tallyhouse.operators.purchases import get_valid_purchases
from tallyhouse.schemas import PAYER_KEY


def revenue_rollup(invoices_df: DataFrame) -> DataFrame:
    """Sum invoiced revenue by billing account and month, with yearly, account and grand totals."""
    items_df = get_revenue_items(invoices_df).dropna(subset=["invoice_date", "amount"])
    subtotals_df = items_df.groupBy(
        "invoice_id",
        F.coalesce("billing_account", F.lit("unknown")).alias("account"),
        month_start("invoice_date").alias("month"),
    ).agg(F.sum("amount").alias("amount"), F.count("*").alias("items"))
    periods_df = subtotals_df.withColumns(
        {"year": format_year("month"), "month": format_month("month")}
    )
    rollup_df = periods_df.rollup("account", "year", "month").agg(
        sum_money("amount").alias("amount"),
        F.sum("items").alias("item_count"),
        F.count_distinct("invoice_id").alias("invoice_count"),
    )
    level = (
        F.when(F.isnull("account"), "all")
        .when(F.isnull("year"), "account")
        .when(F.isnull("month"), "year")
        .otherwise("month")
    )
    return rollup_df.filter(F.col("invoice_count") > 0).select(
        level.alias("level"),
        F.coalesce("account", F.lit("all")).alias("account"),
        F.coalesce("month", "year", F.lit("all")).alias("period"),
        "amount",
        "item_count",
        "invoice_count",
    )


def product_sales_by_month(purchases_df: DataFrame) -> DataFrame:
    """Return each product's monthly units, revenue, revenue rank and month-over-month change."""
    monthly_df = (
        get_valid_purchases(filter_sold(purchases_df))
        .groupBy(month_start("purchase_date").alias("start"), "product")
        .agg(
            F.sum("quantity").alias("units"),
            sum_money("price").alias("amount"),
            sum_money("price", where=is_unpaid()).alias("unpaid_amount"),
        )
    )
    product_window = Window.partitionBy("product").orderBy("start")
    has_prev_month = F.lag("start").over(product_window) == F.add_months("start", -1)
    amount_change = F.when(
        has_prev_month, F.col("amount") - F.lag("amount").over(product_window)
    )
    return monthly_df.select(
        format_month("start").alias("month"),
        "product",
        "units",
        "amount",
        "unpaid_amount",
        F.rank()
        .over(Window.partitionBy("start").orderBy(F.desc("amount")))
        .alias("place"),
        to_money(amount_change).alias("amount_change"),
    )


def non_payer_visits(bookings_df: DataFrame) -> DataFrame:
    """Return each non-paying player's visit count and most frequent host per year."""
    host_visits_df = (
        get_valid_bookings(filter_sold(bookings_df))
        .groupBy("non_payer", F.year("booking_date").alias("year"), *PAYER_KEY)
        .agg(F.count("*").alias("visits"), F.sum("price").alias("fees"))
    )
    top_host = F.min(F.struct(-F.col("visits"), *PAYER_KEY))
    return host_visits_df.groupBy("non_payer", "year").agg(
        F.sum("visits").alias("visits"),
        sum_money("fees").alias("fees"),
        F.count("*").alias("hosts"),
        top_host["first_name"].alias("host_first_name"),
        top_host["last_name"].alias("host_last_name"),
    )
