"""Compute statement lines, daily totals and outstanding balances for each payer.

``charges`` are parsed purchases or bookings that are valid, unpaid and not yet billed. Payers are
keyed by exact first and last name.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.algorithms.ordering import add_global_row_number
from tallyhouse.functions.numbers import to_money, sum_money
from tallyhouse.operators.line_numbers import number_charges
from tallyhouse.runtime.scratch import checkpoint
from tallyhouse.schemas import PAYER_KEY

PAYER_DAY_KEY = (*PAYER_KEY, "purchase_date")
_LINE_COLUMNS = ("product", "quantity", "price")


def daily_totals(charges: DataFrame) -> DataFrame:
    """Aggregate the purchase count, units, amount and distinct products per payer and day."""
    return charges.groupBy(*PAYER_DAY_KEY).agg(
        F.count("*").alias("row_count"),
        F.sum("quantity").alias("units"),
        sum_money("price").alias("amount"),
        F.collect_set("product").alias("products"),
    )


def list_distinct_products(daily_df: DataFrame) -> DataFrame:
    """Format the ``products`` array as comma-separated distinct names in code point order."""
    product_names = F.sort_array(F.array_distinct("products"))
    return daily_df.withColumn("products", F.array_join(product_names, ", "))


def payer_amounts(charges: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate charges per payer into ``row_count``, ``amount`` and any ``extra_aggs``."""
    return charges.groupBy(*PAYER_KEY).agg(
        F.count("*").alias("row_count"), sum_money("price").alias("amount"), *extra_aggs
    )


def date_range(date_column: str) -> list[Column]:
    """Return the ``first_date`` and ``last_date`` aggregate expressions for ``date_column``."""
    return [
        F.min(date_column).alias("first_date"),
        F.max(date_column).alias("last_date"),
    ]


def drink_balances(charges: DataFrame) -> DataFrame:
    """Aggregate the purchase count, amount, distinct days, units and date range per payer."""
    return payer_amounts(
        charges,
        F.count_distinct("purchase_date").alias("day_count"),
        F.sum("quantity").alias("units"),
        *date_range("purchase_date"),
    )


def guest_totals(fees: DataFrame) -> DataFrame:
    """Aggregate the count, amount and date range of court fees per payer."""
    return payer_amounts(fees, *date_range("booking_date"))


def _collect_daily_lines(charges: DataFrame) -> DataFrame:
    """Collect a sorted array of distinct ``lines`` per payer and day.

    Identical purchases are pre-aggregated before collecting, so array size scales with the product
    catalog rather than with sales volume.
    """
    lines_df = charges.groupBy(*PAYER_DAY_KEY, *_LINE_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    return lines_df.groupBy(*PAYER_DAY_KEY).agg(
        F.sort_array(F.collect_list(F.struct(*_LINE_COLUMNS, "copies"))).alias("lines"),
        F.sum(F.col("quantity") * F.col("copies")).alias("units"),
        sum_money(F.col("price") * F.col("copies")).alias("amount"),
    )


def collect_daily(charges: DataFrame) -> DataFrame:
    """Collect individual purchases per payer and day, sorted by product, quantity and price."""

    def repeat_line(line: Column) -> Column:
        values = F.struct(*(line[name].alias(name) for name in _LINE_COLUMNS))
        return F.array_repeat(values, line["copies"].cast("int"))

    return _collect_daily_lines(charges).withColumn(
        "lines", F.flatten(F.transform("lines", repeat_line))
    )


def collect_statements(charges: DataFrame) -> DataFrame:
    """Return one row per payer with a sorted ``days`` array of each day's lines and counts."""
    days = F.sort_array(F.collect_list(F.struct("purchase_date", "lines")))
    return (
        _collect_daily_lines(charges)
        .groupBy(*PAYER_KEY)
        .agg(days.alias("days"), sum_money("amount").alias("total"))
    )


def statement_lines(charges: DataFrame) -> DataFrame:
    """Number each payer's purchases in date order and add a running balance."""
    return number_charges(charges, "purchase_date", ["product", "quantity"])


def order_purchases(charges: DataFrame) -> DataFrame:
    """Assign each purchase a global ``position`` by date, payer, product, quantity and price."""
    order_by = ["purchase_date", *PAYER_KEY, *_LINE_COLUMNS]
    # Identical purchases are interchangeable; a unique tiebreaker lets them span range partitions.
    indexed_df = checkpoint(
        charges.select(*order_by, F.monotonically_increasing_id().alias("copy"))
    )
    return add_global_row_number(indexed_df, [*order_by, "copy"], "position").drop(
        "copy"
    )


def first_day_at_limit(daily_df: DataFrame, limit: Column) -> DataFrame:
    """Return each payer's balance and the first date its closing balance was at least ``limit``.

    ``daily_df`` has one row per payer and day, so the number of days bounds each window partition.
    """
    closing_balance = to_money(
        F.sum("amount").over(Window.partitionBy(*PAYER_KEY).orderBy("purchase_date"))
    )
    day_at_limit = F.when(F.col("closing") >= limit, F.col("purchase_date"))
    return (
        daily_df.withColumn("closing", closing_balance)
        .groupBy(*PAYER_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            sum_money("amount").alias("amount"),
            F.min(day_at_limit).alias("limit_date"),
            F.min_by("closing", day_at_limit).alias("limit_balance"),
        )
    )
