"""Data quality checks on issued invoices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.algorithms.frames import prevent_recomputation, union_by_name
from tallyhouse.algorithms.skew import hot_keys, skew_lookup_join
from tallyhouse.config import DEFAULT_ACCOUNTS, Accounts
from tallyhouse.functions.invoice_numbers import (
    is_well_formed,
    sequence_of,
    extract_series_year,
)
from tallyhouse.functions.numbers import to_money
from tallyhouse.operators.invoices import get_revenue_items
from tallyhouse.runtime.scratch import checkpoint

# Sequence numbers stay below 2^60, so three levels of blocks of 2^20 cover every series.
_BLOCK_BITS = 20
_BLOCK_LEVELS = 3


def invoice_number_gaps(invoices: DataFrame) -> DataFrame:
    """Return the ranges of missing sequence numbers in each year's series, from 1 to its maximum.

    Most invoices share a series, so a series is never sorted as a whole. Gaps are found
    hierarchically: within blocks of numbers, then between the blocks of a parent block, and so on.
    No window partition exceeds the block size.
    """
    number = F.col("invoice_number")
    sequences = invoices.select(
        extract_series_year(number).alias("series"), sequence_of(number).alias("low")
    )
    ranges = (
        sequences.filter(F.col("low") >= 1).distinct().withColumn("high", F.col("low"))
    )
    gaps = []
    for level in range(1, _BLOCK_LEVELS + 1):
        ranges = ranges.withColumn("block", F.shiftright("low", level * _BLOCK_BITS))
        previous_high = F.lag("high").over(
            Window.partitionBy("series", "block").orderBy("low")
        )
        gaps.append(ranges.select("series", previous_high.alias("previous"), "low"))
        blocks = ranges.groupBy("series", "block")
        ranges = checkpoint(
            blocks.agg(F.min("low").alias("low"), F.max("high").alias("high"))
        )
    gaps.append(ranges.select("series", F.lit(0).alias("previous"), "low"))
    gap_size = F.col("low") - F.col("previous") - 1
    return (
        union_by_name(gaps)
        .filter(gap_size > 0)
        .select(
            "series",
            (F.col("previous") + 1).alias("gap_from"),
            (F.col("low") - 1).alias("gap_to"),
            gap_size.alias("missing"),
        )
    )


def invoice_number_faults(invoices: DataFrame) -> DataFrame:
    """Return invoices with a missing, malformed, duplicate or wrong-year number, or no date."""
    number = F.col("invoice_number")
    duplicates = (
        invoices.filter(number.isNotNull())
        .groupBy(number)
        .count()
        .filter(F.col("count") > 1)
    )
    occurrences = F.coalesce("count", number.isNotNull().cast("bigint"))
    fault = (
        F.when(number.isNull(), "missing")
        .when(~is_well_formed(number), "malformed")
        .when(occurrences > 1, "duplicate")
        .when(F.isnull("invoice_date"), "undated")
        .when(extract_series_year(number) != F.year("invoice_date"), "wrong_year")
    )
    return (
        skew_lookup_join(
            invoices, duplicates, ["invoice_number"], salted=hot_keys(invoices, number)
        )
        .select(
            "invoice_id",
            number,
            "invoice_date",
            fault.alias("fault"),
            occurrences.alias("uses"),
        )
        .dropna(subset="fault")
    )


def invoice_total_mismatches(invoices: DataFrame) -> DataFrame:
    """Return invoices with no items, null amounts, or a total that differs from the item sum."""
    zero = to_money(F.lit(0))

    def add_amount(acc: Column, amount: Column) -> Column:
        return to_money(acc + F.coalesce(amount, zero))

    amounts = F.transform(
        "invoice_items", lambda item: item["quantity"] * item["unit_price"]
    )
    metrics = {
        "item_count": F.coalesce(F.array_size("amounts"), F.lit(0)).cast("bigint"),
        "items_total": F.coalesce(F.aggregate("amounts", zero, add_amount), zero),
        "lacks_amount": F.exists("amounts", F.isnull),
    }
    with_metrics = invoices.withColumn("amounts", amounts).withColumns(metrics)
    difference = to_money(F.col("total") - F.col("items_total"))
    finding = (
        F.when(F.col("item_count") == 0, "no_items")
        .when(F.isnull("total") | F.col("lacks_amount"), "incomplete")
        .when(difference != 0, "differs")
    )
    return (
        prevent_recomputation(with_metrics, *metrics)
        .select(
            "invoice_id",
            "invoice_number",
            "total",
            "item_count",
            "items_total",
            difference.alias("difference"),
            finding.alias("finding"),
        )
        .dropna(subset="finding")
    )


def double_billed_items(
    invoices: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Return daily drink charges and court fees billed to a contact on multiple invoices.

    ``excess`` is the overbilled amount.
    """
    charge_keys = ["contact_id", "billing_account", "title", "amount"]
    items = get_revenue_items(invoices).dropna(subset=charge_keys)
    billed_charges = (
        items.filter(F.col("billing_account").isin(accounts.drinks, accounts.guests))
        .select(*charge_keys, "invoice_id", "invoice_date")
        .distinct()
    )
    issue_order = F.struct(F.isnull("invoice_date"), "invoice_date", "invoice_id")
    return (
        billed_charges.groupBy(*charge_keys)
        .agg(
            F.count("*").alias("invoice_count"),
            F.min_by("invoice_id", issue_order).alias("first_invoice_id"),
            F.max_by("invoice_id", issue_order).alias("last_invoice_id"),
        )
        .filter(F.col("invoice_count") > 1)
        .withColumn("excess", to_money(F.col("amount") * (F.col("invoice_count") - 1)))
    )
