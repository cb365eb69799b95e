"""Assign numbers to new invoices and query previously issued invoices."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.algorithms.ordering import add_global_row_number
from tallyhouse.config import BillingConfig
from tallyhouse.functions.invoice_numbers import format_invoice_number, sequence_of
from tallyhouse.functions.numbers import to_money
from tallyhouse.functions.times import first_printed_day
from tallyhouse.schemas import PAYER_KEY, REVENUE


def filter_invoice_year(invoices: DataFrame, year: int) -> DataFrame:
    """Return the invoices dated on or after 1 January of ``year``, with no upper bound."""
    return invoices.filter(F.col("invoice_date") >= F.lit(date(year, 1, 1)))


def _max_sequence() -> Column:
    return F.coalesce(F.max(sequence_of(F.col("invoice_number"))), F.lit(0))


def last_invoice_sequence(invoices: DataFrame, year: int) -> int:
    """Return the highest sequence number that new invoices of ``year`` must exceed, or 0."""
    return filter_invoice_year(invoices, year).agg(_max_sequence()).first()[0]


def yearly_sequences(invoices: DataFrame) -> DataFrame:
    """Return :func:`last_invoice_sequence` and the next number for each year with an invoice."""
    yearly_max_df = (
        invoices.filter(F.col("invoice_date").isNotNull())
        .groupBy(F.year("invoice_date").alias("year"))
        .agg(_max_sequence().alias("highest"))
    )
    # An unpartitioned window is safe here because there is only one row per year.
    last_sequence = F.max("highest").over(Window.orderBy(F.desc("year")))
    return yearly_max_df.select(
        "year",
        last_sequence.alias("last_sequence"),
        format_invoice_number(F.col("year"), last_sequence + 1).alias("next_number"),
    )


def number_invoices(
    billable_df: DataFrame,
    year: int,
    last_sequence: int,
    order_by: Sequence[str] = PAYER_KEY,
) -> DataFrame:
    """Assign each row the next ``invoice_number`` of ``year``, ordered by payer name by default."""
    ranked_df = add_global_row_number(billable_df, order_by, "_rank")
    invoice_number = format_invoice_number(F.lit(year), F.col("_rank") + last_sequence)
    return ranked_df.withColumn("invoice_number", invoice_number).drop("_rank")


def build_invoice_headers(
    numbered_df: DataFrame, config: BillingConfig, kind: str = REVENUE
) -> DataFrame:
    """Build an invoice header for each routed payer with an assigned invoice number.

    Guests created in the same run have a ``contact_key`` instead of a contact id and link.
    """
    contact_key = (
        F.col("contact_key") if "contact_key" in numbered_df.columns else F.lit(None)
    )
    return numbered_df.select(
        "invoice_number",
        F.lit(config.invoice_date).alias("invoice_date"),
        *PAYER_KEY,
        "contact_id",
        contact_key.cast("string").alias("contact_key"),
        F.concat(F.lit(config.contact_link_prefix), "contact_id").alias("contact_link"),
        F.lit(kind).alias("kind"),
        "receiver",
        "payment_label",
        F.lit(config.accounts.main).cast("bigint").alias("account_id"),
        "total",
        "item_count",
        "row_count",
    )


def flatten_issued_invoices(invoices: DataFrame) -> DataFrame:
    """Explode invoices to one row per item, with ``amount`` and the title's ``service_date``.

    ``position`` is 1-based. An invoice with no items is kept as a single row at position 0.
    """
    header_columns = ("invoice_number", "invoice_date", "contact_id", "kind")
    exploded_df = invoices.select(
        "invoice_id",
        *header_columns,
        F.posexplode_outer("invoice_items").alias("index", "item"),
    )
    return exploded_df.select(
        "invoice_id",
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("position"),
        *header_columns,
        "item.title",
        "item.billing_account",
        to_money(F.col("item.quantity") * F.col("item.unit_price")).alias("amount"),
        first_printed_day(F.col("item.title")).alias("service_date"),
    )


def get_revenue_items(invoices: DataFrame) -> DataFrame:
    """Return the flattened items of revenue invoices."""
    return flatten_issued_invoices(invoices.filter(F.col("kind") == REVENUE))
