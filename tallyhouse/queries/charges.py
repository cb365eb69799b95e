"""Transform raw purchases and bookings into balances, statements and invoice line items."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import (
    bookings,
    invoices,
    items,
    ledger,
    purchases,
    statements,
)
from tallyhouse.queries.common import CONFIG, ClubDataset
from tallyhouse.schemas import PAYER_KEY, PURCHASE_COLUMNS


def parse_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse purchases into typed columns, with a rejection reason for invalid rows."""
    return purchases.parse_purchases(ClubDataset(spark, data_dir).purchases).select(
        *PAYER_KEY,
        "product",
        "paid_status",
        "purchase_time",
        "purchase_date",
        "quantity",
        "price",
        "reason",
    )


def open_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unpaid purchases that are not in the ledger, matching on all columns."""
    club = ClubDataset(spark, data_dir)
    return ledger.open_rows(club.purchases, club.purchase_ledger).select(
        *PURCHASE_COLUMNS
    )


def open_purchases_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unpaid purchases with no ledger match on payer and time, ignoring later edits."""
    club = ClubDataset(spark, data_dir)
    join_keys = (*PAYER_KEY, "purchased_at")
    return ledger.open_rows(club.purchases, club.purchase_ledger, join_keys).select(
        *PURCHASE_COLUMNS
    )


def open_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the unbilled drink charges for each payer."""
    return statements.drink_balances(ClubDataset(spark, data_dir).drink_charges).select(
        *PAYER_KEY,
        "row_count",
        "day_count",
        "units",
        "amount",
        "first_date",
        "last_date",
    )


def daily_purchase_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect open purchases by payer and day, as the breakdown of each invoice line item."""
    return statements.collect_daily(ClubDataset(spark, data_dir).drink_charges)


def payer_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested statement per payer, with open purchases grouped by day."""
    return statements.collect_statements(ClubDataset(spark, data_dir).drink_charges)


def statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each payer's open purchases chronologically and add a running balance."""
    return statements.statement_lines(ClubDataset(spark, data_dir).drink_charges)


def purchase_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open purchases into one invoice line item per payer and day."""
    return items.purchase_items(ClubDataset(spark, data_dir).drink_charges, CONFIG)


def split_booking_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each booking's player list into payer and non-payer."""
    participants = bookings.split_participants(
        ClubDataset(spark, data_dir).court_bookings
    )
    return bookings.split_payer_names(participants).select(
        "booking_date", "court", "players", "payer", "non_payer", *PAYER_KEY
    )


def parse_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse bookings into typed columns, with a rejection reason for invalid rows."""
    return bookings.parse_bookings(ClubDataset(spark, data_dir).court_bookings).select(
        "booking_date",
        "court",
        "duration",
        "paid_status",
        "start_time",
        "end_time",
        "label",
        "price",
        *PAYER_KEY,
        "non_payer",
        "reason",
    )


def guest_fee_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one invoice line item per open booking, billed to its first player."""
    return items.guest_items(ClubDataset(spark, data_dir).fee_charges, CONFIG)


def last_invoice_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest invoice sequence and the next invoice number for each billing year."""
    return invoices.yearly_sequences(ClubDataset(spark, data_dir).issued_invoices)
