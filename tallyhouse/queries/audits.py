"""Reconciliation of exports, ledger and issued invoices."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audits import bookings, invoices, ledger, prices
from tallyhouse.operators.purchases import get_valid_purchases
from tallyhouse.queries.common import ClubDataset


def reconcile_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all purchases by month and status: not due, billed, invalid, held or billable."""
    club = ClubDataset(spark, data_dir)
    return ledger.reconcile_purchases(
        club.purchases, club.purchase_ledger, club.directory
    )


def reconcile_ledger_to_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the ledger and issued invoices by contact and day."""
    club = ClubDataset(spark, data_dir)
    return ledger.reconcile_ledger_to_invoices(
        club.purchase_ledger, club.directory, club.issued_invoices
    )


def invoiced_but_still_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open purchase days that were invoiced by a run that did not update the ledger."""
    club = ClubDataset(spark, data_dir)
    return ledger.invoiced_but_still_open(
        club.purchases, club.purchase_ledger, club.directory, club.issued_invoices
    )


def paid_after_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoiced purchases that have since been paid at the counter."""
    club = ClubDataset(spark, data_dir)
    return ledger.paid_after_billing(club.purchases, club.purchase_ledger)


def changed_after_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoiced purchases that have since been edited or deleted."""
    club = ClubDataset(spark, data_dir)
    return ledger.changed_after_billing(club.purchases, club.purchase_ledger)


def masked_repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate revenue left unbilled because one ledger row matches all identical purchases."""
    club = ClubDataset(spark, data_dir)
    return ledger.masked_repeat_purchases(club.purchases, club.purchase_ledger)


def ledger_number_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what each payer would be double-billed if numeric values were compared as strings."""
    club = ClubDataset(spark, data_dir)
    return ledger.ledger_number_drift(club.purchases, club.purchase_ledger)


def blanked_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for purchases left open only because the ledger dropped a placeholder such as NA."""
    club = ClubDataset(spark, data_dir)
    return ledger.blanked_placeholders(club.purchases, club.purchase_ledger)


def double_billed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily drink charges and court fees billed to the same contact more than once."""
    return invoices.double_billed_items(ClubDataset(spark, data_dir).issued_invoices)


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each year's invoice number sequence."""
    return invoices.invoice_number_gaps(ClubDataset(spark, data_dir).issued_invoices)


def invoice_number_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice numbers that are missing, malformed, duplicated or from the wrong year."""
    return invoices.invoice_number_faults(ClubDataset(spark, data_dir).issued_invoices)


def invoice_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issued invoices whose total does not match their line items."""
    return invoices.invoice_total_mismatches(
        ClubDataset(spark, data_dir).issued_invoices
    )


def price_list_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases not charged at the list price in effect on the purchase date."""
    club = ClubDataset(spark, data_dir)
    return prices.price_list_deviations(
        get_valid_purchases(club.purchases), club.price_list
    )


def overlapping_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings that overlap on the same court."""
    return bookings.overlapping_bookings(ClubDataset(spark, data_dir).court_bookings)
