"""Reports on debts, sales and usage."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.purchases import get_valid_purchases
from tallyhouse.queries.common import BILLING_DATE, ClubDataset
from tallyhouse.reports import debts, estimates, sales


def open_charge_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each payer's unbilled drink charges into aging buckets."""
    club = ClubDataset(spark, data_dir)
    return debts.open_charge_aging(club.drink_charges, club.directory, BILLING_DATE)


def top_debtors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hundred payers with the most unbilled money in drinks and guest fees."""
    club = ClubDataset(spark, data_dir)
    return debts.top_debtors(club.drink_charges, club.fee_charges, club.directory)


def yearly_payer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum paid, billed and open drink charges and guest fees by payer and year."""
    club = ClubDataset(spark, data_dir)
    return debts.yearly_payer_summary([club.drinks, club.fees])


def household_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum open drink charges by household, for family invoices."""
    club = ClubDataset(spark, data_dir)
    return debts.household_balances(club.routed_payers, club.contacts)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up invoiced revenue by account, year and month."""
    return sales.revenue_rollup(ClubDataset(spark, data_dir).issued_invoices)


def product_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drinks by revenue within each month, with the month-over-month change."""
    return sales.product_sales_by_month(ClubDataset(spark, data_dir).purchases)


def non_payer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each non-paying player's bookings per year and find their most frequent host."""
    return sales.non_payer_visits(ClubDataset(spark, data_dir).court_bookings)


def approx_active_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct payer count for each drink per month, per year and overall."""
    return estimates.estimate_active_payers(
        get_valid_purchases(ClubDataset(spark, data_dir).purchases)
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of daily spend per payer, for setting credit limits."""
    return estimates.estimate_spend_quantiles(
        get_valid_purchases(ClubDataset(spark, data_dir).purchases)
    )


def approx_heavy_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely shared accounts: payers with at least 1% of a month's purchases."""
    return estimates.estimate_frequent_payers(
        get_valid_purchases(ClubDataset(spark, data_dir).purchases)
    )
