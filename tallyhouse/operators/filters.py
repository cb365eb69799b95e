"""Row filters shared by purchases and bookings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.schemas import PAID, UNPAID


def is_unpaid() -> Column:
    """Check whether ``paid_status`` exactly matches ``UNPAID``, including case and whitespace."""
    return F.col("paid_status") == UNPAID


def is_paid() -> Column:
    """Check whether ``paid_status`` exactly matches ``PAID``."""
    return F.col("paid_status") == PAID


def filter_unpaid(rows: DataFrame) -> DataFrame:
    """Return the unpaid rows."""
    return rows.filter(is_unpaid())


def filter_sold(rows: DataFrame) -> DataFrame:
    """Return paid and unpaid sales, excluding rows with a cancelled or malformed status."""
    return rows.filter(F.col("paid_status").isin(PAID, UNPAID))


def filter_valid(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed rows with no rejection ``reason``, dropping that column."""
    return parsed_df.filter(F.col("reason").isNull()).drop("reason")


def filter_invalid(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed rows that can't be billed, each with its rejection ``reason``."""
    return parsed_df.filter(F.col("reason").isNotNull())
