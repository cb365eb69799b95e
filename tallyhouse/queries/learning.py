"""Machine learning queries. Supervised models are evaluated on a time-based train/test split."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.learning import anomalies, demand, matching, payment, segments
from tallyhouse.operators.filters import is_unpaid
from tallyhouse.operators.ledger import mark_billed
from tallyhouse.operators.purchases import get_valid_purchases
from tallyhouse.queries.common import BILLING_DATE, ClubDataset


def learn_contact_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on manual match reviews through June 2024 and score the pairs reviewed later."""
    club = ClubDataset(spark, data_dir)
    return matching.score_later_reviews(
        club.match_reviews, club.roster, club.contacts, since=date(2024, 7, 1)
    )


def link_held_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three candidate contacts for each unmatched payer."""
    club = ClubDataset(spark, data_dir)
    return matching.link_held_payers(
        club.routed_payers, club.match_reviews, club.roster, club.contacts
    )


def predict_unpaid_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which purchases from September 2024 onward will remain unpaid."""
    return payment.predict_unpaid_purchases(
        ClubDataset(spark, data_dir).purchases, date(2024, 9, 1)
    )


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily unit sales in November 2024 for each drink on the price list."""
    club = ClubDataset(spark, data_dir)
    return demand.forecast_demand(
        get_valid_purchases(club.purchases),
        club.price_list,
        date(2024, 11, 1),
        date(2024, 11, 30),
    )


def segment_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster payers into four segments by the time of day of their purchases."""
    return segments.segment_payers(
        get_valid_purchases(ClubDataset(spark, data_dir).purchases)
    )


def flag_unusual_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag open purchases with an anomalous price, quantity, date or time."""
    club = ClubDataset(spark, data_dir)
    purchases = get_valid_purchases(mark_billed(club.purchases, club.purchase_ledger))
    is_open = is_unpaid() & ~F.col("in_ledger")
    return anomalies.flag_unusual_purchases(
        purchases.withColumn("is_open", is_open), BILLING_DATE
    )
