"""Reports on outstanding balances and their aging."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.algorithms.components import connected_components
from tallyhouse.algorithms.frames import union_by_name
from tallyhouse.config import DEFAULT_GROUPS, ContactGroups
from tallyhouse.functions.numbers import to_money, sum_money
from tallyhouse.functions.people import normalise_iban, normalise_text
from tallyhouse.functions.text import empty_to_null, build_match_key
from tallyhouse.operators.charges import Export
from tallyhouse.operators.contacts import classify_contacts
from tallyhouse.operators.filters import filter_sold, is_paid, filter_valid
from tallyhouse.operators.ledger import mark_billed
from tallyhouse.operators.routing import is_billable, route_payers
from tallyhouse.schemas import PAYER_KEY


def open_charge_aging(
    charges_df: DataFrame, directory_df: DataFrame, as_of: date
) -> DataFrame:
    """Bucket each payer's open drink charges by age. Future dates count as 0-30 days."""
    age_days = F.datediff(F.lit(as_of), "purchase_date")
    buckets = {
        "days_0_30": age_days <= 30,
        "days_31_90": age_days.between(31, 90),
        "days_91_365": age_days.between(91, 365),
        "days_over_365": age_days > 365,
    }
    aging_df = charges_df.groupBy(*PAYER_KEY).agg(
        *(
            sum_money("price", where=condition).alias(bucket)
            for bucket, condition in buckets.items()
        ),
        F.max(age_days).alias("oldest_days"),
    )
    return route_payers(aging_df, directory_df).select(
        *PAYER_KEY, "route", *buckets, "oldest_days"
    )


def top_debtors(
    drinks_df: DataFrame, fees_df: DataFrame, directory_df: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` payers by unbilled drinks and guest fees, regardless of route."""
    charges_df = union_by_name(
        [
            drinks_df.select(*PAYER_KEY, F.col("price").alias("drinks")),
            fees_df.select(*PAYER_KEY, F.col("price").alias("fees")),
        ]
    )
    balances_df = (
        charges_df.groupBy(*PAYER_KEY)
        .agg(sum_money("drinks").alias("drinks"), sum_money("fees").alias("fees"))
        .withColumn("amount", to_money(F.col("drinks") + F.col("fees")))
        .filter(F.col("amount") > 0)
    )
    sort_keys = (F.desc("amount"), *PAYER_KEY)
    top_df = route_payers(balances_df, directory_df).orderBy(*sort_keys).limit(top_n)
    # The unpartitioned window only processes the rows left after the limit.
    rank = F.row_number().over(Window.orderBy(*sort_keys))
    return top_df.select(
        rank.alias("place"), *PAYER_KEY, "route", "drinks", "fees", "amount"
    )


def yearly_payer_summary(exports: Sequence[Export]) -> DataFrame:
    """Sum each export's paid, billed and open amounts by payer and year."""
    status = (
        F.when(is_paid(), "paid").when(F.col("in_ledger"), "billed").otherwise("open")
    )
    charges_df = union_by_name(
        filter_valid(
            export.kind.parse(mark_billed(filter_sold(export.rows), export.ledger))
        ).select(
            *PAYER_KEY,
            F.year(export.kind.day).alias("year"),
            F.concat(F.lit(f"{export.kind.name}_"), status).alias("heading"),
            "price",
        )
        for export in exports
    )
    pivot_columns = [
        f"{export.kind.name}_{name}"
        for export in exports
        for name in ("paid", "billed", "open")
    ]
    return charges_df.groupBy(*PAYER_KEY, "year").agg(
        *(
            sum_money("price", where=F.col("heading") == name).alias(name)
            for name in pivot_columns
        )
    )


def household_balances(
    routed_df: DataFrame, contacts_df: DataFrame, groups: ContactGroups = DEFAULT_GROUPS
) -> DataFrame:
    """Sum the outstanding balances of billable payers by household.

    A household is a connected component of contacts linked by a shared email, IBAN or address,
    including contacts with no outstanding balance.
    """
    match_keys = F.array(
        build_match_key("email", normalise_text("email")),
        build_match_key("iban", normalise_iban("iban")),
        build_match_key(
            "address", normalise_text("street"), empty_to_null(F.col("match_postcode"))
        ),
    )
    contact_keys_df = classify_contacts(contacts_df, groups).select(
        "contact_id", match_keys.alias("links")
    )
    balances_df = routed_df.filter(is_billable()).select("contact_id", "amount")
    return (
        connected_components(contact_keys_df, "contact_id", "links", "household_id")
        .join(balances_df, "contact_id", "left")
        .groupBy("household_id")
        .agg(
            F.count("*").alias("contact_count"),
            F.count("amount").alias("payer_count"),
            sum_money("amount").alias("amount"),
        )
    )
