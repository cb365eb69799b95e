"""Resolve each payer's name to the accounting contact that receives the invoice.

The booking system identifies payers only by name. The roster supplies a postcode, and name and
postcode together form the join key to contacts. All comparisons are exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.skew import skew_many_to_many_join, skew_lookup_join
from tallyhouse.config import DEFAULT_GROUPS, ContactGroups
from tallyhouse.operators.contacts import classify_contacts
from tallyhouse.operators.roster import normalize_postcodes
from tallyhouse.runtime.scratch import checkpoint
from tallyhouse.schemas import PAYER_KEY

BILLABLE = "billable"
AMBIGUOUS = "ambiguous"
UNKNOWN_GROUP = "unknown_group"
UNMATCHED = "unmatched"

MATCH_KEY = (*PAYER_KEY, "match_postcode")


def is_billable(route_column: str = "route") -> Column:
    """Check whether ``route_column`` is ``BILLABLE``, meaning exactly one contact can be billed."""
    return F.col(route_column) == BILLABLE


def filter_matchable_roster(roster: DataFrame) -> DataFrame:
    """Return the roster rows with no nulls in ``MATCH_KEY``, since null join keys never match."""
    normalized_df = normalize_postcodes(roster).withColumnRenamed(
        "postcode", "match_postcode"
    )
    return normalized_df.dropna(subset=MATCH_KEY)


def build_billing_directory(
    roster: DataFrame, contacts: DataFrame, groups: ContactGroups = DEFAULT_GROUPS
) -> DataFrame:
    """Build a ``route`` lookup table with one row per name that matches at least one contact.

    A name is billable if exactly one matching contact is a member or guest, and its row then has
    that contact's id, receiver and payment label. The route is ``AMBIGUOUS`` with several such
    contacts and ``UNKNOWN_GROUP`` with none. Contacts are semi joined to the roster and counted,
    which avoids join fan-out for names that are common in both tables.
    """
    roster_keys_df = filter_matchable_roster(roster).select(*MATCH_KEY).distinct()
    matched_df = skew_lookup_join(
        classify_contacts(contacts, groups), roster_keys_df, MATCH_KEY, "left_semi"
    )
    is_eligible = F.col("contact_group").isNotNull()
    eligible_count = F.count("contact_group")
    route = (
        F.when(eligible_count == 1, BILLABLE)
        .when(eligible_count > 1, AMBIGUOUS)
        .otherwise(UNKNOWN_GROUP)
    )
    single_contact_aggs = [
        F.when(eligible_count == 1, F.min(F.when(is_eligible, F.col(name)))).alias(name)
        for name in ("contact_id", "receiver", "payment_label")
    ]
    return matched_df.groupBy(*PAYER_KEY).agg(
        route.alias("route"),
        eligible_count.alias("eligible_contacts"),
        *single_contact_aggs
    )


def route_payers(payers: DataFrame, directory: DataFrame) -> DataFrame:
    """Left join payer totals to the billing directory, marking missing names as ``UNMATCHED``."""
    routed_df = payers.join(directory, list(PAYER_KEY), "left")
    return routed_df.fillna({"route": UNMATCHED, "eligible_contacts": 0})


def filter_unmatched_payers(routed_df: DataFrame) -> DataFrame:
    """Return the routed payers whose name and postcode match no contact."""
    return routed_df.filter(F.col("route") == UNMATCHED)


def join_roster(payers: DataFrame, roster: DataFrame) -> DataFrame:
    """Left join payers to the roster by name, setting ``in_roster`` to false for non-matches."""
    roster_details_df = normalize_postcodes(roster).select(
        *PAYER_KEY,
        F.lit(True).alias("in_roster"),
        "postcode",
        F.col("email").alias("roster_email")
    )
    payers = checkpoint(payers)
    # Use two joins because a single outer join could not split the roster side for a skewed name.
    matched_df = skew_lookup_join(roster_details_df, payers, PAYER_KEY, "inner")
    unmatched_df = payers.join(
        roster_details_df.select(*PAYER_KEY).distinct(), list(PAYER_KEY), "left_anti"
    )
    return unmatched_df.withColumn("in_roster", F.lit(False)).unionByName(
        matched_df, allowMissingColumns=True
    )


def match_contacts(
    payer_roster_df: DataFrame,
    contacts: DataFrame,
    groups: ContactGroups = DEFAULT_GROUPS,
) -> DataFrame:
    """Left join the output of :func:`join_roster` to contacts on name and postcode.

    This lists all candidates for manual review. Billing uses :func:`build_billing_directory`.
    """
    candidates_df = classify_contacts(contacts, groups).select(
        *PAYER_KEY,
        F.col("match_postcode").alias("postcode"),
        "contact_id",
        "contact_group"
    )
    joined_df = skew_many_to_many_join(
        payer_roster_df, candidates_df, [*PAYER_KEY, "postcode"], "left"
    )
    return joined_df.select(*payer_roster_df.columns, "contact_id", "contact_group")
