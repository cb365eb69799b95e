"""Create guest contacts for payers who don't yet exist in the accounting service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import DEFAULT_GROUPS, ContactGroups
from tallyhouse.functions.text import pack
from tallyhouse.operators.contacts import flatten_contacts
from tallyhouse.operators.roster import clean_roster
from tallyhouse.operators.routing import BILLABLE, filter_unmatched_payers
from tallyhouse.schemas import PAYER_KEY, ROSTER_COLUMNS

# Accounting service codes for "use the private email address" and "contact by email".
_PREFERRED_EMAIL_FIELD = 1
_PREFERRED_COMMUNICATION = 0


def filter_unambiguous_people(roster: DataFrame) -> DataFrame:
    """Deduplicate the roster and keep only names with exactly one distinct row."""
    details = F.struct(*(name for name in ROSTER_COLUMNS if name not in PAYER_KEY))
    min_max_df = roster.groupBy(*PAYER_KEY).agg(
        F.min(details).alias("low"), F.max(details).alias("high")
    )
    return min_max_df.filter(F.col("low") == F.col("high")).select(*PAYER_KEY, "low.*")


def guest_contacts(
    routed_df: DataFrame, roster: DataFrame, groups: ContactGroups = DEFAULT_GROUPS
) -> DataFrame:
    """Build a guest contact for each unmatched payer with exactly one distinct roster row.

    Only the accounting service can assign a contact id, so ``contact_key`` is a surrogate key
    until then. It is a hash of name and postcode only, making it deterministic across runs.
    """
    unmatched_df = filter_unambiguous_people(roster).join(
        filter_unmatched_payers(routed_df), list(PAYER_KEY), "left_semi"
    )
    contact_key = F.sha2(pack(*map(F.col, (*PAYER_KEY, "postcode"))), 256)
    return clean_roster(unmatched_df).select(
        *PAYER_KEY,
        contact_key.alias("contact_key"),
        F.lit(False).alias("is_company"),
        F.col("email").alias("primary_email"),
        F.col("email").alias("private_email"),
        "salutation",
        "street",
        "city",
        "postcode",
        "mobile",
        "phone",
        "payment_method",
        "iban",
        "bic",
        "mandate",
        F.lit(_PREFERRED_EMAIL_FIELD).alias("preferred_email_field"),
        F.lit(_PREFERRED_COMMUNICATION).alias("preferred_communication"),
        F.array(F.lit(groups.guest)).alias("group_ids"),
    )


def route_to_guests(routed_df: DataFrame, guests: DataFrame) -> DataFrame:
    """Mark the payers in ``guests`` as billable under their new contact's ``contact_key``."""
    guest_routes_df = flatten_contacts(guests).select(
        *PAYER_KEY,
        "contact_key",
        F.struct(F.lit(BILLABLE).alias("route"), "receiver", "payment_label").alias(
            "guest"
        ),
    )
    overrides = {
        name: F.coalesce(F.col("guest")[name], name)
        for name in ("route", "receiver", "payment_label")
    }
    return (
        routed_df.join(guest_routes_df, list(PAYER_KEY), "left")
        .withColumns(overrides)
        .drop("guest")
    )
