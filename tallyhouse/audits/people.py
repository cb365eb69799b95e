"""Audits of payer identity and of the contact details used for invoices and direct debits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.edit_distance import fuzzy_match_names
from tallyhouse.algorithms.skew import skew_many_to_many_join, skew_lookup_join
from tallyhouse.config import DEFAULT_GROUPS, ContactGroups
from tallyhouse.functions.payments import DIRECT_DEBIT, compact_iban, is_sound_iban
from tallyhouse.functions.people import fold_name
from tallyhouse.functions.text import ascii_lower, empty_to_null
from tallyhouse.operators.contacts import (
    classify_contacts,
    flatten_contacts,
    get_members_and_guests,
)
from tallyhouse.operators.roster import normalize_postcodes
from tallyhouse.operators.routing import (
    MATCH_KEY,
    is_billable,
    filter_matchable_roster,
    route_payers,
    filter_unmatched_payers,
)
from tallyhouse.runtime.scratch import checkpoint
from tallyhouse.schemas import PAYER_KEY


def _explode_normalised_details() -> Column:
    """Explode the fields shared by the roster and contacts into (field, normalised value) rows."""
    details = {
        "email": empty_to_null(ascii_lower(F.trim("email"))),
        "street": empty_to_null(F.trim("street")),
        "city": empty_to_null(F.trim("city")),
        "iban": compact_iban(F.col("iban")),
    }
    return F.explode(
        F.map_from_arrays(F.lit(list(details)), F.array(*details.values()))
    )


def roster_contact_drift(
    roster: DataFrame, contacts: DataFrame, groups: ContactGroups = DEFAULT_GROUPS
) -> DataFrame:
    """Return each roster email, street, city or IBAN that differs from the matching contact's."""
    details = _explode_normalised_details()
    roster_values = filter_matchable_roster(roster).select(
        *MATCH_KEY, details.alias("field", "roster_value")
    )
    contact_values = classify_contacts(contacts, groups).select(
        *MATCH_KEY, "contact_id", details.alias("field", "contact_value")
    )
    return (
        skew_many_to_many_join(
            roster_values.distinct(), contact_values, [*MATCH_KEY, "field"]
        )
        .filter(~F.col("roster_value").eqNullSafe(F.col("contact_value")))
        .select("contact_id", "field", "roster_value", "contact_value")
    )


def namesake_payers(
    routed: DataFrame,
    roster: DataFrame,
    contacts: DataFrame,
    groups: ContactGroups = DEFAULT_GROUPS,
) -> DataFrame:
    """Return routed payers whose name matches multiple roster postcodes or multiple contacts."""
    postcode_counts = (
        normalize_postcodes(roster)
        .groupBy(*PAYER_KEY)
        .agg(F.count_distinct("postcode").alias("roster_postcodes"))
    )
    contact_counts = (
        get_members_and_guests(contacts, groups)
        .groupBy(*PAYER_KEY)
        .agg(F.count("*").alias("same_name_contacts"))
    )
    count_cols = ["roster_postcodes", "same_name_contacts"]
    ambiguous = (
        postcode_counts.join(contact_counts, list(PAYER_KEY), "full")
        .fillna(0)
        .filter(F.greatest(*count_cols) > 1)
    )
    return routed.join(ambiguous, list(PAYER_KEY)).select(
        *PAYER_KEY, *count_cols, "route", "amount"
    )


def debit_collection_list(
    routed: DataFrame, roster: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return billable direct debit payers, with a ``status`` showing what blocks collection."""
    mandates = (
        filter_matchable_roster(roster)
        .filter(F.col("mandate") != "")
        .groupBy(*MATCH_KEY)
        .agg(F.min("mandate").alias("mandate"))
    )
    debit_accounts = flatten_contacts(
        contacts.filter(F.col("payment_method") == DIRECT_DEBIT)
    ).select("contact_id", "match_postcode", compact_iban(F.col("iban")).alias("iban"))
    status = (
        F.when(F.col("amount") <= 0, "nothing_due")
        .when(F.isnull("iban"), "no_iban")
        .when(~is_sound_iban(F.col("iban")), "bad_iban")
        .when(F.isnull("mandate"), "no_mandate")
        .otherwise("ready")
    )
    return (
        routed.filter(is_billable())
        .join(debit_accounts, "contact_id")
        .join(mandates, list(MATCH_KEY), "left")
        .select(
            "contact_id",
            *PAYER_KEY,
            "amount",
            "iban",
            "mandate",
            status.alias("status"),
        )
    )


def route_changes(
    payers: DataFrame, old_directory: DataFrame, new_directory: DataFrame
) -> DataFrame:
    """Return payers whose route or contact differs between two billing directories."""
    for version, directory in (("old", old_directory), ("new", new_directory)):
        payers = route_payers(payers, directory).select(
            *payers.columns,
            F.col("route").alias(f"{version}_route"),
            F.col("contact_id").alias(f"{version}_contact_id"),
        )
    same_route = F.col("old_route") == F.col("new_route")
    same_contact = F.col("old_contact_id").eqNullSafe(F.col("new_contact_id"))
    change_type = (
        F.when(is_billable("old_route") & is_billable("new_route"), "redirected")
        .when(is_billable("new_route"), "released")
        .when(is_billable("old_route"), "blocked")
        .otherwise("still_held")
    )
    return payers.filter(~(same_route & same_contact)).select(
        *PAYER_KEY,
        "old_route",
        "new_route",
        "old_contact_id",
        "new_contact_id",
        change_type.alias("change"),
        "amount",
    )


def suggest_contact_matches(
    routed: DataFrame, contacts: DataFrame, groups: ContactGroups = DEFAULT_GROUPS
) -> DataFrame:
    """Fuzzy-match each unmatched payer to the closest member or guest name within two edits.

    Contacts are first aggregated by normalised name, so a common name is compared only once.
    """
    name_key = fold_name(*PAYER_KEY)
    payers = checkpoint(
        filter_unmatched_payers(routed).select(
            *PAYER_KEY, "amount", name_key.alias("query")
        )
    )
    contact_names = checkpoint(
        get_members_and_guests(contacts, groups)
        .dropna(subset=PAYER_KEY)
        .groupBy(name_key.alias("target"))
        .agg(F.min("contact_id").alias("contact_id"), F.count("*").alias("bearers"))
    )
    candidate_pairs = fuzzy_match_names(
        payers.select("query").distinct(), contact_names
    )
    best_matches = (
        skew_lookup_join(candidate_pairs, contact_names, ["target"], "inner")
        .groupBy("query")
        .agg(
            F.min(F.struct("distance", "contact_id")).alias("nearest"),
            F.sum("bearers").alias("candidates"),
        )
    )
    return skew_lookup_join(payers, best_matches, ["query"], "inner").select(
        *PAYER_KEY, "nearest.contact_id", "nearest.distance", "candidates", "amount"
    )
