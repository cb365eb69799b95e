"""Queries for the roster, contacts and payer-to-contact matching."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audits import duplicates
from tallyhouse.audits import people as people_audits
from tallyhouse.operators import roster, routing
from tallyhouse.operators.contacts import upsert_contacts
from tallyhouse.operators.guests import guest_contacts
from tallyhouse.operators.statements import payer_amounts
from tallyhouse.plans.contacts import CLASSIFIED, prepare_contacts
from tallyhouse.plans.onboarding import emit_guest_contacts
from tallyhouse.queries.common import ClubDataset, new_store
from tallyhouse.schemas import PAYER_KEY
from tallyhouse.sources.contact_feed import parse_contact_feed


def clean_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize roster rows to the format required by the accounting system."""
    return roster.clean_roster(ClubDataset(spark, data_dir).roster)


def classify_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-company contacts with their group, payment label and address."""
    run = prepare_contacts(
        new_store(spark), "classify", ClubDataset(spark, data_dir).contacts
    )
    return run[CLASSIFIED].select(
        "contact_id",
        *PAYER_KEY,
        "email",
        "iban",
        "contact_group",
        "match_postcode",
        "payment_label",
        "receiver",
    )


def match_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payer to all matching roster rows and their contacts."""
    club = ClubDataset(spark, data_dir)
    payers_with_roster = routing.join_roster(
        payer_amounts(club.drink_charges), club.roster
    )
    return routing.match_contacts(payers_with_roster.drop("row_count"), club.contacts)


def route_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing contact for each payer with open drink charges, or why there is none."""
    return ClubDataset(spark, data_dir).routed_payers.select(
        *PAYER_KEY, "route", "contact_id", "eligible_contacts", "amount"
    )


def create_guest_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a guest contact to the outbox for each debtor found only in the roster."""
    club = ClubDataset(spark, data_dir)
    guests = guest_contacts(club.routed_payers, club.roster)
    return emit_guest_contacts(new_store(spark), "guests", guests)


def roster_contact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email, address and IBAN mismatches between the roster and accounting contacts."""
    club = ClubDataset(spark, data_dir)
    return people_audits.roster_contact_drift(club.roster, club.contacts)


def namesake_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ambiguous payer names that may refer to more than one person."""
    club = ClubDataset(spark, data_dir)
    return people_audits.namesake_payers(club.routed_payers, club.roster, club.contacts)


def debit_collection_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the next run's direct debits and validate each amount, IBAN and mandate."""
    club = ClubDataset(spark, data_dir)
    return people_audits.debit_collection_list(
        club.routed_payers, club.roster, club.contacts
    )


def suggest_contact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the contact with the most similar name for each unmatched payer."""
    club = ClubDataset(spark, data_dir)
    return people_audits.suggest_contact_matches(club.routed_payers, club.contacts)


def routes_after_contact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payers whose route or contact changes after upserting the latest feed records."""
    club = ClubDataset(spark, data_dir)
    refreshed_contacts = upsert_contacts(
        club.contacts, parse_contact_feed(club.contact_feed)
    )
    return people_audits.route_changes(
        payer_amounts(club.drink_charges),
        club.directory,
        routing.build_billing_directory(club.roster, refreshed_contacts),
    )


def duplicate_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate contacts and select a canonical record for each cluster."""
    return duplicates.duplicate_contact_clusters(ClubDataset(spark, data_dir).contacts)


def approx_similar_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate contact pairs by name and street."""
    return duplicates.similar_contacts(ClubDataset(spark, data_dir).contacts)
