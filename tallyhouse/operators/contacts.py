"""Prepare accounting service contacts for billing and upsert updates from the contact feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import DEFAULT_GROUPS, ContactGroups
from tallyhouse.functions.payments import payment_label
from tallyhouse.functions.people import clean_postcode, contact_group, receiver
from tallyhouse.schemas import CONTACT_FIELDS


def exclude_contact_group(contacts: DataFrame, group: str) -> DataFrame:
    """Return the contacts that are not in ``group``, including those with no group."""
    return contacts.filter(
        ~F.coalesce(F.array_contains("group_ids", group), F.lit(False))
    )


def label_payment_methods(contacts: DataFrame) -> DataFrame:
    """Add ``payment_label``, the payment method as shown on an invoice."""
    return contacts.withColumn("payment_label", payment_label(F.col("payment_method")))


def format_receivers(contacts: DataFrame) -> DataFrame:
    """Add ``receiver``, the postal address formatted for an invoice."""
    return contacts.withColumn("receiver", receiver())


def flatten_contacts(contacts: DataFrame) -> DataFrame:
    """Add the billing columns ``match_postcode``, ``payment_label`` and ``receiver``."""
    normalized_df = contacts.withColumn(
        "match_postcode", clean_postcode(F.col("postcode"))
    )
    return format_receivers(label_payment_methods(normalized_df))


def classify_contacts(
    contacts: DataFrame, groups: ContactGroups = DEFAULT_GROUPS
) -> DataFrame:
    """Exclude companies, flatten the remaining contacts and add ``contact_group``.

    Only members and guests are billed. The group is null for all other contacts, including members
    who also belong to a second group.
    """
    people = flatten_contacts(exclude_contact_group(contacts, groups.company))
    return people.withColumn("contact_group", contact_group(F.col("group_ids"), groups))


def get_members_and_guests(
    contacts: DataFrame, groups: ContactGroups = DEFAULT_GROUPS
) -> DataFrame:
    """Classify contacts and return those eligible for billing."""
    return classify_contacts(contacts, groups).dropna(subset="contact_group")


def filter_unknown_group_contacts(classified_df: DataFrame) -> DataFrame:
    """Return contacts that can't be billed until manually assigned to exactly one known group."""
    unknown_group_df = classified_df.filter(F.col("contact_group").isNull())
    return unknown_group_df.select("contact_id", "first_name", "last_name", "group_ids")


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest fetched version of each contact, breaking ties by highest ``record_id``.

    Rows with a null fetch time, such as snapshot rows, rank below all fetched rows. ``versions``
    sums the fetch counts of the input rows, so partial results can be merged in any order.
    """
    latest_version = F.max_by(
        F.struct(*CONTACT_FIELDS, "fetched_at", "record_id"),
        F.struct("fetched_at", "record_id"),
    )
    return (
        versions.groupBy("contact_id")
        .agg(latest_version.alias("newest"), F.sum("versions").alias("versions"))
        .select("contact_id", "newest.*", "versions")
    )


def get_valid_feed_versions(records: DataFrame) -> DataFrame:
    """Return the parsed feed ``records`` marked ``usable``, each with a version count of 1."""
    return records.filter("usable").select(
        "contact_id",
        *CONTACT_FIELDS,
        "fetched_at",
        "record_id",
        F.lit(1).cast("bigint").alias("versions"),
    )


def upsert_contacts(contacts: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert each contact's latest version from the parsed feed ``records`` into ``contacts``.

    ``action`` marks each contact as ``inserted``, ``updated`` or ``unchanged``.
    """
    fields = F.struct(*CONTACT_FIELDS)
    existing_df = contacts.select("contact_id", fields.alias("old"))
    updates_df = newest_versions(get_valid_feed_versions(records)).select(
        "contact_id", fields.alias("new")
    )
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull() | (new == old), "unchanged")
        .otherwise("updated")
    )
    return (
        existing_df.join(updates_df, "contact_id", "full")
        .select(
            "contact_id", F.coalesce(new, old).alias("current"), action.alias("action")
        )
        .select("contact_id", "current.*", "action")
    )
