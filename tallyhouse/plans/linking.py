"""Propagate the ids that accounting assigned to new guests to their invoices and the contacts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.contacts import CONTACTS
from tallyhouse.plans.onboarding import GUEST_CONTACTS
from tallyhouse.plans.outbox import GUEST_IDS, read_guest_ids
from tallyhouse.schemas import CONTACT_FIELDS, InputError
from tallyhouse.sources.gateways import CONTACT, DELIVERED
from tallyhouse.storage.runs import Attempt, RunStore


def link_guests(
    store: RunStore,
    run_id: str,
    receipts: DataFrame,
    contacts: DataFrame,
    link_prefix: str,
) -> dict[str, DataFrame]:
    """Commit the id and link of each delivered guest, and upsert the guests into ``contacts``.

    After the commit, :func:`tallyhouse.plans.outbox.current_invoices` includes the id and link on
    the guests' invoices. A guest replaces any contact with the same id. Linking is idempotent.
    Receipts without a numeric id, such as those from a drop folder, are ignored.
    """
    if not store.segments(GUEST_CONTACTS):
        raise InputError(f"no run in {store.root} has taken on guests")
    delivered = receipts.filter(
        (F.col("kind") == CONTACT) & (F.col("status") == DELIVERED)
    )
    guest_ids = delivered.select("key", F.col("remote_id").try_cast("bigint")).dropna()
    guest_ids = guest_ids.toDF("contact_key", "contact_id")

    def write_tables(attempt: Attempt) -> None:
        new_ids = guest_ids.join(read_guest_ids(store), "contact_key", "left_anti")
        link = F.concat(F.lit(link_prefix), "contact_id")
        attempt.append({GUEST_IDS: new_ids.withColumn("contact_link", link)})

        guests = store.read(GUEST_CONTACTS).withColumnRenamed("primary_email", "email")
        guests = guests.join(guest_ids, "contact_key").select(
            "contact_id", *CONTACT_FIELDS
        )
        unchanged_contacts = contacts.join(guest_ids, "contact_id", "left_anti").select(
            *guests.columns
        )
        attempt.replace(CONTACTS, unchanged_contacts.union(guests))

    return store.run_once(run_id, write_tables)
