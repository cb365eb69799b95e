"""Write each new guest contact to the outbox exactly once."""

from pyspark.sql import DataFrame

from tallyhouse.algorithms.frames import create_empty_df
from tallyhouse.storage.runs import RunStore

GUEST_CONTACTS = "guest_contacts"


def drop_emitted_guests(guests: DataFrame, store: RunStore) -> DataFrame:
    """Return the ``guests`` that no committed run has emitted.

    The contact snapshot can lag behind the outbox, and a guest stays unmatched until it catches up.
    """
    emitted = store.read(
        GUEST_CONTACTS, base=create_empty_df(store.spark, "contact_key string")
    )
    return guests.join(emitted, "contact_key", "left_anti").select(*guests.columns)


def emit_guest_contacts(
    store: RunStore, run_id: str, guests: DataFrame, dry_run: bool = False
) -> DataFrame:
    """Commit and return the ``guests`` not yet in the outbox. A dry run skips the commit."""
    new_guests = drop_emitted_guests(guests, store)
    if dry_run:
        return new_guests
    tables = store.run_once(
        run_id, lambda attempt: attempt.append({GUEST_CONTACTS: new_guests})
    )
    return tables[GUEST_CONTACTS]
