"""Maintain the stored snapshot of the accounting contacts."""

from pyspark.sql import DataFrame

from tallyhouse.config import DEFAULT_GROUPS, ContactGroups
from tallyhouse.operators.contacts import (
    classify_contacts,
    filter_unknown_group_contacts,
    upsert_contacts,
)
from tallyhouse.runtime.scratch import checkpoint
from tallyhouse.sources.contact_feed import parse_contact_feed, get_invalid_records
from tallyhouse.storage.runs import Attempt, RunStore

CONTACTS = "contacts"
CLASSIFIED = "classified_contacts"
UNKNOWN_GROUPS = "unknown_groups"
RECORDS = "records"
QUARANTINE = "quarantine"


def stage_feed(attempt: Attempt, feed: DataFrame) -> DataFrame:
    """Parse ``feed`` and return all its records. Invalid ones are also written to quarantine."""
    records = checkpoint(parse_contact_feed(feed))
    attempt.append({QUARANTINE: get_invalid_records(records)})
    return records.drop("payload")


def import_feed(store: RunStore, run_id: str, feed: DataFrame) -> dict[str, DataFrame]:
    """Store every fetch as a typed row in ``records``, and invalid responses in ``quarantine``."""
    return store.run_once(
        run_id, lambda attempt: attempt.append({RECORDS: stage_feed(attempt, feed)})
    )


def refresh_contacts(
    store: RunStore, run_id: str, contacts: DataFrame, feed: DataFrame
) -> dict[str, DataFrame]:
    """Upsert ``feed`` into ``contacts`` and store the result as the new ``contacts`` snapshot.

    The previous snapshot is replaced atomically on commit, so readers never see a mix of the two.
    """

    def write_tables(attempt: Attempt) -> None:
        attempt.replace(CONTACTS, upsert_contacts(contacts, stage_feed(attempt, feed)))

    return store.run_once(run_id, write_tables)


def prepare_contacts(
    store: RunStore,
    run_id: str,
    contacts: DataFrame,
    groups: ContactGroups = DEFAULT_GROUPS,
) -> dict[str, DataFrame]:
    """Store the contacts classified for billing, with a report of those in ``unknown_groups``."""
    classified = classify_contacts(contacts, groups)
    tables = {
        CLASSIFIED: classified,
        UNKNOWN_GROUPS: filter_unknown_group_contacts(classified),
    }

    def write_tables(attempt: Attempt) -> None:
        for name, df in tables.items():
            attempt.replace(name, df)

    return store.run_once(run_id, write_tables)
