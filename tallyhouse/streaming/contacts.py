"""Streaming job that maintains the contacts table from the contact feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse import schemas
from tallyhouse.operators.contacts import get_valid_feed_versions, newest_versions
from tallyhouse.plans.contacts import stage_feed
from tallyhouse.storage.keyed import KeyedTable
from tallyhouse.storage.runs import Attempt, RunStore
from tallyhouse.streaming.batches import commit_each_batch

CONTACTS = KeyedTable(
    name="current_contacts",
    schema=f"{schemas.CONTACTS_SCHEMA}, fetched_at timestamp_ntz, record_id bigint, versions bigint",
    keys=("contact_id",),
)
APPLIED_RECORDS = KeyedTable(
    name="applied_records", schema="record_id bigint", keys=("record_id",)
)


def track_contacts(
    feed: DataFrame, snapshot: DataFrame, store: RunStore
) -> DataStreamWriter:
    """Initialize ``CONTACTS`` from ``snapshot``, then upsert the latest version of each contact.

    Companies are retained so that a stale, late-arriving record can't restore a contact as a
    person. Applied record IDs are tracked so that redeliveries aren't counted as new versions.
    """
    snapshot_defaults = {
        "fetched_at": F.lit(None).cast("timestamp_ntz"),
        "record_id": F.lit(None).cast("bigint"),
        "versions": F.lit(0).cast("bigint"),
    }
    store.run_once(
        "snapshot",
        lambda attempt: CONTACTS.upsert(
            attempt, snapshot.withColumns(snapshot_defaults)
        ),
    )

    def process_batch(attempt: Attempt, batch_df: DataFrame) -> None:
        incoming_df = get_valid_feed_versions(stage_feed(attempt, batch_df))
        applied_df = APPLIED_RECORDS.read(store, only=incoming_df.select("record_id"))
        new_df = incoming_df.join(applied_df, "record_id", "left_anti")
        APPLIED_RECORDS.upsert(attempt, new_df)
        CONTACTS.merge(attempt, newest_versions(new_df), newest_versions)

    return commit_each_batch(feed, store, process_batch)
