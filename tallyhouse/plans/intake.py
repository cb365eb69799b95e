"""Ingest downloaded export files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators.exports import (
    PURCHASE_KEY,
    compute_merge_changes,
    get_latest_records,
    explode_copies,
)
from tallyhouse.runtime.scratch import Materializer, checkpoint, short_lived_tables
from tallyhouse.runtime.session import run_concurrently
from tallyhouse.sources import downloads
from tallyhouse.storage.keyed import KeyedTable
from tallyhouse.storage.runs import Attempt, RunStore

RECORDS = "records"
QUARANTINE = "quarantine"
MERGED_PURCHASES = KeyedTable(
    name="purchases",
    schema=f"""
        site string, file_id bigint, exported_at timestamp_ntz, {schemas.PURCHASES_SCHEMA}, copies bigint
    """,
    keys=PURCHASE_KEY,
)


def _read_or_quarantine(
    attempt: Attempt, files: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the purchase rows in ``files`` and quarantine anything that can't be parsed."""
    parsed = materializer(downloads.parse_downloads(files))
    attempt.append({QUARANTINE: downloads.get_quarantined_records(parsed)})
    return downloads.get_purchase_records(parsed)


def import_downloads(
    store: RunStore, run_id: str, files: DataFrame
) -> dict[str, DataFrame]:
    """Store parsable records of ``files`` unchanged in ``records``, and the rest in ``quarantine``."""

    def write_tables(attempt: Attempt) -> None:
        attempt.append({RECORDS: _read_or_quarantine(attempt, files, materializer)})

    with short_lived_tables(store.spark) as materializer:
        return store.run_once(run_id, write_tables)


def stage_merge(attempt: Attempt, files: DataFrame) -> DataFrame:
    """Stage an upsert of ``files`` into the stored purchase table as part of ``attempt``.

    Only a newer file can overwrite a purchase, so files may arrive late, more than once or in
    arbitrary batches.

    Returns:
        The changed rows, with ``sign`` 1 for added rows and -1 for removed rows.
    """
    with short_lived_tables(attempt.store.spark) as materializer:
        checkpoint_latest = partial(
            checkpoint,
            get_latest_records(_read_or_quarantine(attempt, files, materializer)),
        )
        incoming, _ = run_concurrently(
            attempt.store.spark, checkpoint_latest, attempt.flush
        )
    changes = incoming.withColumn("sign", F.lit(1))
    if MERGED_PURCHASES.exists(attempt.store):
        existing = MERGED_PURCHASES.read(
            attempt.store, only=incoming.select(*PURCHASE_KEY)
        )
        changes = checkpoint(compute_merge_changes(incoming, existing))
    MERGED_PURCHASES.upsert(attempt, changes.filter(F.col("sign") == 1))
    return changes


def merge_downloads(store: RunStore, run_id: str, files: DataFrame) -> DataFrame:
    """Merge ``files`` into the stored purchase table and return all of its purchases."""
    store.run_once(run_id, lambda attempt: stage_merge(attempt, files))
    return explode_copies(MERGED_PURCHASES.read(store))
