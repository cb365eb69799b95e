"""Read, merge and write the files and feeds used for billing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.audits import downloads as download_audits
from tallyhouse.operators import invoices
from tallyhouse.plans import contacts, intake, ledger
from tallyhouse.queries.common import ClubDataset, new_store
from tallyhouse.runtime.scratch import scratch_folder
from tallyhouse.schemas import PURCHASE_COLUMNS
from tallyhouse.sources import downloads


def _union_with_flag(
    name: str, true_rows: DataFrame, false_rows: DataFrame
) -> DataFrame:
    """Union the purchase columns of both inputs, marking the source in boolean column ``name``."""
    flagged_rows = true_rows.select(*PURCHASE_COLUMNS, F.lit(True).alias(name))
    return flagged_rows.union(false_rows.select(*PURCHASE_COLUMNS, F.lit(False)))


def read_purchase_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV exports into one table of strings, quarantining unreadable input."""
    run = intake.import_downloads(
        new_store(spark), "import", ClubDataset(spark, data_dir).export_files
    )
    return run[intake.RECORDS].select("file_id", "site", *PURCHASE_COLUMNS)


def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check export files for missing columns, inconsistent field counts and duplicate files."""
    return download_audits.audit_export_files(ClubDataset(spark, data_dir).export_files)


def merge_overlapping_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge export files into a stored table, keeping each purchase from its latest file."""
    merged = intake.merge_downloads(
        new_store(spark), "merge", ClubDataset(spark, data_dir).export_files
    )
    return merged.select("site", "file_id", *PURCHASE_COLUMNS)


def diff_successive_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each export file with the previous one from the same site."""
    parsed = downloads.parse_downloads(ClubDataset(spark, data_dir).export_files)
    return download_audits.diff_successive_exports(
        downloads.get_purchase_records(parsed)
    )


def read_contact_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON contact feed into typed columns, quarantining malformed responses."""
    run = contacts.import_feed(
        new_store(spark), "import", ClubDataset(spark, data_dir).contact_feed
    )
    return run[contacts.RECORDS]


def upsert_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest feed records into a new contact snapshot and report the changes."""
    club = ClubDataset(spark, data_dir)
    run = contacts.refresh_contacts(
        new_store(spark), "refresh", club.contacts, club.contact_feed
    )
    return run[contacts.CONTACTS]


def flatten_issued_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten issued invoices into line items, each with its charge date."""
    return invoices.flatten_issued_invoices(
        ClubDataset(spark, data_dir).issued_invoices
    )


def append_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append billable payers' raw charges to a stored copy of the ledger and return all rows."""
    club = ClubDataset(spark, data_dir)
    store = new_store(spark)
    existing_rows = ledger.import_ledger(store, "import", club.purchase_ledger)
    appended_rows = ledger.append_ledger(
        store, "append", club.purchases, club.directory
    )
    return _union_with_flag("is_new", appended_rows, existing_rows)


def export_ledger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as booking system CSV and return the rows read back plus any rejects."""
    ledger_rows = ClubDataset(spark, data_dir).purchase_ledger
    return _union_with_flag(
        "exported", *ledger.export_ledger(ledger_rows, scratch_folder(spark, "export"))
    )


def compact_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the ledger by dropping paid rows and collapsing duplicates into a row count."""
    ledger_rows = ClubDataset(spark, data_dir).purchase_ledger
    compacted = ledger.compact_ledger(new_store(spark), "compact", ledger_rows)
    return compacted.select(*PURCHASE_COLUMNS, "copies")
