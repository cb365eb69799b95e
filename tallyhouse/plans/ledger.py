"""Maintain the purchase ledger outside a billing run: import, append, compact and export."""

from pyspark.sql import DataFrame

from tallyhouse.operators.charges import DRINKS
from tallyhouse.operators.ledger import deduplicate_ledger
from tallyhouse.plans.outbox import billed_rows
from tallyhouse.runtime.scratch import short_lived_tables
from tallyhouse.runtime.session import run_concurrently
from tallyhouse.schemas import PURCHASE_COLUMNS, PURCHASE_HEADERS, require_columns
from tallyhouse.sources.csv_files import read_export, write_export
from tallyhouse.storage.runs import Attempt, RunStore

LEDGER = DRINKS.ledger_table


def import_ledger(store: RunStore, run_id: str, ledger: DataFrame) -> DataFrame:
    """Copy an existing ledger into ``store`` unchanged, and return the stored rows."""
    return store.run_once(run_id, lambda attempt: attempt.append({LEDGER: ledger}))[
        LEDGER
    ]


def append_ledger(
    store: RunStore, run_id: str, purchases: DataFrame, directory: DataFrame
) -> DataFrame:
    """Record the open charges of all billable payers as billed, and return the appended rows.

    Use this for invoices issued by other means; a billing run updates the ledger itself.
    The operation is append-only and idempotent.
    """

    def write_tables(attempt: Attempt) -> None:
        ledger = billed_rows(store, DRINKS, purchases.columns)
        charges, routes = run_concurrently(
            store.spark,
            lambda: materializer(DRINKS.charges(purchases, ledger)),
            lambda: materializer(directory),
        )
        attempt.append({LEDGER: DRINKS.ledger_rows(charges, routes)})

    with short_lived_tables(store.spark) as materializer:
        return store.run_once(run_id, write_tables)[LEDGER]


def compact_ledger(
    store: RunStore, run_id: str, imported: DataFrame | None = None
) -> DataFrame:
    """Replace the store's ledger with the compacted union of the stored and ``imported`` rows.

    This writes a new table; the imported ledger and the files of earlier runs are not modified. All
    of them must have the same columns, or the compacted rows would contain nulls that were not in
    the billed rows.
    """

    def write_tables(attempt: Attempt) -> None:
        columns = store.read(LEDGER, base=imported).drop("copies").columns
        if imported is not None:
            require_columns(
                imported.columns, {*PURCHASE_COLUMNS, *columns}, "the imported ledger"
            )
        attempt.replace(
            LEDGER, deduplicate_ledger(billed_rows(store, DRINKS, columns, imported))
        )

    return store.run_once(run_id, write_tables)[LEDGER]


def export_ledger(ledger: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write ``ledger`` in the booking system's CSV dialect to the new directory ``<output_dir>/csv``.

    A row that doesn't round-trip exactly would be billed again, so rows that can't be encoded in
    Latin-1 are written to the Parquet table ``<output_dir>/set_aside`` instead.

    Returns:
        The exported rows and the rows set aside, both read back from storage.
    """
    spark = ledger.sparkSession
    csv_dir = f"{output_dir}/csv"
    set_aside_dir = f"{output_dir}/set_aside"
    write_export(ledger, csv_dir, PURCHASE_HEADERS).write.parquet(set_aside_dir)
    return (
        read_export(spark, csv_dir, PURCHASE_HEADERS),
        spark.read.schema(ledger.schema).parquet(set_aside_dir),
    )
