"""Read the current state of an output directory, after later runs have voided or linked invoices.

Committed rows are immutable. Voided invoices and the ids of new guests are stored in separate
tables and merged on read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.frames import create_empty_df, union_by_name
from tallyhouse.algorithms.skew import skew_lookup_join
from tallyhouse.operators.charges import ChargeKind
from tallyhouse.plans.drafting import INVOICES
from tallyhouse.schemas import PAYER_KEY, require_columns
from tallyhouse.storage.runs import WRITTEN_BY_COLUMN, Commit, RunStore

VOIDED_INVOICES = "voided_invoices"
GUEST_IDS = "guest_ids"


def read_voided_numbers(store: RunStore) -> DataFrame:
    """Return the ``invoice_number`` of every voided invoice."""
    empty_df = create_empty_df(store.spark, "invoice_number string")
    return store.read(VOIDED_INVOICES, base=empty_df).select("invoice_number")


def read_guest_ids(store: RunStore) -> DataFrame:
    """Return the ``contact_id`` and ``contact_link`` for each linked guest's ``contact_key``."""
    schema = "contact_key string, contact_id bigint, contact_link string"
    return store.read(GUEST_IDS, base=create_empty_df(store.spark, schema))


def current_invoices(store: RunStore) -> DataFrame:
    """Return all invoices, with the id and link of each linked guest and an ``is_voided`` flag."""
    invoices = store.read(INVOICES)
    is_guest = F.isnotnull("contact_key")
    guest_invoices = invoices.filter(is_guest).drop("contact_id", "contact_link")
    guest_invoices = guest_invoices.join(read_guest_ids(store), "contact_key", "left")
    linked = union_by_name([invoices.filter(~is_guest), guest_invoices])
    voided = read_voided_numbers(store).withColumn("is_voided", F.lit(True))
    return linked.join(voided, "invoice_number", "left").fillna({"is_voided": False})


def require_ledger_columns(
    runs: Sequence[Commit], kind: ChargeKind, keys: Sequence[str]
) -> None:
    """Validate that each run's ledger schema contains all ``keys``.

    A missing key column would be read as null, so billed rows would no longer match the export.
    """
    for run in runs:
        table_label = f"the {kind.ledger_table} of run {run.run_id}"
        require_columns(run.schema(kind.ledger_table).names, keys, table_label)


def billed_rows(
    store: RunStore,
    kind: ChargeKind,
    keys: Sequence[str],
    imported: DataFrame | None = None,
) -> DataFrame:
    """Return the full ledger: the ``imported`` rows plus the rows of all non-voided invoices.

    Raises:
        InputError: if a run's ledger is missing any of the columns in ``keys``.
    """
    segments = store.segments(kind.ledger_table)
    require_ledger_columns(segments, kind, keys)
    if not segments or not store.segments(VOIDED_INVOICES):
        return store.read(kind.ledger_table, base=imported)
    non_voided = join_ledger_to_invoices(
        store, kind, store.read(VOIDED_INVOICES), "left_anti"
    )
    return non_voided if imported is None else union_by_name([imported, non_voided])


def join_ledger_to_invoices(
    store: RunStore, kind: ChargeKind, invoices: DataFrame, how: str
) -> DataFrame:
    """Join the committed ledger rows to ``invoices`` on run and payer, which identify an invoice."""
    ledger = store.read(kind.ledger_table, with_origin=True)
    ledger_with_payer = (
        ledger if set(PAYER_KEY) <= set(kind.export_columns) else kind.parse(ledger)
    )
    return skew_lookup_join(
        ledger_with_payer, invoices, (WRITTEN_BY_COLUMN, *PAYER_KEY), how
    ).drop(WRITTEN_BY_COLUMN, *kind.parsed_columns)
