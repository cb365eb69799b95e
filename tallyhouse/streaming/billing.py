"""Streaming billing: each micro-batch of purchases is committed as a billing run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.algorithms.frames import create_empty_df, union_by_name
from tallyhouse.algorithms.skew import hot_keys, skew_lookup_join
from tallyhouse.config import BillingConfig
from tallyhouse.functions.invoice_numbers import sequence_of
from tallyhouse.functions.numbers import sum_money
from tallyhouse.operators.charges import DRINKS, ChargeKind
from tallyhouse.operators.filters import filter_valid
from tallyhouse.operators.invoices import last_invoice_sequence
from tallyhouse.operators.ledger import drop_already_billed
from tallyhouse.plans.billing import BillingInputs, last_sequence_in_use, prepare_run
from tallyhouse.plans.drafting import INVOICES, draft_run
from tallyhouse.plans.outbox import VOIDED_INVOICES, require_ledger_columns
from tallyhouse.plans.shared import SharedResultCache
from tallyhouse.runtime.scratch import short_lived_tables
from tallyhouse.runtime.session import run_concurrently
from tallyhouse.schemas import PAYER_KEY, InputError
from tallyhouse.storage.runs import Attempt, RunStore
from tallyhouse.streaming.batches import commit_each_batch
from tallyhouse.streaming.ledger_check import UnbilledRowFilter
from tallyhouse.streaming.sources import require_known_columns, with_source_files

_INVOICE_TOTALS_SCHEMA = """
    invoice_number string, invoice_date date, first_name string, last_name string,
    contact_id bigint, total decimal(18,2), row_count bigint
"""


def bill_continuously(
    inputs: BillingInputs,
    store: RunStore,
    config: BillingConfig,
    shared: SharedResultCache | None = None,
) -> DataStreamWriter:
    """Bill the single streaming export in ``inputs``. All other input tables are static.

    The stream delivers each purchase once, so rows are deduplicated only against the given ledger,
    and an identical purchase in a later batch is also billed. Invoice numbering continues across
    batches.

    Charges for payers who can't be billed are stored with their batch for
    :func:`retry_held_charges`. Charges that batch runs have billed into ``store`` are treated as
    part of the ledger.

    Pass ``shared`` to process the static tables only once across restarts and retries. The cache
    must stay open while the stream is running.
    """
    if config.bill_through:
        raise ValueError(
            "a stream can't have a cutoff: the rows after it would never be billed"
        )
    (export,) = inputs.exports
    kind, ledger_keys, year = (
        export.kind,
        export.ledger_keys(config),
        config.invoice_date.year,
    )
    ledger_df = union_by_name(
        [export.ledger, *_read_batch_run_ledgers(store, kind, ledger_keys)]
    )
    shared = shared or SharedResultCache()
    unbilled_filter, directory, last_sequence = run_concurrently(
        store.spark,
        lambda: shared.ledger_check(kind, ledger_df, ledger_keys),
        lambda: shared.directory(inputs.roster, inputs.contacts, config.groups),
        lambda: last_sequence_in_use(store, inputs.issued_invoices, year, shared),
    )

    def process_batch(attempt: Attempt, batch_df: DataFrame) -> None:
        nonlocal last_sequence
        if previous_runs := store.segments(INVOICES):
            invoices_df = store.tables_of(previous_runs[-1])[INVOICES]
            last_sequence = max(last_sequence, last_invoice_sequence(invoices_df, year))
        with short_lived_tables(store.spark) as materialize:
            due_charges = {
                kind: materialize(
                    unbilled_filter.open_rows(require_known_columns(batch_df))
                )
            }
            tables = draft_run(
                store,
                due_charges,
                directory,
                inputs.roster,
                last_sequence,
                config,
                materialize,
            )
            attempt.append(
                tables
                | {
                    get_held_table_name(kind): _get_held_charges(
                        kind, due_charges[kind], tables[INVOICES]
                    )
                }
            )
            attempt.flush()

    return commit_each_batch(with_source_files(export.rows), store, process_batch)


def retry_held_charges(
    store: RunStore,
    run_id: str,
    inputs: BillingInputs,
    config: BillingConfig,
    kind: ChargeKind = DRINKS,
    shared: SharedResultCache | None = None,
) -> dict[str, DataFrame]:
    """Retry billing the stream's held charges in ``store``, using the contacts in ``inputs``.

    Only stored charges are billed, so rows the stream hasn't read are unaffected. Billed charges
    are removed from the held table in the same commit. Stop the stream while a retry is running.
    """
    held_table = get_held_table_name(kind)
    if not store.segments(held_table):
        raise InputError(f"no stream has billed {kind.name} into {store.root}")

    def load_unbilled_charges() -> DataFrame:
        held_df = store.read(held_table)
        ledger_keys = config.ledger_keys.get(kind.export_table) or held_df.columns
        for ledger_df in _read_batch_run_ledgers(store, kind, ledger_keys):
            held_df = drop_already_billed(held_df, ledger_df, ledger_keys)
        return kind.parse(held_df)

    def stage_tables(attempt: Attempt) -> None:
        charge_loaders = {kind: load_unbilled_charges}
        due_charges, directory, last_sequence = prepare_run(
            store, charge_loaders, inputs, config, materialize, shared
        )
        tables = draft_run(
            store,
            due_charges,
            directory,
            inputs.roster,
            last_sequence,
            config,
            materialize,
        )
        attempt.append(tables)
        attempt.replace(
            held_table, _get_held_charges(kind, due_charges[kind], tables[INVOICES])
        )

    with short_lived_tables(store.spark) as materialize:
        return store.run_once(run_id, stage_tables)


def get_held_table_name(kind: ChargeKind) -> str:
    """Return the name of the table that stores the raw held charges of ``kind``."""
    return f"held_{kind.export_table}"


def _get_held_charges(
    kind: ChargeKind, rows: DataFrame, invoices_df: DataFrame
) -> DataFrame:
    valid_df = filter_valid(rows)
    held_df = skew_lookup_join(
        valid_df,
        invoices_df.select(*PAYER_KEY),
        PAYER_KEY,
        "left_anti",
        hot_keys(valid_df, *PAYER_KEY),
    )
    return held_df.drop(*kind.parsed_columns)


def _read_batch_run_ledgers(
    store: RunStore, kind: ChargeKind, ledger_keys: Sequence[str]
) -> list[DataFrame]:
    """Read the ledger rows written by batch (non-streaming) billing runs, if there are any."""
    non_batch_tables = {get_held_table_name(kind), VOIDED_INVOICES}
    ledger_commits = (
        commit for commit in store.commits if kind.ledger_table in commit.schemas
    )
    batch_runs = [
        run
        for run in ledger_commits
        if INVOICES in run.schemas and non_batch_tables.isdisjoint(run.schemas)
    ]
    require_ledger_columns(batch_runs, kind, ledger_keys)
    return [store.read_runs(kind.ledger_table, batch_runs)] if batch_runs else []


def summarize_billed_payers(store: RunStore) -> DataFrame:
    """Return each payer's total across all committed runs, with invoice numbers in issue order."""
    invoice_sort_key = F.struct(
        "invoice_date", sequence_of(F.col("invoice_number")), "invoice_number"
    )
    return (
        store.read(INVOICES, base=create_empty_df(store.spark, _INVOICE_TOTALS_SCHEMA))
        .groupBy(*PAYER_KEY, "contact_id")
        .agg(
            sum_money("total").alias("total"),
            F.sum("row_count").alias("row_count"),
            F.sort_array(F.collect_list(invoice_sort_key))["invoice_number"].alias(
                "invoice_numbers"
            ),
        )
    )
