"""Void invoices, such as those refused by the accounting system, and rebill their charges.

A voided invoice is retained with its number, but it is never sent again and its ledger rows no
longer count as billed.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import BillingConfig
from tallyhouse.operators.charges import DRINKS, FEES, ChargeKind
from tallyhouse.plans.billing import BillingInputs, draft_run_for_charges
from tallyhouse.plans.drafting import INVOICES
from tallyhouse.plans.outbox import (
    VOIDED_INVOICES,
    join_ledger_to_invoices,
    read_voided_numbers,
)
from tallyhouse.runtime.scratch import Materializer, short_lived_tables
from tallyhouse.schemas import PAYER_KEY, REVENUE, InputError
from tallyhouse.storage.runs import WRITTEN_BY_COLUMN, Attempt, RunStore


def void_invoices(store: RunStore, run_id: str, invoices: DataFrame) -> DataFrame:
    """Void each ``invoice_number`` with its ``reason``, so the next run can rebill its charges.

    Unknown numbers, credit notes and invoices that are already voided are skipped.

    Returns:
        The void records committed by this run.
    """
    with short_lived_tables(store.spark) as materializer:
        return store.run_once(
            run_id,
            lambda attempt: attempt.append(
                {VOIDED_INVOICES: _build_void_records(store, invoices, materializer)}
            ),
        )[VOIDED_INVOICES]


def reissue_invoices(
    store: RunStore,
    run_id: str,
    invoices: DataFrame,
    inputs: BillingInputs,
    config: BillingConfig,
) -> dict[str, DataFrame]:
    """Void ``invoices`` and rebill exactly their charges under new numbers in a single commit.

    Charges are read from the ledger, so ``inputs`` needs no export. Each new invoice lists the
    voided numbers in ``replaces``. Payers who are no longer billable are rejected, as in any run.
    """

    def write_reissue(attempt: Attempt) -> None:
        voided = _build_void_records(store, invoices, materializer)

        def read_voided_charges(kind: ChargeKind) -> DataFrame:
            return kind.parse(join_ledger_to_invoices(store, kind, voided, "left_semi"))

        kinds = [kind for kind in (DRINKS, FEES) if store.segments(kind.ledger_table)]
        charge_loaders = {kind: partial(read_voided_charges, kind) for kind in kinds}
        run = draft_run_for_charges(store, charge_loaders, inputs, config, materializer)
        voided_numbers = F.array_join(
            F.sort_array(F.collect_list("invoice_number")), ", "
        )
        replaced_by_payer = voided.groupBy(*PAYER_KEY).agg(
            voided_numbers.alias("replaces")
        )
        attempt.append(
            run
            | {
                INVOICES: run[INVOICES].join(replaced_by_payer, list(PAYER_KEY)),
                VOIDED_INVOICES: voided,
            }
        )

    with short_lived_tables(store.spark) as materializer:
        return store.run_once(run_id, write_reissue)


def _build_void_records(
    store: RunStore, invoices: DataFrame, materializer: Materializer
) -> DataFrame:
    ledger_tables = [
        kind.ledger_table
        for kind in (DRINKS, FEES)
        if store.segments(kind.ledger_table)
    ]
    if not ledger_tables or not store.segments(INVOICES):
        raise InputError(f"no run in {store.root} has billed anything")
    void_requests = invoices.groupBy("invoice_number").agg(
        F.min("reason").alias("reason")
    )
    new_requests = void_requests.join(
        read_voided_numbers(store), "invoice_number", "left_anti"
    )
    issued = store.read(INVOICES, with_origin=True).filter(F.col("kind") == REVENUE)
    voided = materializer(
        issued.select("invoice_number", WRITTEN_BY_COLUMN, *PAYER_KEY).join(
            new_requests, "invoice_number"
        )
    )

    for table in ledger_tables:
        write_attempts = [
            commit.attempt for commit in store.commits if table in commit.schemas
        ]
        compacted_attempts = write_attempts[: -len(store.segments(table))]
        if compacted_attempts and (
            compacted_invoice := voided.filter(
                F.col(WRITTEN_BY_COLUMN).isin(compacted_attempts)
            ).first()
        ):
            raise InputError(
                f"{compacted_invoice.invoice_number} is older than the compaction of {table}"
            )
    return voided
