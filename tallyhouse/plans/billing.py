"""The billing run: turn exports into numbered invoices, ledger rows and rejects in one commit.

See :mod:`tallyhouse.plans.drafting` for the output tables of a run.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.config import BillingConfig
from tallyhouse.operators.charges import DRINKS, FEES, ChargeKind, Export
from tallyhouse.operators.filters import filter_valid
from tallyhouse.operators.invoices import last_invoice_sequence
from tallyhouse.operators.routing import route_payers
from tallyhouse.operators.statements import payer_amounts
from tallyhouse.plans.drafting import INVOICES, REJECTS, draft_run
from tallyhouse.plans.outbox import billed_rows
from tallyhouse.plans.shared import SharedResultCache
from tallyhouse.runtime.scratch import Materializer, materialize, short_lived_tables
from tallyhouse.runtime.session import run_concurrently
from tallyhouse.schemas import PAYER_KEY, InputError
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.runs import Attempt, RunStore

# Maps each charge kind to a callable that returns the parsed rows to bill.
DueRows = Mapping[ChargeKind, Callable[[], DataFrame]]


@dataclass(frozen=True)
class InputLocations:
    """The input locations of a run. If both exports are given, a payer gets one combined invoice."""

    roster: str
    contacts: str
    issued_invoices: str
    purchases: str | None = None
    purchase_ledger: str | None = None
    court_bookings: str | None = None
    booking_ledger: str | None = None


@dataclass(frozen=True)
class BillingInputs:
    """The inputs of a run as DataFrames."""

    exports: Sequence[Export]
    roster: DataFrame
    contacts: DataFrame
    issued_invoices: DataFrame


def run_billing(
    spark: SparkSession,
    locations: InputLocations,
    output_dir: str,
    run_id: str,
    config: BillingConfig,
    dry_run: bool = False,
) -> dict[str, DataFrame]:
    """Bill all unpaid, unbilled charges and return the run's tables by name.

    The tables are committed to ``output_dir`` atomically, and rerunning a committed ``run_id``
    just returns its tables. A dry run previews what the next run would commit; it writes only
    scratch tables and leaves ``output_dir`` untouched.
    """
    inputs = load_inputs(spark, locations)
    store = RunStore(spark, output_dir)
    if dry_run:
        return draft_next_run(store, inputs, config)
    return bill(store, run_id, inputs, config)


def load_inputs(spark: SparkSession, locations: InputLocations) -> BillingInputs:
    """Read the inputs of a run and validate their columns."""
    provided = {
        table: location for table, location in asdict(locations).items() if location
    }
    kinds = [kind for kind in (DRINKS, FEES) if kind.export_table in provided]
    if not kinds:
        raise InputError(
            "there is nothing to bill: give purchases, court_bookings or both"
        )
    for kind in kinds:
        if kind.ledger_table not in provided:
            raise InputError(
                f"without {kind.ledger_table}, old {kind.name} would be billed again"
            )
    readers = (
        partial(read_table, spark, table, location)
        for table, location in provided.items()
    )
    tables = dict(zip(provided, run_concurrently(spark, *readers), strict=True))
    exports = [
        Export(kind, tables[kind.export_table], tables[kind.ledger_table])
        for kind in kinds
    ]
    return BillingInputs(
        exports, tables["roster"], tables["contacts"], tables["issued_invoices"]
    )


def bill(
    store: RunStore,
    run_id: str,
    inputs: BillingInputs,
    config: BillingConfig,
    shared: SharedResultCache | None = None,
) -> dict[str, DataFrame]:
    """Commit the next run under ``run_id``, unless already committed, and return its tables.

    Runs that use the same ``shared`` cache process their common inputs only once.
    """

    def write_tables(attempt: Attempt) -> None:
        attempt.append(draft_next_run(store, inputs, config, materializer, shared))

    with short_lived_tables(store.spark) as materializer:
        return store.run_once(run_id, write_tables)


def draft_next_run(
    store: RunStore,
    inputs: BillingInputs,
    config: BillingConfig,
    materializer: Materializer = materialize,
    shared: SharedResultCache | None = None,
) -> dict[str, DataFrame]:
    """Build the next run's tables from the inputs and all previous runs in ``store``."""
    due_loaders = get_unbilled_charges(store, inputs, config, shared)
    return draft_run_for_charges(
        store, due_loaders, inputs, config, materializer, shared
    )


def get_unbilled_charges(
    store: RunStore,
    inputs: BillingInputs,
    config: BillingConfig,
    shared: SharedResultCache | None = None,
) -> DueRows:
    """Return loaders for the due rows not yet billed in their export's ledger or in ``store``."""
    return {
        export.kind: partial(_get_due_rows, store, export, config, shared)
        for export in inputs.exports
    }


def draft_run_for_charges(
    store: RunStore,
    due_loaders: DueRows,
    inputs: BillingInputs,
    config: BillingConfig,
    materializer: Materializer,
    shared: SharedResultCache | None = None,
) -> dict[str, DataFrame]:
    """Build the tables of a run that bills the rows from ``due_loaders``, regardless of source."""
    due_by_kind, directory, last_sequence = prepare_run(
        store, due_loaders, inputs, config, materializer, shared
    )
    return draft_run(
        store,
        due_by_kind,
        directory,
        inputs.roster,
        last_sequence,
        config,
        materializer,
    )


def prepare_run(
    store: RunStore,
    due_loaders: DueRows,
    inputs: BillingInputs,
    config: BillingConfig,
    materializer: Materializer,
    shared: SharedResultCache | None = None,
) -> tuple[dict[ChargeKind, DataFrame], DataFrame, int]:
    """Compute the due rows, the billing directory and the last invoice sequence concurrently."""
    shared, year = shared or SharedResultCache(materializer), config.invoice_date.year

    def load_materialized(loader: Callable[[], DataFrame]) -> DataFrame:
        df = loader()
        return df if shared.holds(df) else materializer(df)

    directory, last_sequence, *due_dfs = run_concurrently(
        store.spark,
        lambda: shared.directory(inputs.roster, inputs.contacts, config.groups),
        lambda: last_sequence_in_use(store, inputs.issued_invoices, year, shared),
        *(partial(load_materialized, loader) for loader in due_loaders.values()),
    )
    return dict(zip(due_loaders, due_dfs, strict=True)), directory, last_sequence


def _get_due_rows(
    store: RunStore,
    export: Export,
    config: BillingConfig,
    shared: SharedResultCache | None = None,
) -> DataFrame:
    """Return the export's due rows that are not in the ledger.

    A standalone run checks the full ledger in one join. Runs with a ``shared`` cache check the
    imported ledger only once.
    """
    kind = export.kind
    keys = export.ledger_keys(config)
    if shared is None:
        ledger = billed_rows(store, kind, keys, export.ledger)
        return kind.due(kind.open_rows(export.rows, ledger, keys), config)
    due_rows = kind.due(shared.open_rows(export, keys), config)
    if not store.segments(kind.ledger_table):
        return due_rows
    return kind.open_rows(
        due_rows.drop(*kind.parsed_columns), billed_rows(store, kind, keys), keys
    )


def last_sequence_in_use(
    store: RunStore,
    issued_invoices: DataFrame,
    year: int,
    shared: SharedResultCache | None = None,
) -> int:
    """Return the highest invoice sequence for ``year`` in the accounting snapshot and ``store``."""
    snapshot_sequence = (shared or SharedResultCache()).last_sequence(
        issued_invoices, year
    )
    if not store.segments(INVOICES):
        return snapshot_sequence
    return max(snapshot_sequence, last_invoice_sequence(store.read(INVOICES), year))


def record_rejects(
    store: RunStore,
    run_id: str,
    export: Export,
    directory: DataFrame,
    config: BillingConfig,
) -> DataFrame:
    """Commit only the rejects of a run, for manual review before anything is billed."""

    def write_tables(attempt: Attempt) -> None:
        due_rows = _get_due_rows(store, export, config)
        due_rows = materializer(
            due_rows.select(*PAYER_KEY, *export.kind.reject_details, "price", "reason")
        )
        routed = route_payers(payer_amounts(filter_valid(due_rows)), directory)
        attempt.append({REJECTS: export.kind.rejects(due_rows, routed)})

    with short_lived_tables(store.spark) as materializer:
        return store.run_once(run_id, write_tables)[REJECTS]
