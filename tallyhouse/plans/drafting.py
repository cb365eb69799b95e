"""Build the output tables of one billing run from its unbilled rows.

``invoices``, ``items``
    The outbox. Items are a separate table to avoid collecting a payer's charges into one row.
``purchase_ledger``, ``booking_ledger``
    The raw rows that this run billed. Later runs union them with the imported ledger.
``rejects``
    Rejected charges and the reasons. They are not added to the ledger, so the next run retries them.
``guest_contacts``
    The contacts to create first, if the run onboards new guests.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.frames import union_by_name
from tallyhouse.algorithms.skew import skew_lookup_join
from tallyhouse.config import BillingConfig
from tallyhouse.functions.numbers import to_money, sum_money
from tallyhouse.operators.charges import ChargeKind
from tallyhouse.operators.filters import filter_valid
from tallyhouse.operators.guests import guest_contacts, route_to_guests
from tallyhouse.operators.invoices import build_invoice_headers, number_invoices
from tallyhouse.operators.items import ITEM_COLUMNS
from tallyhouse.operators.routing import is_billable, route_payers
from tallyhouse.plans.onboarding import GUEST_CONTACTS, drop_emitted_guests
from tallyhouse.runtime.scratch import Materializer
from tallyhouse.schemas import PAYER_KEY
from tallyhouse.storage.runs import RunStore

INVOICES = "invoices"
ITEMS = "items"
REJECTS = "rejects"


def draft_run(
    store: RunStore,
    due_by_kind: Mapping[ChargeKind, DataFrame],
    directory: DataFrame,
    roster: DataFrame,
    last_sequence: int,
    config: BillingConfig,
    materializer: Materializer,
) -> dict[str, DataFrame]:
    """Build the tables of a run that bills the parsed, unbilled rows in ``due_by_kind``.

    Invoice numbering continues after ``last_sequence``.

    ``due_by_kind`` must already be materialized; the routed payers are materialized here. Every
    table derives from those two, so the tables stay consistent even if an input changes or a task
    is retried.
    """
    routed = materializer(route_payers(_aggregate_payer_totals(due_by_kind), directory))
    tables = {}
    if config.onboard_guests:
        guests = materializer(guest_contacts(routed, roster, config.groups))
        routed = materializer(route_to_guests(routed, guests))
        tables[GUEST_CONTACTS] = drop_emitted_guests(guests, store)

    numbered_invoices = number_invoices(
        routed.filter(is_billable()), config.invoice_date.year, last_sequence
    )
    tables[INVOICES] = build_invoice_headers(numbered_invoices, config)
    billed_by_kind = {
        kind: materializer(kind.ledger_rows(filter_valid(df), routed))
        for kind, df in due_by_kind.items()
    }
    tables[ITEMS] = _build_items(billed_by_kind, numbered_invoices, config)
    tables[REJECTS] = union_by_name(
        _build_rejects(kind, df, routed) for kind, df in due_by_kind.items()
    )
    return tables | {kind.ledger_table: df for kind, df in billed_by_kind.items()}


def _subtotal_column_name(kind: ChargeKind, measure: str) -> str:
    """Return the name of the payer totals column that holds ``measure`` for one charge kind."""
    return f"{kind.name}_{measure}"


def _aggregate_payer_totals(due_by_kind: Mapping[ChargeKind, DataFrame]) -> DataFrame:
    """Aggregate each payer's totals across all charge kinds, with subtotals for each kind."""
    subtotals = [
        F.sum(F.when(F.col("source") == kind.name, F.col(measure))).alias(
            _subtotal_column_name(kind, measure)
        )
        for kind in due_by_kind
        for measure in ("amount", "item_count", "row_count")
    ]
    totals = union_by_name(
        kind.totals(filter_valid(df)).withColumn("source", F.lit(kind.name))
        for kind, df in due_by_kind.items()
    )
    return totals.groupBy(*PAYER_KEY).agg(
        sum_money("amount").alias("total"),
        F.sum("item_count").alias("item_count"),
        F.sum("row_count").alias("row_count"),
        *subtotals,
    )


def _build_items(
    billed_by_kind: Mapping[ChargeKind, DataFrame],
    numbered_invoices: DataFrame,
    config: BillingConfig,
) -> DataFrame:
    """Build the line items of all invoices, ordered by charge kind within each invoice.

    The raw billed rows were last shuffled by payer, so most daily totals are aggregated map-side.
    """
    item_dfs = []
    position_offset: Column = F.lit(0)
    for kind, df in billed_by_kind.items():
        invoices = numbered_invoices.select(
            *PAYER_KEY, "invoice_number", position_offset.alias("items_before")
        )
        items = kind.items(kind.parse(df), config)
        if kind.items_per == kind.day:
            # One item per payer and day limits skew, so the join can reuse the numbering shuffle.
            items = items.join(invoices, list(PAYER_KEY), "left")
        else:
            items = skew_lookup_join(items, invoices, PAYER_KEY)
        item_dfs.append(
            items.select(
                "invoice_number",
                (F.col("items_before") + F.col("position"))
                .cast("int")
                .alias("position"),
                F.col(kind.day).alias("service_date"),
                *ITEM_COLUMNS,
            )
        )
        position_offset += F.coalesce(
            _subtotal_column_name(kind, "item_count"), F.lit(0)
        )
    return union_by_name(item_dfs)


def _build_rejects(kind: ChargeKind, rows: DataFrame, routed: DataFrame) -> DataFrame:
    payers = routed.filter(
        F.isnotnull(_subtotal_column_name(kind, "row_count"))
    ).select(
        *PAYER_KEY,
        "route",
        to_money(F.col(_subtotal_column_name(kind, "amount"))).alias("amount"),
        F.col(_subtotal_column_name(kind, "row_count")).alias("row_count"),
    )
    return kind.rejects(rows, payers)
