"""Issue credit notes for double-billed items and for billed purchases that were later withdrawn.

Credit notes are written to the outbox like invoices and share their number sequence. The credited
lines are recorded in the same commit, so no line is credited twice. Issued invoices and the ledger
are not modified.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.frames import create_empty_df, union_by_name
from tallyhouse.algorithms.ordering import add_global_row_number
from tallyhouse.algorithms.skew import skew_lookup_join
from tallyhouse.audits.invoices import double_billed_items
from tallyhouse.config import BillingConfig
from tallyhouse.functions.numbers import to_money, sum_money
from tallyhouse.functions.text import fill_template
from tallyhouse.functions.times import first_printed_day, format_date
from tallyhouse.operators.charges import DRINKS, Export
from tallyhouse.operators.contacts import flatten_contacts
from tallyhouse.operators.invoices import build_invoice_headers, number_invoices
from tallyhouse.operators.items import single_unit_item
from tallyhouse.operators.ledger import (
    deduplicate_ledger,
    row_key,
    anti_join_on_key,
    text_key,
)
from tallyhouse.operators.purchases import get_valid_purchases
from tallyhouse.operators.routing import UNMATCHED, is_billable
from tallyhouse.plans.billing import BillingInputs, prepare_run
from tallyhouse.plans.drafting import INVOICES, ITEMS, REJECTS
from tallyhouse.plans.outbox import billed_rows
from tallyhouse.runtime.scratch import Materializer, short_lived_tables
from tallyhouse.schemas import CREDIT, PAYER_KEY
from tallyhouse.storage.runs import Attempt, RunStore

CREDITED_LINES = "credited_lines"
DOUBLE_BILLED, WITHDRAWN = SORTS = ("double_billed", "withdrawn")


def issue_credit_notes(
    store: RunStore, run_id: str, inputs: BillingInputs, config: BillingConfig
) -> dict[str, DataFrame]:
    """Commit one credit note for each contact that is owed one, numbered in order of contact id.

    ``inputs`` must contain only the drinks export, which must go back as far as its ledger: a
    billed purchase counts as withdrawn if it is missing or changed in the export. If its payer has
    no billable contact, it is written to ``rejects`` and retried on the next run.
    """
    (export,) = inputs.exports

    def write_tables(attempt: Attempt) -> None:
        loaders = {DRINKS: partial(_find_withdrawn_purchases, store, export, config)}
        withdrawn, directory, last_sequence = prepare_run(
            store, loaders, inputs, config, materializer
        )
        routes = directory.select(*PAYER_KEY, "route", "contact_id")
        withdrawn_lines = skew_lookup_join(
            _build_withdrawn_lines(withdrawn[DRINKS], export, config), routes, PAYER_KEY
        )
        lines = union_by_name(
            [
                _build_double_billed_lines(inputs.issued_invoices, config),
                withdrawn_lines,
            ]
        )
        lines = materializer(_get_uncredited_lines(lines, store))

        has_contact = (F.col("sort") == DOUBLE_BILLED) | F.coalesce(
            is_billable(), F.lit(False)
        )
        attempt.append(
            _build_credit_notes(
                lines.filter(has_contact),
                inputs.contacts,
                last_sequence,
                config,
                materializer,
            )
        )
        attempt.append({REJECTS: _build_rejects(lines.filter(~has_contact))})

    with short_lived_tables(store.spark) as materializer:
        return store.run_once(run_id, write_tables)


def _find_withdrawn_purchases(
    store: RunStore, export: Export, config: BillingConfig
) -> DataFrame:
    keys = export.ledger_keys(config)
    ledger = billed_rows(store, DRINKS, keys, export.ledger)
    withdrawn = anti_join_on_key(ledger, export.rows, row_key(*keys))
    return get_valid_purchases(
        deduplicate_ledger(
            withdrawn.drop(*set(withdrawn.columns) - set(export.rows.columns))
        )
    )


def _credit_line_columns(
    credit_type: str,
    key: Column,
    amount_column: str,
    service_date: Column,
    title: Column,
) -> list[Column]:
    columns = {
        "line_key": key,
        "amount": F.col(amount_column),
        "service_date": service_date,
        "title": title,
    }
    return [
        F.lit(credit_type).alias("sort"),
        *(column.alias(name) for name, column in columns.items()),
    ]


def _build_withdrawn_lines(
    purchases: DataFrame, export: Export, config: BillingConfig
) -> DataFrame:
    purchase_date = F.col("purchase_date")
    key = row_key(*export.ledger_keys(config))
    template = config.wording.withdrawn_title
    title = fill_template(
        template, day=format_date(purchase_date), product=F.col("product")
    )
    account = F.lit(config.accounts.drinks).alias("billing_account")
    return purchases.select(
        *PAYER_KEY,
        *_credit_line_columns(WITHDRAWN, key, "price", purchase_date, title),
        account,
    )


def _build_double_billed_lines(
    issued_invoices: DataFrame, config: BillingConfig
) -> DataFrame:
    key = text_key("contact_id", "billing_account", "title", "amount")
    title = fill_template(config.wording.double_billed_title, title=F.col("title"))
    line_columns = _credit_line_columns(
        DOUBLE_BILLED, key, "excess", first_printed_day(F.col("title")), title
    )
    items = double_billed_items(issued_invoices, config.accounts)
    return items.select("contact_id", "billing_account", *line_columns)


def _get_uncredited_lines(lines: DataFrame, store: RunStore) -> DataFrame:
    """Return new lines, plus the remaining amount of lines that have grown since being credited."""
    empty_df = create_empty_df(store.spark, "line_key binary, amount decimal(18,2)")
    credits_by_line = store.read(CREDITED_LINES, base=empty_df).groupBy("line_key")
    joined = lines.join(
        credits_by_line.agg(F.sum("amount").alias("credited")), "line_key", "left"
    )
    remaining_amount = to_money(F.col("amount") - F.coalesce("credited", F.lit(0)))
    is_due = F.isnull("credited") | (F.abs("amount") > F.abs("credited"))
    return joined.filter(is_due).withColumn("amount", remaining_amount).drop("credited")


def _build_credit_notes(
    lines: DataFrame,
    contacts: DataFrame,
    last_sequence: int,
    config: BillingConfig,
    materializer: Materializer,
) -> dict[str, DataFrame]:
    indexed_lines = add_global_row_number(
        lines, ["contact_id", "sort", "service_date", "line_key"], "place"
    )
    totals = indexed_lines.groupBy("contact_id").agg(
        sum_money("amount").alias("total"),
        F.count("*").alias("item_count"),
        F.count("*").alias("row_count"),
        F.min("place").alias("first_place"),
    )
    addresses = flatten_contacts(contacts).select(
        "contact_id", *PAYER_KEY, "receiver", "payment_label"
    )
    totals_with_address = materializer(totals.join(addresses, "contact_id", "left"))
    credit_notes = number_invoices(
        totals_with_address, config.invoice_date.year, last_sequence, ["contact_id"]
    )

    offsets = credit_notes.select("contact_id", "invoice_number", "first_place")
    numbered_lines = skew_lookup_join(indexed_lines, offsets, ["contact_id"])
    position = (F.col("place") - F.col("first_place") + 1).cast("int").alias("position")
    note_text = F.lit(config.wording.credit_note)
    item_columns = single_unit_item(
        F.col("title"), F.col("amount"), note_text, F.col("billing_account")
    )
    return {
        INVOICES: build_invoice_headers(credit_notes, config, CREDIT),
        ITEMS: numbered_lines.select(
            "invoice_number", position, "service_date", *item_columns
        ),
        CREDITED_LINES: numbered_lines.select(
            "line_key", "sort", "contact_id", "invoice_number", "amount"
        ),
    }


def _build_rejects(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.lit("row").alias("level"),
        *PAYER_KEY,
        F.coalesce("route", F.lit(UNMATCHED)).alias("reason"),
        "amount",
        F.lit(1).cast("bigint").alias("row_count"),
        F.lit(CREDIT).alias("source"),
    )
