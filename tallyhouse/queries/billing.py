"""Queries that run billing jobs."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.algorithms.skew import skew_lookup_join
from tallyhouse.config import BillingConfig
from tallyhouse.functions.numbers import sum_money
from tallyhouse.operators.charges import DRINKS, Export
from tallyhouse.operators.purchases import parse_prices
from tallyhouse.operators.routing import build_billing_directory, route_payers
from tallyhouse.operators.statements import payer_amounts
from tallyhouse.plans import billing, credits, delivery
from tallyhouse.plans.confirmed import HELD_PAYERS, bill_confirmed_payers
from tallyhouse.plans.contacts import CONTACTS
from tallyhouse.plans.drafting import INVOICES, ITEMS
from tallyhouse.plans.intake import merge_downloads
from tallyhouse.plans.linking import link_guests
from tallyhouse.plans.outbox import (
    current_invoices,
    join_ledger_to_invoices,
    read_voided_numbers,
)
from tallyhouse.plans.reissue import reissue_invoices, void_invoices
from tallyhouse.plans.shared import shared_work
from tallyhouse.queries.common import CONFIG, ClubDataset, new_store
from tallyhouse.runtime.scratch import scratch_folder
from tallyhouse.schemas import PAYER_KEY, PURCHASE_COLUMNS
from tallyhouse.sources.gateways import CONTACT, INVOICE
from tallyhouse.sources.replies import RecordedReplies
from tallyhouse.storage.runs import WRITTEN_BY_COLUMN, Attempt, RunStore

_CONTACT_LINK_PREFIX = "https://books.example/contact-details/"
_DRINK_TABLES = ("purchases", "purchase_ledger")
_FEE_TABLES = ("court_bookings", "booking_ledger")
_HEADER_COLUMNS = (
    "invoice_number",
    "invoice_date",
    *PAYER_KEY,
    "contact_id",
    "kind",
    "receiver",
    "payment_label",
    "total",
    "item_count",
)


def _run_billing_job(
    spark: SparkSession,
    data_dir: str,
    exports: tuple[str, ...],
    config: BillingConfig = CONFIG,
    dry_run: bool = False,
) -> dict[str, DataFrame]:
    """Run the billing job for ``exports`` with a new output directory."""
    club = ClubDataset(spark, data_dir)
    table_names = ("roster", "contacts", "issued_invoices", *exports)
    locations = billing.InputLocations(
        **{name: club.location(name) for name in table_names}
    )
    output_dir = scratch_folder(spark, "runs")
    run_id = config.invoice_date.isoformat()
    return billing.run_billing(spark, locations, output_dir, run_id, config, dry_run)


def bill_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill unpaid drinks that are not in the ledger and return the committed invoices."""
    return _run_billing_job(spark, data_dir, _DRINK_TABLES)[INVOICES].select(
        *_HEADER_COLUMNS, "row_count"
    )


def preview_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run drinks billing and return the line items of every invoice it would issue."""
    run = _run_billing_job(spark, data_dir, _DRINK_TABLES, dry_run=True)
    return skew_lookup_join(run[ITEMS], run[INVOICES], ["invoice_number"]).select(
        "invoice_number",
        "position",
        *PAYER_KEY,
        "contact_id",
        "receiver",
        "payment_label",
        "total",
        "title",
        "description",
        "unit_price",
    )


def write_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill drinks and guest fees together and return the line items as stored in the outbox."""
    return _run_billing_job(spark, data_dir, _DRINK_TABLES + _FEE_TABLES)[ITEMS]


def bill_guest_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill each open court fee to the booking's first player and return the committed invoices."""
    return _run_billing_job(spark, data_dir, _FEE_TABLES)[INVOICES].select(
        *_HEADER_COLUMNS
    )


def bill_drinks_and_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue one invoice per payer and return it with subtotals for drinks and guest fees."""
    run = _run_billing_job(spark, data_dir, _DRINK_TABLES + _FEE_TABLES)
    account = F.col("billing_account")
    subtotals = (
        run[ITEMS]
        .groupBy("invoice_number")
        .agg(
            sum_money("unit_price", where=account == CONFIG.accounts.drinks).alias(
                "drinks_total"
            ),
            sum_money("unit_price", where=account == CONFIG.accounts.guests).alias(
                "fees_total"
            ),
        )
    )
    invoices = run[INVOICES].join(subtotals, "invoice_number")
    return invoices.select(
        "invoice_number",
        *PAYER_KEY,
        "contact_id",
        "drinks_total",
        "fees_total",
        "total",
        "item_count",
    )


def onboard_and_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill drinks and, in the same run, create guest contacts for payers not in accounting."""
    run = _run_billing_job(
        spark, data_dir, _DRINK_TABLES, replace(CONFIG, onboard_guests=True)
    )
    return run[INVOICES].select(
        "invoice_number",
        *PAYER_KEY,
        F.isnotnull("contact_key").alias("is_new"),
        "contact_id",
        "contact_key",
        "receiver",
        "payment_label",
        "total",
        "item_count",
    )


def resume_billing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery and return each invoice with totals of its payer's new ledger rows.

    The first attempt writes all its data but does not commit. The run is then retried with the
    same run ID, and a follow-up run finds nothing left to bill. All three share cached results
    derived from the inputs, but each builds and writes its own tables from the committed state.
    """
    club = ClubDataset(spark, data_dir)
    inputs = club.billing_inputs(club.drinks)
    interrupted_attempt = Attempt(new_store(spark), "interrupted")
    with shared_work(spark) as cache:
        interrupted_attempt.append(
            billing.draft_next_run(
                interrupted_attempt.store, inputs, CONFIG, shared=cache
            )
        )
        interrupted_attempt.flush()

        store = RunStore(spark, interrupted_attempt.store.root)
        for run_id in ("interrupted", "follow-up"):
            billing.bill(store, run_id, inputs, CONFIG, cache)
    ledger_totals = payer_amounts(parse_prices(store.read(DRINKS.ledger_table)))
    return (
        store.read(INVOICES)
        .join(
            ledger_totals.toDF(*PAYER_KEY, "ledger_rows", "ledger_amount"),
            list(PAYER_KEY),
            "left",
        )
        .select("invoice_number", *PAYER_KEY, "total", "ledger_rows", "ledger_amount")
    )


def bill_successive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill through August, through October, then the rest on January 1, and return all invoices."""
    club = ClubDataset(spark, data_dir)
    store = new_store(spark)
    august_end = date(2024, 8, 31)
    october_end = date(2024, 10, 31)
    new_year = date(2025, 1, 1)
    with shared_work(spark) as cache:
        for run_date, cutoff in (
            (august_end, august_end),
            (october_end, october_end),
            (new_year, None),
        ):
            config = BillingConfig(
                invoice_date=run_date, completion_date=run_date, bill_through=cutoff
            )
            billing.bill(
                store,
                run_date.isoformat(),
                club.billing_inputs(club.drinks),
                config,
                cache,
            )
    return store.read(INVOICES).select(
        "invoice_number", "invoice_date", *PAYER_KEY, "contact_id", "total", "row_count"
    )


def bill_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export files from all sites, bill unpaid purchases and return the invoices."""
    club = ClubDataset(spark, data_dir)
    store = new_store(spark)
    purchases = merge_downloads(store, "intake", club.export_files).select(
        *PURCHASE_COLUMNS
    )
    inputs = club.billing_inputs(Export(DRINKS, purchases, club.purchase_ledger))
    return billing.bill(store, "billing", inputs, CONFIG)[INVOICES].select(
        "invoice_number", *PAYER_KEY, "contact_id", "total", "item_count", "row_count"
    )


def billing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid open purchases and unbillable payers with their rejection reasons."""
    club = ClubDataset(spark, data_dir)
    store = new_store(spark)
    rejects = billing.record_rejects(
        store, "rejects", club.drinks, club.directory, CONFIG
    )
    return rejects.drop("source")


def guest_fee_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid open bookings and unbillable hosts with their rejection reasons."""
    club = ClubDataset(spark, data_dir)
    store = new_store(spark)
    rejects = billing.record_rejects(
        store, "rejects", club.fees, club.directory, CONFIG
    )
    return rejects.drop("source")


def _deliver(club: ClubDataset, outbox: RunStore, journal: RunStore) -> DataFrame:
    service = RecordedReplies(club.service_replies)
    return delivery.deliver_outbox(outbox, journal, service, delivery.DeliveryPolicy())


def _onboard_and_deliver(club: ClubDataset, outbox: RunStore) -> DataFrame:
    config = replace(CONFIG, onboard_guests=True)
    billing.bill(outbox, "billing", club.billing_inputs(club.drinks), config)
    return _deliver(club, outbox, new_store(club.spark))


def _filter_receipts_by_kind(receipts: DataFrame, kind: str, key: str) -> DataFrame:
    return (
        receipts.filter(F.col("kind") == kind)
        .drop("kind")
        .withColumnRenamed("key", key)
    )


def deliver_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill drinks with guest onboarding, deliver using recorded responses and return receipts."""
    return _onboard_and_deliver(ClubDataset(spark, data_dir), new_store(spark))


def link_guest_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver new guest contacts and return their invoices with assigned IDs and next routes."""
    club = ClubDataset(spark, data_dir)
    store = new_store(spark)
    receipts = _onboard_and_deliver(club, store)
    contacts = link_guests(
        store, "linking", receipts, club.contacts, _CONTACT_LINK_PREFIX
    )[CONTACTS]
    invoices = current_invoices(store).dropna(subset="contact_key")
    for kind, join_key in ((CONTACT, "contact_key"), (INVOICE, "invoice_number")):
        statuses = _filter_receipts_by_kind(receipts, kind, join_key).select(
            join_key, "status"
        )
        invoices = invoices.join(statuses.toDF(join_key, f"{kind}_status"), join_key)
    routes = build_billing_directory(club.roster, contacts).select(
        *PAYER_KEY, "route", "eligible_contacts"
    )
    return route_payers(invoices, routes).select(
        "invoice_number",
        *PAYER_KEY,
        "total",
        "contact_status",
        "invoice_status",
        "contact_id",
        "contact_link",
        F.col("route").alias("next_route"),
    )


def reissue_refused_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill, deliver, reissue refused invoices, void those refused again and return all invoices."""
    club = ClubDataset(spark, data_dir)
    store = new_store(spark)
    journal = new_store(spark)
    inputs = club.billing_inputs(club.drinks)
    billing.bill(store, "billing", inputs, CONFIG)
    _deliver(club, store, journal)
    reissue_invoices(
        store, "reissue", delivery.get_refused_invoices(journal), inputs, CONFIG
    )
    receipts = _deliver(club, store, journal)
    void_invoices(store, "voiding", delivery.get_refused_invoices(journal))

    invoice_key = "invoice_number"
    issued = store.read(INVOICES, with_origin=True).select(
        WRITTEN_BY_COLUMN, *PAYER_KEY, invoice_key
    )
    active_invoices = issued.join(read_voided_numbers(store), invoice_key, "left_anti")
    ledger_counts = (
        join_ledger_to_invoices(store, DRINKS, active_invoices, "inner")
        .groupBy(invoice_key)
        .count()
    )
    invoices = current_invoices(store).join(
        _filter_receipts_by_kind(receipts, INVOICE, invoice_key), invoice_key
    )
    return invoices.join(ledger_counts, invoice_key, "left").select(
        invoice_key,
        F.nvl2("replaces", F.lit(2), F.lit(1)).alias("run"),
        *PAYER_KEY,
        "contact_id",
        "total",
        "row_count",
        F.when(F.col("is_voided"), "voided").otherwise(F.col("status")).alias("status"),
        F.col("remote_id").cast("bigint"),
        "reason",
        "replaces",
        F.zeroifnull("count").alias("ledger_rows"),
    )


def release_confirmed_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill each held payer who has exactly one manually confirmed contact match."""
    club = ClubDataset(spark, data_dir)
    store = new_store(spark)
    inputs = club.billing_inputs(club.drinks)
    run = bill_confirmed_payers(store, "confirmed", inputs, club.match_reviews, CONFIG)
    invoice_columns = ("contact_id", "invoice_number", "receiver", "payment_label")
    return run[HELD_PAYERS].join(
        run[INVOICES].select(*PAYER_KEY, *invoice_columns), list(PAYER_KEY), "left"
    )


def issue_credit_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit and return credit notes for charges billed twice or withdrawn after billing."""
    club = ClubDataset(spark, data_dir)
    store = new_store(spark)
    run = credits.issue_credit_notes(
        store, "credits", club.billing_inputs(club.drinks), CONFIG
    )
    subtotal_exprs = (
        sum_money("amount", where=F.col("sort") == category).alias(category)
        for category in credits.SORTS
    )
    subtotals = (
        run[credits.CREDITED_LINES].groupBy("invoice_number").agg(*subtotal_exprs)
    )
    columns = (
        "invoice_number",
        "contact_id",
        "kind",
        *credits.SORTS,
        "total",
        "item_count",
    )
    return run[INVOICES].join(subtotals, "invoice_number").select(*columns)
