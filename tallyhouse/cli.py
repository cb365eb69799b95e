"""Command-line interface for billing, ingestion, delivery, streaming and queries."""

import argparse
from collections.abc import Sequence
from dataclasses import MISSING, fields
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse import schemas
from tallyhouse.config import Accounts, BillingConfig, ContactGroups
from tallyhouse.functions.numbers import sum_money
from tallyhouse.operators.charges import DRINKS, Export
from tallyhouse.plans import delivery, intake, ledger
from tallyhouse.plans.billing import InputLocations, run_billing
from tallyhouse.plans.confirmed import bill_confirmed_payers
from tallyhouse.plans.credits import issue_credit_notes
from tallyhouse.plans.drafting import INVOICES, REJECTS
from tallyhouse.plans.linking import link_guests
from tallyhouse.plans.outbox import VOIDED_INVOICES, billed_rows, current_invoices
from tallyhouse.plans.reissue import reissue_invoices, void_invoices
from tallyhouse.queries.catalog import get_all_queries
from tallyhouse.queries.common import ClubDataset
from tallyhouse.runtime.files import get_qualified_uri
from tallyhouse.runtime.session import build_session
from tallyhouse.sources.downloads import read_download_folder
from tallyhouse.sources.gateways import KINDS, DropFolderGateway, HttpGateway
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.runs import ConcurrentRunError, RunStore
from tallyhouse.streaming import totals
from tallyhouse.streaming.batches import catch_up
from tallyhouse.streaming.billing import bill_continuously, retry_held_charges
from tallyhouse.streaming.contacts import CONTACTS, track_contacts
from tallyhouse.streaming.intake import SITE_TOTALS, track_downloads
from tallyhouse.streaming.sources import read_file_stream
from tallyhouse.streaming.tabs import TABS, track_bar_tabs

_STREAMED_TABLES = {
    "billing": "purchases",
    "balances": "purchases",
    "daily-totals": "purchases",
    "tabs": "purchases",
    "guest-fees": "court_bookings",
    "contacts": "contact_feed",
    "downloads": "export_files",
}
# Maps each follow-up job to its help text and whether it requires delivery receipts.
_FOLLOW_UP_JOBS = {
    "reissue": (
        "void refused invoices and bill their charges under fresh numbers",
        True,
    ),
    "void": ("void refused invoices and leave their charges to the next run", True),
    "link-guests": (
        "carry new guests' ids to their invoices and to the contacts",
        True,
    ),
    "release": ("bill held-back payers to the contacts that a clerk confirmed", False),
    "retry-held": ("bill what continuous billing held back", False),
    "credit": ("credit what was invoiced twice or withdrawn", False),
}
_KEYED_TABLES = (
    totals.BALANCES,
    totals.DAILY_AMOUNTS,
    totals.DAILY_TOTALS,
    totals.GUEST_FEES,
    TABS,
    CONTACTS,
    SITE_TOTALS,
    intake.MERGED_PURCHASES,
)
# Readers for tables whose current state isn't just the union of all written rows.
_READERS = {table.name: table.read for table in _KEYED_TABLES} | {
    INVOICES: current_invoices,
    delivery.RECEIPTS: delivery.current_receipts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the process arguments."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    try:
        options.run(build_session(options.master), options)
    except (schemas.InputError, ConcurrentRunError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")
    for name, handler, add_options in (
        ("bill", _run_bill, _add_bill_options),
        ("intake", _run_intake, _add_intake_options),
        ("export-ledger", _run_export_ledger, _add_export_ledger_options),
        ("deliver", _run_deliver, _add_deliver_options),
        ("follow-up", _run_follow_up, _add_follow_up_options),
        ("stream", _run_stream, _add_stream_options),
        ("read", _run_read, _add_read_options),
        ("superseded", _run_superseded, _add_superseded_options),
        ("query", _run_query, _add_query_options),
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        add_options(subparser)
    return parser


def _add_config_options(parser: argparse.ArgumentParser) -> None:
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    parser.add_argument("--invoice-date", required=True, **date_kwargs)
    parser.add_argument(
        "--completion-date", help="when paper tallies were typed in", **date_kwargs
    )
    parser.add_argument(
        "--onboard-guests", action="store_true", help="create missing contacts"
    )
    for flag in ("--purchase-keys", "--booking-keys"):
        parser.add_argument(
            flag, nargs="+", default=(), help="columns to compare with the ledger"
        )
    parser.add_argument(
        "--contact-link-prefix", default=BillingConfig.contact_link_prefix
    )
    parser.add_argument("--main-account", type=int, default=Accounts.main)
    parser.add_argument("--drinks-account", default=Accounts.drinks)
    parser.add_argument("--guests-account", default=Accounts.guests)
    for group in fields(ContactGroups):
        parser.add_argument(f"--{group.name}-group", default=group.default)


def _build_config(
    options: argparse.Namespace, bill_through: date | None = None
) -> BillingConfig:
    return BillingConfig(
        invoice_date=options.invoice_date,
        completion_date=options.completion_date or options.invoice_date,
        bill_through=bill_through,
        onboard_guests=options.onboard_guests,
        ledger_keys={
            "purchases": options.purchase_keys,
            "court_bookings": options.booking_keys,
        },
        contact_link_prefix=options.contact_link_prefix,
        accounts=Accounts(
            options.main_account, options.drinks_account, options.guests_account
        ),
        groups=ContactGroups(
            options.member_group, options.guest_group, options.company_group
        ),
    )


def _add_bill_options(parser: argparse.ArgumentParser) -> None:
    for table in fields(InputLocations):
        flag = "--" + table.name.replace("_", "-")
        parser.add_argument(flag, metavar="PATH", required=table.default is MISSING)
    parser.add_argument("--output", required=True, help="the folder of all runs")
    parser.add_argument("--run-id", required=True, help="repeating it changes nothing")
    parser.add_argument("--bill-through", type=date.fromisoformat, metavar="YYYY-MM-DD")
    parser.add_argument(
        "--dry-run", action="store_true", help="show the run, commit nothing"
    )
    _add_config_options(parser)


def _run_bill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Issue invoices for unpaid charges that have not been billed yet."""
    locations = InputLocations(
        *(getattr(options, table.name) for table in fields(InputLocations))
    )
    config = _build_config(options, options.bill_through)
    outputs = run_billing(
        spark, locations, options.output, options.run_id, config, options.dry_run
    )
    _show_or_save(
        outputs[INVOICES].select(
            "invoice_number", *schemas.PAYER_KEY, "item_count", "total"
        )
    )
    reject_aggs = [
        F.sum("row_count").alias("rows_held"),
        F.sum("amount").alias("amount_held"),
    ]
    _show_or_save(outputs[REJECTS].groupBy("source", "reason").agg(*reject_aggs))
    count, total = outputs[INVOICES].agg(F.count("*"), sum_money("total")).first()
    status_text = "would issue" if options.dry_run else "is committed with"
    print(f"Run {options.run_id} {status_text} {count} invoices for {total}.")


def _add_intake_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--downloads", required=True, help="a folder of <site>/<name>.csv files"
    )
    parser.add_argument("--output", required=True, help="the folder of all intake runs")
    parser.add_argument("--run-id", required=True)
    parser.add_argument(
        "--purchases", help="a new table for the merged purchases, to bill from"
    )


def _run_intake(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge overlapping CSV downloads into the stored purchase table."""
    store = RunStore(spark, options.output)
    files = read_download_folder(spark, options.downloads)
    purchases = intake.merge_downloads(store, options.run_id, files)
    if options.purchases:
        purchases.select(*schemas.PURCHASE_COLUMNS).write.parquet(options.purchases)
    _show_or_save(store.read(intake.QUARANTINE).groupBy("site", "problem").count())


def _add_export_ledger_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--purchase-ledger", required=True, help="the ledger that runs start from"
    )
    parser.add_argument(
        "--runs", required=True, help="the output folder of the billing runs"
    )
    parser.add_argument("--output", required=True, help="a new folder")


def _run_export_ledger(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export all billed purchases in the booking system's CSV format."""
    imported_ledger = read_table(spark, ledger.LEDGER, options.purchase_ledger)
    billed = billed_rows(
        _open_run_store(spark, options.runs), DRINKS, (), imported_ledger
    )
    _, unencodable_rows = ledger.export_ledger(billed, options.output)
    print(
        f"{unencodable_rows.count()} rows were set aside because Latin-1 can't hold them"
    )


def _add_deliver_options(parser: argparse.ArgumentParser) -> None:
    default_rate = delivery.DeliveryPolicy.requests_per_second
    parser.add_argument(
        "--runs", required=True, help="the output folder of the billing runs"
    )
    parser.add_argument(
        "--journal", required=True, help="the folder that keeps the receipts"
    )
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument(
        "--drop-folder", help="a shared folder that the service imports from"
    )
    target.add_argument("--service", nargs=2, metavar=("URL", "TOKEN_FILE"))
    parser.add_argument("--requests-per-second", type=float, default=default_rate)
    parser.add_argument(
        "--lanes", type=int, help="tasks that send; follows the rate by default"
    )
    parser.add_argument(
        "--wave-size", type=int, help="documents per commit; follows the rate too"
    )
    parser.add_argument("--retry-refused", action="store_true")


def _run_deliver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Send committed contacts and invoices to the accounting service."""
    if options.service:
        url, token_file = options.service
        urls = {kind: f"{url.rstrip('/')}/{kind}" for kind in KINDS}
        gateway = HttpGateway(urls, Path(token_file).read_text().strip())
    else:
        gateway = DropFolderGateway(get_qualified_uri(spark, options.drop_folder))
    policy = delivery.DeliveryPolicy(
        options.requests_per_second,
        options.lanes,
        options.wave_size,
        retry_refused=options.retry_refused,
    )
    outbox = _open_run_store(spark, options.runs)
    journal = RunStore(spark, options.journal)
    documents = delivery.deliver_outbox(outbox, journal, gateway, policy)
    _show_or_save(documents.groupBy("kind", "status").count())


def _add_follow_up_options(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, (help_text, needs_receipts) in _FOLLOW_UP_JOBS.items():
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "--data", default=".", help="the folder of the input tables"
        )
        subparser.add_argument(
            "--runs", required=True, help="the output folder of the billing runs"
        )
        subparser.add_argument(
            "--run-id", required=True, help="repeating it changes nothing"
        )
        if needs_receipts:
            subparser.add_argument(
                "--journal", required=True, help="the folder that keeps the receipts"
            )
        _add_config_options(subparser)


def _run_follow_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a reissue, void, link, release, retry or credit job as a new billing run."""
    store = _open_run_store(spark, options.runs)
    outputs = _commit_follow_up(ClubDataset(spark, options.data), store, options)
    row_counts = ", ".join(
        f"{df.count()} {table}" for table, df in sorted(outputs.items())
    )
    print(f"Run {options.run_id} is committed with {row_counts}.")


def _commit_follow_up(
    club: ClubDataset, store: RunStore, options: argparse.Namespace
) -> dict[str, DataFrame]:
    run_id = options.run_id
    config = _build_config(options)
    journal = (
        _open_run_store(club.spark, options.journal) if "journal" in options else None
    )
    match options.job:
        case "reissue":
            refused = delivery.get_refused_invoices(journal)
            return reissue_invoices(
                store, run_id, refused, club.billing_inputs(), config
            )
        case "void":
            return {
                VOIDED_INVOICES: void_invoices(
                    store, run_id, delivery.get_refused_invoices(journal)
                )
            }
        case "link-guests":
            receipts = delivery.current_receipts(journal)
            return link_guests(
                store, run_id, receipts, club.contacts, config.contact_link_prefix
            )
        case "release":
            inputs = club.billing_inputs(club.drinks)
            return bill_confirmed_payers(
                store, run_id, inputs, club.match_reviews, config
            )
        case "retry-held":
            return retry_held_charges(store, run_id, club.billing_inputs(), config)
        case _:
            return issue_credit_notes(
                store, run_id, club.billing_inputs(club.drinks), config
            )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name in _STREAMED_TABLES:
        subparser = subparsers.add_parser(name)
        subparser.add_argument(
            "--arrivals", required=True, help="where new Parquet files appear"
        )
        subparser.add_argument(
            "--data", default=".", help="the folder of the static tables"
        )
        subparser.add_argument("--output", required=True, help="the job's own folder")
        subparser.add_argument("--files-per-batch", type=int)
        subparser.add_argument(
            "--follow", action="store_true", help="keep running after catching up"
        )
        if name == "billing":
            _add_config_options(subparser)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    table = _STREAMED_TABLES[options.job]
    stream_df = read_file_stream(
        spark, table, options.arrivals, options.files_per_batch
    )
    writer = _build_stream_writer(
        stream_df,
        ClubDataset(spark, options.data),
        RunStore(spark, options.output),
        options,
    )
    if options.follow:
        writer.start().awaitTermination()
    else:
        catch_up(writer)


def _build_stream_writer(
    rows: DataFrame, club: ClubDataset, store: RunStore, options: argparse.Namespace
) -> DataStreamWriter:
    match options.job:
        case "billing":
            inputs = club.billing_inputs(Export(DRINKS, rows, club.purchase_ledger))
            return bill_continuously(inputs, store, _build_config(options))
        case "balances":
            return totals.track_open_balances(rows, club.purchase_ledger, store)
        case "daily-totals":
            return totals.track_daily_totals(rows, club.purchase_ledger, store)
        case "tabs":
            return track_bar_tabs(rows, store)
        case "guest-fees":
            return totals.track_guest_fees(
                rows, club.booking_ledger, club.directory, store
            )
        case "contacts":
            return track_contacts(rows, club.contacts, store)
        case _:
            return track_downloads(rows, store)


def _add_read_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "table", help="such as invoices, items, rejects, balances or quarantine"
    )
    parser.add_argument("--runs", required=True, help="the output folder of any job")
    parser.add_argument("--output", help="a new Parquet table for all of the rows")


def _run_read(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show or save the committed rows of a job's output table."""
    store = _open_run_store(spark, options.runs)
    if not store.segments(options.table):
        table_names = sorted(
            {table for commit in store.commits for table in commit.schemas}
        )
        raise schemas.InputError(
            f"{options.runs} has only these tables: {', '.join(table_names)}"
        )
    reader = _READERS.get(options.table)
    _show_or_save(
        reader(store) if reader else store.read(options.table), options.output
    )


def _add_superseded_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--runs", required=True, help="the output folder of any job")


def _run_superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that no current table references and that are safe to delete."""
    for folder in _open_run_store(spark, options.runs).superseded_folders():
        print(folder)


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="see the list command"
    )
    parser.add_argument("--data", required=True, help="a folder of <table>.parquet")
    parser.add_argument("--output", help="a new Parquet table for the whole result")


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run an audit, a report or any other query over a folder of tables."""
    _show_or_save(get_all_queries()[options.name](spark, options.data), options.output)


def _open_run_store(spark: SparkSession, folder: str) -> RunStore:
    """Open a run store, requiring a commit so a mistyped path isn't treated as an empty history."""
    store = RunStore(spark, folder)
    if not store.commits:
        raise schemas.InputError(f"there is no committed run in {folder}")
    return store


def _show_or_save(rows: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        rows.write.parquet(output_path)
    else:
        rows.show(50, truncate=60)
