"""Streaming jobs that each replay a stored table until all available data is processed."""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import to_money
from tallyhouse.operators.charges import DRINKS, Export
from tallyhouse.operators.contacts import classify_contacts, upsert_contacts
from tallyhouse.operators.purchases import parse_prices
from tallyhouse.operators.statements import (
    PAYER_DAY_KEY,
    list_distinct_products,
    payer_amounts,
)
from tallyhouse.plans.drafting import INVOICES
from tallyhouse.plans.shared import shared_work
from tallyhouse.queries.common import CONFIG, ClubDataset, new_store
from tallyhouse.runtime.files import glob_names
from tallyhouse.runtime.scratch import scratch_folder
from tallyhouse.schemas import PAYER_KEY
from tallyhouse.sources.contact_feed import parse_contact_feed
from tallyhouse.streaming import billing, contacts, intake, tabs, totals
from tallyhouse.streaming.batches import catch_up
from tallyhouse.streaming.sources import (
    write_batch_files,
    replay_table,
    read_file_stream,
)


def _replay_as_stream(dataset: ClubDataset, table: str) -> DataFrame:
    return replay_table(dataset.spark, table, dataset.location(table))


def stream_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run billing on each micro-batch of purchases and return invoice totals by payer."""
    dataset = ClubDataset(spark, data_dir)
    store = new_store(spark)
    streaming_export = Export(
        DRINKS, _replay_as_stream(dataset, "purchases"), dataset.purchase_ledger
    )
    catch_up(
        billing.bill_continuously(
            dataset.billing_inputs(streaming_export), store, CONFIG
        )
    )
    return billing.summarize_billed_payers(store)


def retry_held_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming billing, retry held charges and return billed and held totals by payer.

    The first retry runs before the last micro-batch, with unchanged contacts. The second runs
    after it, with the corrections from the contact feed upserted.
    """
    dataset = ClubDataset(spark, data_dir)
    store = new_store(spark)
    landing_dir = scratch_folder(spark, "arrivals")
    # A row's index within its file is stable across scans, so the two subsets are disjoint.
    is_late = dataset.purchases.metadataColumn("_metadata")["row_index"] % 3 == 2

    def replay_and_bill(condition: Column, num_batches: int) -> None:
        write_batch_files(dataset.purchases.filter(condition), landing_dir, num_batches)
        # A byte limit would leave an extra partial batch, and every batch scans all ledger keys.
        num_files = len(glob_names(spark, f"{landing_dir}/*.parquet"))
        stream_df = read_file_stream(
            spark, "purchases", landing_dir, math.ceil(num_files / num_batches)
        )
        inputs = dataset.billing_inputs(
            Export(DRINKS, stream_df, dataset.purchase_ledger)
        )
        catch_up(billing.bill_continuously(inputs, store, CONFIG, shared))

    with shared_work(spark) as shared:
        replay_and_bill(~is_late, num_batches=2)
        billing.retry_held_charges(
            store, "unchanged", dataset.billing_inputs(), CONFIG, shared=shared
        )
        replay_and_bill(is_late, num_batches=1)
        updated_contacts_df = upsert_contacts(
            dataset.contacts, parse_contact_feed(dataset.contact_feed)
        )
        updated_inputs = replace(dataset.billing_inputs(), contacts=updated_contacts_df)
        retried_df = billing.retry_held_charges(
            store, "mended", updated_inputs, CONFIG, shared=shared
        )[INVOICES]

    billed_df = billing.summarize_billed_payers(store).join(
        retried_df.select(*PAYER_KEY, F.lit("retried").alias("outcome")),
        list(PAYER_KEY),
        "left",
    )
    held_df = payer_amounts(
        parse_prices(store.read(billing.get_held_table_name(DRINKS)))
    )
    payers_df = billed_df.join(
        held_df.toDF(*PAYER_KEY, "held_rows", "held_amount"), list(PAYER_KEY), "full"
    )
    return payers_df.select(
        *PAYER_KEY,
        F.coalesce("outcome", F.nvl2("total", F.lit("streamed"), F.lit("held"))).alias(
            "outcome"
        ),
        "contact_id",
        to_money(F.zeroifnull("total")).alias("billed_amount"),
        F.zeroifnull("row_count").alias("billed_rows"),
        to_money(F.zeroifnull("held_amount")).alias("held_amount"),
        F.zeroifnull("held_rows").alias("held_rows"),
        F.coalesce("invoice_numbers", F.array()).alias("invoice_numbers"),
    )


def stream_export_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming export files and maintain daily paid and unpaid totals by site."""
    dataset = ClubDataset(spark, data_dir)
    store = new_store(spark)
    catch_up(intake.track_downloads(_replay_as_stream(dataset, "export_files"), store))
    return intake.SITE_TOTALS.read(store)


def stream_open_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each payer's unbilled balance and the date it reached the credit limit."""
    dataset = ClubDataset(spark, data_dir)
    store = new_store(spark)
    purchases_df = _replay_as_stream(dataset, "purchases")
    catch_up(totals.track_open_balances(purchases_df, dataset.purchase_ledger, store))
    return totals.BALANCES.read(store)


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain open totals by payer and day, updating past days for late-arriving purchases."""
    dataset = ClubDataset(spark, data_dir)
    store = new_store(spark)
    purchases_df = _replay_as_stream(dataset, "purchases")
    catch_up(totals.track_daily_totals(purchases_df, dataset.purchase_ledger, store))
    daily_df = list_distinct_products(totals.DAILY_TOTALS.read(store))
    return daily_df.select(*PAYER_DAY_KEY, "row_count", "units", "amount", "products")


def stream_contact_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert contacts from the streaming contact feed and return the non-company contacts."""
    dataset = ClubDataset(spark, data_dir)
    store = new_store(spark)
    feed_df = _replay_as_stream(dataset, "contact_feed")
    catch_up(contacts.track_contacts(feed_df, dataset.contacts, store))
    return classify_contacts(contacts.CONTACTS.read(store)).select(
        "contact_id",
        *PAYER_KEY,
        "contact_group",
        "match_postcode",
        "payment_label",
        "record_id",
        "versions",
    )


def stream_guest_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each host's unbilled guest fees and billing route as bookings arrive."""
    dataset = ClubDataset(spark, data_dir)
    store = new_store(spark)
    bookings_df = _replay_as_stream(dataset, "court_bookings")
    catch_up(
        totals.track_guest_fees(
            bookings_df, dataset.booking_ledger, dataset.directory, store
        )
    )
    return totals.GUEST_FEES.read(store).select(
        *PAYER_KEY,
        "route",
        F.col("row_count").alias("booking_count"),
        F.col("amount").alias("total"),
        "first_date",
        "last_date",
    )


def stream_bar_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incoming purchases into one bar tab per payer and visit."""
    dataset = ClubDataset(spark, data_dir)
    store = new_store(spark)
    catch_up(tabs.track_bar_tabs(_replay_as_stream(dataset, "purchases"), store))
    return tabs.TABS.read(store)
