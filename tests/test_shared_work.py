"""Runs that share work read their inputs once and commit the same results as independent runs."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse import RunStore
from tallyhouse.plans.billing import bill
from tallyhouse.plans.reissue import void_invoices
from tallyhouse.plans.shared import shared_work
from tallyhouse.queries import billing, streams
from tallyhouse.queries.common import CONFIG, ClubDataset
from tallyhouse.sources import tables
from tallyhouse.streaming.batches import catch_up
from tallyhouse.streaming.billing import bill_continuously
from tallyhouse.streaming.sources import replay_table
from tests.builders import (
    make_contact,
    make_feed_record,
    make_df,
    make_invoice,
    person,
    purchase,
    write_club_tables,
)
from tests.compare import assert_same_rows

# All people and purchases, including the malformed records, are synthetic test data.
TABLES = {
    "purchases": [
        purchase(at="01.07.2024 18:00", quantity="2"),
        *[purchase(at="02.08.2024 18:00", quantity="02.0")] * 2,
        purchase(at="02.10.2024 18:00", note=""),
        purchase(at="02.11.2024 18:00"),
        purchase("Lou Ost", "03.10.2024 18:00"),
        *[purchase("Kim Neu", "04.08.2024 18:00")] * 2,
        purchase(at="31.11.2024 18:00"),
        purchase(at=None),
        purchase(at="02.08.2024 18:00", price="frei"),
        purchase(first_name=None, last_name=None),
    ],
    "purchase_ledger": [purchase(at="01.07.2024 18:00", quantity="2.0")] * 2,
    "roster": [
        person(),
        person(),
        person("Lou Ost"),
        person("Kim Neu"),
        person(postcode=None),
    ],
    "contacts": [make_contact(1), make_contact(2, "Lou Ost")],
    "issued_invoices": [make_invoice(1, "2024-7"), make_invoice(2, None)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_club_tables(tmp_path_factory.mktemp("club"), **TABLES)


@pytest.fixture
def passes(spark, monkeypatch):
    """Return a function that reports how many times the test's jobs scanned each named table."""
    original_read_table = tables.read_table
    accumulators = {}

    def counting_read_table(session, name, location):
        rows_read = accumulators.setdefault(name, session.sparkContext.accumulator(0))

        @F.udf("boolean")
        def count_row(_):
            rows_read.add(1)
            return True

        df = original_read_table(session, name, location)
        return df.filter(count_row.asNondeterministic()(df.columns[0]))

    monkeypatch.setattr(tables, "read_table", counting_read_table)
    return lambda *names: [
        accumulators[name].value / len(TABLES[name]) for name in names
    ]


def test_successive_runs_read_shared_inputs_once(spark, folder, passes):
    invoices_df = billing.bill_successive_runs(spark, folder)
    assert_same_rows(
        invoices_df.select("invoice_number", "contact_id", "row_count"),
        [("2024-8", 1, 2), ("2024-9", 1, 1), ("2024-10", 2, 1), ("2025-1", 1, 1)],
    )
    assert passes("purchases", "purchase_ledger", "roster", "contacts") == [1, 1, 1, 1]


def test_recovery_reads_inputs_once_and_runs_every_attempt(
    spark, folder, store, passes, monkeypatch
):
    monkeypatch.setattr(billing, "new_store", lambda _: store)
    assert_same_rows(
        billing.resume_billing_run(spark, folder).select(
            "invoice_number", "ledger_rows"
        ),
        [("2024-8", 4), ("2024-9", 1)],
    )
    assert passes(*TABLES) == [1] * len(TABLES)
    assert len(list(Path(store.root).glob("attempts/*/invoices"))) == 3
    reopened_store = RunStore(spark, store.root)
    assert [commit.run_id for commit in reopened_store.commits] == [
        "interrupted",
        "follow-up",
    ]
    restart_tables, follow_up_tables = map(
        reopened_store.tables_of, reopened_store.commits
    )
    assert (
        follow_up_tables["invoices"].isEmpty()
        and follow_up_tables["rejects"].count() == 5
    )
    assert_same_rows(follow_up_tables["rejects"], restart_tables["rejects"])


def test_restarts_and_retries_reread_only_changed_inputs(spark, tmp_path, passes):
    feed = [make_feed_record(1, 3, firstName="Kim", familyName="Neu", zip="80331")]
    payers_df = streams.retry_held_purchases(
        spark, write_club_tables(tmp_path, contact_feed=feed, **TABLES)
    )
    assert_same_rows(
        payers_df.select("contact_id", "outcome", "billed_rows", "held_rows"),
        [(1, "streamed", 4, 0), (2, "streamed", 1, 0), (3, "retried", 2, 0)],
    )
    assert passes("purchase_ledger", "issued_invoices", "roster", "contacts") == [
        1,
        1,
        2,
        2,
    ]


def test_stream_sees_batch_invoices_committed_since_last_setup(spark, folder, store):
    club = ClubDataset(spark, folder)
    stream_df = replay_table(spark, "purchases", club.location("purchases"), batches=1)
    stream_inputs = club.billing_inputs(replace(club.drinks, rows=stream_df))
    with shared_work(spark) as shared:
        bill_continuously(stream_inputs, store, CONFIG, shared)
        batch_tables = bill(
            store, "by hand", club.billing_inputs(club.drinks), CONFIG, shared
        )
        catch_up(bill_continuously(stream_inputs, store, CONFIG, shared))
    assert len(store.commits) > 1
    assert_same_rows(store.read("invoices"), batch_tables["invoices"])


def test_shared_work_reflects_voided_invoices_and_changed_contacts_and_keys(
    spark, folder, tmp_path
):
    club = ClubDataset(spark, folder)
    inputs = club.billing_inputs(club.drinks)
    single_contact_inputs = replace(
        inputs, contacts=club.contacts.filter("contact_id = 1")
    )
    custom_key_config = replace(
        CONFIG, ledger_keys={"purchases": ["last_name", "purchased_at"]}
    )
    refused_df = make_df(
        spark, [("2024-9", "refused")], "invoice_number string, reason string"
    )

    def run_billing_sequence(store_name, shared):
        store = RunStore(spark, str(tmp_path / store_name))
        bill(
            store,
            "first",
            inputs,
            replace(CONFIG, bill_through=date(2024, 10, 31)),
            shared,
        )
        void_invoices(store, "voiding", refused_df)
        bill(store, "second", single_contact_inputs, custom_key_config, shared)
        assert (
            bill(store, "third", inputs, CONFIG, shared)["invoices"].first().last_name
            == "Ost"
        )
        return store

    with shared_work(spark) as shared:
        shared_work_store = run_billing_sequence("together", shared)
    baseline_store = run_billing_sequence("alone", None)
    for table in ("invoices", "items", "rejects", "purchase_ledger"):
        assert_same_rows(shared_work_store.read(table), baseline_store.read(table))


@pytest.mark.parametrize(
    "query", [billing.bill_successive_runs, billing.resume_billing_run]
)
def test_runs_on_empty_tables_issue_no_invoices(spark, tmp_path, query):
    assert query(spark, write_club_tables(tmp_path)).isEmpty()
