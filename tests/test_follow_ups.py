"""Tests for post-billing runs: reissues, guest linking, confirmed payers and credit notes."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse import RunStore
from tallyhouse.operators.charges import DRINKS, Export
from tallyhouse.plans.billing import bill
from tallyhouse.plans.confirmed import bill_confirmed_payers
from tallyhouse.plans.credits import issue_credit_notes
from tallyhouse.plans.delivery import (
    DeliveryPolicy,
    deliver_outbox,
    get_refused_invoices,
)
from tallyhouse.plans.ledger import compact_ledger
from tallyhouse.plans.linking import link_guests
from tallyhouse.plans.outbox import current_invoices
from tallyhouse.plans.reissue import reissue_invoices, void_invoices
from tallyhouse.queries.common import CONFIG, ClubDataset
from tallyhouse.schemas import (
    ISSUED_INVOICES_SCHEMA,
    SERVICE_REPLIES_SCHEMA,
    InputError,
)
from tallyhouse.sources.gateways import Document, DropFolderGateway
from tallyhouse.sources.replies import RecordedReplies
from tests.builders import (
    make_booking,
    make_contact,
    make_df,
    make_invoice,
    person,
    purchase,
    write_club_tables,
)
from tests.compare import assert_same_rows

POLICY = DeliveryPolicy(requests_per_second=1_000, lanes=1)


@pytest.fixture
def club_with(spark, tmp_path):
    member_tables = {
        "roster": [person(), person("Ben Berg"), person("Kim Neu")],
        "contacts": [make_contact(1), make_contact(2, "Ben Berg")],
    }
    return lambda **tables: ClubDataset(
        spark, write_club_tables(tmp_path / "club", **member_tables | tables)
    )


@pytest.fixture
def journal(spark, tmp_path) -> RunStore:
    return RunStore(spark, str(tmp_path / "journal"))


def test_invoice_with_conflicting_number_is_reissued(
    club_with, store, journal, tmp_path
):
    club = club_with(
        purchases=[purchase(), purchase("Ben Berg")] * 2,
        court_bookings=[make_booking()],
    )
    inputs = club.billing_inputs(club.drinks, club.fees)
    gateway = DropFolderGateway(str(tmp_path))
    gateway.send(Document("invoice", "2024-1", None, "{}"))
    bill(store, "first", inputs, CONFIG)
    deliver_outbox(store, journal, gateway, POLICY)
    for run_id in ("reissue", "reissue", "once more"):
        reissue_invoices(store, run_id, get_refused_invoices(journal), inputs, CONFIG)
    (tmp_path / "invoice-2024-1.json").unlink()
    receipts_df = deliver_outbox(
        store, journal, gateway, replace(POLICY, retry_refused=True)
    )
    assert bill(store, "next", inputs, CONFIG)["invoices"].isEmpty()

    invoices_df = (
        current_invoices(store).withColumnRenamed("invoice_number", "key").drop("kind")
    )
    columns = ("key", "total", "status", "is_voided", "replaces")
    assert_same_rows(
        invoices_df.join(receipts_df, "key").select(*columns),
        [
            ("2024-1", 13, "refused", True, None),
            ("2024-2", 5, "delivered", False, None),
            ("2024-3", 13, "delivered", False, "2024-1"),
        ],
    )


def test_voiding_reopens_charges_unless_already_compacted(spark, club_with, store):
    def void_invoice(number):
        to_void_df = make_df(
            spark, [(number, "wrong")], "invoice_number string, reason string"
        )
        void_invoices(store, f"void {number}", to_void_df)

    club = club_with(purchases=[purchase(), purchase("Ben Berg")])
    bill(store, "first", club.billing_inputs(club.drinks), CONFIG)
    void_invoice("2024-2")
    compact_ledger(store, "compaction")
    rebilled_df = bill(store, "second", club.billing_inputs(club.drinks), CONFIG)[
        "invoices"
    ]
    assert_same_rows(
        rebilled_df.select("invoice_number", "last_name"), [("2024-3", "Berg")]
    )
    with pytest.raises(InputError, match="2024-1 is older than the compaction"):
        void_invoice("2024-1")


def test_run_fails_when_previous_run_is_missing_columns(club_with, store):
    club = club_with(purchases=[purchase(note="two glasses")])
    export_without_notes = Export(
        DRINKS, club.purchases.drop("note"), club.purchase_ledger
    )
    bill(store, "first", club.billing_inputs(export_without_notes), CONFIG)
    with pytest.raises(InputError, match="run first lacks required columns: note"):
        bill(store, "second", club.billing_inputs(club.drinks), CONFIG)
    with pytest.raises(InputError, match="run first lacks required columns: note"):
        compact_ledger(store, "compaction", club.purchase_ledger)
    assert len(store.commits) == 1


def test_pending_guest_is_retried_and_then_linked(spark, club_with, store, journal):
    club = club_with(purchases=[purchase("Kim Neu")])
    bill(
        store,
        "first",
        club.billing_inputs(club.drinks),
        replace(CONFIG, onboard_guests=True),
    )
    replies = [(1, "contact", "Kim", "Neu", 429, None)]
    success_replies = [
        (2, "contact", "Kim", "Neu", 201, None),
        (3, "invoice", "Kim", "Neu", 201, None),
    ]
    for new_replies, expected_statuses in (
        ([], {"pending", "waiting"}),
        (success_replies, {"delivered"}),
    ):
        service = RecordedReplies(
            make_df(spark, replies + new_replies, SERVICE_REPLIES_SCHEMA)
        )
        receipts_df = deliver_outbox(store, journal, service, POLICY)
        assert {row.status for row in receipts_df.collect()} == expected_statuses

    contacts_df = club.contacts
    for run_id in ("linking", "again"):
        contacts_df = link_guests(store, run_id, receipts_df, contacts_df, "people/")[
            "contacts"
        ]
    assert_same_rows(
        contacts_df.select("contact_id", "last_name"), [(1, "Adler"), (2, "Neu")]
    )
    links_df = current_invoices(store).select("contact_id", "contact_link")
    assert_same_rows(links_df, [(2, "people/2")])


def test_payer_invoices_consume_unused_replies_in_order(spark):
    # The replies and names are synthetic.
    status_codes = enumerate([201, 429, 201, 422, None, 201], 1)
    replies = [
        (reply_id, "invoice", "Kim", "Neu", code, f"reply {reply_id}")
        for reply_id, code in status_codes
    ]
    replies.append((7, "invoice", "Ana", "Adler", 201, None))
    unsent = [("invoice", f"2024-{number}", "Kim", "Neu") for number in (11, 9, 10, 12)]
    unsent += [
        ("invoice", "2024-13", "Ana", "Adler"),
        ("item_page", "2024-8/2", None, None),
    ]
    schema = "kind string, key string, first_name string, last_name string"
    used_replies_df = spark.createDataFrame([(1,)], "reply_id bigint")
    service = RecordedReplies(make_df(spark, replies, SERVICE_REPLIES_SCHEMA))
    receipts_df = service.receipts(
        spark.createDataFrame(unsent, schema), used_replies_df
    )
    expected = [
        ("2024-9", "delivered", "3", None),
        ("2024-10", "refused", None, "reply 4"),
        ("2024-11", "delivered", "6", None),
        ("2024-12", "pending", None, None),
        ("2024-13", "delivered", "7", None),
        ("2024-8/2", "delivered", None, None),
    ]
    assert_same_rows(
        receipts_df.select("key", "status", "remote_id", "reason"), expected
    )


def test_bills_only_confirmed_payer_exactly_once(club_with, store):
    reviews = [("Ana", 1, False), ("Ana", 1, True), ("Ana", 1, None)]
    reviews += [("A.", 1, True), ("A.", 2, True)]
    club = club_with(
        purchases=map(purchase, ["Anna Adler", "Ana Adler", "A. Adler", "Kim Neu"]),
        match_reviews=[
            (review_id, datetime(2024, 5, 1), name, "Adler", *decision)
            for review_id, (name, *decision) in enumerate(reviews)
        ],
    )
    inputs = club.billing_inputs(club.drinks)
    for run_id in ("first", "second"):
        run = bill_confirmed_payers(store, run_id, inputs, club.match_reviews, CONFIG)
    assert_same_rows(store.read("purchase_ledger"), [purchase("Ana Adler")])
    assert_same_rows(
        store.read("invoices").select("first_name", "contact_id"), [("Ana", 1)]
    )
    outcomes_df = run["held_payers"].select("first_name", "outcome")
    assert_same_rows(outcomes_df, [("A.", "conflict"), ("Kim", "unconfirmed")])


def test_line_is_credited_once_and_third_copy_is_credited_separately(
    spark, club_with, store
):
    item = {
        "title": "02.01.2024",
        "quantity": 1,
        "unit_price": 4,
        "billing_account": "drinks",
    }
    invoices = [
        make_invoice(n, f"2024-{n}", contact_id=1, invoice_items=[item])
        for n in (1, 2, 3)
    ]
    club = club_with(
        purchases=[purchase(paid_status="Gezahlt"), purchase("Ben Berg")],
        purchase_ledger=[
            purchase(),
            purchase(),
            purchase("Ben Berg"),
            purchase("Kim Neu"),
        ],
        issued_invoices=invoices[1:],
    )
    inputs = club.billing_inputs(club.drinks)
    issue_credit_notes(store, "first", inputs, CONFIG)
    second_run = issue_credit_notes(store, "second", inputs, CONFIG)
    assert_same_rows(
        second_run["rejects"].select("last_name", "reason"), [("Neu", "unmatched")]
    )
    updated_inputs = replace(
        inputs, issued_invoices=make_df(spark, invoices, ISSUED_INVOICES_SCHEMA)
    )
    issue_credit_notes(store, "third", updated_inputs, CONFIG)
    assert_same_rows(
        store.read("items").select("invoice_number", "position", "unit_price"),
        [("2024-4", 1, 4), ("2024-4", 2, Decimal("2.50")), ("2024-5", 1, 4)],
    )
