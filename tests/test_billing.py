"""End-to-end billing tests, using a club dataset small enough to verify by hand."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse import (
    Accounts,
    BillingConfig,
    InputLocations,
    RunStore,
    Wording,
    run_billing,
)
from tallyhouse.plans.billing import bill, draft_next_run, load_inputs
from tallyhouse.schemas import (
    PAID,
    PURCHASE_HEADERS,
    PURCHASES_SCHEMA,
    ROSTER_HEADERS,
    InputError,
)
from tallyhouse.sources.csv_files import write_export
from tallyhouse.storage.runs import Attempt, ConcurrentRunError
from tests.builders import (
    make_booking,
    make_contact,
    make_invoice,
    person,
    purchase,
    write_club_tables,
    write_table,
)
from tests.compare import assert_same_rows

CONFIG = BillingConfig(
    invoice_date=date(2024, 12, 6), completion_date=date(2024, 12, 6)
)

ALREADY_BILLED = purchase("Anna Adler", "01.11.2024 18:00", "Wasser", "1", "1,50")
BILLABLE_PURCHASES = [
    purchase("Anna Adler", "06.12.2024 10:00", "Spezi", "3", "6,00"),
    purchase("Anna Adler", "02.11.2024 18:00", "Bier", "2", "5,00"),
    purchase("Anna Adler", "02.11.2024 18:00", "Bier", "2", "5,00"),
    purchase("Anna Adler", "02.11.2024 19:30", "Wasser", "1", "1,50"),
    purchase("Jörg Groß", "05.11.2024 20:15", "Radler", "1", "2,50"),
    purchase("Lou Ost", "08.11.2024 17:00", "Spezi", "1", "2,00"),
]
NON_BILLABLE_PURCHASES = [
    ALREADY_BILLED,
    purchase("Anna Adler", "03.11.2024 12:00", paid_status=PAID),
    purchase("Anna Adler", "31.11.2024 12:00"),
    purchase("Kim Neu", "07.11.2024 17:00", "Wasser", "2", "3,00"),
    purchase("Sam Zwei", "09.11.2024 17:00"),
]
EXPECTED_INVOICES = [
    ("2024-631", "Adler", "debit", Decimal("17.50")),
    ("2024-632", "Groß", "account", Decimal("2.50")),
    ("2024-633", "Ost", "other", Decimal("2.00")),
]


@pytest.fixture(scope="module")
def club(spark, tmp_path_factory) -> str:
    return write_club_tables(
        tmp_path_factory.mktemp("club"),
        purchases=BILLABLE_PURCHASES + NON_BILLABLE_PURCHASES,
        purchase_ledger=[ALREADY_BILLED],
        court_bookings=[
            make_booking(),
            make_booking(),
            make_booking("Kim Neu;Anna Adler"),
            make_booking("Anna Adler"),
        ],
        roster=[
            *map(person, ["Anna Adler", "Jörg Groß", "Sam Zwei"]),
            person("Kim Neu", street="Weg 2"),
            person("Lou Ost", "01067"),
        ],
        contacts=[
            make_contact(
                1, payment_method=1, salutation="Frau", street="Weg 1", city="Ort"
            ),
            make_contact(2, "Jörg Groß", groups=["guest"], payment_method=2),
            make_contact(3, "Lou Ost", "01067", payment_method=3),
            make_contact(4, "Sam Zwei", groups=["member", "guest"]),
        ],
        issued_invoices=[
            make_invoice(1, "2024-629"),
            make_invoice(2, "2024-630-S", date(2024, 1, 1)),
            make_invoice(3, "R-9999"),
            make_invoice(4, None),
            make_invoice(5, "2023-900", date(2023, 12, 31)),
        ],
    )


@pytest.fixture
def drinks(club) -> InputLocations:
    tables = ("roster", "contacts", "issued_invoices", "purchases", "purchase_ledger")
    return InputLocations(**{name: f"{club}/{name}.parquet" for name in tables})


def summary(run):
    return run["invoices"].select(
        "invoice_number", "last_name", "payment_label", "total"
    )


def list_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*"))


def test_run_commits_invoices_items_ledger_and_rejects(spark, drinks, store):
    run = run_billing(spark, drinks, store.root, "december", CONFIG)

    assert_same_rows(summary(run), EXPECTED_INVOICES)
    invoice = run["invoices"].orderBy("invoice_number").first()
    assert invoice.receiver == "Frau Anna Adler\r\nWeg 1\r\n80331 Ort"
    assert (invoice.contact_link, invoice.account_id, invoice.kind) == (
        "contacts/1",
        1,
        "revenue",
    )
    items = (
        run["items"].filter("invoice_number = '2024-631'").orderBy("position").collect()
    )
    assert [item.title for item in items] == [
        "Getränkebuchung am 02.11.2024, Anzahl Getränke: 5 aus Listenposten: Bier, Wasser",
        "Getränkebuchung am 06.12.2024, Anzahl Getränke: 3 aus Listenposten: Spezi",
    ]
    assert [(item.unit_price, item.description) for item in items] == [
        (Decimal("11.50"), CONFIG.wording.price_list_note),
        (Decimal("6.00"), CONFIG.wording.paper_tally_note),
    ]
    assert_same_rows(run["purchase_ledger"], BILLABLE_PURCHASES)
    assert_same_rows(
        run["rejects"].select("level", "last_name", "reason", "amount"),
        [
            ("row", "Adler", "bad_date", Decimal("2.50")),
            ("payer", "Neu", "unmatched", Decimal("3.00")),
            ("payer", "Zwei", "unknown_group", Decimal("2.50")),
        ],
    )


def test_rerun_is_idempotent_and_next_run_bills_nothing(spark, drinks, store):
    run_billing(spark, drinks, store.root, "first", CONFIG)
    files_before = list_files(store.root)

    assert_same_rows(
        summary(run_billing(spark, drinks, store.root, "first", CONFIG)),
        EXPECTED_INVOICES,
    )
    assert list_files(store.root) == files_before

    second_run = run_billing(spark, drinks, store.root, "second", CONFIG)
    assert second_run["invoices"].isEmpty() and second_run["purchase_ledger"].isEmpty()
    assert second_run["rejects"].count() == 3


def test_dry_run_returns_invoices_without_writing(spark, drinks, store):
    preview = run_billing(spark, drinks, store.root, "first", CONFIG, dry_run=True)
    assert_same_rows(summary(preview), EXPECTED_INVOICES)
    assert not Path(store.root).exists()


@pytest.mark.parametrize(
    "written", [["invoices"], ["invoices", "items", "purchase_ledger"]]
)
def test_uncommitted_attempt_does_not_affect_retry(spark, drinks, store, written):
    draft = draft_next_run(store, load_inputs(spark, drinks), CONFIG)
    uncommitted_attempt = Attempt(store, "first")
    uncommitted_attempt.append({table: draft[table] for table in written})
    uncommitted_attempt.flush()

    run_billing(spark, drinks, store.root, "first", CONFIG)
    reopened_store = RunStore(spark, store.root)
    assert_same_rows(
        summary({"invoices": reopened_store.read("invoices")}), EXPECTED_INVOICES
    )
    assert_same_rows(reopened_store.read("purchase_ledger"), BILLABLE_PURCHASES)


def test_only_one_concurrent_run_commits(spark, drinks, store):
    run_billing(spark, drinks, store.root, "quick", CONFIG)
    with pytest.raises(ConcurrentRunError):
        bill(store, "slow", load_inputs(spark, drinks), CONFIG)
    assert RunStore(spark, store.root).read("invoices").count() == len(
        EXPECTED_INVOICES
    )


def test_invoice_numbers_continue_across_runs_and_reset_each_year(spark, drinks, store):
    configs = {
        "2024-631 2024-632": replace(CONFIG, bill_through=date(2024, 11, 5)),
        "2024-633": replace(CONFIG, bill_through=date(2024, 11, 30)),
        "2025-1": replace(CONFIG, invoice_date=date(2025, 1, 1)),
    }
    for expected_numbers, config in configs.items():
        invoices = run_billing(spark, drinks, store.root, expected_numbers, config)[
            "invoices"
        ]
        assert (
            sorted(row.invoice_number for row in invoices.collect())
            == expected_numbers.split()
        )


def test_custom_ledger_keys_prevent_rebilling_corrected_row(
    spark, drinks, store, tmp_path
):
    corrected_rows = [ALREADY_BILLED | {"price_text": "1,80"}]
    export_path = write_table(
        tmp_path / "corrected.parquet", corrected_rows, PURCHASES_SCHEMA
    )
    config = replace(CONFIG, ledger_keys={"purchases": ["last_name", "purchased_at"]})
    run = run_billing(
        spark, replace(drinks, purchases=export_path), store.root, "first", config
    )
    assert run["invoices"].isEmpty()


def test_csv_and_parquet_inputs_produce_same_invoices(spark, drinks, store, tmp_path):
    headers = {
        "purchases": PURCHASE_HEADERS,
        "purchase_ledger": PURCHASE_HEADERS,
        "roster": ROSTER_HEADERS,
    }
    csv_paths = {table: str(tmp_path / table) for table in headers}
    for table, path in csv_paths.items():
        write_export(spark.read.parquet(getattr(drinks, table)), path, headers[table])
    run = run_billing(spark, replace(drinks, **csv_paths), store.root, "first", CONFIG)
    assert_same_rows(summary(run), EXPECTED_INVOICES)


def test_drinks_and_fees_share_invoice_with_separate_accounts(
    spark, club, drinks, store
):
    fee_paths = {
        name: f"{club}/{name}.parquet" for name in ("court_bookings", "booking_ledger")
    }
    config = replace(
        CONFIG,
        accounts=Accounts(None, "bar", "courts"),
        wording=Wording(fee_title="{label}"),
    )
    run = run_billing(spark, replace(drinks, **fee_paths), store.root, "first", config)

    invoice = run["invoices"].orderBy("invoice_number").first()
    assert (invoice.total, invoice.item_count, invoice.account_id) == (
        Decimal("33.50"),
        4,
        None,
    )
    items = (
        run["items"].filter("invoice_number = '2024-631'").orderBy("position").collect()
    )
    assert [item.position for item in items] == [1, 2, 3, 4]
    assert [item.billing_account for item in items] == [
        "bar",
        "bar",
        "courts",
        "courts",
    ]
    assert items[-1].title == "01.06.2024 18:00:00"
    assert_same_rows(run["booking_ledger"], [make_booking(), make_booking()])
    assert_same_rows(
        run["rejects"].filter("source = 'fees'").select("players", "reason", "amount"),
        [("Anna Adler", "bad_players", 8), (None, "unmatched", 8)],
    )
    second_run = run_billing(
        spark, replace(drinks, **fee_paths), store.root, "second", config
    )
    assert second_run["invoices"].isEmpty()


def test_new_guest_is_created_once_with_stable_contact_key(
    spark, drinks, store, tmp_path
):
    config = replace(CONFIG, onboard_guests=True)
    first_run = run_billing(spark, drinks, store.root, "first", config)
    (guest,) = first_run["guest_contacts"].collect()
    first_invoice = first_run["invoices"].filter("last_name = 'Neu'").first()
    assert (first_invoice.invoice_number, first_invoice.contact_id) == (
        "2024-633",
        None,
    )
    assert (first_invoice.contact_key, first_invoice.payment_label) == (
        guest.contact_key,
        "account",
    )
    assert first_invoice.receiver == "Frau Kim Neu\r\nWeg 2\r\n80331 "

    export_path = write_table(
        tmp_path / "later.parquet", [purchase("Kim Neu")], PURCHASES_SCHEMA
    )
    second_run = run_billing(
        spark, replace(drinks, purchases=export_path), store.root, "second", config
    )
    assert second_run["guest_contacts"].isEmpty()
    (second_invoice,) = second_run["invoices"].collect()
    assert (second_invoice.invoice_number, second_invoice.contact_key) == (
        "2024-635",
        guest.contact_key,
    )


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("purchases", "price_text"),
        ("purchase_ledger", "note"),
        ("roster", "postcode_text"),
        ("contacts", "group_ids"),
        ("issued_invoices", "invoice_number"),
    ],
)
def test_missing_column_fails_before_writing(
    spark, drinks, store, tmp_path, table, column
):
    incomplete_path = str(tmp_path / "incomplete")
    spark.read.parquet(getattr(drinks, table)).drop(column).write.parquet(
        incomplete_path
    )
    with pytest.raises(InputError, match=column):
        run_billing(
            spark,
            replace(drinks, **{table: incomplete_path}),
            store.root,
            "first",
            CONFIG,
        )
    assert not Path(store.root).exists()


def test_export_without_ledger_raises(spark, drinks, store):
    with pytest.raises(InputError, match="purchase_ledger"):
        run_billing(
            spark, replace(drinks, purchase_ledger=None), store.root, "first", CONFIG
        )
