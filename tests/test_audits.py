"""Tests for audits and reports, using inputs small enough to verify by hand."""

from datetime import date, timedelta
from decimal import Decimal

from tallyhouse import schemas
from tallyhouse.audits.bookings import overlapping_bookings
from tallyhouse.audits.downloads import diff_successive_exports
from tallyhouse.audits.invoices import double_billed_items, invoice_number_gaps
from tallyhouse.audits.ledger import changed_after_billing, masked_repeat_purchases
from tallyhouse.audits.prices import price_list_deviations
from tallyhouse.operators.purchases import get_valid_purchases
from tallyhouse.queries import audits, reports
from tallyhouse.sources.downloads import parse_downloads, get_purchase_records
from tests.builders import (
    make_booking,
    make_contact,
    make_download,
    make_df,
    make_invoice,
    person,
    purchase,
    write_club_tables,
)
from tests.compare import assert_same_rows


def make_drinks_item(day: str, amount: str) -> dict:
    charge = {"quantity": 1, "unit_price": Decimal(amount), "billing_account": "drinks"}
    return {"title": f"Getränke vom {day}"} | charge


def test_overlaps_span_midnight_and_exclude_adjacent_bookings(spark):
    next_day = {"booking_date": date(2024, 6, 2)}
    rows = [
        make_booking(start="21:00", end="22:00", price="1"),
        make_booking(start="22:00", end="01:00", price="2"),
        make_booking("Kim Neu;Gast", start="23:30", end="00:30", price="3"),
        make_booking(start="00:45", end="02:00", price="4", **next_day),
        make_booking(start="00:50", end="00:50", price="5", **next_day),
        make_booking(start="22:00", end="23:00", price="6", court="Platz 2"),
        *[make_booking(start="10:00", end="11:00", price="7")] * 3,
    ]
    overlaps = overlapping_bookings(make_df(spark, rows, schemas.BOOKINGS_SCHEMA))
    assert_same_rows(
        overlaps.select("price", "overlap_count", "same_payer_count"),
        [(2, 2, 1), (3, 1, 0), (4, 1, 1), *[(7, 2, 2)] * 3],
    )


def test_detects_invoice_number_gaps_of_any_size(spark):
    sequences = [3, 4, "004-S", 2**20 - 1, 2**20, 2**40 + 1, 10**18 - 1, 10**18]
    numbers = ["2023-1", "2023-2", *(f"2024-{sequence}" for sequence in sequences)]
    rows = [
        make_invoice(invoice_id, number) for invoice_id, number in enumerate(numbers)
    ]
    invoices = make_df(spark, rows, schemas.ISSUED_INVOICES_SCHEMA)
    assert_same_rows(
        invoice_number_gaps(invoices).select("gap_from", "gap_to"),
        [(1, 2), (5, 2**20 - 2), (2**20 + 1, 2**40), (2**40 + 2, 10**18 - 2)],
    )


def test_double_billing_audit_deduplicates_items_per_invoice(spark):
    item = make_drinks_item("01.05.2024", "4.00")
    invoices = [
        make_invoice(1, "a", None, contact_id=7, invoice_items=[item]),
        make_invoice(2, "b", contact_id=7, invoice_items=[item, item]),
        make_invoice(3, "c", contact_id=7, invoice_items=[item], kind="credit"),
        make_invoice(4, "d", contact_id=8, invoice_items=[item, item]),
    ]
    (duplicate,) = double_billed_items(
        make_df(spark, invoices, schemas.ISSUED_INVOICES_SCHEMA)
    ).collect()
    assert (
        duplicate.first_invoice_id,
        duplicate.last_invoice_id,
        duplicate.excess,
    ) == (2, 1, 4)


def test_price_deviations_use_price_as_of_purchase_date(spark):
    prices = [
        ("Bier", date(2024, month, 1), Decimal(price))
        for month, price in ((2, 2), (3, 3))
    ]
    prices.append(("Bier", date(2024, 3, 1), Decimal(1)))
    days = ["31.1.2024", "29.2.2024", "1.3.2024"]
    rows = [purchase(at=f"{day} 18:00", quantity="2", price="4") for day in days]
    deviations = price_list_deviations(
        get_valid_purchases(make_df(spark, rows, schemas.PURCHASES_SCHEMA)),
        make_df(spark, prices, schemas.PRICE_LIST_SCHEMA),
    )
    assert_same_rows(
        deviations.select("finding", "difference"), [("unlisted", None), ("below", -2)]
    )


def test_detects_edited_deleted_and_masked_purchases(spark):
    ledger = [purchase(product=product) for product in ("Bier", "Tee", "Spezi", "Saft")]
    export = [
        purchase(product="Bier", price="3,00"),
        purchase(product="Spezi", paid_status=schemas.PAID),
        *(
            purchase(product="Saft", quantity=quantity_text)
            for quantity_text in ("1", "1", "1.0")
        ),
    ]
    tables = [
        make_df(spark, rows, schemas.PURCHASES_SCHEMA) for rows in (export, ledger)
    ]
    assert_same_rows(
        changed_after_billing(*tables).select("product", "change", "new_price"),
        [("Bier", "edited", 3), ("Tee", "deleted", None)],
    )
    masked = masked_repeat_purchases(*tables).select(
        "product", "export_copies", "masked_amount"
    )
    assert_same_rows(masked, [("Saft", 3, 5)])


def test_export_diff_uses_previous_non_empty_download(spark):
    def make_csv_line(product, status=schemas.UNPAID):
        return f"Anna;Adler;01.07.2024 18:00;{product};1;2,50;{status};"

    files = [
        make_download(
            3, make_csv_line("Bier"), make_csv_line("Tee"), make_csv_line("Saft"), day=1
        ),
        make_download(2, day=2),
        make_download(
            1,
            make_csv_line("Bier", schemas.PAID),
            make_csv_line("Saft"),
            make_csv_line("Spezi"),
            make_csv_line("Spezi"),
            day=3,
        ),
    ]
    parsed = parse_downloads(make_df(spark, files, schemas.EXPORT_FILES_SCHEMA))
    diff = diff_successive_exports(get_purchase_records(parsed))
    assert_same_rows(diff, [(1, "Nord", 3, 1, 1, 2, 1)])


def test_distinguishes_missing_ledger_write_from_late_purchase(spark, tmp_path):
    ledger_row = purchase(at="01.05.2024 18:00")
    items = [make_drinks_item(day, "2.50") for day in ("01.05.2024", "02.05.2024")]
    data_dir = write_club_tables(
        tmp_path,
        purchases=[
            ledger_row,
            purchase(at="01.05.2024 20:00"),
            purchase(at="02.05.2024 18:00"),
        ],
        purchase_ledger=[ledger_row],
        roster=[person()],
        contacts=[make_contact(7)],
        issued_invoices=[make_invoice(1, "2024-1", contact_id=7, invoice_items=items)],
    )
    missing_date = date(2024, 5, 2)
    assert_same_rows(
        audits.invoiced_but_still_open(spark, data_dir).select("purchase_date"),
        [(missing_date,)],
    )
    assert_same_rows(
        audits.reconcile_ledger_to_invoices(spark, data_dir).select(
            "service_date", "finding"
        ),
        [(missing_date, "not_in_ledger")],
    )


def test_aging_bucket_bounds_are_inclusive(spark, tmp_path):
    ages = [-5, 30, 31, 90, 91, 365, 366]
    days = [date(2024, 12, 6) - timedelta(age) for age in ages]
    rows = [
        purchase(at=f"{day:%d.%m.%Y} 18:00", price=str(2**n))
        for n, day in enumerate(days)
    ]
    assert_same_rows(
        reports.open_charge_aging(spark, write_club_tables(tmp_path, purchases=rows)),
        [("Anna", "Adler", "unmatched", 1 + 2, 4 + 8, 16 + 32, 64, 366)],
    )
