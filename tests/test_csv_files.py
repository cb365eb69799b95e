"""Tests for reading and writing the export CSV dialect, using synthetic edge-case values."""

from datetime import date
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallyhouse.plans.ledger import export_ledger
from tallyhouse.schemas import PURCHASE_HEADERS, PURCHASES_SCHEMA, InputError
from tallyhouse.sources.csv_files import read_export
from tallyhouse.sources.tables import read_table
from tests.builders import CSV_HEADER, make_booking, make_df, purchase
from tests.compare import assert_same_rows

SPECIAL_CHARACTERS = ' ;"\\\r\n\t#\0äÿ'
EDGE_CASE_TEXTS = [
    *(
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(SPECIAL_CHARACTERS, repeat=length)
    ),
    *("NA", "null", "2.0", "007", "ï»¿", "x" * 100_000, "".join(map(chr, range(256)))),
]


def write_file(
    tmp_path, *lines: str, name: str = "export.csv", line_end: str = "\r\n"
) -> str:
    (tmp_path / name).write_bytes(
        "".join(line + line_end for line in lines).encode("latin-1")
    )
    return str(tmp_path / name)


def test_ledger_export_round_trips_latin_1_values(spark, tmp_path):
    rows = [(text, None, "a", text, None, None, "b", text) for text in EDGE_CASE_TEXTS]
    rows += [(None,) * 8, tuple(PURCHASE_HEADERS)] * 2
    exported, quarantined = export_ledger(
        make_df(spark, rows, PURCHASES_SCHEMA), str(tmp_path)
    )

    assert_same_rows(exported, rows)
    assert quarantined.isEmpty()
    for path in (tmp_path / "csv").glob("*.csv"):
        assert path.read_bytes().splitlines()[0] == CSV_HEADER.encode("latin-1")


def test_non_latin_1_rows_are_quarantined_unchanged(spark, tmp_path):
    unencodable_rows = [purchase(note="2 €", product=""), purchase(note="🎾")]
    ledger = make_df(spark, [*unencodable_rows, purchase(note="")], PURCHASES_SCHEMA)
    exported, quarantined = export_ledger(ledger, str(tmp_path))
    assert_same_rows(exported, [purchase(note=None)])
    assert_same_rows(quarantined, unencodable_rows)


def test_maps_columns_by_header_and_preserves_extra_columns(spark, tmp_path):
    path = write_file(
        tmp_path,
        "Nr.;Gezahlt;Preis;Anzahl;Getränk;Kaufdatum;Nachname;Vorname",
        '007;Gezahlt;2,50;1;"Tee;\r\n""Kanne""";;Groß; Jörg',
    )
    assert read_export(spark, path, PURCHASE_HEADERS).first().asDict() == {
        "first_name": " Jörg",
        "last_name": "Groß",
        "purchased_at": None,
        "product": 'Tee;\r\n"Kanne"',
        "quantity_text": "1",
        "price_text": "2,50",
        "paid_status": "Gezahlt",
        "Nr.": "007",
    }


@pytest.mark.parametrize("last_header", ["Notiz", '"Notiz"'])
def test_strips_line_endings_and_skips_empty_lines(spark, tmp_path, last_header):
    notes = {"a": "a", "": None, '""': None, '"b\r\nc"': "b\r\nc", " ": " "}
    header = CSV_HEADER.replace("Notiz", last_header)
    path = write_file(tmp_path, header, "", *(";" * 7 + note for note in notes), "")
    df = read_export(spark, path, PURCHASE_HEADERS)
    assert [row.note for row in df.collect()] == list(notes.values())
    assert df.count() == len(df.select("product").collect()) == len(notes)


def test_reads_mixed_line_endings(spark, tmp_path):
    notes = {"": None, "a": "a", '"b\r\nc"': "b\r\nc", '"d\r"': "d\r", '"e\n"': "e\n"}
    lines = [";" * 7 + note + suffix for note in notes for suffix in ("", "\r")]
    write_file(tmp_path, CSV_HEADER, "\r", *lines, name="one.csv", line_end="\n")
    write_file(tmp_path, CSV_HEADER + "\r", "", *lines, name="other.csv", line_end="\n")
    df = read_export(spark, str(tmp_path), PURCHASE_HEADERS)
    assert_same_rows(df.select("note"), [(note,) for note in notes.values()] * 4)


def test_parses_booking_dates(spark, tmp_path):
    other_fields = (
        '18:00 Uhr;19:00 Uhr;"Anna Adler; Gast";60 Min;8,00;Nicht gezahlt;Platz 1'
    )
    header = "Datum;Von;Bis;Spieler;Dauer;Preis;Gezahlt;Platz"
    path = write_file(
        tmp_path, header, f"1.6.2024;{other_fields}", f"31.6.2024;{other_fields}"
    )
    assert_same_rows(
        read_table(spark, "court_bookings", path),
        [make_booking(booking_date=date(2024, 6, 1)), make_booking(booking_date=None)],
    )


def test_error_lists_missing_headers(spark, tmp_path):
    path = write_file(tmp_path, "Vorname;Nachname;Kaufdatum;Anzahl;Gezahlt")
    with pytest.raises(InputError, match="Getränk, Preis"):
        read_export(spark, path, PURCHASE_HEADERS)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_record_with_wrong_field_count_raises(spark, tmp_path, line_end):
    malformed_record = "Anna;Adler;1.1.2024 1:00;Tee; Kanne;1;2;Gezahlt;"
    path = write_file(tmp_path, CSV_HEADER, malformed_record, line_end=line_end)
    with pytest.raises(
        (Py4JJavaError, PySparkException), match="Malformed .*Tee; Kanne"
    ):
        read_export(spark, path, PURCHASE_HEADERS).collect()


def test_header_mismatch_across_files_raises(spark, tmp_path):
    write_file(tmp_path, CSV_HEADER, "a;" * 7, name="one.csv")
    write_file(
        tmp_path, ";".join(reversed(PURCHASE_HEADERS)), "a;" * 7, name="other.csv"
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_export(spark, str(tmp_path), PURCHASE_HEADERS).collect()
