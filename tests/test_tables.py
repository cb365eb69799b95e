import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import InputLocations, run_billing, schemas
from tallyhouse.queries.catalog import build_sql
from tallyhouse.queries.common import CONFIG
from tallyhouse.sources.csv_files import write_export
from tallyhouse.sources.tables import EXPORT_HEADERS, read_table
from tests.brute_force import read_rows
from tests.builders import make_contact, make_df, purchase
from tests.compare import assert_same_rows


def write_snapshot(path, rows, column_mapping):
    records = (
        {column_mapping.get(name, name): value for name, value in row.items()}
        for row in rows
    )
    path.write_text(
        "".join(json.dumps(record, default=str) + "\n" for record in records)
    )
    return str(path)


def run_billing_with_snapshots(spark, data_dir, output_dir, **snapshots):
    table_names = (
        "roster",
        "contacts",
        "issued_invoices",
        "purchases",
        "purchase_ledger",
    )
    locations = {name: f"{data_dir}/{name}.parquet" for name in table_names} | snapshots
    return run_billing(
        spark, InputLocations(**locations), str(output_dir), "first", CONFIG
    )


def test_json_snapshot_conforms_to_declared_schema(spark, tmp_path):
    sparse_rows = [{"postcode": "01067", "contact_id": 7, "other": True}] * 3_000
    write_snapshot(
        tmp_path / "page.json", [*sparse_rows, make_contact(8, groups=None)], {}
    )
    contacts_df = read_table(spark, "contacts", str(tmp_path))
    assert contacts_df.schema == StructType.fromDDL(schemas.CONTACTS_SCHEMA)
    assert contacts_df.select("contact_id", "postcode", "group_ids").first() == (
        7,
        "01067",
        None,
    )


def test_truncated_snapshot_raises_error(spark, tmp_path):
    # The second line is deliberately truncated.
    (tmp_path / "page.json").write_text(
        '{"invNumber": "2024-1", "date": null}\n{"invNumber": "20'
    )
    with pytest.raises(Py4JJavaError, match="Malformed"):
        read_table(spark, "issued_invoices", str(tmp_path)).collect()


def test_empty_snapshot_requires_no_fields(spark, tmp_path):
    assert read_table(
        spark, "contacts", write_snapshot(tmp_path / "page.json", [], {})
    ).isEmpty()


def test_snapshot_without_invoice_numbers_fails_run(spark, small_tables, tmp_path):
    invoices = read_rows(small_tables, "issued_invoices")
    snapshot_path = write_snapshot(
        tmp_path / "invoices.json", invoices, {"invoice_number": "nr"}
    )
    with pytest.raises(schemas.InputError, match="invNumber or invoice_number$"):
        run_billing_with_snapshots(
            spark, small_tables, tmp_path / "runs", issued_invoices=snapshot_path
        )
    assert not (tmp_path / "runs").exists()


@pytest.mark.parametrize("name", ["contacts", "issued_invoices"])
def test_snapshot_round_trips_through_json(spark, awkward_tables, tmp_path, name):
    rows = read_rows(awkward_tables, name)
    assert_same_rows(
        read_table(spark, name, write_snapshot(tmp_path / "all.json", rows, {})), rows
    )


@pytest.mark.parametrize("name", ["roster", "purchases"])
def test_export_round_trips_through_csv(spark, small_tables, tmp_path, name):
    source_df = read_table(spark, name, f"{small_tables}/{name}.parquet").replace(
        "", None
    )
    non_latin1_df = write_export(source_df, f"{tmp_path}/files", EXPORT_HEADERS[name])
    assert_same_rows(
        read_table(spark, name, f"{tmp_path}/files").union(non_latin1_df), source_df
    )


@pytest.mark.parametrize(
    ("name", "row", "is_kept"),
    [("purchases", purchase(), True), ("contacts", make_contact(1), False)],
)
def test_only_exports_preserve_extra_columns(spark, tmp_path, name, row, is_kept):
    path = str(tmp_path / name)
    make_df(spark, [row], schemas.TABLE_SCHEMAS[name]).withColumn(
        "till", F.lit(1)
    ).write.parquet(path)
    assert ("till" in read_table(spark, name, path).columns) == is_kept
