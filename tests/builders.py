"""Builders for small test tables. All names, addresses and bank details are fictitious."""

import json
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import schemas

CSV_HEADER = ";".join(schemas.PURCHASE_HEADERS)


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_table(path: Path, rows: Iterable[dict | tuple], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_club_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all club tables to ``data_dir``. Tables not provided are written empty."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def names(full_name: str) -> dict:
    return dict(zip(schemas.PAYER_KEY, full_name.split(" ", 1), strict=True))


def purchase(
    payer="Anna Adler",
    at="02.11.2024 18:00",
    product="Bier",
    quantity="1",
    price="2,50",
    **others,
) -> dict:
    row = {
        "purchased_at": at,
        "product": product,
        "quantity_text": quantity,
        "price_text": price,
    }
    return names(payer) | row | {"paid_status": schemas.UNPAID, "note": None} | others


def make_booking(
    players="Anna Adler; Gast", start="18:00", end="19:00", price="8,00", **others
) -> dict:
    return {
        "booking_date": date(2024, 6, 1),
        "start_text": f"{start} Uhr",
        "end_text": f"{end} Uhr",
        "players": players,
        "duration": "60 Min",
        "price_text": price,
        "paid_status": schemas.UNPAID,
        "court": "Platz 1",
    } | others


def person(name="Anna Adler", postcode="80331", **others) -> dict:
    return names(name) | {"postcode_text": postcode} | others


def make_contact(
    contact_id, name="Anna Adler", postcode="80331", groups=("member",), **others
) -> dict:
    row = {"postcode": postcode, "group_ids": groups}
    return {"contact_id": contact_id} | names(name) | row | others


def make_invoice(invoice_id, invoice_number, day=date(2024, 3, 1), **others) -> dict:
    row = {
        "invoice_id": invoice_id,
        "invoice_number": invoice_number,
        "invoice_date": day,
    }
    return row | {"kind": schemas.REVENUE, "total": Decimal("1.00")} | others


def make_feed_record(
    record_id, contact_id, hour=0, groups=("member",), **fields
) -> tuple:
    group_urls = [f"https://books.example/groups/{group}" for group in groups]
    payload = json.dumps(
        {"firstName": "Anna", "contactDetailsGroups": group_urls} | fields
    )
    return record_id, contact_id, datetime(2024, 12, 10, hour), payload


def make_download(file_id, *lines: str, day=1, site="Nord", header=CSV_HEADER) -> tuple:
    content = "".join(f"{line}\r\n" for line in (header, *lines)).encode("latin-1")
    return file_id, site, "kaeufe.csv", datetime(2024, 7, day), content
