"""Read input tables and validate their columns before processing starts."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tallyhouse import schemas
from tallyhouse.functions.times import parse_date
from tallyhouse.runtime.files import glob_exists
from tallyhouse.sources.csv_files import read_export
from tallyhouse.sources.snapshots import read_snapshot

EXPORT_HEADERS = {
    "purchases": schemas.PURCHASE_HEADERS,
    "purchase_ledger": schemas.PURCHASE_HEADERS,
    "court_bookings": schemas.BOOKING_HEADERS,
    "booking_ledger": schemas.BOOKING_HEADERS,
    "roster": schemas.ROSTER_HEADERS,
}


def read_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read the input table ``name`` from a file or directory.

    Booking system exports may be Parquet or ``.csv`` files. Their extra columns are preserved,
    because they are part of a row's identity. All other tables may be Parquet or JSON Lines
    (``.json``) files, and are read using their declared schema.

    Raises:
        InputError: if the table is missing, or lacks a required column that Spark would otherwise
            fill with nulls.
    """
    if not glob_exists(spark, location):
        raise schemas.InputError(f"{name} not found at {location}")
    is_export = name in EXPORT_HEADERS
    schema = StructType.fromDDL(schemas.TABLE_SCHEMAS[name])
    if is_export and _has_suffix(spark, location, ".csv"):
        date_columns = [field.name for field in schema if field.dataType == DateType()]
        export_df = read_export(spark, location, EXPORT_HEADERS[name])
        return export_df.withColumns(
            {column: parse_date(F.col(column)) for column in date_columns}
        )
    if not is_export and _has_suffix(spark, location, ".json"):
        return read_snapshot(spark, name, location)
    parquet_df = spark.read.parquet(location)
    schemas.require_columns(
        parquet_df.columns, schemas.get_required_columns(schema.names), location
    )
    return parquet_df if is_export else spark.read.schema(schema).parquet(location)


def _has_suffix(spark: SparkSession, location: str, suffix: str) -> bool:
    return location.lower().endswith(suffix) or glob_exists(
        spark, f"{location}/*{suffix}"
    )


def _lazy_table_property(name: str) -> cached_property[DataFrame]:
    return cached_property(
        lambda tables: read_table(tables.spark, name, tables.location(name))
    )


class Tables:
    """Lazily loaded input tables, each stored as ``<folder>/<name>.parquet``."""

    purchases = _lazy_table_property("purchases")
    purchase_ledger = _lazy_table_property("purchase_ledger")
    court_bookings = _lazy_table_property("court_bookings")
    booking_ledger = _lazy_table_property("booking_ledger")
    roster = _lazy_table_property("roster")
    contacts = _lazy_table_property("contacts")
    contact_feed = _lazy_table_property("contact_feed")
    issued_invoices = _lazy_table_property("issued_invoices")
    export_files = _lazy_table_property("export_files")
    match_reviews = _lazy_table_property("match_reviews")
    price_list = _lazy_table_property("price_list")
    service_replies = _lazy_table_property("service_replies")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def location(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.folder}/{name}.parquet"
