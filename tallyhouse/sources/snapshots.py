"""Read JSON Lines snapshots that use the library's or the accounting service's field names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse import schemas

# Per-table mapping from column names to the service's field names.
SERVICE_FIELD_NAMES = {
    "contacts": {
        "contact_id": "id",
        "first_name": "firstName",
        "last_name": "familyName",
        "postcode": "zip",
        "email": "primaryEmail",
        "payment_method": "methodOfPayment",
        "group_ids": "contactDetailsGroups",
    },
    "issued_invoices": {
        "invoice_id": "id",
        "invoice_number": "invNumber",
        "invoice_date": "date",
    },
}
# Without these fields, billing would match no contacts or reuse invoice numbers. Tables not listed
# here require every column.
_REQUIRED_FIELDS = {
    "contacts": ("contact_id", "first_name", "last_name", "postcode", "group_ids"),
    "issued_invoices": ("invoice_number", "invoice_date"),
}


def group_ids(group_urls: Column) -> Column:
    """Extract the ID from the last path segment of each contact group URL."""
    return F.transform(group_urls, lambda url: F.substring_index(url, "/", -1))


def read_snapshot(spark: SparkSession, table_name: str, location: str) -> DataFrame:
    """Read a snapshot of ``table_name`` using its declared schema. Unknown fields are ignored.

    Fields missing from a record are null. A malformed record fails the read.

    Raises:
        InputError: if the snapshot is non-empty and a required field is missing from every record.
    """
    schema = StructType.fromDDL(schemas.TABLE_SCHEMAS[table_name])
    aliases = SERVICE_FIELD_NAMES.get(table_name, {})
    required_columns = _REQUIRED_FIELDS.get(table_name, schema.names)
    _require_fields(
        spark,
        location,
        [{column, aliases.get(column, column)} for column in required_columns],
    )

    def resolve_column(column: str) -> Column:
        service_column = F.col(aliases.get(column, column))
        return F.coalesce(
            column,
            group_ids(service_column) if column == "group_ids" else service_column,
        )

    alias_fields = [
        StructField(alias, schema[column].dataType) for column, alias in aliases.items()
    ]
    records_df = spark.read.schema(StructType([*schema, *alias_fields])).json(
        location, mode="FAILFAST"
    )
    return records_df.select(
        *(resolve_column(column).alias(column) for column in schema.names)
    )


def _require_fields(spark: SparkSession, location: str, fields: list[set[str]]) -> None:
    """Check that each field occurs under one of its aliases, stopping once all are found."""
    json_keys_df = (
        spark.read.text(location)
        .select(F.json_object_keys("value").alias("names"))
        .dropna()
    )
    row = json_keys_df.first()
    if row is None:
        return
    while row and (
        fields := [names for names in fields if names.isdisjoint(row.names)]
    ):
        missing_names = F.lit(sorted(set().union(*fields)))
        row = json_keys_df.filter(F.arrays_overlap("names", missing_names)).first()
    schemas.require_columns(
        [], [" or ".join(sorted(names)) for names in fields], location
    )
