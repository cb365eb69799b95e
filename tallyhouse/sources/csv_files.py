"""Read and write the booking system's CSV dialect: Latin-1, semicolons, doubled quotes, header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.text import exact_column, empty_to_null
from tallyhouse.runtime.scratch import checkpoint
from tallyhouse.schemas import get_required_headers, require_columns

ENCODING = "ISO-8859-1"
_CSV_OPTIONS = {
    "encoding": ENCODING,
    "header": True,
    "sep": ";",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_RAGGED = "_ragged_record"
_PLACE = "_place"
_QUOTED = "_quoted_value"

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
_ROWS_PER_FILE = 1_000_000


def read_export(
    spark: SparkSession, location: str, header_mapping: dict[str, str]
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, with all columns as strings.

    Columns are matched by header name, in any order, and renamed using ``header_mapping``. Extra
    columns keep their names. Empty fields become null, and each record may end in LF or CRLF. A
    record with the wrong field count fails the read, because guessing could bill the wrong amount.
    Use :mod:`tallyhouse.sources.downloads` for files that may be malformed.

    Raises:
        InputError: if a required header is missing.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, ignoreTrailingWhiteSpace=True
    )
    header_schema = reader.csv(location).schema
    require_columns(header_schema.names, get_required_headers(header_mapping), location)
    records_df = _read_records(spark, location, header_schema)
    known_headers = [
        header for header in header_mapping if header in records_df.columns
    ]
    extra_headers = [
        header for header in records_df.columns if header not in header_mapping
    ]
    return records_df.select(
        *(
            exact_column(header).alias(header_mapping.get(header, header))
            for header in known_headers + extra_headers
        )
    )


def _read_records(
    spark: SparkSession, location: str, header_schema: StructType
) -> DataFrame:
    """Read records using ``header_schema``, preserving each value exactly as it is in the file.

    With CRLF as the line separator, Spark also normalizes line breaks inside quoted values. To
    avoid this, the separator is always LF and a trailing CR is stripped from the last column. A
    first pass, which trims unquoted values, finds the few quoted values whose trailing CR is data.
    """
    *leading_columns, last_column = columns = [
        exact_column(name) for name in header_schema.names
    ]
    is_empty_line = F.concat_ws(";", *columns).isin("", "\r")
    parse_error = F.raise_error(
        F.concat(F.lit(f"Malformed record in {location}: "), _RAGGED)
    )
    is_record = (
        F.when(F.isnull(_RAGGED), True)
        .when(is_empty_line, False)
        .otherwise(parse_error)
    )

    def read_csv(**options: bool) -> DataFrame:
        reader = spark.read.options(**_CSV_OPTIONS, **options, multiLine=True)
        schema = StructType([*header_schema]).add(_RAGGED, "string")
        df = reader.csv(location, schema, columnNameOfCorruptRecord=_RAGGED).filter(
            is_record
        )
        return df.withColumn(_PLACE, F.monotonically_increasing_id())

    trimmed_df = read_csv(ignoreTrailingWhiteSpace=True, enforceSchema=False)
    quoted_cr_df = checkpoint(
        trimmed_df.filter(last_column.endswith("\r")).select(
            _PLACE, last_column.alias(_QUOTED)
        )
    )
    records_df = read_csv()
    last_value = F.regexp_replace(last_column, r"\r\z", "")
    if not quoted_cr_df.isEmpty():
        records_df = records_df.join(quoted_cr_df, _PLACE, "left")
        last_value = F.coalesce(_QUOTED, last_value)
    return records_df.select(
        *leading_columns, empty_to_null(last_value).alias(header_schema.names[-1])
    )


def _is_encodable(rows: DataFrame) -> Column:
    return ~F.concat_ws("", *map(exact_column, rows.columns)).rlike(r"[^\x00-\xFF]")


def write_export(
    rows: DataFrame, location: str, header_mapping: dict[str, str]
) -> DataFrame:
    """Write ``rows`` to a new directory as CSV that round-trips through :func:`read_export`.

    The only exception is empty strings, which are read back as null.

    Returns:
        The rows that were skipped because they cannot be encoded as Latin-1.
    """
    header_by_column = {name: header for header, name in header_mapping.items()}
    is_encodable = _is_encodable(rows)
    output_df = rows.filter(is_encodable).toDF(
        *(header_by_column.get(name, name) for name in rows.columns)
    )
    output_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        location,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
    )
    return rows.filter(~is_encodable)
