"""Parsing and formatting of ``<year>-<sequence>`` invoice numbers, such as ``2024-417``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WELL_FORMED_PATTERN = r"\A[0-9]{4}-[0-9]"
_SEQUENCE_PATTERN = r"\A[0-9]{4}-0*([0-9]{1,18})(?![0-9])"


def is_well_formed(number: Column) -> Column:
    """Check whether ``number`` starts with a year and a sequence. Any suffix is allowed."""
    return number.rlike(_WELL_FORMED_PATTERN)


def extract_series_year(number: Column) -> Column:
    """Extract the year from an invoice number, or return null if it is malformed."""
    return F.when(is_well_formed(number), number.substr(1, 4).try_cast("int"))


def sequence_of(number: Column) -> Column:
    """Extract the sequence, or return null if ``number`` is malformed or the sequence >= 10^18."""
    return F.regexp_extract(number, _SEQUENCE_PATTERN, 1).try_cast("bigint")


def format_invoice_number(year: Column, sequence: Column) -> Column:
    """Format ``year`` and ``sequence`` as an invoice number, without zero padding."""
    return F.concat_ws("-", year, sequence)
