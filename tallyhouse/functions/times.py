"""Parsing and formatting for the booking system's timezone-naive dates and times."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 24 * 60

# Patterns for a date (7.8.2024), a purchase time (17.08.2024 19:05), a booking time (18:30 Uhr)
# and a zero-padded invoice date.
_DATE_PATTERN = r"\A[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4}\z"
_PURCHASE_TIME_PATTERN = (
    r"\A[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4} [0-9]{1,2}:[0-9]{1,2}\z"
)
_CLOCK_TIME_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9] Uhr\z"
_PADDED_DATE_PATTERN = r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}"


def _to_iso_date(day_month_year: Column) -> Column:
    day = F.substring_index(day_month_year, ".", 1)
    month = F.substring_index(F.substring_index(day_month_year, ".", 2), ".", -1)
    year = F.substring_index(day_month_year, ".", -1)
    return F.concat(year, F.lit("-"), month, F.lit("-"), day)


def _padded_to_iso_date(text: Column) -> Column:
    day = F.substring(text, 1, 2)
    month = F.substring(text, 4, 2)
    year = F.substring(text, 7, 4)
    return F.concat(year, F.lit("-"), month, F.lit("-"), day)


def parse_date(text: Column) -> Column:
    """Parse ``day.month.year`` as a date, returning null if it is invalid."""
    return F.when(text.rlike(_DATE_PATTERN), _to_iso_date(text).try_cast("date"))


def parse_purchase_time(text: Column) -> Column:
    """Parse ``day.month.year hour:minute`` as ``timestamp_ntz``, returning null if it is invalid.

    The string is rearranged into ISO order and cast. Parsing with a format would go through the
    session time zone, which shifts times that fall into a daylight-saving gap.
    """
    date_part = F.substring_index(text, " ", 1)
    time_part = F.substring_index(text, " ", -1)
    # Fast path: nearly all values are zero-padded, and fixed-position substrings are much cheaper.
    is_padded = F.octet_length(text) == len("dd.MM.yyyy HH:mm")
    padded_iso = F.concat(_padded_to_iso_date(text), F.substring(text, 11, 6))
    iso = F.when(is_padded, padded_iso).otherwise(
        F.concat(_to_iso_date(date_part), F.lit(" "), time_part)
    )
    return F.when(text.rlike(_PURCHASE_TIME_PATTERN), iso.try_cast("timestamp_ntz"))


def parse_clock_time(text: Column) -> Column:
    """Convert ``hour:minute Uhr`` to an ``HH:mm:ss`` string."""
    hour = F.substring_index(text, ":", 1)
    minute = F.substring_index(F.substring_index(text, " ", 1), ":", -1)
    padded = F.concat(
        F.lpad(hour, 2, "0"), F.lit(":"), F.lpad(minute, 2, "0"), F.lit(":00")
    )
    return F.when(text.rlike(_CLOCK_TIME_PATTERN), padded)


def minute_of_day(clock_time: Column) -> Column:
    """Convert an ``HH:mm:ss`` string to minutes since midnight."""
    return clock_time.substr(1, 2).cast("int") * 60 + clock_time.substr(4, 2).cast(
        "int"
    )


def timestamp_at_minute(date_col: Column, minutes: Column) -> Column:
    """Return the start of ``date_col`` plus ``minutes`` as ``timestamp_ntz``."""
    return date_col.cast("timestamp_ntz") + F.make_dt_interval(mins=minutes)


def first_printed_day(text: Column) -> Column:
    """Extract the first ``dd.MM.yyyy`` in ``text`` as a date, or null if missing or invalid."""
    date_text = F.regexp_extract(text, _PADDED_DATE_PATTERN, 0)
    return F.when(
        ~date_text.endswith("0000"), _padded_to_iso_date(date_text).try_cast("date")
    )


def format_date(date_col: Column | str) -> Column:
    """Format a date as ``dd.MM.yyyy``, the format used on invoices."""
    return F.date_format(date_col, "dd.MM.yyyy")


def format_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def format_year(date_col: Column | str) -> Column:
    """Format a date as ``yyyy``."""
    return F.date_format(date_col, "yyyy")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to its month, which is a cheaper grouping key than a formatted string."""
    return F.trunc(date_col, "month")
