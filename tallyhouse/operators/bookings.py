"""Parse and validate the court bookings export. Raw columns are left unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.frames import prevent_recomputation
from tallyhouse.functions.players import family_name, given_name, split_player_entries
from tallyhouse.functions.times import parse_clock_time, format_date
from tallyhouse.operators.filters import filter_valid
from tallyhouse.operators.purchases import parse_prices
from tallyhouse.schemas import PAYER_KEY

PARSED_COLUMNS = (
    "start_time",
    "end_time",
    "label",
    "price",
    "payer",
    "non_payer",
    *PAYER_KEY,
    "reason",
)


def parse_booking_times(bookings: DataFrame) -> DataFrame:
    """Add ``start_time`` and ``end_time`` as ``HH:mm:ss``."""
    return bookings.withColumns(
        {
            "start_time": parse_clock_time(F.col("start_text")),
            "end_time": parse_clock_time(F.col("end_text")),
        }
    )


def label_bookings(bookings: DataFrame) -> DataFrame:
    """Add ``label``, the date and ``start_time`` that identify a booking on an invoice."""
    return bookings.withColumn(
        "label", F.concat(format_date("booking_date"), F.lit(" "), "start_time")
    )


def split_participants(bookings: DataFrame) -> DataFrame:
    """Add ``payer`` and ``non_payer``, the first two entries of the player list."""
    entries = split_player_entries(F.col("players"))
    return bookings.withColumns(
        {"payer": F.get(entries, 0), "non_payer": F.get(entries, 1)}
    )


def split_payer_names(bookings: DataFrame) -> DataFrame:
    """Split ``payer`` into ``first_name`` and ``last_name``; both are null for one-word names."""
    payer = F.col("payer")
    return bookings.withColumns(
        {"first_name": given_name(payer), "last_name": family_name(payer)}
    )


def parse_bookings(bookings: DataFrame) -> DataFrame:
    """Add all parsed columns and ``reason``, the first validation failure (null if valid)."""
    parsed = split_payer_names(
        split_participants(parse_prices(parse_booking_times(bookings)))
    )
    is_missing_datetime = (
        F.isnull("booking_date") | F.isnull("start_time") | F.isnull("end_time")
    )
    reason = (
        F.when(is_missing_datetime, "bad_date")
        .when(F.isnull("price"), "bad_price")
        .when(F.isnull("first_name") | F.isnull("non_payer"), "bad_players")
    )
    parsed = prevent_recomputation(
        parsed, "start_time", "end_time", "price", "non_payer", *PAYER_KEY
    )
    return label_bookings(parsed).withColumn("reason", reason)


def get_valid_bookings(bookings: DataFrame) -> DataFrame:
    """Parse bookings and return the valid rows, regardless of status."""
    return filter_valid(parse_bookings(bookings))
