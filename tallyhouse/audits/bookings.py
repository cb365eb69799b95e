"""Detect overlapping court bookings, where one game may have been charged twice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.intervals import SLOT_COLUMNS, count_overlaps
from tallyhouse.algorithms.skew import hot_keys, skew_lookup_join
from tallyhouse.functions.times import (
    MINUTES_PER_DAY,
    timestamp_at_minute,
    minute_of_day,
)
from tallyhouse.operators.bookings import get_valid_bookings
from tallyhouse.operators.filters import filter_sold
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schemas import PAYER_KEY


def overlapping_bookings(bookings: DataFrame) -> DataFrame:
    """Return sold bookings that overlap others on the same court, with their overlap counts.

    ``same_payer_count`` counts overlapping bookings with the same payer. A booking whose end time
    is before its start time is treated as crossing midnight.
    """
    start = minute_of_day(F.col("start_time"))
    end = minute_of_day(F.col("end_time"))
    sold_bookings = get_valid_bookings(filter_sold(bookings).dropna(subset="court"))
    slots = materialize(
        sold_bookings.filter(F.col("start_time") != F.col("end_time")).select(
            "court",
            *PAYER_KEY,
            "price",
            F.col("booking_date").alias("day"),
            start.alias("start"),
            F.when(end < start, end + MINUTES_PER_DAY).otherwise(end).alias("end"),
        )
    )
    court_overlaps = count_overlaps(slots, ["court"], "overlap_count").filter(
        F.col("overlap_count") > 0
    )
    payer_overlaps = count_overlaps(slots, ["court", *PAYER_KEY], "same_payer_count")
    counts = skew_lookup_join(
        payer_overlaps, court_overlaps, ["court", *SLOT_COLUMNS], "inner"
    )
    keys = ["court", *PAYER_KEY, *SLOT_COLUMNS]
    return skew_lookup_join(
        slots, counts, keys, "inner", salted=hot_keys(slots, *keys)
    ).select(
        "court",
        timestamp_at_minute(F.col("day"), F.col("start")).alias("starts_at"),
        timestamp_at_minute(F.col("day"), F.col("end")).alias("ends_at"),
        *PAYER_KEY,
        "price",
        "overlap_count",
        "same_payer_count",
    )
