"""Count overlapping time slots with a sweep line instead of a self-join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import MINUTES_PER_DAY

SLOT_COLUMNS = ("day", "start", "end")


def count_overlaps(rows: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """For each distinct slot, count in ``output_col`` the other rows that overlap a row in it.

    Rows overlap if they have equal ``keys`` and each starts before the other ends. ``start`` and
    ``end`` are minutes from the beginning of ``day``. Slots must be non-empty and under a day long.

    A slot's overlaps are the slots that start before it ends, minus those that have ended by the
    time it starts. Both are running counts over the distinct slots of one day, so the window size
    is bounded by the number of possible slots in a day, regardless of key skew.
    """
    slots = rows.groupBy(*keys, *SLOT_COLUMNS).agg(F.count("*").alias("copies"))

    def make_event(day_offset: int, minute: Column, is_start: bool) -> Column:
        return F.struct(
            F.date_add("day", day_offset).alias("on"),
            minute.alias("minute"),
            F.lit(is_start).alias("is_start"),
        )

    # A slot that crosses midnight is also active on the next day, where it starts at minute -1.
    same_day = [make_event(0, F.col("start"), True), make_event(0, F.col("end"), False)]
    next_day = [
        make_event(1, F.lit(-1), True),
        make_event(1, F.col("end") - MINUTES_PER_DAY, False),
    ]
    crosses_midnight = F.col("end") > MINUTES_PER_DAY
    events = F.when(crosses_midnight, F.array(*same_day, *next_day)).otherwise(
        F.array(*same_day)
    )

    # End events sort first on ties, so back-to-back slots don't count as overlapping.
    window = Window.partitionBy(*keys, "on").orderBy("minute", "is_start")
    num_started = F.sum(F.when(F.col("is_start"), F.col("copies")).otherwise(0)).over(
        window
    )
    num_ended = F.sum(F.when(F.col("is_start"), 0).otherwise(F.col("copies"))).over(
        window
    )
    # Slots that cross the same midnight were already counted as overlapping on the previous day.
    contribution = (
        F.when(F.col("minute") < 0, -num_started)
        .when(F.col("is_start"), -num_ended)
        .otherwise(num_started)
    )
    return (
        slots.select("*", F.inline(events))
        .withColumn("share", contribution)
        .groupBy(*keys, *SLOT_COLUMNS)
        .agg((F.sum("share") - 1).alias(output_col))
    )
