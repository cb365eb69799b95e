"""Assign line numbers per payer without sorting all of a payer's charges in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.algorithms.skew import repeat_rows
from tallyhouse.functions.numbers import to_money
from tallyhouse.schemas import PAYER_KEY


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(column).over(running_window) - F.col(column)


def number_charges(
    charges: DataFrame, date_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Number each payer's charges by ``date_column``, then ``order_by``, then ``price``.

    The result has those columns, the payer key, ``line_no`` and the running ``balance``. A shared
    account can hold a third of all charges, so the skew is handled in three steps: identical
    charges are pre-aggregated, distinct lines are sorted within each day, and the per-payer window
    accumulates only one total per day.
    """
    payer_day_key = [*PAYER_KEY, date_column]
    # The join below implies these filters. Applying them here lets both sides reuse one shuffle.
    for key in payer_day_key:
        charges = charges.filter(F.isnotnull(key))
    lines_df = charges.groupBy(*payer_day_key, *order_by, "price").agg(
        F.count("*").alias("copies")
    )
    lines_df = lines_df.withColumn("amount", F.col("price") * F.col("copies"))
    daily_df = lines_df.groupBy(*payer_day_key).agg(
        F.sum("copies").alias("copies"), F.sum("amount").alias("amount")
    )
    payer_window = Window.partitionBy(*PAYER_KEY).orderBy(date_column)
    daily_offsets_df = daily_df.select(
        *PAYER_KEY,
        date_column,
        _exclusive_running_sum("copies", payer_window).alias("lines_before"),
        _exclusive_running_sum("amount", payer_window).alias("amount_before"),
    )
    day_window = Window.partitionBy(*payer_day_key).orderBy(*order_by, "price")
    line_offsets_df = lines_df.join(
        daily_offsets_df, payer_day_key, "left"
    ).withColumns(
        {
            "lines_before": F.col("lines_before")
            + _exclusive_running_sum("copies", day_window),
            "amount_before": to_money(
                F.col("amount_before") + _exclusive_running_sum("amount", day_window)
            ),
        }
    )
    return repeat_rows(line_offsets_df, [*PAYER_KEY, "lines_before"]).select(
        *PAYER_KEY,
        (F.col("lines_before") + F.col("copy")).alias("line_no"),
        date_column,
        *order_by,
        "price",
        to_money(F.col("amount_before") + F.col("price") * F.col("copy")).alias(
            "balance"
        ),
    )
