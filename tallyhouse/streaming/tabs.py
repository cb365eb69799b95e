"""Sessionize purchases into bar tabs, one per payer and visit. A tab may span midnight."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.algorithms.frames import union_by_name
from tallyhouse.functions.numbers import to_money, sum_money
from tallyhouse.operators.purchases import get_valid_purchases
from tallyhouse.runtime.scratch import checkpoint
from tallyhouse.schemas import PAYER_KEY
from tallyhouse.storage.keyed import DELETED_COLUMN, KeyedTable
from tallyhouse.storage.runs import Attempt, RunStore
from tallyhouse.streaming.batches import commit_each_batch

SESSION_GAP_MINUTES = 120
TABS = KeyedTable(
    name="tabs",
    schema="""
        first_name string, last_name string, opened_at timestamp_ntz, closed_at timestamp_ntz,
        row_count bigint, amount decimal(18,2)
    """,
    keys=(*PAYER_KEY, "opened_at"),
)


def track_bar_tabs(
    purchases: DataFrame, store: RunStore, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataStreamWriter:
    """Maintain ``TABS``, starting a new tab after more than ``gap_minutes`` of inactivity.

    A late-arriving purchase may extend an existing tab or merge two tabs.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))

    def process_batch(attempt: Attempt, batch_df: DataFrame) -> None:
        spans = checkpoint(_aggregate_spans(get_valid_purchases(batch_df), gap_minutes))
        TABS.upsert(
            attempt,
            _compute_tab_changes(spans, _find_candidate_tabs(store, spans, gap), gap),
        )

    return commit_each_batch(purchases, store, process_batch)


def _aggregate_spans(purchases: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate each payer's purchases into time buckets of ``gap_minutes``.

    Purchases in the same bucket always belong to the same tab. This reduces even a shared account
    to a few rows per day.
    """
    minute_of_day = F.hour("purchase_time") * 60 + F.minute("purchase_time")
    time_bucket = F.floor(minute_of_day / gap_minutes).alias("stretch")
    spans = purchases.groupBy(*PAYER_KEY, "purchase_date", time_bucket).agg(
        F.min("purchase_time").alias("opened_at"),
        F.max("purchase_time").alias("closed_at"),
        F.count("*").alias("row_count"),
        sum_money("price").alias("amount"),
    )
    return spans.drop("purchase_date", "stretch")


def _find_candidate_tabs(store: RunStore, spans: DataFrame, gap: Column) -> DataFrame:
    """Read the stored tabs that could merge with ``spans``. Tabs only grow, so none are missed."""
    time_bounds = spans.groupBy(*PAYER_KEY).agg(
        (F.min("opened_at") - gap).alias("earliest"),
        (F.max("closed_at") + gap).alias("latest"),
    )
    overlaps = (F.col("closed_at") >= F.col("earliest")) & (
        F.col("opened_at") <= F.col("latest")
    )
    return TABS.read(store, only=time_bounds, where=overlaps)


def _compute_tab_changes(
    spans: DataFrame, stored_tabs: DataFrame, gap: Column
) -> DataFrame:
    """Return upserts for tabs containing new ``spans`` and tombstones for tabs merged into them."""
    intervals = union_by_name(
        [
            spans.withColumn("is_new", F.lit(True)),
            stored_tabs.withColumn("is_new", F.lit(False)),
        ]
    )
    payer_window = Window.partitionBy(*PAYER_KEY).orderBy("opened_at", "is_new")
    prev_closed_at = F.max("closed_at").over(
        payer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col("opened_at") <= prev_closed_at + gap
    intervals = intervals.withColumn("opens", ~F.coalesce(is_within_gap, F.lit(False)))
    intervals = intervals.withColumn("tab", F.count_if("opens").over(payer_window))

    tab_window = Window.partitionBy(*PAYER_KEY, "tab")
    merged_df = intervals.withColumns(
        {
            "closed_at": F.max("closed_at").over(tab_window),
            "row_count": F.sum("row_count").over(tab_window),
            "amount": to_money(F.sum("amount").over(tab_window)),
            "is_changed": F.max("is_new").over(tab_window),
            DELETED_COLUMN: ~F.col("opens"),
        }
    )
    return merged_df.filter(F.col("is_changed") & (F.col("opens") | ~F.col("is_new")))
