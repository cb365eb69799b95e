"""Streaming job that merges downloaded exports and maintains daily totals per site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.numbers import sum_money
from tallyhouse.operators.filters import is_paid, is_unpaid
from tallyhouse.operators.purchases import get_valid_purchases
from tallyhouse.plans.intake import stage_merge
from tallyhouse.storage.keyed import KeyedTable
from tallyhouse.storage.runs import Attempt, RunStore
from tallyhouse.streaming.batches import commit_each_batch

SITE_TOTALS = KeyedTable(
    name="site_totals",
    schema="""
        site string, purchase_date date, row_count bigint,
        unpaid_amount decimal(18,2), paid_amount decimal(18,2)
    """,
    keys=("site", "purchase_date"),
)


def track_downloads(files: DataFrame, store: RunStore) -> DataStreamWriter:
    """Merge a stream of export files into the purchases table and update ``SITE_TOTALS``.

    Totals are updated incrementally: inserted rows are added and deleted rows are subtracted. A
    purchase that gets paid moves from the unpaid to the paid total, and no day is ever recomputed.
    """

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*SITE_TOTALS.keys).agg(
            F.sum("row_count").alias("row_count"),
            sum_money("unpaid_amount").alias("unpaid_amount"),
            sum_money("paid_amount").alias("paid_amount"),
        )

    def process_batch(attempt: Attempt, batch_df: DataFrame) -> None:
        count_delta = F.col("sign") * F.col("copies")
        deltas_df = get_valid_purchases(stage_merge(attempt, batch_df)).select(
            *SITE_TOTALS.keys,
            count_delta.alias("row_count"),
            F.when(is_unpaid(), count_delta * F.col("price")).alias("unpaid_amount"),
            F.when(is_paid(), count_delta * F.col("price")).alias("paid_amount"),
        )
        SITE_TOTALS.merge(attempt, aggregate_totals(deltas_df), aggregate_totals)

    return commit_each_batch(files, store, process_batch)
