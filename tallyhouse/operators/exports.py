"""Merge overlapping export files into one deduplicated purchase table.

A purchase is keyed by its site and all columns except the payment status, compared as exact text.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.algorithms.skew import repeat_rows
from tallyhouse.schemas import PURCHASE_COLUMNS, PURCHASE_IDENTITY

PURCHASE_KEY = ("site", *PURCHASE_IDENTITY)
_FILE_ORDER = ("exported_at", "file_id")


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return each purchase from the latest file containing it, with its count in ``copies``.

    Duplicates within that file are separate purchases; those in older files are export overlap.
    Pre-aggregating the counts reduces each window partition to about one row per file.
    """
    counts_df = records.groupBy("site", *_FILE_ORDER, *PURCHASE_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    recency_rank = F.rank().over(
        Window.partitionBy(*PURCHASE_KEY).orderBy(*map(F.desc, _FILE_ORDER))
    )
    return (
        counts_df.withColumn("age", recency_rank).filter(F.col("age") == 1).drop("age")
    )


def compute_merge_changes(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the inserts (``sign`` 1) and deletes (``sign`` -1) to apply to ``existing_df``.

    Both inputs hold latest records. An existing purchase is replaced only by one from a newer file.
    """
    combined_df = incoming_df.withColumn("sign", F.lit(1)).unionByName(
        existing_df.withColumn("sign", F.lit(-1))
    )
    recency_window = Window.partitionBy(*PURCHASE_KEY).orderBy(
        *map(F.desc, _FILE_ORDER), "sign"
    )
    ranked_df = combined_df.withColumn("wins", F.rank().over(recency_window) == 1)
    return ranked_df.filter(F.col("wins") == (F.col("sign") == 1)).drop("wins")


def explode_copies(counts_df: DataFrame) -> DataFrame:
    """Expand rows by their ``copies`` count to restore one row per purchase."""
    return repeat_rows(counts_df.drop("exported_at"), PURCHASE_KEY)
