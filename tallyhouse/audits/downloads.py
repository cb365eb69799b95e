"""Data quality checks on downloaded export files, run before billing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.ordering import add_global_row_number
from tallyhouse.algorithms.skew import skew_lookup_join
from tallyhouse.operators.filters import is_paid
from tallyhouse.operators.ledger import ROW_KEY, text_key
from tallyhouse.runtime.scratch import checkpoint, materialize
from tallyhouse.schemas import PURCHASE_IDENTITY
from tallyhouse.sources import downloads


def audit_export_files(files: DataFrame) -> DataFrame:
    """Report each file's ``status``, good and ragged record counts, and any file it duplicates."""
    by_file = downloads.parse_downloads(files).groupBy("file_id", "site", "hash")
    file_stats = checkpoint(
        by_file.agg(
            F.coalesce(F.max("problem"), F.lit("ok")).alias("status"),
            F.max("missing_columns").alias("missing_columns"),
            F.count_if("is_whole").alias("good_records"),
            F.count("record").alias("ragged_records"),
        )
    )
    originals = file_stats.groupBy("site", "hash").agg(
        F.min("file_id").alias("repeat_of")
    )
    audited = skew_lookup_join(file_stats, originals, ["site", "hash"]).drop("hash")
    return audited.withColumn("repeat_of", F.nullif("repeat_of", "file_id"))


def _pair_with_previous_file(files: DataFrame) -> DataFrame:
    """Pair each file with its site's previous file, without sorting a site in a single task."""
    ranked = add_global_row_number(files, ["site", "exported_at", "file_id"], "place")
    previous = ranked.select(
        "site",
        (F.col("place") + 1).alias("place"),
        F.col("file_id").alias("previous_file_id"),
    )
    return ranked.join(previous, ["site", "place"]).select(
        "file_id", "site", "previous_file_id"
    )


def diff_successive_exports(records: DataFrame) -> DataFrame:
    """Count the purchases added, dropped, kept and newly paid since the site's previous export."""
    purchases = materialize(
        records.groupBy(
            "file_id", "site", "exported_at", text_key(*PURCHASE_IDENTITY)
        ).agg((F.count_if(is_paid()) > 0).alias("paid"))
    )
    file_pairs = checkpoint(
        _pair_with_previous_file(
            purchases.select("file_id", "site", "exported_at").distinct()
        )
    )
    current = purchases.select("file_id", ROW_KEY, F.col("paid").alias("paid_now"))
    previous = purchases.select(
        F.col("file_id").alias("previous_file_id"),
        ROW_KEY,
        F.col("paid").alias("paid_before"),
    )
    previous = skew_lookup_join(
        previous, file_pairs.drop("site"), ["previous_file_id"], "inner"
    )
    changes = (
        current.join(previous, ["file_id", ROW_KEY], "full")
        .groupBy("file_id")
        .agg(
            F.count_if(F.isnull("paid_before")).alias("added"),
            F.count_if(F.isnull("paid_now")).alias("dropped"),
            F.count_if(F.isnotnull("paid_now") & F.isnotnull("paid_before")).alias(
                "kept"
            ),
            F.count_if(F.col("paid_now") & ~F.col("paid_before")).alias("newly_paid"),
        )
    )
    return file_pairs.join(changes, "file_id")
