"""Consecutive global row numbers without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.runtime.scratch import checkpoint

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def add_global_row_number(
    rows: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number, ordered by ``order_by``, as ``output_col``.

    Each range partition is sorted and numbered independently, then offset by the sizes of the
    preceding partitions; only those sizes are collected. Range bounds are sampled, so the
    partitions are checkpointed to keep the numbers stable across downstream reads and retries.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    local_index = F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed_df.withColumn(output_col, partition_offset + local_index).drop(
        "_place"
    )
