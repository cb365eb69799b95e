"""Exactly-once processing of streaming micro-batches.

A purchase may arrive weeks late and must still be counted, so these jobs have no watermark and
could never evict state. State is therefore kept in stored tables rather than on executors.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.storage.runs import Attempt, RunStore


def commit_each_batch(
    stream_df: DataFrame,
    store: RunStore,
    process_batch: Callable[[Attempt, DataFrame], object],
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` and commits one run to ``store`` per batch.

    The run ID is derived from the batch ID, and the checkpoint is stored alongside the runs. If
    Spark replays an already committed batch after a restart, the replay is a no-op.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.run_once(
            f"batch-{batch_id}", lambda attempt: process_batch(attempt, batch_df)
        )

    checkpoint_path = f"{store.root}/progress"
    return stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint_path
    )


def catch_up(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
