"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime.files import TemporaryFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Evaluates a DataFrame once and returns a DataFrame backed by the stored result.
Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, where it defaults to a temporary directory that is
    deleted when the application exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        folder = TemporaryFolder(
            spark, f"file://{tempfile.gettempdir()}", "tallyhouse"
        ).location
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the checkpoint directory, deleted on application exit."""
    return TemporaryFolder(spark, get_checkpoint_dir(spark), label).location


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. The faster option for smaller results."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and predicate pushdown, and gives Spark
    accurate size statistics.
    """
    return _materialize_to_parquet(scratch_folder(rows.sparkSession, "table"), rows)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a :func:`materialize` variant whose tables are deleted when the context exits."""
    with closing(TemporaryFolder(spark, get_checkpoint_dir(spark), "tables")) as folder:
        yield partial(_materialize_to_parquet, folder.location)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query ends.

    Otherwise they use executor disk space until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _materialize_to_parquet(folder: str, rows: DataFrame) -> DataFrame:
    location = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
