"""Streaming sources backed by Parquet files."""

import math
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.algorithms.frames import estimate_size_bytes
from tallyhouse.runtime.files import glob_exists
from tallyhouse.runtime.scratch import scratch_folder
from tallyhouse.sources.tables import EXPORT_HEADERS, read_table

_SOURCE_FILE_COLUMN = "_source_file"
_ROWS_WORTH_A_TASK = 100_000


def read_file_stream(
    spark: SparkSession,
    table_name: str,
    path: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream ``table_name`` from the existing and newly arriving files in ``path``, oldest first.

    Uses the table's declared schema. For export tables, extra columns in the existing files are
    also included because they are part of the row key.
    """
    schema = StructType.fromDDL(schemas.TABLE_SCHEMAS[table_name])
    if table_name in EXPORT_HEADERS and glob_exists(spark, f"{path}/[^_.]*"):
        file_schema = spark.read.parquet(path, mergeSchema=True).schema
        schemas.require_columns(
            file_schema.names, schemas.get_required_columns(schema.names), path
        )
        extra_fields = [
            field for field in file_schema if field.name not in schema.names
        ]
        schema = StructType([*schema, *extra_fields])
    limits = {
        "maxFilesPerTrigger": files_per_batch,
        "maxBytesPerTrigger": bytes_per_batch,
    }
    options = {option: limit for option, limit in limits.items() if limit}
    # By default, Spark skips files more than a week older than the newest file it has seen.
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge="36500d", **options)
        .parquet(path)
    )


def with_source_files(stream: DataFrame) -> DataFrame:
    """Add each row's source file path, if available, for :func:`require_known_columns`."""
    try:
        return stream.withColumn(
            _SOURCE_FILE_COLUMN, stream.metadataColumn("_metadata")["file_path"]
        )
    except AnalysisException:
        return stream


def require_known_columns(batch_df: DataFrame) -> DataFrame:
    """Check the batch's source files for new columns and drop the source file column.

    Raises:
        InputError: if a file has a column outside the stream's schema, which would otherwise be
            silently dropped.
    """
    df = batch_df.drop(_SOURCE_FILE_COLUMN)
    if _SOURCE_FILE_COLUMN in batch_df.columns:
        files = [
            unquote(uri)
            for (uri,) in batch_df.select(_SOURCE_FILE_COLUMN).distinct().collect()
        ]
        source_df = (
            batch_df.sparkSession.read.parquet(*files, mergeSchema=True)
            if files
            else df
        )
        if unknown_cols := sorted(set(source_df.columns) - set(df.columns)):
            raise schemas.InputError(
                f"restart the stream to read {', '.join(unknown_cols)} as well"
            )
    return df


def write_batch_files(rows: DataFrame, path: str, batches: int) -> int:
    """Append ``rows`` to ``path`` as Parquet files and return the estimated bytes per batch.

    Files are sized for at least ``batches`` batches. Large batches get one file per core because
    a row group can't be split across tasks.
    """
    rows_per_batch = max(1, math.ceil(rows.count() / batches))
    rows_per_core = math.ceil(
        rows_per_batch / rows.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_file = min(rows_per_batch, max(rows_per_core, _ROWS_WORTH_A_TASK))
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(path, mode="append")
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return math.ceil(estimate_size_bytes(stored_df) / batches)


def replay_table(
    spark: SparkSession,
    table_name: str,
    location: str,
    batches: int = 3,
    batch_bytes: int = 64 << 30,
) -> DataFrame:
    """Replay a stored table as a stream to backfill a job.

    A scratch copy is split into at least ``batches`` batches of up to roughly ``batch_bytes`` each,
    regardless of how many files the table has.
    """
    df = read_table(spark, table_name, location)
    path = scratch_folder(spark, "replay")
    batches = max(batches, math.ceil(estimate_size_bytes(df) / batch_bytes))
    return read_file_stream(
        spark, table_name, path, bytes_per_batch=write_batch_files(df, path, batches)
    )
