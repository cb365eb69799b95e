"""Parse raw downloads of the drinks export, stored as one ``file_bytes`` value per file.

Each file has its own header and may be corrupt, which Spark's CSV reader cannot handle per file.
Records and fields are therefore split with regular expressions inside the JVM. The patterns use
possessive quantifiers, so they never backtrack and long fields cannot overflow the stack.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.algorithms.frames import prevent_recomputation
from tallyhouse.algorithms.skew import spread
from tallyhouse.functions.text import empty_to_null
from tallyhouse.schemas import PURCHASE_HEADERS, get_required_headers
from tallyhouse.sources.csv_files import ENCODING

EMPTY = "empty"
MISSING_COLUMNS = "missing_columns"
RAGGED = "ragged"

# A field is zero or more quoted sections, then everything up to a semicolon or line ending.
_FIELD_PATTERN = r'(?:"[^"]*+")*+(?:[^;\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+"
_RECORDS_PER_BLOCK = 1_000

_FILE_COLUMNS = ("file_id", "site", "exported_at")


def read_download_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per ``<folder>/<site>/<name>.csv`` file, using its mtime as ``exported_at``."""
    files_df = spark.read.format("binaryFile").load(f"{folder}/*/*.csv")
    return files_df.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.element_at(F.split("path", "/"), -2).alias("site"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("exported_at"),
        F.col("content").alias("file_bytes"),
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _split_fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(";")), F.lit(f"({_FIELD_PATTERN});")
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ";")
    )


def _split_into_blocks(files_df: DataFrame, block_size: int) -> DataFrame:
    """Return one row per ``block`` of raw records, with its index ``at`` and the file's ``header``.

    A file that is empty or has ``missing_columns`` yields a single row with ``problem`` set and a
    null block. Only these files retain their ``file_bytes``.
    """
    text = F.decode("file_bytes", ENCODING)
    lines_df = files_df.withColumn(
        "lines", F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)
    )
    file_metadata = {
        "header": _split_fields(F.get("lines", 0)),
        "hash": F.sha2("file_bytes", 256),
    }
    lines_df = prevent_recomputation(
        lines_df.withColumns(file_metadata), *file_metadata
    )

    missing_headers = F.array_except(
        F.lit(get_required_headers(PURCHASE_HEADERS)), "header"
    )
    problem = F.when(F.isnull("header"), EMPTY).when(
        F.size(missing_headers) > 0, MISSING_COLUMNS
    )
    block_starts = F.sequence(F.lit(2), F.size("lines") + 1, F.lit(block_size))
    blocks = F.transform(
        block_starts, lambda start: F.slice("lines", start, block_size)
    )
    blocks_df = lines_df.select(
        *_FILE_COLUMNS,
        *file_metadata,
        problem.alias("problem"),
        empty_to_null(F.array_join(missing_headers, ", ")).alias("missing_columns"),
        F.when(problem.isNotNull(), F.col("file_bytes")).alias("file_bytes"),
        F.when(problem.isNull(), blocks).alias("blocks"),
    )
    return blocks_df.select(
        "*", F.posexplode_outer("blocks").alias("at", "block")
    ).drop("blocks")


def parse_downloads(
    files_df: DataFrame, block_size: int = _RECORDS_PER_BLOCK
) -> DataFrame:
    """Parse ``files_df`` into one row per record, with at least one row per file.

    Well-formed records (``is_whole``) are mapped to the purchase columns by header name. Values
    remain untrimmed strings, and empty fields become null. Unknown columns are collected in the
    ``other_columns`` map. Files and records that cannot be parsed have ``problem`` set instead.

    The task that reads a file only finds the record boundaries. Records are then repartitioned in
    blocks, so the site with the largest files doesn't cause straggler tasks.
    """
    blocks_df = spread(_split_into_blocks(files_df, block_size), "file_id", "at")
    records_df = blocks_df.withColumn("record", F.explode_outer("block"))
    fields_df = prevent_recomputation(
        records_df.withColumn("fields", _split_fields(F.col("record"))), "fields"
    )
    is_well_formed = F.array_size("fields") == F.array_size("header")

    def get_field_value(header: Column) -> Column:
        position = F.array_position("header", header).cast("int")
        return F.when(is_well_formed, empty_to_null(F.get("fields", position - 1)))

    extra_headers = F.array_except("header", F.lit(list(PURCHASE_HEADERS)))
    return fields_df.select(
        *_FILE_COLUMNS,
        *(
            get_field_value(F.lit(header)).alias(name)
            for header, name in PURCHASE_HEADERS.items()
        ),
        F.map_from_arrays(
            extra_headers, F.transform(extra_headers, get_field_value)
        ).alias("other_columns"),
        F.coalesce(is_well_formed, F.lit(False)).alias("is_whole"),
        F.coalesce("problem", F.when(~is_well_formed, RAGGED)).alias("problem"),
        "missing_columns",
        "file_bytes",
        F.when(~is_well_formed, F.col("record")).alias("record"),
        "hash",
    )


def get_purchase_records(parsed_df: DataFrame) -> DataFrame:
    """Return the well-formed records in ``parsed_df`` as purchase rows."""
    return parsed_df.filter("is_whole").select(
        *_FILE_COLUMNS, *PURCHASE_HEADERS.values(), "other_columns"
    )


def get_quarantined_records(parsed_df: DataFrame) -> DataFrame:
    """Return unparseable files with their raw bytes and malformed records with their raw text."""
    invalid_df = parsed_df.dropna(subset="problem")
    return invalid_df.select(
        *_FILE_COLUMNS, "problem", "missing_columns", "file_bytes", "record"
    )
