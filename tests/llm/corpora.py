"""Helpers for building small synthetic text corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "One",
    "one\x0bONE\x0cÖne one",
    "\x00 😀 字 ▁",
    "x" * 70_000,
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id key count word score fingerprint component_id size shard seed item doc tokens rule "
    "verdict payload digest original vector buckets rank"
).split()


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate random text with a Zipf-like word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    extra_cols = [name for name in CONFLICTING_COLUMN_NAMES if name not in rows.columns]
    return rows.withColumns({name: F.lit("extra") for name in extra_cols})


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose column name collisions.

    Document IDs come from ``ids``, or are sequential from 0 by default.
    """
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    df = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
    return with_conflicting_columns(df.repartition(3))


def collect_by_id(rows: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    return {row[key]: row for row in rows.toArrow().to_pylist()}


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
