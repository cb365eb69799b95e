"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples, ignoring order but counting duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow().to_pylist()
    return Counter(map(_to_hashable, rows))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_glob = (
                f"{table_path}/*.parquet" if table_path.is_dir() else str(table_path)
            )
            connection.read_parquet(file_glob).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that the schema and rows of ``result`` match DuckDB, and return the row count."""
    expected = run_sql(data_dir, sql)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_same_rows(result, expected.to_pylist())
    return len(expected)
