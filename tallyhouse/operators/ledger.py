"""Deduplicate new exports against the ledger of raw export rows that have already been billed.

Exports have no ids, so rows are keyed by their values. Comparison is null-safe, with plain numbers
compared by value and all other text exactly. One ledger row excludes every matching export row.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.frames import estimate_size_bytes
from tallyhouse.algorithms.packing import PACKED_COLUMN, pack_rows, unpack_rows
from tallyhouse.algorithms.skew import (
    get_hot_keys_from_counts,
    hot_keys,
    is_small,
    skew_lookup_join,
)
from tallyhouse.functions.numbers import comparable_text
from tallyhouse.functions.text import digest, exact_column, fingerprint, pack
from tallyhouse.operators.filters import filter_unpaid
from tallyhouse.schemas import PAYER_KEY, require_columns

ROW_KEY = "_row_key"

_LARGE_TABLE_BYTES = 256 << 20
# Caps the broadcast size, at 16 bytes per key.
_MAX_BROADCAST_KEYS = 1_000_000


@cache
def row_key(*columns: str) -> Column:
    """Return a hash key over ``columns``, with plain numbers compared by value."""
    return digest(_comparable_row(*columns)).alias(ROW_KEY)


@cache
def _comparable_row(*columns: str) -> Column:
    return pack(*(comparable_text(exact_column(name)) for name in columns))


def text_key(*columns: str) -> Column:
    """Return a hash key over ``columns``, with all values compared as exact text."""
    return fingerprint(*(exact_column(name).cast("string") for name in columns)).alias(
        ROW_KEY
    )


def normalize_join_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize ``columns`` using the ledger's comparison rules, for use as regular join keys."""
    return rows.withColumns(
        {name: comparable_text(exact_column(name)) for name in columns}
    )


def distinct_keys(rows: DataFrame, key: Column) -> DataFrame:
    """Return the distinct ``key`` values of ``rows``. No other ledger data is shuffled."""
    return rows.select(key).distinct()


def join_on_key(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Column,
    how: str,
    large_bytes: int = _LARGE_TABLE_BYTES,
) -> DataFrame:
    """Join materialized ``rows`` on ``key`` to a lookup table with one row per ``ROW_KEY``.

    Both sides grow without bound, and a ledger compresses far better than its keys, so the merge
    hint stops Spark from choosing a broadcast join based on file size. The exception is a small
    batch against a large ledger: after a row count check, the batch's keys are broadcast to
    prefilter the ledger before the shuffle.
    """
    lookup_df = _prefilter_by_keys(lookup_df, rows, key, large_bytes)
    keyed_df = rows.select("*", key).hint("merge")
    return skew_lookup_join(
        keyed_df, lookup_df, [ROW_KEY], how, salted=hot_keys(rows, key)
    ).drop(ROW_KEY)


def _prefilter_by_keys(
    lookup_df: DataFrame, rows: DataFrame, key: Column, large_bytes: int
) -> DataFrame:
    lookup_bytes = estimate_size_bytes(lookup_df)
    is_lookup_much_larger = (
        lookup_bytes > large_bytes and lookup_bytes > 10 * estimate_size_bytes(rows)
    )
    if is_lookup_much_larger and rows.select().offset(_MAX_BROADCAST_KEYS).isEmpty():
        return lookup_df.join(F.broadcast(rows.select(key)), ROW_KEY, "left_semi")
    return lookup_df


def drop_known_rows(
    rows: DataFrame, known_keys_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Drop materialized ``rows`` whose :func:`row_key` over ``columns`` is in ``known_keys_df``.

    Equivalent to an anti join with :func:`join_on_key`, but shuffles far less data. Rows are packed
    and shuffled without their key, which is incompressible and is recomputed afterwards. Unless
    there are hot keys, the join reuses the shuffle that deduplicated ``known_keys_df``.
    """
    key = row_key(*columns)
    packed_row_key = digest(F.col(PACKED_COLUMN))
    known_keys_df = _prefilter_by_keys(known_keys_df, rows, key, _LARGE_TABLE_BYTES)
    packed_df = pack_rows(rows, columns, _comparable_row(*columns)).hint("merge")
    if skewed_keys := hot_keys(rows, key):
        keyed_df = packed_df.withColumn(ROW_KEY, packed_row_key)
        unmatched_df = skew_lookup_join(
            keyed_df, known_keys_df, [ROW_KEY], "left_anti", skewed_keys
        ).drop(ROW_KEY)
    else:
        # Use a left join and null filter because Spark would push an anti join below the packing.
        joined_df = packed_df.join(
            known_keys_df, packed_row_key == F.col(ROW_KEY), "left"
        )
        unmatched_df = joined_df.filter(F.isnull(ROW_KEY)).drop(ROW_KEY)
    return unpack_rows(unmatched_df, columns, rows.schema)


def semi_join_on_key(rows: DataFrame, other_df: DataFrame, key: Column) -> DataFrame:
    """Return the ``rows`` whose ``key`` appears in ``other_df``, preserving duplicates."""
    return join_on_key(rows, distinct_keys(other_df, key), key, "left_semi")


def anti_join_on_key(rows: DataFrame, other_df: DataFrame, key: Column) -> DataFrame:
    """Return the ``rows`` whose ``key`` does not appear in ``other_df``, preserving duplicates."""
    return join_on_key(rows, distinct_keys(other_df, key), key, "left_anti")


def drop_already_billed(
    rows: DataFrame, ledger: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Drop the ``rows`` already in the ledger, matching on ``keys`` (default: all columns)."""
    keys = keys or rows.columns
    require_columns(rows.columns, keys, "the export")
    require_columns(ledger.columns, keys, "the ledger")
    return drop_known_rows(rows, distinct_keys(ledger, row_key(*keys)), keys)


def filter_matchable_ledger_rows(ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ledger rows that can match an unpaid row on ``keys``, using predicate pushdown."""
    require_columns(ledger.columns, keys, "the ledger")
    return filter_unpaid(ledger) if "paid_status" in keys else ledger


def open_rows(
    export: DataFrame, ledger: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Return the raw ``export`` rows that are unpaid and unbilled, including malformed rows."""
    keys = keys or export.columns
    return drop_already_billed(
        filter_unpaid(export), filter_matchable_ledger_rows(ledger, keys), keys
    )


def mark_billed(export: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``in_ledger``, which is true for unpaid rows that match a ledger row."""
    require_columns(ledger.columns, export.columns, "the ledger")
    key = row_key(*export.columns)
    billed_keys_df = distinct_keys(filter_unpaid(ledger), key).withColumn(
        "in_ledger", F.lit(True)
    )
    return join_on_key(export, billed_keys_df, key, "left").fillna({"in_ledger": False})


def filter_by_billed_payers(rows: DataFrame, billed_df: DataFrame) -> DataFrame:
    """Return the ``rows`` whose payer is in ``billed_df``.

    If ``billed_df`` has a ``row_count`` column, hot keys can be detected without sampling.
    """
    use_row_counts = "row_count" in billed_df.columns and not is_small(rows)
    skewed_keys = (
        get_hot_keys_from_counts(billed_df, "row_count", *PAYER_KEY)
        if use_row_counts
        else hot_keys(rows, *PAYER_KEY)
    )
    return skew_lookup_join(
        rows, billed_df.select(*PAYER_KEY), PAYER_KEY, "left_semi", salted=skewed_keys
    )


def deduplicate_ledger(ledger: DataFrame) -> DataFrame:
    """Deduplicate the unpaid ledger rows, recording each row's occurrence count in ``copies``.

    Paid rows never exclude a charge and duplicates have no further effect, so the result excludes
    the same purchases as ``ledger``. If matching rows differ in formatting, the minimum is kept.
    """
    columns = [name for name in ledger.columns if name != "copies"]
    copies = F.coalesce("copies", F.lit(1)) if "copies" in ledger.columns else F.lit(1)
    min_row = F.min(F.struct(*map(exact_column, columns)))
    grouped = filter_unpaid(ledger).groupBy(row_key(*columns))
    return grouped.agg(min_row.alias("row"), F.sum(copies).alias("copies")).select(
        "row.*", "copies"
    )
