"""Running totals of outstanding charges. Late rows update their day with no lateness cutoff."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.algorithms.frames import union_by_name
from tallyhouse.functions.numbers import sum_money
from tallyhouse.operators.charges import DRINKS, FEES
from tallyhouse.operators.filters import filter_invalid, filter_valid
from tallyhouse.operators.routing import route_payers
from tallyhouse.operators.statements import (
    PAYER_DAY_KEY,
    daily_totals,
    first_day_at_limit,
    guest_totals,
)
from tallyhouse.runtime.scratch import checkpoint
from tallyhouse.schemas import PAYER_KEY
from tallyhouse.storage.keyed import KeyedTable
from tallyhouse.storage.runs import Attempt, RunStore
from tallyhouse.streaming.batches import commit_each_batch
from tallyhouse.streaming.ledger_check import UnbilledRowFilter

CREDIT_LIMIT = Decimal("100.00")

_BALANCE_BASE_SCHEMA = (
    "first_name string, last_name string, row_count bigint, amount decimal(18,2)"
)

QUARANTINE_TABLE = "quarantine"
DAILY_TOTALS = KeyedTable(
    "daily_totals",
    f"{_BALANCE_BASE_SCHEMA}, purchase_date date, units bigint, products array<string>",
    PAYER_DAY_KEY,
)
DAILY_AMOUNTS = KeyedTable(
    "daily_amounts", f"{_BALANCE_BASE_SCHEMA}, purchase_date date", PAYER_DAY_KEY
)
BALANCES = KeyedTable(
    "balances",
    f"{_BALANCE_BASE_SCHEMA}, limit_date date, limit_balance decimal(18,2)",
    PAYER_KEY,
)
GUEST_FEES = KeyedTable(
    "guest_fees",
    f"{_BALANCE_BASE_SCHEMA}, route string, first_date date, last_date date",
    PAYER_KEY,
)


def _sum_aggregations() -> list[Column]:
    return [F.sum("row_count").alias("row_count"), sum_money("amount").alias("amount")]


def _validate_and_quarantine(attempt: Attempt, unbilled_df: DataFrame) -> DataFrame:
    """Append invalid rows to the attempt's quarantine table and return the valid rows."""
    unbilled_df = checkpoint(unbilled_df)
    attempt.append({QUARANTINE_TABLE: filter_invalid(unbilled_df)})
    return filter_valid(unbilled_df)


def track_daily_totals(
    purchases: DataFrame, ledger: DataFrame, store: RunStore
) -> DataStreamWriter:
    """Maintain ``DAILY_TOTALS``, the pending invoice line items, from a stream of purchases."""
    unbilled_filter = UnbilledRowFilter(DRINKS, ledger, purchases.columns)

    def merge_totals(daily_df: DataFrame) -> DataFrame:
        products = F.array_distinct(F.flatten(F.collect_list("products")))
        return daily_df.groupBy(*PAYER_DAY_KEY).agg(
            *_sum_aggregations(),
            F.sum("units").alias("units"),
            products.alias("products"),
        )

    def process_batch(attempt: Attempt, batch_df: DataFrame) -> None:
        DAILY_TOTALS.merge(
            attempt,
            daily_totals(filter_valid(unbilled_filter.open_rows(batch_df))),
            merge_totals,
        )

    return commit_each_batch(purchases, store, process_batch)


def track_open_balances(
    purchases: DataFrame,
    ledger: DataFrame,
    store: RunStore,
    credit_limit: Decimal = CREDIT_LIMIT,
) -> DataStreamWriter:
    """Maintain ``BALANCES``, including the date each balance first reached ``credit_limit``.

    Late-arriving rows can change that date, so daily amounts are also stored and used to recompute
    the balances of the payers in each batch.
    """
    unbilled_filter = UnbilledRowFilter(DRINKS, ledger, purchases.columns)

    def process_batch(attempt: Attempt, batch_df: DataFrame) -> None:
        charges = _validate_and_quarantine(attempt, unbilled_filter.open_rows(batch_df))
        incoming_df = charges.select(
            *PAYER_DAY_KEY,
            F.lit(1).alias("row_count"),
            F.col("price").alias("amount"),
            F.lit(True).alias("changed"),
        )
        stored_df = DAILY_AMOUNTS.read(attempt.store, only=charges.select(*PAYER_KEY))
        daily_amounts = union_by_name([incoming_df, stored_df]).groupBy(*PAYER_DAY_KEY)
        daily_amounts = checkpoint(
            daily_amounts.agg(*_sum_aggregations(), F.max("changed").alias("changed"))
        )
        DAILY_AMOUNTS.upsert(attempt, daily_amounts.filter("changed"))
        BALANCES.upsert(attempt, first_day_at_limit(daily_amounts, F.lit(credit_limit)))

    return commit_each_batch(purchases, store, process_batch)


def track_guest_fees(
    bookings: DataFrame, ledger: DataFrame, directory: DataFrame, store: RunStore
) -> DataStreamWriter:
    """Maintain ``GUEST_FEES``, each host's unbilled fees and route, from a stream of bookings."""
    unbilled_filter = UnbilledRowFilter(FEES, ledger, bookings.columns)
    directory = checkpoint(directory.select(*PAYER_KEY, "route", "eligible_contacts"))

    def process_batch(attempt: Attempt, batch_df: DataFrame) -> None:
        fees = _validate_and_quarantine(attempt, unbilled_filter.open_rows(batch_df))
        stored_df = GUEST_FEES.read(attempt.store, only=fees.select(*PAYER_KEY))
        date_aggs = [
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        ]
        host_totals = (
            union_by_name([guest_totals(fees), stored_df])
            .groupBy(*PAYER_KEY)
            .agg(*_sum_aggregations(), *date_aggs)
        )
        GUEST_FEES.upsert(attempt, route_payers(host_totals, directory))

    return commit_each_batch(bookings, store, process_batch)
