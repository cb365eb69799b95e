"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.queries import reports
from tallyhouse.queries.catalog import build_sql
from tallyhouse.reports import estimates
from tests.compare import run_sql


@pytest.fixture
def purchases(varied_tables) -> list[dict]:
    rows = run_sql(
        varied_tables, build_sql("parse_purchases") + " WHERE reason IS NULL"
    ).to_pylist()
    for row in rows:
        row["payer"] = row["first_name"], row["last_name"]
        row["month"] = row["purchase_date"].isoformat()[:7]
    return rows


def test_active_payers(spark, varied_tables, purchases):
    payers_by_group = defaultdict(list)
    for row in purchases:
        for period in (row["month"], row["month"][:4], "all"):
            payers_by_group[row["product"], period].append(row["payer"])

    actual = reports.approx_active_payers(spark, varied_tables).collect()
    assert sorted((row.product, row.period) for row in actual) == sorted(
        payers_by_group
    )
    for row in actual:
        payers = payers_by_group[row.product, row.period]
        assert row.row_count == len(payers)
        assert row.payers == pytest.approx(len(set(payers)), rel=0.05)


def test_spend_quantiles(spark, varied_tables, purchases):
    daily_spend_by_month = defaultdict(Counter)
    for row in purchases:
        daily_spend_by_month[row["month"]][row["payer"], row["purchase_date"]] += row[
            "price"
        ]

    actual = reports.approx_spend_quantiles(spark, varied_tables).collect()
    assert sorted(row.month for row in actual) == sorted(daily_spend_by_month)
    for row in actual:
        totals = sorted(daily_spend_by_month[row.month].values())
        rank_tolerance = 0.005 * len(totals) + 1
        assert row.payer_days == len(totals)
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(totals, value) + 1
            max_rank = bisect_right(totals, value)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * len(totals)
                <= max_rank + rank_tolerance
            )


def test_heavy_payers(spark, varied_tables, purchases):
    monthly_counts = Counter(row["month"] for row in purchases)
    payer_counts = Counter((row["month"], *row["payer"]) for row in purchases)

    actual = {
        row[:3]: row
        for row in reports.approx_heavy_payers(spark, varied_tables).collect()
    }
    heavy_hitters = {
        key
        for key, count in payer_counts.items()
        if count >= 0.01 * monthly_counts[key[0]]
    }
    assert heavy_hitters <= set(actual)
    for key, row in actual.items():
        assert row.month_rows == monthly_counts[row.month]
        assert (
            payer_counts[key]
            >= 0.005 * row.month_rows
            >= abs(row.estimated_rows - payer_counts[key])
        )


def test_sketches_stay_accurate_when_cardinality_far_exceeds_capacity(spark):
    row_id = F.col("id")
    name = F.when(row_id % 100 == 0, "heavy").when(row_id % 201 == 1, "light")
    purchases_df = spark.range(300_000).select(
        F.lit("12:").alias("first_name"),
        name.otherwise(F.hex(row_id)).alias("last_name"),
        F.lit("Bier").alias("product"),
        F.to_date(F.lit("2024-05-05")).alias("purchase_date"),
    )
    (heavy_hitter,) = estimates.estimate_frequent_payers(purchases_df).collect()
    assert (heavy_hitter.first_name, heavy_hitter.last_name) == ("12:", "heavy")
    assert heavy_hitter.estimated_rows == pytest.approx(3_000, abs=1_500)

    distinct_count = purchases_df.distinct().count()
    for row in estimates.estimate_active_payers(purchases_df).collect():
        assert row.payers == pytest.approx(distinct_count, rel=0.05)
