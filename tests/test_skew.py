"""Skew handling returns correct results and distributes hot keys across tasks."""

import random
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyhouse.algorithms import skew
from tallyhouse.algorithms.ordering import add_global_row_number
from tallyhouse.algorithms.skew import (
    skew_many_to_many_join,
    hot_keys,
    skew_lookup_join,
    repeat_rows,
)
from tallyhouse.operators.line_numbers import number_charges
from tests.builders import make_df, write_table
from tests.compare import assert_same_rows


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def largest_task_share(rows) -> float:
    partition_ids = rows.select(F.spark_partition_id().alias("task")).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


def make_skewed_df(spark, num_rows):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    return spark.range(num_rows, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = make_df(spark, [(key,) for key in [1, 2, None] * 50 + [3, 4]], "key bigint")
    lookup_df = make_df(
        spark, [(1, "a"), (None, "b"), (3, "c"), (5, "d")], "key int, value string"
    )
    skewed_keys = hot_keys(df, "key", min_rows=10)
    assert len(skewed_keys) == 3
    assert_same_rows(
        skew_lookup_join(df, lookup_df, ["key"], how, skewed_keys),
        skew_lookup_join(df, lookup_df, ["key"], how),
    )


def test_salted_join_distributes_hot_key_across_tasks(spark):
    df = make_skewed_df(spark, 40_000)
    counts_df = df.groupBy("key").count()
    skewed_keys = hot_keys(df, "key", min_rows=1_000)
    assert len(skewed_keys) == 1
    assert (
        largest_task_share(
            skew_lookup_join(df, counts_df, ["key"], "inner", skewed_keys)
        )
        < 0.25
    )


def test_hot_key_detection_reads_bounded_number_of_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "_SAMPLED_FILES", 10)
    for file_index in range(40):
        keys = [(0 if i % 2 else file_index * 1_000 + i,) for i in range(1_000)]
        write_table(tmp_path / f"{file_index}.parquet", keys, "key bigint")
    df = spark.read.parquet(str(tmp_path)).where("key >= 0")
    unsampled_df = spark.range(40).where(
        F.pmod(F.hash(F.concat("id", F.lit(".parquet"))), 4) > 0
    )
    for (file_index,) in unsampled_df.collect():
        # Deliberately corrupt the file so that any attempt to read it fails.
        (tmp_path / f"{file_index}.parquet").write_bytes(bytes(20_000))
    assert unsampled_df.count() > 20 and len(hot_keys(df, "key", min_rows=1_000)) == 1


def test_hot_keys_from_counts_are_salted_without_sampling(spark):
    df = make_skewed_df(spark, 220_000)
    counts_df = df.groupBy("key").count()
    skewed_keys = skew.get_hot_keys_from_counts(counts_df, "count", "key")
    assert (
        largest_task_share(
            skew_lookup_join(df, counts_df, ["key"], "inner", skewed_keys)
        )
        < 0.25
    )


def test_aqe_splits_hot_key_in_lookup_join_with_aggregate(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        }
    )
    df = make_skewed_df(spark, 40_000).withColumn(
        "filling", F.sha2(F.col("id").cast("string"), 256)
    )
    joined_df = skew_lookup_join(df, df.groupBy("key").count(), ["key"], "inner")
    assert (
        largest_task_share(joined_df.where(F.length("filling") + F.col("count") > 0))
        < 0.25
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("tile_size", [1, 4, 1_000])
def test_many_to_many_join_matches_regular_join(spark, how, tile_size):
    left = make_df(
        spark, [(key, 0) for key in [1] * 9 + [2] * 9 + [3, 4, None]], "key int, a int"
    )
    right = make_df(
        spark, [(key, 0) for key in [1] * 7 + [3] * 9 + [5, None]], "key int, b int"
    )
    assert_same_rows(
        skew_many_to_many_join(left, right, ["key"], how, tile_size),
        left.join(right, "key", how),
    )


def test_many_to_many_join_distributes_hot_key_across_tasks(spark):
    df = spark.range(300).select(F.lit(1).alias("key"))
    assert (
        largest_task_share(skew_many_to_many_join(df, df, ["key"], tile_size=20)) < 0.25
    )


def test_repeat_rows_distributes_hot_key_across_tasks(spark):
    counts_df = make_df(
        spark, [("hot", 1_001), ("cold", 1)], "key string, copies bigint"
    )
    repeated_df = repeat_rows(counts_df, ["key"], chunk_size=10)
    assert_same_rows(
        repeated_df, [("cold", 1), *(("hot", copy) for copy in range(1, 1_002))]
    )
    assert largest_task_share(repeated_df) < 0.3


def test_global_row_numbers_follow_code_point_order_across_partitions(spark):
    names = [
        (first, str(last))
        for first in ["b", "B", "ä", "Ｚ", "🎾"]
        for last in range(200)
    ]
    df = make_df(
        spark, random.Random(0).sample(names, len(names)), "first string, last string"
    )
    ranked_df = add_global_row_number(df, ["first", "last"], "rank")
    assert_same_rows(
        ranked_df, [(*name, rank) for rank, name in enumerate(sorted(names), 1)]
    )
    assert largest_task_share(ranked_df) < 0.25


def test_number_charges_distributes_single_payer_across_tasks(spark):
    rng = random.Random(0)
    lines = sorted(
        (rng.randrange(30), rng.choice("abc"), Decimal(rng.randint(-2, 5)))
        for _ in range(3_000)
    )
    schema = "first_name string, last_name string, day int, product string, price decimal(18,2)"
    charges_df = make_df(spark, [("A", "B", *line) for line in reversed(lines)], schema)
    numbered_df = number_charges(charges_df, "day", ["product"])

    balances = accumulate(price for *_, price in lines)
    expected = [
        ("A", "B", line_number, *line, next(balances))
        for line_number, line in enumerate(lines, 1)
    ]
    assert_same_rows(numbered_df, expected)
    assert largest_task_share(numbered_df) < 0.25
