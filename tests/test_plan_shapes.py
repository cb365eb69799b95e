"""Tests for physical plan properties that timings on small tables would not reveal."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallyhouse.algorithms.skew import is_small
from tallyhouse.audits.ledger import changed_after_billing
from tallyhouse.operators.charges import DRINKS, Export
from tallyhouse.plans.billing import bill, draft_next_run
from tallyhouse.queries.catalog import get_all_queries
from tallyhouse.queries.common import CONFIG, ClubDataset

QUERIES = get_all_queries()


def with_read_counter(rows):
    """Return ``rows`` and an accumulator that counts the rows read by all subsequent jobs."""
    read_count = rows.sparkSession.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row(_):
        read_count.add(1)
        return True

    return rows.filter(count_row("product")), read_count


@pytest.fixture
def final_plan(spark, small_tables, configure, capsys):
    """Disable auto-broadcast joins and return a function that gets a query's executed plan."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )

    def explain(name: str) -> str:
        result_df = QUERIES[name](spark, small_tables)
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "open_balances",
        "route_payers",
        "statement_lines",
        "guest_fee_items",
        "purchase_items",
        "ledger_number_drift",
        "reconcile_purchases",
        "price_list_deviations",
        "invoice_number_gaps",
        "revenue_rollup",
        "approx_active_payers",
    ],
)
def test_each_table_is_scanned_once_and_all_work_is_partitioned(final_plan, name):
    plan = final_plan(name)
    scanned_tables = re.findall(r"FileScan .*/(\w+)\.parquet", plan)
    assert scanned_tables and len(scanned_tables) == len(set(scanned_tables))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Broadcast|Python", plan)


def test_unpaid_filter_is_pushed_down_to_both_scans(final_plan):
    assert final_plan("open_purchases").count("EqualTo(paid_status,Nicht gezahlt)") == 2


def test_unused_columns_are_pruned(final_plan):
    read_schema = "ReadSchema: struct<invoice_number:string,invoice_date:date>"
    assert read_schema in final_plan("last_invoice_sequence")


def test_billing_run_scans_large_export_about_once(
    spark, small_tables, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyhouse.algorithms.skew._SAMPLED_FILES", 4)
    club = ClubDataset(spark, small_tables)
    long_notes_df = club.purchases.withColumn(
        "note", F.concat(*(F.uuid() for _ in range(40)))
    )
    long_notes_df.repartition(40).write.parquet(f"{tmp_path}/export")
    stored_df = spark.read.parquet(f"{tmp_path}/export")
    instrumented_df, read_count = with_read_counter(stored_df)
    export = Export(DRINKS, instrumented_df, club.purchase_ledger)
    assert not is_small(stored_df)
    assert not bill(store, "first", club.billing_inputs(export), CONFIG)[
        "invoices"
    ].isEmpty()
    assert (
        1
        <= read_count.value / stored_df.filter("paid_status = 'Nicht gezahlt'").count()
        < 1.5
    )


def test_items_are_built_only_for_billed_charges(spark, small_tables, store):
    club = ClubDataset(spark, small_tables)
    charge_counts = []

    def items_spy(charges, config):
        charge_counts.append(charges.count())
        return DRINKS.items(charges, config)

    export = replace(club.drinks, kind=replace(DRINKS, items=items_spy))
    run = bill(store, "first", club.billing_inputs(export), CONFIG)
    assert (
        0
        < sum(charge_counts)
        == run["purchase_ledger"].count()
        < club.drink_charges.count()
    )


def test_numbered_items_join_to_invoices_without_extra_shuffle(
    spark, small_tables, store, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    club = ClubDataset(spark, small_tables)
    draft_next_run(store, club.billing_inputs(club.drinks), CONFIG)["items"].explain(
        "formatted"
    )
    shuffle_inputs = " ".join(
        re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    )
    assert "purchase_date#" in shuffle_inputs and "title#" not in shuffle_inputs


def test_changed_after_billing_scans_each_table_once(spark, small_tables):
    club = ClubDataset(spark, small_tables)
    export_df, export_read_count = with_read_counter(club.purchases)
    ledger_df, ledger_read_count = with_read_counter(club.purchase_ledger)
    assert changed_after_billing(export_df, ledger_df).collect()
    assert export_read_count.value == club.purchases.count()
    assert 0 < ledger_read_count.value <= club.purchase_ledger.count()
