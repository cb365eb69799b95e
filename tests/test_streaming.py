"""Streaming results match batch results regardless of arrival order or point of interruption."""

import os
import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import RunStore, schemas
from tallyhouse.operators.charges import DRINKS, Export
from tallyhouse.plans.billing import bill
from tallyhouse.queries import streams
from tallyhouse.queries.catalog import build_sql
from tallyhouse.queries.common import CONFIG, ClubDataset
from tallyhouse.streaming.batches import catch_up
from tallyhouse.streaming.billing import bill_continuously
from tallyhouse.streaming.sources import replay_table, read_file_stream
from tallyhouse.streaming.tabs import TABS, track_bar_tabs
from tallyhouse.streaming.totals import BALANCES, QUARANTINE_TABLE, track_open_balances
from tests import brute_force
from tests.builders import (
    make_contact,
    make_df,
    person,
    purchase,
    write_club_tables,
    write_table,
)
from tests.compare import assert_same_rows


@pytest.fixture
def rough_conditions(monkeypatch, tmp_path):
    """Deliver rows out of order and fail the second micro-batch once before and once after its commit."""

    def shuffled_replay(spark, name, location):
        rows = brute_force.read_rows(Path(location).parent, name)
        random.Random(0).shuffle(rows)
        for batch_id in range(3):
            write_table(
                tmp_path / f"{batch_id}.parquet",
                rows[batch_id::3],
                schemas.TABLE_SCHEMAS[name],
            )
        return read_file_stream(spark, name, str(tmp_path), files_per_batch=1)

    original_commit = RunStore.commit
    commit_before_failure = [True, False]

    def failing_commit(store, attempt):
        if attempt.flush().run_id != "batch-1":
            return original_commit(store, attempt)
        if commit_before_failure.pop():
            original_commit(store, attempt)
        raise OSError("lost the machine")

    def catch_up_with_restarts(writer):
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="lost the machine"):
                catch_up(writer)
        catch_up(writer)

    monkeypatch.setattr(streams, "replay_table", shuffled_replay)
    monkeypatch.setattr(streams, "catch_up", catch_up_with_restarts)
    monkeypatch.setattr(RunStore, "commit", failing_commit)


def test_replay_writes_input_once_across_cores_without_extra_batch(
    spark, store, tmp_path, monkeypatch
):
    rows = [purchase(note=str(i)) for i in range(600)]
    data_dir = write_club_tables(
        tmp_path / "club", purchases=rows, roster=[person()], contacts=[make_contact(1)]
    )
    source_dir = tmp_path / "arrivals"
    monkeypatch.setattr(
        "tallyhouse.streaming.sources._ROWS_WORTH_A_TASK", 1, raising=False
    )
    monkeypatch.setattr(streams, "new_store", lambda _: store)
    monkeypatch.setattr(streams, "scratch_folder", lambda *_: str(source_dir))

    (payer,) = streams.retry_held_purchases(spark, data_dir).collect()
    assert payer.billed_rows == len(rows)
    assert_same_rows(spark.read.parquet(str(source_dir)), rows)
    num_cores = min(spark.sparkContext.defaultParallelism, 8)
    assert len(list(source_dir.glob("*.parquet"))) >= 3 * num_cores
    run_ids = [commit.run_id for commit in store.commits]
    assert run_ids == ["batch-0", "batch-1", "unchanged", "batch-2", "mended"]


def test_extra_export_columns_are_written_to_ledger_or_fail_stream(
    spark, store, tmp_path
):
    club = ClubDataset(
        spark,
        write_club_tables(
            tmp_path / "club", roster=[person()], contacts=[make_contact(1)]
        ),
    )
    extended_schema = f"{schemas.PURCHASES_SCHEMA}, till int"
    source_dir = tmp_path / "new arrivals"
    ledger_df = make_df(spark, [purchase(till=1)], extended_schema)
    write_table(
        source_dir / "1.parquet", [purchase(till=1), purchase(till=2)], extended_schema
    )
    stream_export = Export(
        DRINKS, read_file_stream(spark, "purchases", str(source_dir)), ledger_df
    )
    catch_up(bill_continuously(club.billing_inputs(stream_export), store, CONFIG))
    batch_export = replace(stream_export, rows=spark.read.parquet(str(source_dir)))
    assert bill(store, "batch", club.billing_inputs(batch_export), CONFIG)[
        "invoices"
    ].isEmpty()
    assert_same_rows(store.read("purchase_ledger"), [purchase(till=2)])

    write_table(
        source_dir / "2.parquet",
        [purchase(clerk="Kim")],
        f"{extended_schema}, clerk string",
    )
    with pytest.raises(
        StreamingQueryException, match="restart the stream to read clerk"
    ):
        catch_up(bill_continuously(club.billing_inputs(stream_export), store, CONFIG))


def test_continuous_billing_rejects_cutoff_date(spark, small_tables, store):
    club = ClubDataset(spark, small_tables)
    config = replace(CONFIG, bill_through=CONFIG.invoice_date)
    with pytest.raises(ValueError, match="cutoff"):
        bill_continuously(club.billing_inputs(club.drinks), store, config)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that writes purchases to a source directory and returns its file stream."""
    source_dir = tmp_path / "arrivals"

    def add_file(*rows):
        write_table(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet",
            rows,
            schemas.PURCHASES_SCHEMA,
        )
        return read_file_stream(spark, "purchases", str(source_dir))

    return add_file


def test_late_purchase_merges_two_stored_tabs(store, arrive):
    def ingest_and_get_tabs(*timestamps):
        catch_up(track_bar_tabs(arrive(*(purchase(at=ts) for ts in timestamps)), store))
        tabs = TABS.read(store).orderBy("opened_at").collect()
        return [
            f"{tab.opened_at:%H:%M}-{tab.closed_at:%H:%M} x{tab.row_count}"
            for tab in tabs
        ]

    assert ingest_and_get_tabs(
        "1.7.2024 21:00", "2.7.2024 01:00", "2.7.2024 03:01"
    ) == [
        "21:00-21:00 x1",
        "01:00-01:00 x1",
        "03:01-03:01 x1",
    ]
    assert ingest_and_get_tabs("1.7.2024 23:00", "1.7.2024 20:00") == [
        "20:00-01:00 x4",
        "03:01-03:01 x1",
    ]


def test_file_with_old_modification_time_is_not_skipped(store, arrive, tmp_path):
    catch_up(track_bar_tabs(arrive(purchase()), store))
    stream_df = arrive(purchase())
    os.utime(tmp_path / "arrivals" / "1.parquet", (1e9, 1e9))
    catch_up(track_bar_tabs(stream_df, store))
    assert TABS.read(store).first().row_count == 2


def test_only_earlier_refund_clears_credit_limit_date(spark, store, arrive):
    def ingest_and_get_limit_day(*rows):
        catch_up(
            track_open_balances(
                arrive(*rows), make_df(spark, [], schemas.PURCHASES_SCHEMA), store
            )
        )
        (balance,) = BALANCES.read(store).collect()
        return balance.limit_date and balance.limit_date.day

    def make_charge(day, price):
        return purchase(at=f"{day}.7.2024 18:00", price=price)

    assert (
        ingest_and_get_limit_day(
            make_charge(5, "60"), make_charge(9, "40"), make_charge(9, "frei")
        )
        == 9
    )
    assert ingest_and_get_limit_day(make_charge(2, "40"), make_charge(20, "-140")) == 5
    assert ingest_and_get_limit_day(make_charge(1, "-41")) is None
    assert_same_rows(
        store.read(QUARANTINE_TABLE).select("price_text", "reason"),
        [("frei", "bad_price")],
    )


def test_replay_delivers_all_rows_in_multiple_batches(spark, small_tables, tmp_path):
    club = ClubDataset(spark, small_tables)
    batches = []
    stream_df = replay_table(spark, "court_bookings", club.location("court_bookings"))
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(batch_df.collect())
    )
    catch_up(writer.option("checkpointLocation", str(tmp_path)))
    assert len(batches) == 3
    assert_same_rows([row for batch in batches for row in batch], club.court_bookings)
