from collections import Counter
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse import RunStore
from tallyhouse.runtime.files import glob_exists
from tallyhouse.runtime.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    get_checkpoint_dir,
    short_lived_tables,
)
from tallyhouse.storage import runs
from tallyhouse.storage.keyed import DELETED_COLUMN, KeyedTable
from tallyhouse.storage.runs import Attempt
from tests.builders import make_df
from tests.compare import assert_same_rows


def append(store, run_id, **tables):
    return store.run_once(run_id, lambda attempt: attempt.append(tables))


def test_unions_tables_from_multiple_runs_by_column_name(spark, store):
    append(store, "first", rows=make_df(spark, [(1, "a")], "id int, old string"))
    append(store, "second", rows=make_df(spark, [("b", 2)], "new string, id int"))
    assert_same_rows(
        RunStore(spark, store.root).read("rows"), [(1, "a", None), (2, None, "b")]
    )


def test_failed_write_commits_no_tables(spark, store):
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("int").alias("id")
    )
    with pytest.raises(PySparkException, match="disk full"):
        append(store, "first", good=spark.range(3), bad=failing_df)
    with pytest.raises(KeyError):
        RunStore(spark, store.root).read("good")
    assert append(store, "first", good=spark.range(3))["good"].count() == 3


def test_readers_see_old_version_until_replacement_commits(spark, store):
    append(store, "first", rows=spark.range(1))
    attempt = Attempt(store, "second")
    attempt.replace("rows", spark.range(5, 7))
    attempt.flush()
    pre_commit_store = RunStore(spark, store.root)
    store.commit(attempt)

    assert_same_rows(pre_commit_store.read("rows"), [(0,)])
    assert_same_rows(RunStore(spark, store.root).read("rows"), [(5,), (6,)])


def test_keyed_table_returns_latest_rows_per_key_across_compactions(spark, store):
    table = KeyedTable("rows", "key string, value int", ("key",), max_segments=2)
    batches = [
        (
            [("a", 1, False), ("a", 2, False), (None, 3, False)],
            [("a", 1), ("a", 2), (None, 3)],
        ),
        ([("a", 4, False), ("b", 5, False)], [("a", 4), ("b", 5), (None, 3)]),
        ([("b", None, True), (None, 6, False)], [("a", 4), (None, 6)]),
        ([("a", None, True), ("b", 7, False)], [("b", 7), (None, 6)]),
    ]
    assert table.read(store).isEmpty()
    for batch_id, (changes, expected) in enumerate(batches):
        changes_df = make_df(
            spark, changes, f"{table.schema}, {DELETED_COLUMN} boolean"
        )
        store.run_once(str(batch_id), partial(table.upsert, rows=changes_df))
        assert_same_rows(table.read(store), expected)
        assert max(Counter(part.bucket for part in store.parts("rows")).values()) <= 2
    assert_same_rows(
        table.read(store, only=make_df(spark, [(None,)], "key string")), [(None, 6)]
    )


def test_single_key_batch_reads_and_rewrites_only_its_bucket(spark, store):
    table = KeyedTable("rows", "key bigint, value bigint", ("key",), max_segments=2)
    all_keys_df = spark.range(500).select(
        F.col("id").alias("key"), F.lit(1).alias("value")
    )
    single_key_df = all_keys_df.filter("key = 7")

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    for batch_id, batch_df in enumerate(
        [all_keys_df, single_key_df, single_key_df, single_key_df]
    ):
        store.run_once(
            str(batch_id), partial(table.merge, rows=batch_df, combine=sum_by_key)
        )
    ((bucket,),) = {tuple(commit.buckets["rows"]) for commit in store.commits[1:]}
    input_files = table.read(store, only=single_key_df.select("key")).inputFiles()
    assert input_files and all(f"/bucket={bucket}/" in file for file in input_files)
    assert [folder.rpartition("=")[2] for folder in store.superseded_folders()] == [
        str(bucket)
    ] * 2
    current_df = table.read(RunStore(spark, store.root))
    assert_same_rows(current_df, [(key, 4 if key == 7 else 1) for key in range(500)])


def test_migrates_unbucketed_keyed_table(spark, store):
    table = KeyedTable("rows", "key string", ("key",))
    versioned_schema = f"key string, {DELETED_COLUMN} boolean, _version int"
    append(
        store,
        "old",
        rows=make_df(spark, [("a", False, 1), ("b", False, 1)], versioned_schema),
    )
    store.run_once(
        "new",
        partial(table.upsert, rows=make_df(spark, [("a", True, 0)], versioned_schema)),
    )
    assert_same_rows(table.read(store), [("b",)])


def test_loading_long_commit_log_reads_few_files(spark, store, monkeypatch):
    for i in range(203):
        store.commit(Attempt(store, str(i)))
    read_calls = []
    original_read_text = runs.read_text
    monkeypatch.setattr(
        runs,
        "read_text",
        lambda *args: read_calls.append(args) or original_read_text(*args),
    )
    assert RunStore(spark, store.root).commits == store.commits
    assert len(read_calls) < 10


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in path


def test_cleanup_removes_only_short_lived_tables(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_tables(spark) as materialize_temp:
        (path,) = materialize_temp(spark.range(1, numPartitions=1)).inputFiles()
        assert glob_exists(spark, path)
    assert not glob_exists(spark, path)
    assert retained_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
