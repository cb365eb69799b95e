"""Corpus pipeline tests. The insults and the password are synthetic test data."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm.queries import load_piece_coder, read_corpus_table
from tallyhouse.runtime.scratch import materialize
from tests.llm.corpora import (
    collect_by_id,
    generate_text,
    read_rows,
    with_conflicting_columns,
)


def test_each_stage_removes_only_expected_documents(spark, medium_tables):
    rng = random.Random(18)
    clean_text = generate_text(rng, 3_000)
    benchmark_text = read_rows(medium_tables, "benchmark")[0]["text"]
    injected_texts = {
        "clean": clean_text,
        "toxicity": f"{generate_text(rng, 40)} stupid idiot {generate_text(rng, 9)} moron",
        "simhash_near_dedup": f"{clean_text} again",
        "benchmark_decontamination": f"{generate_text(rng, 90)} {benchmark_text}",
        "secret": "log in with password=notarealone please",
        "null": None,
    }
    ids = {
        name: doc_id for doc_id, name in enumerate(injected_texts, -len(injected_texts))
    }
    rows = [(ids[name], text) for name, text in injected_texts.items()]
    injected_df = spark.createDataFrame(rows + rows[:1], "doc_id bigint, text string")
    source_df = read_corpus_table(spark, medium_tables, "documents")
    docs_df = with_conflicting_columns(
        source_df.unionByName(injected_df, allowMissingColumns=True)
    )

    expected_dtypes = docs_df.dtypes
    expected_ids = set(ids.values())
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, medium_tables))
        expected_ids.discard(ids.get(name))
        assert collect_by_id(docs_df.filter("doc_id < 0")).keys() == expected_ids

    decoded_rows = collect_by_id(
        docs_df.withColumn("text", load_piece_coder(spark).decode(F.col("token_ids")))
    )
    assert docs_df.count() == len(decoded_rows) > 0.7 * source_df.count()
    decoded_texts = [
        decoded_rows[ids[name]]["text"] for name in ("clean", "secret", "null")
    ]
    assert decoded_texts == [clean_text, "log in with [REDACTED] please", ""]


def test_empty_tables_produce_empty_output(spark, small_tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = read_corpus_table(spark, small_tables, name)
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
