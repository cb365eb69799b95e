"""Test that every query handles empty tables and synthetic edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.llm.__main__ import QUERIES, main
from tests.builders import make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, read_rows, with_conflicting_columns

TEXTS = [*EDGE_CASE_TEXTS, "ha" * 300_000, "one two three four five " * 40_000]
VECTORS = [
    [1.0, 2.0],
    [1.0, 2.0],
    [2.0],
    None,
    [],
    [0.0],
    [None],
    [float("nan")],
    [3e38, -3e38],
]
TABLES = {
    "documents": ("doc_id bigint, text string", list(enumerate(TEXTS))),
    "benchmark": (
        "item_id bigint, text string",
        [(None, "two three four five one"), (1, None)],
    ),
    "labels": (
        "doc_id bigint, toxic int",
        [(0, 1), (1, None), (2, 0), (None, 1), (8, 0), (99, 1)],
    ),
    "pages": (
        "page_id bigint, url string, html string",
        [(i, text, text) for i, text in enumerate(TEXTS)],
    ),
    "embeddings": ("vec_id bigint, embedding array<float>", list(enumerate(VECTORS))),
}


@pytest.mark.parametrize("copies", [0, 2])
def test_all_queries_return_expected_row_counts(spark, tmp_path, copies):
    for name, (schema, rows) in TABLES.items():
        df = with_conflicting_columns(make_df(spark, rows * copies, schema))
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    with ThreadPoolExecutor(max_workers=5) as pool:
        row_counts = pool.map(
            lambda query: len(query(spark, str(tmp_path)).toArrow()), QUERIES
        )

    expected = {query.__name__: copies * len(TEXTS) for query in QUERIES}
    if copies:
        expected |= {"document_shards": len(TEXTS), "nearest_embeddings": 3}
    assert dict(zip(expected, row_counts, strict=True)) == expected


def test_cli_runs_single_query(spark, small_tables, tmp_path):
    main(
        [
            "secret_spans",
            "--data",
            small_tables,
            "--output",
            f"{tmp_path}/spans.parquet",
        ]
    )
    assert len(read_rows(tmp_path, "spans")) == len(
        read_rows(small_tables, "documents")
    )
