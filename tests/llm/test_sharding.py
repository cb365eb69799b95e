import random
import zlib
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm.queries import NUM_SHARDS, document_shards
from tallyhouse.llm.sharding import assign_balanced_shards
from tests.llm.corpora import collect_by_id, read_rows, with_conflicting_columns


def place(spark, sizes, edges, num_shards, partitions=3, **options):
    docs_df = spark.createDataFrame(sizes, "doc_id bigint, size bigint").repartition(
        partitions
    )
    edges = spark.createDataFrame(edges, "source bigint, target bigint")
    rows = collect_by_id(
        assign_balanced_shards(
            with_conflicting_columns(docs_df), edges, num_shards, **options
        )
    )
    assert_contiguous_slots(rows)
    return {doc_id: row["shard"] for doc_id, row in rows.items()}


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows.values():
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def compute_shard_sizes(shard_by_doc, sizes):
    totals = Counter()
    for doc_id, size in sizes:
        totals[shard_by_doc[doc_id]] += size
    return sorted(totals.values())


def test_colocates_communities_when_shards_are_at_capacity(spark):
    rng = random.Random(8)
    sizes = [(doc_id, rng.randrange(50, 150)) for doc_id in range(2_400)]
    edges = [(a, b) for a in range(2_400) for b in range(a - a % 6, a)]
    shard_by_doc = place(spark, sizes, edges, 4)
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.05 * len(edges)
    assert compute_shard_sizes(shard_by_doc, sizes) == pytest.approx(
        [sum(dict(sizes).values()) / 4] * 4, rel=0.01
    )


def test_splits_oversized_group_independently_of_input_partitioning(spark):
    sizes = [(doc_id, 10) for doc_id in range(3_000)]
    edges = [(doc_id, 0) for doc_id in range(1, 1_000)]
    shard_by_doc = place(spark, sizes, edges, 10)
    assert compute_shard_sizes(shard_by_doc, sizes) == [3_000] * 10
    assert sum(shard_by_doc[doc_id] == shard_by_doc[0] for doc_id in range(1_000)) > 280
    assert place(spark, sizes, edges, 10, partitions=7) == shard_by_doc


def test_handles_invalid_and_duplicate_rows_and_edges(spark):
    sizes = [(1, None), (2, -4), (3, 1), (3, 1), (None, 5), (4, 2)]
    edges = [(1, 1), (1, None), (2, 99), (1, 2), (2, 1), (1, 2)]
    assert place(spark, sizes, edges, 3).keys() == {1, 2, 3, 4}
    assert place(spark, [], [], 3) == {}


def test_query_balances_shard_sizes_and_colocates_duplicates(spark, medium_tables):
    rows = collect_by_id(document_shards(spark, medium_tables))
    shards_by_content = defaultdict(list)
    for doc in read_rows(medium_tables, "documents"):
        row, content = rows[doc["doc_id"]], doc["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 16,
            zlib.crc32(content),
        )
        shards_by_content[content].append(row["shard"])
    assert_contiguous_slots(rows)
    sizes = {doc_id: row["size"] for doc_id, row in rows.items()}
    totals = compute_shard_sizes(
        {doc_id: row["shard"] for doc_id, row in rows.items()}, sizes.items()
    )
    assert totals == pytest.approx(
        [sum(totals) / NUM_SHARDS] * NUM_SHARDS, abs=max(sizes.values())
    )
    is_colocated = [
        len(set(shards)) == 1
        for shards in shards_by_content.values()
        if len(shards) > 1
    ]
    assert sum(is_colocated) >= 0.95 * len(is_colocated) > 0
