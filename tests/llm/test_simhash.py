import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tallyhouse.llm.queries import simhash_components
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    golay,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_rows,
)

UINT64_MASK = (1 << 64) - 1


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(nodes, edges):
    labels, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def components(fingerprints, max_distance=4):
    bits = {node: value & UINT64_MASK for node, value in fingerprints.items()}
    edges = [
        (a, b)
        for a, b in combinations(bits, 2)
        if (bits[a] ^ bits[b]).bit_count() <= max_distance
    ]
    return brute_force_components(fingerprints, edges)


def test_golay_code_is_perfect():
    words_per_codeword = np.bincount(golay.decode(np.arange(1 << 23)))
    assert words_per_codeword.tolist() == [2_048] * 4_096


def test_each_word_has_one_or_six_nearby_codewords():
    codewords = golay.nearby_codewords(np.arange(2_048))
    assert Counter((codewords >= 0).sum(axis=1).tolist()) == {1: 277, 6: 1_771}


def test_fingerprints_within_hamming_distance_four_share_a_join_key():
    rng = random.Random(5)
    segments = (range(22), range(22, 43), range(43, 64))
    for flips_per_segment in [
        split for split in product(range(5), repeat=3) if sum(split) <= 4
    ] * 40:
        value = rng.getrandbits(64)
        flip_mask = sum(
            1 << bit
            for bits in map(rng.sample, segments, flips_per_segment)
            for bit in bits
        )
        keys, flipped_keys = (
            golay.generate_join_keys(to_signed_int64([x]))[0]
            for x in (value, value ^ flip_mask)
        )
        assert set(keys) & set(flipped_keys)


@pytest.mark.parametrize(("distance", "tile_side"), [(4, 1_024), (4, 16), (2, 16)])
def test_connected_components_match_all_pairs_comparison(spark, distance, tile_side):
    rng, values = random.Random(6), set()
    for cluster_size in (300, 20, 20, 20, *[2] * 200):
        center = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randrange(5))
            values.add(center ^ sum(1 << bit for bit in flipped_bits))
    values = to_signed_int64(list(values)).tolist()
    fingerprints_df = spark.createDataFrame(zip(values), "fingerprint bigint")
    edges = link_fingerprints(fingerprints_df, distance, tile_side).collect()
    assert brute_force_components(values, edges) == components(
        dict(zip(values, values)), distance
    )
    assert len(edges) < 5 * len(values)


def test_rejects_distance_beyond_join_key_guarantee(spark):
    with pytest.raises(ValueError, match="guarantee"):
        link_fingerprints(spark.range(1).toDF("fingerprint"), 5)


def test_groups_match_brute_force_on_duplicates_and_edge_cases(spark):
    rng = random.Random(7)
    originals = [generate_text(rng, 300) for _ in range(20)]
    near_duplicates = [
        f"{text.upper()} {generate_text(rng, rng.randrange(12))}"
        for text in originals * 5
    ]
    texts = [*near_duplicates, *EDGE_CASE_TEXTS, *originals, *[originals[0]] * 60]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    rows = collect_by_id(near_duplicate_groups(make_documents(spark, texts)))
    assert {
        doc_id: row["fingerprint"] & UINT64_MASK for doc_id, row in rows.items()
    } == fingerprints
    assert {doc_id: row["component_id"] for doc_id, row in rows.items()} == components(
        fingerprints
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = ["a b", "A  B", "a b", "c", "c", None, "", "d"]
    docs_df = make_documents(spark, texts, [3, 2, 9, 4, 4, 6, 5, None])
    docs_df = docs_df.select(*reversed(docs_df.columns))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 4, 5]
    assert deduplicated_df.columns == docs_df.columns


def test_query_matches_brute_force(spark, small_tables):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_rows(small_tables, "documents")
    }
    expected = {
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in components(fingerprints).items()
    }
    assert (
        set(map(tuple, simhash_components(spark, small_tables).collect())) == expected
    )
