import random
import re
from itertools import product, starmap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.decontamination import (
    benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tallyhouse.llm.decontamination.tiling import greedy_tiles
from tallyhouse.llm.queries import contaminated_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_rows,
)

QUESTION = "Jo has seventeen sheep. All but nine run away. How many sheep are left on the farm?"


def brute_force_tiling(pattern, text, min_match):
    """Compute greedy string tiling by checking every pair of start offsets."""
    pattern, text, tiles = [*pattern, None], [*text, None], []

    def extend_match(pattern_pos, text_pos):
        length = 0
        while None is not pattern[pattern_pos + length] == text[text_pos + length]:
            length += 1
        return pattern_pos, text_pos, length

    while True:
        matches = starmap(extend_match, product(range(len(pattern)), range(len(text))))
        pattern_pos, text_pos, length = max(matches, key=lambda match: match[2])
        if length < min_match:
            return tiles
        pattern[pattern_pos : pattern_pos + length] = text[
            text_pos : text_pos + length
        ] = [None] * length
        tiles.append((pattern_pos, text_pos, length))


def make_benchmark(spark, texts):
    return make_documents(spark, texts).withColumnRenamed("doc_id", "item_id")


tokens = st.lists(st.sampled_from([1, 1, 2, 2, 3, None]), max_size=40)


@settings(deadline=None, max_examples=400)
@given(tokens, tokens, st.integers(1, 4))
def test_hashed_tiling_matches_brute_force(pattern, text, min_match):
    assert greedy_tiles(pattern, text, min_match) == brute_force_tiling(
        pattern, text, min_match
    )


@pytest.mark.parametrize("min_coverage", [0.2, 0.5, 0.8])
def test_seed_filtering_matches_all_pairs_tiling(spark, min_coverage):
    rng = random.Random(15)
    items = [generate_text(rng, rng.randrange(8, 25), 7) for _ in range(15)]
    texts = [generate_text(rng, rng.randrange(90), 7) for _ in range(60)]
    expected = set()
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = brute_force_tiling(item.split(), text.split(), 3)
            if (
                coverage := sum(tile[2] for tile in tiles) / len(item.split())
            ) >= min_coverage:
                expected.add((doc_id, item_id, coverage, *tiles))
    options = {"min_match": 3, "min_coverage": min_coverage}
    overlaps = benchmark_overlaps(
        make_documents(spark, texts), make_benchmark(spark, items), **options
    )
    assert (
        {(*row[:3], *map(tuple, row.tiles)) for row in overlaps.collect()}
        == expected
        != set()
    )


def test_flags_reordered_and_reformatted_passages_but_not_common_phrases(spark):
    leaks = [
        "“HOW MANY sheep are left on the farm” – well, all but nine run away; so much for that.",
        f"{generate_text(random.Random(16), 200_000)} {QUESTION}",
        QUESTION * 2_000,
    ]
    docs = make_documents(
        spark, [*leaks, "How many sheep are there? " * 9, *EDGE_CASE_TEXTS]
    )
    overlaps = benchmark_overlaps(
        docs, make_benchmark(spark, [*EDGE_CASE_TEXTS, QUESTION, QUESTION.upper()])
    )
    flags = collect_by_id(flag_contaminated(docs, overlaps))
    flagged = {
        doc_id: (row["item_id"], row["n_items"])
        for doc_id, row in flags.items()
        if row["contaminated"]
    }
    edge_case_matches = {8: (4, 1), 9: (5, 1)}
    assert (
        flagged
        == dict.fromkeys(range(3), (len(EDGE_CASE_TEXTS), 1)) | edge_case_matches
    )
    clean_df = drop_contaminated(docs.union(docs), overlaps)
    assert sorted(row.doc_id for row in clean_df.collect()) == sorted(
        [*flags.keys() - flagged] * 2
    )
    assert clean_df.columns == docs.columns


def test_empty_benchmark_returns_no_overlaps(spark):
    assert (
        benchmark_overlaps(
            make_documents(spark, [QUESTION]), make_benchmark(spark, [])
        ).collect()
        == []
    )


def test_query_flags_documents_containing_benchmark_items(spark, medium_tables):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalize_text, read_rows(medium_tables, "benchmark")))
    texts = {
        doc["doc_id"]: normalize_text(doc)
        for doc in read_rows(medium_tables, "documents")
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows = collect_by_id(contaminated_documents(spark, medium_tables))
    assert rows.keys() == texts.keys()
    assert (
        {doc_id for doc_id, row in rows.items() if row["contaminated"]}
        == expected_ids
        != set()
    )
