import random
import re

import pytest

from tallyhouse.algorithms.edit_distance import fuzzy_match_names
from tallyhouse.algorithms.similar_texts import find_similar_pairs
from tallyhouse.queries.catalog import build_sql
from tallyhouse.queries.people import approx_similar_contacts, suggest_contact_matches
from tests import brute_force
from tests.builders import make_df, write_table
from tests.compare import assert_same_rows, to_multiset

NORMALIZATION_TABLE = str.maketrans(
    {"ä": "ae", "ö": "oe", "ü": "ue", "ß": "ss", " ": None, "-": None}
)


def add_typos(text: str, rng: random.Random, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "🎾"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    "crowded_block", [1_000, 2], ids=["plain blocks", "blocks cut again"]
)
def test_fuzzy_match_names_matches_brute_force(spark, crowded_block):
    rng = random.Random(0)
    base_names = ["", "ab", "abcdef", "annaadlerost", "sammelkontovereinsthekenord"]
    queries, targets = (
        {add_typos(name, rng, rng.randrange(4)) for name in base_names * 60}
        for _ in range(2)
    )
    matches_df = fuzzy_match_names(
        make_df(spark, zip(queries), "query string"),
        make_df(spark, zip(targets), "target string"),
        crowded_block,
    )
    pairs = [
        (query, target)
        for query in queries
        for target in targets
        if abs(len(query) - len(target)) < 3
    ]
    scored_pairs = [(*pair, brute_force.levenshtein(*pair)) for pair in pairs]
    assert_same_rows(matches_df, [pair for pair in scored_pairs if pair[2] <= 2])


def assert_high_recall(actual, expected):
    actual = to_multiset(actual)
    assert expected and set(actual.values()) == {1}
    assert set(actual) <= expected
    false_negatives = expected - set(actual)
    assert len(false_negatives) <= 0.02 * len(expected)
    assert all(similarity < 1 for *_, similarity in false_negatives)


@pytest.mark.parametrize(
    "crowded_bucket", [1_000, 1], ids=["plain buckets", "split buckets"]
)
def test_find_similar_pairs_has_high_recall_and_no_false_positives(
    spark, crowded_bucket
):
    rng = random.Random(0)
    base_texts = [
        "a",
        "ababab",
        "anna adler lindenweg 12",
        "sammelkonto vereinstheke am sportplatz 1",
    ]
    texts = dict(
        enumerate(add_typos(text, rng, rng.randrange(4)) for text in base_texts * 80)
    )
    texts_df = make_df(spark, texts.items(), "id bigint, text string")
    pairs_df = find_similar_pairs(texts_df, crowded_bucket=crowded_bucket)
    assert_high_recall(pairs_df, brute_force.similar_pairs(texts))


def test_find_similar_pairs_does_not_broadcast_full_text_tables(
    spark, tmp_path, monkeypatch, capsys
):
    # Synthetic addresses, each appearing twice.
    texts = {i: f"anna adler lindenweg {i // 2}" for i in range(40)}
    path = write_table(
        tmp_path / "texts.parquet", texts.items(), "id bigint, text string"
    )
    texts_df = spark.read.parquet(path)
    original_checkpoint = type(texts_df).checkpoint
    monkeypatch.setattr(
        type(texts_df), "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )

    pairs_df = find_similar_pairs(texts_df, crowded_bucket=1)
    pairs_df.explain()
    assert_high_recall(pairs_df, brute_force.similar_pairs(texts))
    assert set(
        re.findall(r"(\w+Join) \[(?:coalesce\()?text", capsys.readouterr().out)
    ) == {"SortMergeJoin"}


def test_approx_similar_contacts(spark, varied_tables):
    texts = {}
    for row in brute_force.read_rows(varied_tables, "contacts"):
        parts = row["first_name"], row["last_name"], row["street"] or ""
        if None not in parts:
            texts[row["contact_id"]] = " ".join(
                part.strip(" ") for part in parts
            ).lower()
    pairs_df = approx_similar_contacts(spark, varied_tables)
    assert_high_recall(pairs_df, brute_force.similar_pairs(texts))
