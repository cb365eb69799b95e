import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.queries import load_sql, url_verdicts
from tallyhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_mined_rules,
    filter_urls,
    create_listed_rules,
    mine_rules,
    parse_urls,
)
from tests.compare import assert_matches_sql
from tests.llm.corpora import read_rows, with_conflicting_columns

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://NET/",
    "http://a.net",
    "http://a.net?/",
    "http://internet/",
    "http://a.net:80/",
    "HTTP://WWW.Example.NET/en/x?q=http://b.net/#/",
    "http://myexample.net/en/",
    "http://example.net/EN/",
    "http://İÄ.org/fr/\nline",
    "http://" + "a." * 20_000 + "example.com/de/" + "b/" * 20_000,
]


def make_pages(spark, urls):
    pages_df = spark.createDataFrame(enumerate(urls), "page_id bigint, url string")
    return with_conflicting_columns(pages_df)


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(17)
    token_sets = [sorted(rng.sample("abcdefgh", rng.randrange(6))) for _ in range(600)]
    is_blocked = [
        ({"a", "b"} <= set(tokens) or "h" in tokens) != (rng.random() < 0.04)
        for tokens in token_sets
    ]
    return [
        (i, tokens, BLOCK if blocked else ALLOW)
        for i, (tokens, blocked) in enumerate(zip(token_sets, is_blocked))
    ]


def assert_equal_to_brute_force(spark, baskets, **options):
    verdict_counts = defaultdict(Counter)
    for _, tokens, verdict in baskets:
        for itemset in (
            s for size in range(len(tokens)) for s in combinations(tokens, size + 1)
        ):
            verdict_counts[itemset][verdict] += 1
    confident_rules = {
        itemset: (support_count / counts.total(), support_count / len(baskets), verdict)
        for itemset, counts in verdict_counts.items()
        for verdict, support_count in counts.items()
        if support_count >= 9 and support_count / counts.total() >= 0.9
    }
    pruned_rules = {
        itemset: rule
        for itemset, rule in confident_rules.items()
        if all(
            confident_rules.get(s, [0])[0] < rule[0]
            for s in combinations(itemset, len(itemset) - 1)
        )
    }

    urls_df = spark.createDataFrame(
        baskets, "id bigint, tokens array<string>, verdict string"
    )
    rules_df = mine_rules(urls_df, min_urls=9, **options)
    mined_rules = {
        tuple(r.tokens): (r.confidence, r.support, r.verdict)
        for r in rules_df.collect()
    }
    assert mined_rules == pruned_rules
    assert rules_df.count() == len(pruned_rules)
    applicable_rules = {
        url_id: [r for s, r in confident_rules.items() if {*s} <= {*tokens}]
        for url_id, tokens, _ in baskets
    }
    matched_rules = {
        row.id: row.mined[:3] for row in apply_mined_rules(urls_df, rules_df).collect()
    }
    assert matched_rules == {
        url_id: max(rules) for url_id, rules in applicable_rules.items() if rules
    }


def test_mined_and_applied_rules_match_brute_force(spark, baskets):
    assert_equal_to_brute_force(spark, baskets)


def test_levelwise_itemset_mining_matches_brute_force(spark, baskets):
    assert_equal_to_brute_force(spark, baskets, tokens_per_url=2)


def test_rules_for_long_urls_match_brute_force(spark):
    rng = random.Random(23)
    cooccurring_tokens = {"a": "axy", "b": "bz"}
    samples = [rng.sample("abcdefghijklmno", size) for size in [13] * 10 + [4] * 300]
    token_sets = [
        sorted("".join(cooccurring_tokens.get(token, token) for token in tokens))
        for tokens in samples
    ]
    is_blocked = [
        {*"ab"} <= {*tokens} or {*"cde"} <= {*tokens} for tokens in token_sets
    ]
    rows = [
        (i, tokens, BLOCK if blocked else ALLOW)
        for i, (tokens, blocked) in enumerate(zip(token_sets, is_blocked))
    ]
    assert_equal_to_brute_force(spark, rows)


def test_token_combination_in_long_template_blocks_unlisted_site(spark):
    template = "/".join(f"t{i}" for i in range(40))
    listed_urls = [
        f"http://bad/{template}/free/chips",
        "http://good/free",
        "http://good/chips",
    ] * 20
    listed_rules = create_listed_rules(spark, [("bad", "", BLOCK), ("good", "", ALLOW)])
    unlisted_urls = ["http://new/chips-for-free", "http://new/t0", "http://new/free"]
    rows = sorted(
        filter_urls(
            make_pages(spark, unlisted_urls + listed_urls), listed_rules
        ).collect()
    )
    assert [row.verdict for row in rows[:3]] == [BLOCK, BLOCK, ALLOW]


def test_blocks_unlisted_site_only_when_both_tokens_match(spark):
    site_by_path = {"free/chips": "bad", "free/books": "good", "fish/chips": "good"}
    listed_urls = [
        f"http://s{i}.{site}/{path}/{i}"
        for path, site in site_by_path.items()
        for i in range(20)
    ]
    listed_rules = create_listed_rules(
        spark, [("bad", "", BLOCK), ("GOOD", None, ALLOW), (None, "/", BLOCK)]
    )
    unlisted_urls = [
        "http://new/chips-for-free",
        "http://new/free",
        "http://new/chips",
        None,
    ]
    rows = sorted(
        filter_urls(
            make_pages(spark, unlisted_urls + listed_urls), listed_rules
        ).collect()
    )
    assert [row.verdict for row in rows[:4]] == [BLOCK, ALLOW, ALLOW, ALLOW]
    assert (rows[0].rule, rows[0].mined_rule) == (None, "path:chips path:free")


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    url = "http://bad/" + "/".join(f"t{i}" for i in range(80))
    parsed_df = parse_urls(make_pages(spark, [url] * 300), "page_id", "url")
    rules_df = mine_rules(parsed_df.withColumn("verdict", F.lit(BLOCK)))
    assert [len(rule.tokens) for rule in rules_df.collect()] == [1] * 81


@pytest.mark.parametrize("is_empty", [False, True])
def test_listed_rules_match_reference_sql(spark, small_tables, tmp_path, is_empty):
    urls = (
        []
        if is_empty
        else EDGE_CASE_URLS * 2
        + [row["url"] for row in read_rows(small_tables, "pages")]
    )
    make_pages(spark, urls).select("page_id", "url").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    verdicts_df = url_verdicts(spark, str(tmp_path))
    assert {row.verdict for row in verdicts_df.collect()} <= {ALLOW, BLOCK}
    listed_df = verdicts_df.withColumn(
        "verdict", F.when(F.isnotnull("rule"), F.col("verdict"))
    )
    listed_df = listed_df.drop("mined_rule", "confidence")
    assert_matches_sql(listed_df, str(tmp_path), load_sql("listed_url_rules"))


def test_tokens_beyond_per_url_limit_count_toward_confidence_and_support(spark):
    rows = [(["shop"], "block")] * 20 + [(["news", "daily", "shop"], "allow")] * 10
    rows += [(["a", "b", "spam"], "block")] * 30 + [(["a", "b"], "block")] * 20
    rows += [(["spam"], "block")] * 10 + [(["news", "daily", "spam"], "allow")] * 2
    labeled_df = spark.createDataFrame(rows, "tokens array<string>, verdict string")
    rules = mine_rules(labeled_df, tokens_per_url=2).collect()
    assert sorted(rule.tokens for rule in rules) == [
        ["a"],
        ["b"],
        ["daily"],
        ["news"],
        ["spam"],
    ]
    for rule in rules:
        verdicts = [
            verdict for tokens, verdict in rows if set(rule.tokens) <= set(tokens)
        ]
        support_count = verdicts.count(rule.verdict)
        assert (rule.confidence, rule.support) == (
            support_count / len(verdicts),
            support_count / len(rows),
        )
