"""URL filtering with an allow/block list and association rules mined from labelled URLs.

Rules are mined and ranked as in Liu, Hsu and Ma, "Integrating Classification and Association Rule
Mining" (1998), using Spark's FP-growth, or a level-wise search when URLs have too many tokens.
The implementation uses only the DataFrame API.
"""

from collections.abc import Iterable, Iterator

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.algorithms.frames import (
    prevent_recomputation,
    create_empty_df,
    union_by_name,
)
from tallyhouse.algorithms.skew import skew_lookup_join, spread
from tallyhouse.functions.text import ascii_lower, exact_column
from tallyhouse.llm.batches import text_or_empty
from tallyhouse.runtime.scratch import Materializer, materialize, short_lived_tables

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_URL_PARTS = ("host", "path", "query")
_LABEL_PREFIX = "="
_MINED_RULES_SCHEMA = "tokens array<string>, verdict string, confidence double, support double, key string"


def create_listed_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few ``(host, path, verdict)`` rules. Read long lists from files."""
    entries = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_entries = entries.cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(typed_entries))


def parse_urls(rows: DataFrame, key: str, url: str) -> DataFrame:
    """Parse each row's URL and return its ``id``, ``host``, ``path`` and ``tokens``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    A token is an alphanumeric sequence from the host, path or query, prefixed with the name of
    that part, such as ``path:casino``.
    """
    host, path, query = (
        F.regexp_extract(text_or_empty(url), _URL_PATTERN, group) for group in (1, 2, 3)
    )
    parts_df = rows.select(exact_column(key), ascii_lower(host), path, query).toDF(
        "id", *_URL_PARTS
    )

    def tokenize(part: str) -> Column:
        words = F.regexp_extract_all(
            ascii_lower(F.col(part)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(
            F.array_distinct(words), lambda word: F.concat(F.lit(f"{part}:"), word)
        )

    return parts_df.withColumn("tokens", F.concat(*map(tokenize, _URL_PARTS))).drop(
        "query"
    )


def apply_listed_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add the matching ``rule`` and its ``verdict`` to each parsed URL, or nulls if none matches.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule takes precedence, and ties resolve to block. A rule with a null path matches every
    path; rules with a null host or verdict are ignored.
    """
    host = ascii_lower(F.col("host"))
    path = text_or_empty("path")
    rule_name = F.concat(host, path)
    entry = F.struct(
        F.length(rule_name), "verdict", rule_name.alias("rule"), path.alias("path")
    )
    grouped_rules = rules_df.dropna(subset=["host", "verdict"]).groupBy(
        host.alias("domain")
    )
    host_rules_df = materialize(grouped_rules.agg(F.collect_set(entry).alias("own")))

    # Join once per distinct domain depth (number of labels) to avoid exploding the URL rows.
    depths = host_rules_df.select(F.size(F.split("domain", r"\."))).distinct().collect()
    result_df = urls_df.withColumn(
        "best", F.lit(None).cast(host_rules_df.schema["own"].dataType.elementType)
    )
    for (depth,) in depths:
        domains_df = result_df.withColumn(
            "domain", F.substring_index("host", ".", -depth)
        )
        matching_rules = F.filter(
            "own", lambda rule: F.col("path").startswith(rule["path"])
        )
        best_rule = F.greatest("best", F.array_max(matching_rules))
        result_df = (
            skew_lookup_join(domains_df, host_rules_df, ["domain"])
            .withColumn("best", best_rule)
            .drop("own")
        )
    return result_df.select(*urls_df.columns, "best.rule", "best.verdict")


def mine_rules(
    labelled_df: DataFrame,
    *,
    min_support: float = 0.002,
    min_urls: int = 5,
    min_confidence: float = 0.9,
    tokens_per_url: int = 12,
) -> DataFrame:
    """Mine ``tokens`` -> ``verdict`` association rules with their ``confidence`` and ``support``.

    A rule must hold for at least a ``min_support`` fraction of the labelled rows and at least
    ``min_urls`` of them. It is pruned if removing one of its tokens does not lower its confidence.
    Its rarest token is its ``key`` in the inverted index. Unlabelled input produces no rules.

    Args:
        tokens_per_url: Maximum basket size for FP-growth, which enumerates all 2 ** n subsets of a
            frequent basket with n tokens. If any basket is larger, itemsets are mined level by
            level instead. Both methods produce the same rules.
    """
    with short_lived_tables(labelled_df.sparkSession) as materializer:
        urls_df = labelled_df.select(
            F.array_distinct("tokens").alias("tokens"), "verdict"
        ).dropna()
        urls_df = materializer(
            urls_df.withColumn("row", F.monotonically_increasing_id())
        )
        url_count = urls_df.count()
        min_count = max(min_support * url_count, min_urls, 1)
        if url_count < min_count:
            return create_empty_df(labelled_df.sparkSession, _MINED_RULES_SCHEMA)
        occurrences_df = urls_df.select(
            "row", "verdict", F.explode("tokens").alias("token")
        )
        frequent_df = materializer(_find_frequent_tokens(occurrences_df, min_count))
        token_groups_df = materializer(_merge_equivalent_tokens(frequent_df))
        baskets_df = materializer(_build_baskets(occurrences_df, token_groups_df))
        basket_count, max_basket_size = baskets_df.agg(
            F.count("*"), F.max(F.size("items"))
        ).first()
        singletons_df = token_groups_df.withColumn("tokens", F.array("token"))
        candidate_dfs = [_most_frequent_verdicts(singletons_df)]
        if basket_count >= min_count and max_basket_size > tokens_per_url:
            candidate_dfs += map(
                _most_frequent_verdicts,
                _mine_itemsets_by_level(
                    baskets_df, singletons_df, min_count, materializer
                ),
            )
        elif basket_count >= min_count:
            items_df = baskets_df.select(
                F.array_append("items", _label_item()).alias("items")
            )
            itemsets_df = (
                FPGrowth(minSupport=(min_count - 0.5) / basket_count)
                .fit(items_df)
                .freqItemsets
            )
            candidate_dfs.append(_build_candidate_rules(itemsets_df, min_count))
        scored_df = union_by_name(candidate_dfs).withColumn(
            "confidence", F.col("hits") / F.col("fitting")
        )
        rules_df = materializer(scored_df.filter(F.col("confidence") >= min_confidence))
        indexed_df = _index_by_rarest_token(
            _expand_equivalent_tokens(
                _drop_redundant_rules(rules_df), token_groups_df, materializer
            ),
            frequent_df,
        )
        support = (F.col("hits") / url_count).alias("support")
        return materialize(
            indexed_df.select("tokens", "verdict", "confidence", support, "key")
        )


def _verdict_aggregates() -> tuple[Column, Column]:
    """Return aggregate expressions for the total ``hits`` and the sorted per-verdict counts."""
    verdict_counts = F.sort_array(F.collect_list(F.struct("hits", "verdict")))
    return F.sum("hits").alias("fitting"), verdict_counts.alias("tallies")


def _most_frequent_verdicts(sets: DataFrame) -> DataFrame:
    top_verdicts_df = sets.withColumn("best", F.array_max("tallies"))
    return top_verdicts_df.select("tokens", "best.*", "fitting").distinct()


def _find_frequent_tokens(occurrences_df: DataFrame, min_count: float) -> DataFrame:
    """Return tokens that occur in at least ``min_count`` URLs with the same verdict.

    Each token includes a 128-bit ``digest`` of the URLs it occurs in.
    """
    digest_halves = (F.bit_xor(F.xxhash64(F.lit(seed), "row")) for seed in (0, 1))
    verdict_counts_df = occurrences_df.groupBy("token", "verdict").agg(
        F.count("*").alias("hits"), F.array(*digest_halves).alias("digest")
    )
    digest = F.sort_array(F.collect_list("digest")).alias("digest")
    token_counts_df = verdict_counts_df.groupBy("token").agg(
        *_verdict_aggregates(), digest
    )
    return token_counts_df.filter(F.array_max("tallies")["hits"] >= min_count)


def _merge_equivalent_tokens(frequent_df: DataFrame) -> DataFrame:
    """Group tokens with identical URL sets into ``twins`` and pick a representative ``token``."""
    groups = frequent_df.groupBy("digest", "fitting", "tallies")
    return groups.agg(
        F.min("token").alias("token"), F.collect_list("token").alias("twins")
    )


def _build_baskets(occurrences_df: DataFrame, token_groups_df: DataFrame) -> DataFrame:
    """Return the ``verdict`` and candidate ``items`` of each URL with at least two candidates.

    Tokens with only one verdict are excluded: they already form rules with 100% confidence, so
    any larger itemset containing them would be pruned.
    """
    ambiguous_tokens_df = token_groups_df.filter(F.size("tallies") > 1).select("token")
    candidates_df = skew_lookup_join(
        occurrences_df, ambiguous_tokens_df, ["token"], "left_semi"
    )
    baskets_df = candidates_df.groupBy("row", "verdict").agg(
        F.sort_array(F.collect_list("token")).alias("items")
    )
    return baskets_df.filter(F.size("items") > 1).drop("row")


def _label_item() -> Column:
    return F.concat(F.lit(_LABEL_PREFIX), "verdict")


def _build_candidate_rules(itemsets_df: DataFrame, min_count: float) -> DataFrame:
    """Build a candidate rule from each frequent itemset with at least two tokens.

    ``fitting`` counts the matching baskets, and ``hits`` those with the most frequent verdict.
    """
    labels = F.filter("items", lambda item: item.startswith(_LABEL_PREFIX))
    parsed_df = itemsets_df.select(
        F.array_sort(F.array_except("items", labels)).alias("tokens"),
        F.substr(F.get(labels, 0), F.lit(len(_LABEL_PREFIX) + 1)).alias("verdict"),
        F.col("freq").alias("hits"),
    )
    top_verdict = F.max(F.when(F.isnotnull("verdict"), F.struct("hits", "verdict")))
    rules_df = parsed_df.groupBy("tokens").agg(
        top_verdict.alias("best"), F.max("hits").alias("fitting")
    )
    rules_df = rules_df.select("tokens", "best.*", "fitting")
    return rules_df.filter((F.size("tokens") > 1) & (F.col("hits") >= min_count))


def _mine_itemsets_by_level(
    baskets_df: DataFrame,
    singletons_df: DataFrame,
    min_count: float,
    materializer: Materializer,
) -> Iterator[DataFrame]:
    """Yield candidate itemsets with their verdict counts, one DataFrame per size from two upward.

    Each token of an unpruned rule excludes a URL with a different verdict that the remaining
    tokens match. This also holds for all of the rule's subsets, so only itemsets with this
    property are extended, until none remain.
    """
    has_misses = F.col("misses") > 0
    level_df = _explode_frequent_verdicts(singletons_df, min_count)
    prefixes_df = baskets_df.groupBy("verdict", "items").agg(
        F.count("*").alias("copies")
    )
    prefixes_df = prefixes_df.withColumn("prefix", F.array().cast("array<string>"))
    while not level_df.filter(has_misses).isEmpty():
        extended_df = materializer(
            _extend_prefixes(prefixes_df).withColumn(
                "branch", F.monotonically_increasing_id()
            )
        )
        occurrences_df = (
            spread(extended_df, "branch")
            .withColumn("token", F.explode("items"))
            .drop("items")
        )
        occurrences_df = occurrences_df.withColumn(
            "tokens", F.array_append("prefix", F.col("token"))
        )
        verdict_counts_df = occurrences_df.groupBy("tokens", "verdict").agg(
            F.sum("copies").alias("hits")
        )
        candidates_df = _explode_frequent_verdicts(
            verdict_counts_df.groupBy("tokens").agg(*_verdict_aggregates()), min_count
        )
        level_df = materializer(_prune_unimproved_itemsets(candidates_df, level_df))
        yield level_df
        extendable_df = level_df.filter(has_misses).select("tokens").distinct()
        remaining_df = skew_lookup_join(
            occurrences_df, extendable_df, ["tokens"], "left_semi"
        )
        items = F.sort_array(F.collect_list("token")).alias("items")
        prefixes_df = remaining_df.groupBy("branch", "prefix", "verdict", "copies").agg(
            items
        )


def _extend_prefixes(prefixes_df: DataFrame) -> DataFrame:
    """Extend ``prefix`` with each of its ``items`` in turn, keeping only the subsequent items."""
    exploded_df = prefixes_df.select("*", F.posexplode("items").alias("at", "token"))
    extended_df = exploded_df.withColumns(
        {
            "prefix": F.array_append("prefix", F.col("token")),
            "items": F.filter("items", lambda _, index: index > F.col("at")),
        }
    )
    groups = extended_df.filter(F.size("items") > 0).groupBy(
        "prefix", "items", "verdict"
    )
    return groups.agg(F.sum("copies").alias("copies"))


def _explode_frequent_verdicts(sets: DataFrame, min_count: float) -> DataFrame:
    """Return one row per itemset and ``verdict`` with at least ``min_count`` hits.

    ``misses`` counts the matching URLs that have a different verdict.
    """
    verdicts_df = sets.select("tokens", "fitting", "tallies", F.inline("tallies"))
    return verdicts_df.filter(F.col("hits") >= min_count).withColumn(
        "misses", F.col("fitting") - F.col("hits")
    )


def _prune_unimproved_itemsets(
    candidates_df: DataFrame, previous_level_df: DataFrame
) -> DataFrame:
    """Keep candidates whose immediate subsets all appear in the previous level with more misses."""
    subsets_df = previous_level_df.select("tokens", "verdict", "misses").toDF(
        "subset", "verdict", "before"
    )
    joined_df = skew_lookup_join(
        candidates_df.withColumn("subset", _explode_subsets()),
        subsets_df,
        ["subset", "verdict"],
    )
    improved_df = (
        joined_df.filter(F.col("misses") < F.col("before"))
        .groupBy(*candidates_df.columns)
        .count()
    )
    return improved_df.filter(F.col("count") == F.size("tokens")).drop("count")


def _explode_subsets() -> Column:
    return F.explode(
        F.transform("tokens", lambda token: F.array_remove("tokens", token))
    )


def _drop_redundant_rules(rules_df: DataFrame) -> DataFrame:
    subsets_df = rules_df.select("tokens", "confidence").toDF(
        "subset", "general_confidence"
    )
    joined_df = skew_lookup_join(
        rules_df.withColumn("subset", _explode_subsets()), subsets_df, ["subset"]
    )
    redundant_df = joined_df.filter(F.col("general_confidence") >= F.col("confidence"))
    return rules_df.join(redundant_df.select("tokens"), "tokens", "left_anti")


def _expand_equivalent_tokens(
    rules_df: DataFrame, token_groups_df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Expand each rule into every combination of equivalent tokens.

    This is needed because an unseen URL may contain only one token from a group.
    """
    rule_tokens_df = skew_lookup_join(
        rules_df.withColumn("token", F.explode("tokens")),
        token_groups_df.select("token", "twins"),
        ["token"],
    )
    choices_df = materializer(
        rule_tokens_df.groupBy(*rules_df.columns).agg(
            F.collect_list("twins").alias("choices")
        )
    )
    multi_token_groups = F.filter("choices", lambda group: F.size(group) > 1)
    fixed_tokens = F.flatten(F.filter("choices", lambda group: F.size(group) == 1))
    expanded_df = choices_df.withColumns(
        {"tokens": fixed_tokens, "choices": multi_token_groups}
    )
    for _ in range(expanded_df.agg(F.max(F.size("choices"))).first()[0] or 0):
        remaining_groups = F.filter("choices", lambda _, index: index > 0)
        next_group_df = spread(expanded_df, "tokens", "choices").withColumns(
            {"twins": F.get("choices", 0), "choices": remaining_groups}
        )
        exploded_df = next_group_df.withColumn("twin", F.explode_outer("twins"))
        expanded_df = exploded_df.withColumn(
            "tokens", F.array_compact(F.concat("tokens", F.array("twin")))
        )
    return expanded_df.withColumn("tokens", F.array_sort("tokens")).select(
        *rules_df.columns
    )


def _index_by_rarest_token(rules_df: DataFrame, frequent_df: DataFrame) -> DataFrame:
    token_counts_df = frequent_df.select("token", F.col("fitting").alias("urls"))
    rule_tokens_df = skew_lookup_join(
        rules_df.withColumn("token", F.explode("tokens")), token_counts_df, ["token"]
    )
    return rule_tokens_df.groupBy(*rules_df.columns).agg(
        F.min(F.struct("urls", "token"))["token"].alias("key")
    )


def apply_mined_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the ``id`` and best rule for each parsed URL that contains all tokens of a rule.

    Each URL is checked only against rules indexed under one of its tokens. Matches are ranked by
    confidence, then support, and ties resolve to block.
    """

    def matches_url(rule: Column) -> Column:
        return F.size(F.array_except(rule["tokens"], "tokens")) == 0

    entry = F.struct("confidence", "support", "verdict", "tokens")
    index_df = materialize(
        rules_df.groupBy("key").agg(F.collect_list(entry).alias("postings"))
    )
    candidates_df = skew_lookup_join(
        urls_df.select("id", "tokens", F.explode("tokens").alias("key")),
        index_df,
        ["key"],
    )
    matches_df = candidates_df.select(
        "id", F.array_max(F.filter("postings", matches_url)).alias("fit")
    )
    return (
        prevent_recomputation(matches_df, "fit")
        .dropna()
        .groupBy("id")
        .agg(F.max("fit").alias("mined"))
    )


def filter_urls(
    pages_df: DataFrame,
    listed_rules_df: DataFrame,
    mined_rules_df: DataFrame | None = None,
    *,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Classify each row using the listed rules, then the mined rules, defaulting to allow.

    If no mined rules are given, they are mined from ``pages_df`` using the listed rules' verdicts
    as labels. A null or malformed URL has an empty host and path and is allowed. Duplicate rows
    are preserved, including those with null keys. Other columns are dropped, and empty input
    produces no rows.

    Returns:
        A DataFrame with ``key``, ``host``, ``path``, the matching listed ``rule`` if any, the
        ``verdict``, and the ``mined_rule`` and its ``confidence`` if it determined the verdict.
    """
    labelled_df = apply_listed_rules(
        parse_urls(pages_df, key, url), listed_rules_df
    ).withColumnRenamed("id", "page")
    # Assign IDs during materialization so they stay unique even if a task is retried.
    urls_df = materialize(labelled_df.withColumn("id", F.monotonically_increasing_id()))
    rules_df = mine_rules(urls_df) if mined_rules_df is None else mined_rules_df
    classified_df = urls_df.join(
        apply_mined_rules(urls_df.filter(F.isnull("rule")), rules_df), "id", "left"
    )
    return classified_df.select(
        F.col("page").alias(key),
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "mined.verdict", F.lit(ALLOW)).alias("verdict"),
        F.array_join("mined.tokens", " ").alias("mined_rule"),
        "mined.confidence",
    )
