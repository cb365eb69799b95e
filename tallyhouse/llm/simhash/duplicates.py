"""Near-duplicate document grouping and deduplication with SimHash."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.components import find_component_roots
from tallyhouse.algorithms.skew import hot_keys, skew_lookup_join
from tallyhouse.functions.text import exact_column
from tallyhouse.llm.batches import text_or_empty
from tallyhouse.llm.simhash.fingerprints import simhash
from tallyhouse.llm.simhash.golay import MAX_DISTANCE
from tallyhouse.llm.simhash.links import link_fingerprints
from tallyhouse.runtime.scratch import materialize, short_lived_shuffles


def near_duplicate_groups(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the integer ``key``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within a Hamming distance of ``max_distance`` are linked, and each connected
    component is identified by its smallest key. Null and blank texts have fingerprint zero, which
    is linked like any other. Duplicate rows are preserved. Rows with a null key and all other
    columns are dropped.

    Fingerprints are deduplicated before the self-join, so exact duplicates add no comparisons.
    """
    fingerprint = simhash(text_or_empty(text), shingle_words)
    keyed_docs = docs.filter(exact_column(key).isNotNull()).select(
        exact_column(key), fingerprint
    )
    fingerprints = materialize(keyed_docs.toDF("id", "fingerprint"))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )
    with short_lived_shuffles(docs.sparkSession):
        edges = link_fingerprints(distinct_fingerprints, max_distance)
        roots = find_component_roots(edges.toDF("node", "parent")).toDF(
            "fingerprint", "root"
        )

    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = skew_lookup_join(with_roots, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    labelled = skew_lookup_join(
        fingerprints,
        component_lookup,
        ["fingerprint"],
        salted=hot_keys(fingerprints, "fingerprint"),
    )
    return labelled.select(F.col("id").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``key`` in each group from :func:`near_duplicate_groups`.

    Rows that share a key are treated as duplicates, and only one is kept. All columns are preserved.
    """
    texts = docs.select(exact_column(key), exact_column(text)).toDF("doc_id", "text")
    groups = near_duplicate_groups(
        texts, shingle_words=shingle_words, max_distance=max_distance
    )
    canonical_keys = (
        groups.filter(F.col("doc_id") == F.col("component_id"))
        .select("doc_id")
        .toDF(key)
    )
    return (
        docs.join(canonical_keys, [key], "left_semi")
        .dropDuplicates([key])
        .to(docs.schema)
    )
