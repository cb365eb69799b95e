import random
from collections import defaultdict

import pytest

from tallyhouse.algorithms.components import connected_components
from tallyhouse.algorithms.frames import estimate_size_bytes
from tallyhouse.queries.catalog import build_sql
from tallyhouse.queries.people import duplicate_contact_clusters
from tallyhouse.queries.reports import household_balances
from tests import brute_force
from tests.builders import make_df
from tests.compare import assert_same_rows


@pytest.fixture(autouse=True)
def many_tasks(monkeypatch):
    monkeypatch.setattr("tallyhouse.algorithms.components._EDGES_PER_TASK", 20)


@pytest.mark.parametrize("one_partition", ["true", "false"])
def test_components_of_long_chain_star_and_isolated_nodes(
    spark, configure, one_partition
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": one_partition})
    nodes = random.Random(0).sample(range(-(2**61), 2**61), 900)
    links = {node: [i, i + 1] for i, node in enumerate(nodes[:500])}
    links |= {node: [-1] for node in nodes[500:800]}
    links |= {node: [] for node in nodes[800:]}
    rows = [(node, [*link_keys, None]) for node, link_keys in links.items()]

    actual = connected_components(
        make_df(spark, rows, "id bigint, links array<int>"), "id", "links", "root"
    )
    assert_same_rows(actual, brute_force.components(links).items())


def test_size_estimate_stays_bounded_across_iterations(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain = spark.range(200).selectExpr(
        "xxhash64(id) AS node", "array(id, id + 1) AS links"
    )
    assert (
        estimate_size_bytes(connected_components(chain, "node", "links", "root"))
        < 2**40
    )


def load_normalized_contacts(data_dir: str) -> list[dict]:
    """Load non-company contacts and normalize the fields used for matching."""
    rows = brute_force.read_rows(data_dir, "contacts")
    for row in rows:
        for column in ("first_name", "last_name", "email", "street"):
            row[column] = (row[column] or "").strip(" ").lower()
        row["iban"] = (row["iban"] or "").replace(" ", "").lower()
        row["postcode"] = (row["postcode"] or "").strip(" ").removesuffix(".0")
    return [row for row in rows if "company" not in (row["group_ids"] or [])]


def brute_force_clusters(rows: list[dict], *rules: tuple[str, ...]) -> dict[int, int]:
    def get_match_keys(row):
        candidates = [(rule, *(row[column] for column in rule)) for rule in rules]
        return filter(all, candidates)

    return brute_force.components(
        {row["contact_id"]: get_match_keys(row) for row in rows}
    )


def test_duplicate_contact_clusters(spark, varied_tables):
    rows = load_normalized_contacts(varied_tables)
    rules = [("email",), ("iban",), ("last_name", "postcode")]
    cluster_by_contact = brute_force_clusters(
        rows, *(("first_name", *rule) for rule in rules)
    )
    ranks_by_cluster = defaultdict(list)
    for row in rows:
        rank = (
            row["group_ids"] != ["member"],
            row["group_ids"] != ["guest"],
            row["contact_id"],
        )
        ranks_by_cluster[cluster_by_contact[row["contact_id"]]].append(rank)
    assert_same_rows(
        duplicate_contact_clusters(spark, varied_tables),
        [
            (
                contact_id,
                cluster,
                len(ranks_by_cluster[cluster]),
                min(ranks_by_cluster[cluster])[-1],
            )
            for contact_id, cluster in cluster_by_contact.items()
        ],
    )
