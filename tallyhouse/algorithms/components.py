"""Connected components of rows that are linked by shared values.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), whose iteration
count is polylogarithmic in the length of the longest path. An edge always points from a ``node``
to a smaller ``parent``. No step builds adjacency lists, so the cost of a hot value stays linear in
its row count, even if a third of all rows share it.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.skew import skew_lookup_join
from tallyhouse.runtime.scratch import materialize

_ARROW_BATCHES_PER_CHUNK = 200
# More edges per task allow longer paths to be compressed in a single iteration.
_EDGES_PER_TASK = 250_000


def connected_components(
    rows: DataFrame, node_col: str, links_col: str, output_col: str
) -> DataFrame:
    """Replace ``links_col`` with ``output_col``, the minimum node id in the row's component.

    ``node_col`` is a unique integer column and ``links_col`` is an array column. Rows are connected
    if their arrays share a non-null value.
    """
    node_links = rows.select(
        F.col(node_col).alias("node"), F.explode(links_col).alias("link")
    ).dropna()
    link_parents = node_links.groupBy("link").agg(F.min("node").alias("parent"))
    labels = find_component_roots(
        skew_lookup_join(node_links, link_parents, ["link"], "inner")
    ).toDF(node_col, output_col)
    return (
        rows.drop(links_col)
        .join(labels, node_col, "left")
        .withColumn(output_col, F.coalesce(output_col, node_col))
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's root, the minimum node id, as ``parent``.

    Input edges between ``node`` and ``parent`` are undirected. Roots have no row in the result.
    """
    edges = materialize(
        edges.select("node", "parent").where(F.col("node") != F.col("parent"))
    )
    num_partitions = edges.count() // _EDGES_PER_TASK + 1
    edges = _compact_and_checkpoint(edges, num_partitions)
    while not _is_star_forest(edges):
        edges = _compact_and_checkpoint(_small_star(_large_star(edges)), num_partitions)
    return edges


def _get_min_parents(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(key)).agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    joined = skew_lookup_join(edges, _get_min_parents(edges, "parent"), ["parent"])
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    joined = skew_lookup_join(edges, _get_min_parents(edges, "node"), ["node"])
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("lowest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has degree one, which means its parent is a root."""
    endpoints = edges.select(F.posexplode(F.array("node", "parent")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("edges"), F.min("end").alias("first_end")
    )
    return degrees.where((F.col("first_end") == 0) & (F.col("edges") > 1)).isEmpty()


def _compact_and_checkpoint(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Drop self-loops and duplicates, compress paths per partition, and truncate the lineage.

    A Spark checkpoint would propagate the size estimate, which every join squares. After a dozen
    iterations, computing the estimate takes longer than the job itself. Materializing to a table
    resets it to the actual size.
    """

    def compress_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, _ARROW_BATCHES_PER_CHUNK)):
            ids, inverse = np.unique(pd.concat(chunk).to_numpy(), return_inverse=True)
            endpoints = inverse.reshape(-1, 2)
            parents = np.arange(len(ids))
            while np.any((roots := parents[endpoints])[:, 0] != roots[:, 1]):
                np.minimum.at(parents, roots.max(axis=1), roots.min(axis=1))
                while np.any((grandparents := parents[parents]) != parents):
                    parents = grandparents
            is_child = ids[parents] != ids
            yield pd.DataFrame(
                {"node": ids[is_child], "parent": ids[parents][is_child]}
            )

    distinct_edges = (
        edges.select("node", "parent")
        .where(F.col("node") != F.col("parent"))
        .distinct()
    )
    return materialize(
        distinct_edges.coalesce(num_partitions).mapInPandas(
            compress_paths, "node bigint, parent bigint"
        )
    )
