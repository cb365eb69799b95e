"""Exact ranking by Euclidean distance, within a task and across tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MATCH_SCHEMA = "query_id bigint, id bigint, score double"

# Tolerance for rounding error in a matrix product, relative to the two vectors' squared norms.
_ROUNDING_TOLERANCE = 1e-12


def as_matrix(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    """Convert ``vectors`` to a zero-padded float64 matrix with at least ``min_width`` columns."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def find_nearest_neighbours(
    queries: pa.RecordBatch, rows: pa.RecordBatch, k: int
) -> tuple[np.ndarray, ...]:
    """Return the ``k`` nearest ``rows`` for each query as :data:`MATCH_SCHEMA` columns.

    Self-matches are excluded. A matrix product prunes most rows, and exact distances for the
    remaining candidates are computed from element-wise differences.
    """
    query_ids = queries["id"].to_numpy()
    ids = rows["id"].to_numpy()
    row_vectors = as_matrix(
        rows["vector"], max(queries["vector"].value_lengths().to_numpy())
    )
    query_vectors = as_matrix(queries["vector"], row_vectors.shape[1])
    is_not_self = query_ids[:, None] != ids
    sq_norms = (query_vectors**2).sum(axis=1)[:, None] + (row_vectors**2).sum(axis=1)
    sq_distances = np.where(
        is_not_self, sq_norms - 2 * query_vectors @ row_vectors.T, np.inf
    )
    kth = min(k, len(ids)) - 1
    threshold = np.partition(sq_distances + _ROUNDING_TOLERANCE * sq_norms, kth)[
        :, kth, None
    ]
    query_idx, row_idx = np.nonzero(
        is_not_self & ~(sq_distances - _ROUNDING_TOLERANCE * sq_norms > threshold)
    )

    scores = np.empty(len(row_idx))
    for start in range(0, len(row_idx), len(ids)):
        chunk = slice(start, start + len(ids))
        scores[chunk] = np.sqrt(
            np.cumsum(
                (query_vectors[query_idx[chunk]] - row_vectors[row_idx[chunk]]) ** 2, 1
            )[:, -1]
        )
    order = np.lexsort((ids[row_idx], scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return query_ids[query_idx[top_k]], ids[row_idx[top_k]], scores[top_k]


def get_top_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct ``matches`` for each query, with a ``rank`` column."""
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k).distinct()
