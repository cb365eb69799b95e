import math
from collections import defaultdict

import numpy as np
import pytest

from tallyhouse.llm.neighbours import VectorIndex
from tallyhouse.llm.neighbours.cross_polytope import CrossPolytopes, hadamard_transform
from tallyhouse.llm.queries import nearest_embeddings
from tests.llm.corpora import read_rows, with_conflicting_columns


def table(spark, rows):
    schema = "vec_id bigint, embedding array<double>"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def compute_recall(result, vectors, query_ids):
    """Return recall@10 for ``result``, asserting that its scores and ordering are exact."""
    neighbours_by_query, hits = defaultdict(list), 0
    for row in sorted(result.collect()):
        assert row.rank == len(neighbours_by_query[row.query_id]) + 1
        distance = math.dist(vectors[row.query_id], vectors[row.vec_id])
        assert row.score == pytest.approx(distance, rel=1e-12)
        neighbours_by_query[row.query_id].append((row.score, row.vec_id))
    assert neighbours_by_query.keys() == set(query_ids)
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(neighbours) and len(neighbours) == 10
        target = vectors[query_id]
        ground_truth = sorted(
            (math.dist(target, v), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        )
        hits += len(
            {vec_id for _, vec_id in ground_truth[:10]}
            & {vec_id for _, vec_id in neighbours}
        )
    return hits / (10 * len(neighbours_by_query))


def test_hadamard_transform_is_orthonormal_with_equal_magnitude_entries():
    matrix = hadamard_transform(np.eye(16))
    assert set(matrix.ravel()) == {0.25, -0.25}
    assert matrix @ matrix.T == pytest.approx(np.eye(16))


def test_probes_start_at_primary_bucket_and_cover_all_buckets():
    hashes = CrossPolytopes.sized(10, 200, tables=2, seed=0)
    vectors = np.random.default_rng(0).normal(size=(5, 10))
    all_probes = hashes.probes(vectors, hashes.buckets)
    assert len(hashes.axes) == 2
    assert np.sort(all_probes[0].ravel()).tolist() == list(range(2 * hashes.buckets))
    assert (hashes.probes(vectors * 1e200, 1) == all_probes[:, :, :1]).all()
    assert (hashes.probes(vectors, 7) == all_probes[:, :, :7]).all()


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(150, 24)).repeat(20, axis=0)
    points += 0.2 * rng.normal(size=(3_000, 24))
    vectors = dict(enumerate(points.tolist()))
    df = table(spark, list(vectors.items()))
    index = VectorIndex.build(df, bucket_rows=4)
    queries = df.filter("vec_id % 50 = 0")
    probes = index.probes_for_recall(queries, sample=20)
    assert probes < index.hashes.buckets / 50
    assert (
        compute_recall(
            index.search(queries, probes=probes), vectors, range(0, 3_000, 50)
        )
        >= 0.9
    )


def test_skewed_buckets_are_tiled_and_ties_break_by_lowest_id(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(900, 8)) * rng.uniform(0.1, 10, (900, 1))
    points[::3], points[1::3] = points[0], points[1] + 1e-7 * points[1::3]
    vectors = dict(enumerate(points.tolist()))
    df = table(spark, list(vectors.items()))
    result = VectorIndex.build(df).search(
        df.filter("vec_id % 10 = 0"), probes=32, tile_rows=40
    )
    assert compute_recall(result, vectors, range(0, 900, 10)) == 1


def test_skips_invalid_vectors_and_returns_all_candidates_from_small_index(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0]),
        (3, [1.0, 0.0, 3.0]),
        (3, [1.0, 0.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    df = table(spark, [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0, 1.0])])
    result = VectorIndex.build(df).search(df.filter("vec_id not in (2, 3)"), probes=1)
    assert sorted(map(tuple, result.collect())) == [(1, 1, 2, 2.0), (1, 2, 3, 3.0)]


def test_empty_table_returns_no_rows(spark):
    df = table(spark, [])
    assert VectorIndex.build(df).search(df).collect() == []


def test_query_meets_recall_target(spark, medium_tables):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_rows(medium_tables, "embeddings")
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    assert (
        compute_recall(nearest_embeddings(spark, medium_tables), vectors, query_ids)
        >= 0.9
    )
