import math

import numpy as np
import pytest

from tabwright.llm import vector_index
from tabwright.llm.centroid_graph import (
    CentroidGraph,
    balanced_centroids,
    squared_distances,
)
from tabwright.llm.vector_index import VectorIndex
from tests.support import NAN, assert_rows_equal, table

SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbours(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        distances = np.sqrt(((matrix - vectors[query_id]) ** 2).sum(axis=1))
        top_k = [row for row in np.lexsort((ids, distances)) if ids[row] != query_id][
            :k
        ]
        rows += [
            (query_id, n + 1, int(ids[row]), float(distances[row]))
            for n, row in enumerate(top_k)
        ]
    return rows


@pytest.fixture(scope="module")
def vectors() -> dict[int, list]:
    """Return Gaussian clusters, grid points with tied distances and duplicates of one vector.

    The duplicates make up a third of the data. All vectors are offset far from the origin.
    """
    rng = np.random.default_rng(0)
    clusters = rng.normal(size=(20, 1, 8)) * 4 + rng.normal(size=(20, 60, 8))
    parts = clusters.reshape(-1, 8), rng.integers(0, 2, (200, 8)), np.full((700, 8), 9)
    return dict(zip(rng.permutation(2100).tolist(), (np.vstack(parts) + 1e3).tolist()))


@pytest.fixture(scope="module")
def index(spark, vectors) -> VectorIndex:
    return VectorIndex.build(
        table(spark, vectors.items(), SCHEMA), sample_components=8000
    )


def test_centroid_graph_search_approximates_brute_force():
    points = np.random.default_rng(1).normal(size=(8000, 8))
    graph = CentroidGraph.build(balanced_centroids(points, 400))
    distances = np.sqrt(squared_distances(points, graph.centroids))
    assert np.bincount(distances.argmin(axis=1)).max() < 3 * 8000 / 400

    queries, distances = points[:200], distances[:200]
    assert (
        graph.nearest(queries, 8)[0][:, 0] == distances.argmin(axis=1)
    ).mean() > 0.97
    expected = set(
        zip(*np.nonzero(distances <= 2 * distances.min(axis=1, keepdims=True)))
    )
    actual = set(zip(*graph.within_ratio(queries, 2, np.ones(400), least=0)))
    assert len(expected ^ actual) < 0.01 * len(expected)


def test_replicates_only_boundary_vectors_and_prunes_occluded_centroids():
    graph = CentroidGraph.build(np.array([[0.0], [10.0], [10.1]]))
    row_indices, list_ids = graph.homes(np.array([[1.0], [4.9]]), most=3, ratio=1.1)
    assert list(zip(row_indices, list_ids)) == [(0, 0), (1, 0), (1, 1)]


def test_every_vector_is_in_one_to_three_posting_lists(index, vectors):
    replica_counts = dict(index.postings.groupBy("id").count().collect())
    assert replica_counts.keys() == vectors.keys() and set(replica_counts.values()) == {
        1,
        2,
        3,
    }


def test_search_with_infinite_ratio_is_exact_across_tiles(
    spark, monkeypatch, index, vectors
):
    monkeypatch.setattr(vector_index, "BLOCK_VECTORS", 25)
    queries_df = table(spark, vectors.items(), SCHEMA).filter("vec_id % 50 = 0")
    expected = exact_neighbours(vectors, range(0, 2100, 50), 10)
    assert_rows_equal(index.search(queries_df, ratio=math.inf), expected)


def test_calibrated_ratio_maintains_recall_on_other_queries(spark, index, vectors):
    queries_df = table(spark, vectors.items(), SCHEMA).filter("vec_id % 5 = 0")
    actual = (
        index.search(queries_df, trial_queries=100)
        .select("query_id", "vec_id")
        .collect()
    )
    expected = {
        (row[0], row[2]) for row in exact_neighbours(vectors, range(0, 2100, 5), 10)
    }
    assert len(actual) == len(expected)
    assert len(expected.intersection(actual)) >= 0.95 * len(expected)


def test_search_with_minimum_ratio_still_returns_k_neighbours(spark, index, vectors):
    queries_df = table(spark, vectors.items(), SCHEMA).filter("vec_id < 20")
    counts_df = index.search(queries_df, k=150, ratio=1).groupBy("query_id").count()
    assert_rows_equal(counts_df, [(query_id, 150) for query_id in range(20)])


def test_ignores_invalid_and_duplicate_rows(spark):
    valid = {0: [1.0, 0.0], 1: [0.0, 1.0], 2: [0.0, -1.0]}
    invalid = [None, [], [0.0, 0.0], [NAN, 1.0], [None, 1.0], [-math.inf, 1.0], [1.0]]
    rows = [
        *valid.items(),
        (1, valid[1]),
        (None, [1.0, 0.0]),
        *enumerate(invalid, start=3),
    ]
    df = table(
        spark, [(*row, "x") for row in rows], "n int, v array<float>, group string"
    )
    result_df = VectorIndex.build(df, "n", "v").search(
        df, id_column="n", vector_column="v"
    )
    assert_rows_equal(result_df, exact_neighbours(valid, valid, 10))


def test_search_compares_at_most_k_plus_one_duplicates_of_a_vector(
    spark, monkeypatch, index, vectors
):
    original_search_tile = vector_index._search_tile
    hot_vector = [1009.0] * 8

    def checked_search_tile(k, tile, query_indices, candidate_indices):
        assert (
            tile["vector"].take(candidate_indices).to_pylist().count(hot_vector)
            <= k + 1
        )
        return original_search_tile(k, tile, query_indices, candidate_indices)

    monkeypatch.setattr(vector_index, "_search_tile", checked_search_tile)
    duplicates = [(i, vector) for i, vector in vectors.items() if vector == hot_vector]
    expected = exact_neighbours(vectors, dict(duplicates), 10)
    assert_rows_equal(index.search(table(spark, duplicates, SCHEMA)), expected)
