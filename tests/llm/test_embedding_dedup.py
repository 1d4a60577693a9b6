import math

import numpy as np
import pytest

from tabwright.llm import embedding_dedup
from tabwright.llm.embedding_dedup import find_near_duplicate_vectors
from tabwright.llm.lattice import E8_ROOTS, LatticeHash, nearest_lattice_points
from tests.llm.support import smallest_reachable
from tests.support import NAN, assert_rows_equal, table


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        orthogonal - (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_decoding_returns_nearest_lattice_points():
    points = np.random.default_rng(0).normal(size=(500, 8)) * 3
    decoded = nearest_lattice_points(points)
    assert len(E8_ROOTS) == 240 and (decoded.sum(axis=1) % 2 == 0).all()
    assert (
        np.isin(decoded % 1, [0, 0.5]).all()
        and (np.ptp(decoded % 1, axis=1) == 0).all()
    )
    neighbor_dists = np.linalg.norm(
        points[:, None] - decoded[:, None] - E8_ROOTS, axis=2
    )
    assert (
        np.linalg.norm(points - decoded, axis=1) <= neighbor_dists.min(axis=1)
    ).all()


@pytest.mark.parametrize(
    ("dimension", "threshold", "size"),
    [(64, 0.95, 1000), (300, 0.95, 10**7), (64, 0.99, 1000)],
)
def test_pairs_at_threshold_collide_and_unrelated_vectors_do_not(
    dimension, threshold, size
):
    rng = np.random.default_rng(1)
    lsh = LatticeHash.sized_for(size)
    vectors = normalize(rng.normal(size=(1000, dimension)))
    a = lsh.cells(vectors, threshold)
    b = lsh.cells(rotate_to_cosine(vectors, threshold, rng), threshold)
    assert (a[:, :, None] == b[:, None]).any(axis=(1, 2)).mean() > 0.99
    assert len(np.unique(a)) > 0.999 * a.size


def test_matches_brute_force_when_dense_cluster_spans_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 25)
    rng = np.random.default_rng(2)
    vectors = list(normalize(rng.normal(size=(60, 32))))
    vectors += [vectors[0]] * 60 + [
        rotate_to_cosine(vectors[0], 0.99, rng) for _ in range(70)
    ]
    vectors += [
        rotate_to_cosine(vectors[1], 0.9501, rng),
        rotate_to_cosine(vectors[2], 0.9499, rng),
        vectors[3],
    ]
    for _ in range(10):
        vectors.append(rotate_to_cosine(vectors[-1], 0.96, rng))
    ids = (rng.permutation(len(vectors)) * 2**33).tolist()
    unit_vectors = np.array(vectors)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = smallest_reachable(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )
    expected = [
        (i, int(n) - 1, component_ids[i], component_ids[i] == i)
        for i, n in zip(ids, adjacency.sum(1))
    ]

    vectors[3], vectors[-1], hot_vector = (
        vectors[3] * 1e200,
        vectors[-1] * 1e-200,
        vectors[0].tolist(),
    )
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        hot_vector[1:],
        *([value, *hot_vector[1:]] for value in (None, NAN, math.inf)),
    ]
    rows = [
        *zip(ids, map(list, vectors)),
        *enumerate(invalid_vectors * 2, start=1),
        (None, hot_vector),
    ]
    df = table(
        spark, [(*row, 0) for row in rows + rows[:3]], "n long, v array<double>, id int"
    )
    expected += [
        (i, 0, i, True) for i in [*range(1, 2 * len(invalid_vectors) + 1), None]
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(df, id_column="n", vector_column="v"), expected
    )


def test_matches_brute_force_for_cliques_and_nearby_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(3)
    centre = normalize(rng.normal(size=4))
    cosines = [0.9999] * 80 + rng.uniform(0.93, 1, 120).tolist()
    unit_vectors = rng.permutation(
        [rotate_to_cosine(centre, cosine, rng) for cosine in cosines] * 2
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    ids = range(len(unit_vectors))
    component_ids = smallest_reachable(ids, np.argwhere(adjacency).tolist())
    df = table(
        spark, enumerate(unit_vectors.tolist()), "vec_id long, embedding array<double>"
    )
    expected = [
        (i, int(adjacency[i].sum()) - 1, component_ids[i], component_ids[i] == i)
        for i in ids
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(df, hashing=LatticeHash(tables=48)), expected
    )


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*args) -> None:
        raise AssertionError("A clique was compared pair by pair")

    monkeypatch.setattr(embedding_dedup, "_count_links", fail_if_called)
    rng = np.random.default_rng(4)
    cluster = rotate_to_cosine(
        np.tile(normalize(rng.normal(size=32)), (3000, 1)), 0.999, rng
    )
    df = table(
        spark, enumerate(cluster.tolist()), "vec_id long, embedding array<double>"
    )
    assert_rows_equal(
        find_near_duplicate_vectors(df), [(i, 2999, 0, i == 0) for i in range(3000)]
    )
