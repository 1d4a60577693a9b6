import numpy as np
import pandas as pd
import pytest

from tabwright.operators import density, score_cuts
from tabwright.operators.neighbors import join
from tabwright.plans.density import approx_lof_scores, lof_elbow_cut
from tests import brute_force
from tests.support import NAN, assert_rows_equal, table

FEATURES = ["a", "b.c", "d"]
SCHEMA = "key bigint, a double, `b.c` double, d double"


def make_edge_case_points(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate IDs and points that cover nearest-neighbour edge cases.

    Includes a Gaussian cluster, a grid with tied distances, exact duplicates (a third of the
    points), near-duplicates and a few distant outliers.
    """
    rng = np.random.default_rng(seed)
    values = np.vstack(
        [
            rng.normal(size=(200, 3)) * [1, 50, 0.1] + [0, 1e6, 0],
            rng.integers(0, 5, size=(190, 3)),
            np.tile([2.5, 2.5, 2.5], (200, 1)),
            7 + rng.random((12, 3)) * 1e-10,
            rng.normal(size=(5, 3)) * 1e4,
        ]
    )
    return rng.permutation(len(values)) * 2**33, values


def make_points_df(spark, ids, values):
    return table(
        spark, [(i, *row) for i, row in zip(ids.tolist(), values.tolist())], SCHEMA
    )


@pytest.mark.parametrize("key", ["id + 0.5D", "format_string('é%03d', id)"])
def test_lof_supports_double_and_string_ids(spark, key):
    df = spark.range(50).selectExpr(
        f"{key} AS key", "IF(id = 7, 1e4, sqrt(id DIV 2)) AS x"
    )
    keys, values = zip(*df.collect())
    expected = brute_force.local_outlier_factors(
        np.arange(50), np.array(values)[:, None], 3
    )
    scores = density.local_outlier_factor(df, "key", ["x"], k=3)
    assert_rows_equal(scores.drop("label"), zip(keys, expected.tolist()))


def test_approx_lof_is_independent_of_parallelism(spark, monkeypatch):
    monkeypatch.setattr(join, "MIN_CELL_POINTS", 100)
    df = spark.range(1500, numPartitions=4).selectExpr(
        "id", "randn(1) * 50 AS x", "randn(99) AS y"
    )

    def collect_approx_scores(cores: int) -> list:
        monkeypatch.setattr(join, "parallelism", lambda spark: cores)
        return density.local_outlier_factor(df, "id", ["x", "y"], exact=False).collect()

    expected = collect_approx_scores(1)
    for cores in (4, 8):
        assert_rows_equal(collect_approx_scores(cores), expected)


def test_lof_matches_known_scores_and_skips_incomplete_rows(spark):
    rows = enumerate([-1.1, 0.2, 101.1, 0.3, None, NAN])
    scores = density.local_outlier_factor(
        table(spark, rows, "id int, x double"), "id", ["x"], 2
    )
    rounded = [(row.id, round(row.score, 4), row.label) for row in scores.collect()]
    assert_rows_equal(
        rounded, [(0, -0.9821, 1), (1, -1.037, 1), (2, -73.3697, -1), (3, -0.9821, 1)]
    )


@pytest.mark.parametrize("stretch", [1, 1000])
def test_approx_lof_is_accurate_with_many_or_few_rows_near_cell_boundaries(
    spark, monkeypatch, stretch
):
    monkeypatch.setattr(join, "CELL_POINTS", 800)
    feature_exprs = f"randn(1) * {stretch} AS x", "randn(99) AS y", "randn(999) AS z"
    df = spark.range(3000, numPartitions=8).selectExpr("id", *feature_exprs)
    points = df.toPandas().set_index("id")
    exact = brute_force.local_outlier_factors(
        points.index.to_numpy(), points.to_numpy(), 20
    )
    approx = density.local_outlier_factor(df, "id", list("xyz"), exact=False).toPandas()
    assert (abs(approx.sort_values("id").score / exact - 1) <= 0.05).mean() >= 0.95


def test_approx_lof_scores_row_in_singleton_cell(spark, monkeypatch):
    monkeypatch.setattr(join, "CELL_POINTS", 2000)
    df = spark.range(2000).selectExpr(
        "id", "double(id) AS x", "IF(id = 7, 1e6, 0) AS y"
    )
    scores = density.local_outlier_factor(df, "id", ["x", "y"], exact=False)
    assert_rows_equal(scores.where("label = -1").select("id"), [(7,)])


@pytest.mark.parametrize("count", [0, 1, 2, 5])
def test_lof_handles_fewer_rows_than_neighbours(spark, count):
    ids, values = (array[:count] for array in make_edge_case_points(0))
    scores = density.local_outlier_factor(
        make_points_df(spark, ids, values), "key", FEATURES
    )
    expected = (
        brute_force.local_outlier_factors(ids, values, 20).tolist() if count > 1 else []
    )
    assert_rows_equal(scores.drop("label"), zip(ids.tolist(), expected))


@pytest.mark.parametrize(
    ("scores", "removed"),
    [
        ([-9, -8, -7, -6, -1], [0, 1, 2]),
        ([-9, -6 - 1e-12, -6, -6, -1], [0]),
        ([-9, -8, -7], []),
    ],
)
def test_filter_below_rank_excludes_scores_within_tolerance_of_threshold(
    spark, scores, removed
):
    df = table(spark, enumerate(map(float, scores)), "id int, score double")
    assert_rows_equal(score_cuts.filter_below_rank(df, 3).select("id"), zip(removed))


@pytest.mark.parametrize(
    ("scores", "expected"),
    [
        (
            [-900, -300, -80, *np.linspace(-2, -1, 60)],
            [(0, 0, -2), (1, 1, -2), (2, 2, -2)],
        ),
        ([-50, -1, -1], [(0, 0, -1.5)]),
        ([-1.2, -1], []),
    ],
)
def test_elbow_threshold_is_where_score_curve_flattens(spark, scores, expected):
    df = table(spark, enumerate(map(float, scores)), "id int, score double")
    assert_rows_equal(score_cuts.filter_below_elbow(df, "id").drop("score"), expected)


def test_approx_gem_scores_are_accurate_and_elbow_cut_returns_lowest(spark, medium_dir):
    gems = (
        pd.read_parquet(f"{medium_dir}/gems.parquet").select_dtypes("number").dropna()
    )
    gems = gems.set_index("gem_id")
    exact = brute_force.local_outlier_factors(
        gems.index.to_numpy(), gems.to_numpy(float), 20
    )
    approx = approx_lof_scores(spark, medium_dir).toPandas().set_index("gem_id")
    assert len(approx) == len(gems)
    approx = approx.loc[gems.index]
    assert (abs(approx.score / exact - 1) <= 0.05).mean() >= 0.95
    assert (approx.label[exact < -2] == -1).mean() >= 0.9

    outliers = lof_elbow_cut(spark, medium_dir).toPandas()
    assert 0 < len(outliers) < (exact < -1.5).sum()
    assert set(outliers.gem_id) == set(
        gems.index[exact < outliers.cut_score[0] * (1 + 1e-9)]
    )
