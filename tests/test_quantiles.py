import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabwright.operators import quantiles
from tabwright.operators.quantiles import estimated_quantiles, exact_quantiles
from tabwright.operators.roles import numeric_distributions
from tabwright.plans.outliers import approx_outlier_capping
from tabwright.plans.profiling import approx_numeric_summary
from tabwright.plans.scaling import approx_quantile_bins
from tests.support import NAN, table

PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.75, 0.9, 1]
METHODS = [exact_quantiles, estimated_quantiles]


def assert_rank_close(values: np.ndarray, probability: float, estimate: float) -> None:
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


@pytest.fixture(scope="module")
def loan_numbers(medium_dir) -> pd.DataFrame:
    loans = pd.read_parquet(f"{medium_dir}/applications.parquet").set_index(
        "application_id"
    )
    numeric_pdf = loans.drop(columns="employer_id").select_dtypes("number")
    return numeric_pdf.loc[:, numeric_pdf.nunique() >= 10]


@pytest.mark.parametrize("fan_out", [8, quantiles.FAN_OUT])
def test_exact_quantiles_handle_edge_case_distributions(spark, monkeypatch, fan_out):
    monkeypatch.setattr(quantiles, "FAN_OUT", fan_out)
    rng, n = np.random.default_rng(0), 4000
    columns = {
        "plain": rng.normal(size=n),
        "narrow": 1.7e9 + rng.random(n),
        "vast": rng.choice([-1, 1], n) * 10 ** rng.uniform(-320, 300, n),
        "tied": np.where(rng.random(n) < 0.4, 5.0, 5 + rng.normal(size=n) * 1e-3),
        "adjacent": 1 + rng.integers(0, 7, n) * np.finfo(float).eps,
        "zeros": rng.choice([0.0, -0.0, 5e-324], n),
    }
    df = table(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    for name, actual in exact_quantiles(df, list(columns), PROBABILITIES).items():
        lower, upper = (
            np.quantile(columns[name], PROBABILITIES, method=m)
            for m in ("lower", "higher")
        )
        expected = lower + (upper - lower) * (np.array(PROBABILITIES) * (n - 1) % 1)
        assert list(actual.quantiles.values()) == expected.tolist()
        assert (
            actual.fewest_distinct
            <= len(np.unique(columns[name]))
            <= actual.most_distinct
        )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.integers(-3, 3).map(float) | st.floats(-1e6, 1e6), min_size=1, max_size=40
    )
)
def test_exact_quantiles_match_numpy_for_arbitrary_values(spark, values):
    df = table(spark, zip([*values, None, NAN]), "`a.b` double")
    actual = exact_quantiles(df, ["a.b"], PROBABILITIES)["a.b"]
    assert (actual.count, actual.minimum, actual.maximum) == (
        len(values),
        min(values),
        max(values),
    )
    assert list(actual.quantiles.values()) == pytest.approx(
        np.quantile(values, PROBABILITIES), abs=1e-9
    )


@pytest.mark.parametrize("method", METHODS)
@pytest.mark.parametrize("values", [[], [None, NAN]])
def test_empty_or_all_missing_column_has_null_quantiles(spark, method, values):
    df = table(spark, zip(values), "x double")
    assert method(df, ["x"], [0.5]) == {"x": quantiles.Distribution({0.5: None})}
    assert method(df, [], [0.5]) == {}


@pytest.mark.parametrize("method", METHODS)
def test_numeric_role_requires_ten_distinct_values_regardless_of_spacing(spark, method):
    rows = [(1e9 + i % 9, 1e9 + i % 10, i % 9, i % 10) for i in range(200)]
    df = table(spark, rows, "close_9 double, close_10 double, far_9 int, far_10 int")
    assert list(numeric_distributions(df, [0.5], method=method)) == [
        "close_10",
        "far_10",
    ]


def test_approx_quantiles_stay_within_rank_error_across_partitions(spark):
    n_rows = 2_000_000
    df = spark.range(n_rows, numPartitions=16).select(F.pow("id", 2).alias("x"))
    for probability, estimate in estimated_quantiles(df, ["x"], PROBABILITIES)[
        "x"
    ].quantiles.items():
        assert abs(estimate**0.5 / n_rows - probability) <= 0.001


def test_approx_loan_percentiles_stay_within_rank_error(
    spark, medium_dir, loan_numbers
):
    rows = approx_numeric_summary(spark, medium_dir).collect()
    assert len(rows) == 12 * len(loan_numbers.columns)
    for name, percent, n_present, estimate in rows:
        values = loan_numbers[name].dropna().to_numpy()
        assert n_present == len(values)
        assert_rank_close(values, percent / 100, estimate)


def test_output_table_is_capped_at_returned_fences(
    spark, medium_dir, loan_numbers, out
):
    rows = approx_outlier_capping(spark, medium_dir, out.root).collect()
    output_pdf = out.read("capped_applications").toPandas().set_index("application_id")
    assert {row.column_name for row in rows} == set(loan_numbers.columns)
    for row in rows:
        values = loan_numbers[row.column_name]
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert_rank_close(values.dropna().to_numpy(), 0.25, row.q1)
        assert_rank_close(values.dropna().to_numpy(), 0.75, row.q3)
        assert (row.low_fence, row.high_fence) == (
            row.q1 - iqr_margin,
            row.q3 + iqr_margin,
        )
        assert row.n_below == (values < row.low_fence).sum()
        assert row.n_above == (values > row.high_fence).sum()
        capped = values.astype(float).clip(row.low_fence, row.high_fence)
        assert row.capped_mean == pytest.approx(capped.mean())
        np.testing.assert_array_equal(
            output_pdf.loc[values.index, row.column_name], capped
        )


def test_grades_match_returned_bin_edges(spark, medium_dir, loan_numbers):
    rows = approx_quantile_bins(spark, medium_dir).collect()
    scores = loan_numbers.score_2
    (edges,) = {tuple(row.edges) for row in rows}
    for probability, edge in zip([0.25, 0.5, 0.75], edges, strict=True):
        assert_rank_close(scores.dropna().to_numpy(), probability, edge)
    expected = {
        i: "DCBA"[np.searchsorted(edges, s)] if s == s else None
        for i, s in scores.items()
    }
    assert {row.application_id: row.grade for row in rows} == expected
