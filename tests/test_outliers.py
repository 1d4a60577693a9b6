import numpy as np
import pytest

from tabwright.operators.group_outliers import outliers_by_group
from tabwright.operators.outliers import (
    Fences,
    box_plot_stats,
    count_outliers,
    outlier_values,
    outlier_summary,
    preview_outliers,
)
from tabwright.operators.trimming import compute_trim_history
from tests.support import NAN, assert_rows_equal, table


def numbers(spark, values):
    return table(spark, enumerate(values), "id int, `x.y` double")


def iqr_fences(values: np.ndarray) -> tuple[float, float]:
    q1, q3 = np.quantile(values, [0.25, 0.75]).tolist()
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def test_capping_clips_outliers_and_keeps_missing_values(spark):
    df = numbers(spark, [1, 2, 3, 4, 100, None, NAN])
    fences = Fences.fit(df, ["x.y"])
    assert fences.limits == {"x.y": [-1, 7]}
    assert_rows_equal(fences.transform(df), enumerate([1, 2, 3, 4, 7, None, None]))
    assert_rows_equal(outlier_values(df, fences, "id"), [(4, "x.y", 100, "high")])
    assert_rows_equal(
        df.filter(~fences.any_outlier(df)).select("id"), zip([0, 1, 2, 3, 5, 6])
    )


@pytest.mark.parametrize(
    ("values", "verdict"),
    [
        ([1, 2, 3, 4, 7], (5, -1, 7, 0, 0, False)),
        ([0, 10, 10, 10, 10], (5, 10, 10, 1, 0, True)),
        ([None, NAN], (0, None, None, 0, 0, False)),
        ([], (0, None, None, 0, 0, False)),
    ],
)
def test_outlier_summary_edge_cases(spark, values, verdict):
    df = numbers(spark, values)
    assert_rows_equal(outlier_summary(df, Fences.fit(df, ["x.y"])), [("x.y", *verdict)])
    assert count_outliers(df, ["x.y"]) == {"x.y": verdict[3] + verdict[4]}


@pytest.mark.parametrize(("outliers", "shown"), [(0, 0), (10, 10), (11, 5)])
def test_preview_truncates_to_five_rows_above_ten_outliers(spark, outliers, shown):
    df = numbers(spark, [99] * outliers + [1] * 60)
    preview = preview_outliers(df, Fences.fit(df, ["x.y"]), "id")
    assert_rows_equal(preview, [("x.y", i, 99, outliers) for i in range(shown)])


def test_whiskers_are_observed_values(spark):
    df = numbers(spark, [-50, 1, 2, 3, 4, 5, 100, None])
    assert_rows_equal(box_plot_stats(df, ["x.y"]), [("x.y", 1.5, 3, 4.5, 1, 5, 1, 1)])


@pytest.mark.parametrize("large_from", [1, 100, 10**6])
def test_group_fences_are_independent_of_large_group_threshold(spark, large_from):
    rng = np.random.default_rng(0)
    groups = {
        f"g{size}": rng.lognormal(size=size).round(3) for size in (1, 2, 7, 150, 900)
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = table(
        spark,
        [*rows, (None, 1.0), ("g1", NAN), ("empty", None)],
        "`g.h` string, x double",
    )
    report = outliers_by_group(df, "g.h", "x", large_from=large_from)
    expected = []
    for key, values in groups.items():
        capped = values.clip(*iqr_fences(values))
        expected.append(
            (key, *iqr_fences(values), int((capped != values).sum()), capped.mean())
        )
    columns = "`g.h`", "low_fence", "high_fence", "n_outliers", "capped_mean"
    assert_rows_equal(report.select(*columns), expected)


def test_trimming_iterates_until_no_outliers_remain(spark):
    rng = np.random.default_rng(1)
    columns = {
        "tails": rng.standard_cauchy(500).round(2),
        "skewed": rng.lognormal(sigma=2, size=500),
        "constant": np.ones(500),
    }
    expected = []
    for name, values in columns.items():
        for iteration in range(1, 500):
            low, high = iqr_fences(values)
            inliers = values[(values >= low) & (values <= high)]
            expected.append(
                (name, iteration, len(values), low, high, len(values) - len(inliers))
            )
            if len(inliers) == len(values):
                break
            values = inliers
    schema = "tails double, skewed double, constant double, empty double"
    df = table(spark, zip(*columns.values(), [NAN] * 500), schema)
    assert_rows_equal(compute_trim_history(df, df.columns), expected)
    assert_rows_equal(compute_trim_history(df, ["empty"]), [])


@pytest.mark.parametrize(
    ("values", "fences", "outside"),
    [
        ([-np.inf, 0.0, 1.0, 1.5, 2.0, 2.5, 3.0, 1.79e308, np.inf], [-2, 6], (1, 2)),
        ([-np.inf, -np.inf, 0.0, 1.0], [-np.inf, np.inf], (0, 0)),
        ([np.inf, np.inf], [np.inf, np.inf], (0, 0)),
    ],
)
def test_fences_handle_infinite_values(spark, values, fences, outside):
    df = numbers(spark, values)
    fitted = Fences.fit(df, ["x.y"])
    assert fitted.limits == {"x.y": fences}
    assert_rows_equal(
        outlier_summary(df, fitted).select("n_below", "n_above"), [outside]
    )
