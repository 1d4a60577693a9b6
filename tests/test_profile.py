from datetime import date
from decimal import Decimal
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tabwright.operators import levels, profile
from tabwright.operators.correlation import correlations, find_redundant_pairs
from tabwright.operators.roles import classify_columns, approx_distinct_counts
from tabwright.plans.profiling import MAX_EXACT_DISTINCT, approx_column_roles
from tests.support import NAN, assert_rows_equal, table


def test_column_roles_change_at_cardinality_thresholds(spark):
    rows = [
        (
            i % 9,
            i % 10,
            " " * (i % 20),
            " " * (i % 21),
            NAN,
            date(2024, 1, 1 + i % 28),
            i > 5,
        )
        for i in range(100)
    ]
    schema = (
        "n9 int, n10 int, t20 string, t21 string, empty double, day date, flag boolean"
    )
    roles = classify_columns(table(spark, rows, schema))
    assert roles.having("numeric") == ["n10", "day"]
    assert roles.having("high_cardinality") == ["t21"]
    assert roles.categorical_text == ["t20"]
    assert roles.numeric_but_categorical == ["n9", "empty", "flag"]


def test_classifies_map_and_array_columns(spark):
    df = spark.range(50).selectExpr("map(1, id) AS many", "array(id % 2) AS few")
    assert classify_columns(df).roles == {"many": "numeric", "few": "categorical"}


def test_approx_distinct_counts_are_exact_at_low_cardinality_and_close_at_high(spark):
    df = spark.range(500_000, numPartitions=8).selectExpr(
        "id", "IF(id = 7, -1, id % 20) AS few"
    )
    distinct_counts = approx_distinct_counts(df, df.columns, MAX_EXACT_DISTINCT)
    assert distinct_counts == {"id": pytest.approx(500_000, rel=0.05), "few": 21}


def test_approx_column_roles_estimates_loan_cardinalities(spark, medium_dir):
    exact_counts = pd.read_parquet(f"{medium_dir}/applications.parquet").nunique()
    rows = approx_column_roles(spark, medium_dir).collect()
    assert [row.column_name for row in rows] == list(exact_counts.index)
    for name, estimate, _ in rows:
        assert estimate == pytest.approx(
            exact_counts[name], rel=0.05 if exact_counts[name] > 21 else 0
        )


def test_distinct_counts_normalise_nan_and_signed_zero(spark):
    rows = zip([0.0, -0.0, NAN, None], ["", "a", "A", "a "], [2**60, 2**60 + 1, 1, 1])
    df = table(spark, rows, "x double, t string, big bigint")
    assert_rows_equal(
        levels.count_distinct(df, df.columns), [("x", 1, 2), ("t", 4, 4), ("big", 3, 3)]
    )
    assert approx_distinct_counts(df, df.columns, 10) == {"x": 1, "t": 4, "big": 3}
    assert_rows_equal(levels.count_distinct(df.limit(0), ["x"]), [("x", 0, 0)])


def test_levels_use_decimal_notation_and_sort_numerically(spark):
    rows = [(x, Decimal("2.50")) for x in [10.0, 2.0, -0.0, 1e-7, 1e21, -1.5, NAN]]
    assert levels.collect_levels(
        table(spark, rows, "x double, d decimal(5,2)"), ["x", "d"]
    ) == {
        "x": ["-1.5", "0", "0.0000001", "2", "10", "1000000000000000000000"],
        "d": ["2.50"],
    }


def test_levels_are_ranked_by_frequency_and_by_first_occurrence(spark):
    df = table(
        spark, enumerate(["S", None, "Q", "C", "S", None]), "id int, port string"
    )
    assert_rows_equal(
        levels.value_counts(df, "port"), [("S", 2, 1), ("C", 1, 2), ("Q", 1, 3)]
    )
    first_seen_df = levels.first_occurrences(df, "port", "id").select(
        "position", "level"
    )
    assert_rows_equal(first_seen_df, [(1, "S"), (2, None), (3, "Q"), (4, "C")])


def test_describe_handles_single_value_constant_and_all_null_columns(spark):
    df = table(
        spark, [(4.0, 0.1, None), (NAN, 0.1, None)], "one double, same double, none int"
    )
    assert_rows_equal(
        profile.describe(df, df.columns, [50]),
        [
            ("one", 1, 4, None, 4, 4, 4),
            ("same", 2, 0.1, 0, 0.1, 0.1, 0.1),
            ("none", 0, None, None, None, None, None),
        ],
    )
    assert_rows_equal(profile.describe(df, []), [])
    assert_rows_equal(profile.shape(df), [(2, 3, 3, True)])


@pytest.mark.parametrize(
    "values", [np.arange(101) / 100, np.full(3, 7.0), np.array([0, 1e9])]
)
def test_histogram_matches_numpy_at_bin_edges(spark, values):
    df = table(
        spark, [(value, None) for value in [*values, NAN]], "x double, none double"
    )
    counts, edges = (array.tolist() for array in np.histogram(values, 20))
    expected = [("x", i, edges[i], edges[i + 1], counts[i]) for i in range(20)]
    assert_rows_equal(profile.histogram(df, df.columns), expected)


def test_correlations_use_pairwise_complete_rows(spark):
    rng, n = np.random.default_rng(0), 45_000
    base = rng.normal(size=n)
    is_odd = np.arange(n) % 2 == 1
    columns = {
        "base": base,
        "offset": 1e6 + base + rng.normal(size=n),
        "odd_only": np.where(is_odd, -base, NAN),
        "constant_on_odd": np.where(is_odd, 0.1, base),
        "far_on_even": np.where(is_odd, base + rng.normal(size=n), 1e12),
        "single": np.where(np.arange(n) == 3, 1.0, NAN),
        "none": np.full(n, NAN),
    }
    expected = []
    for (a, x), (b, y) in combinations(columns.items(), 2):
        x, y = x[~np.isnan(x + y)], y[~np.isnan(x + y)]
        has_variance = len(set(x)) > 1 and len(set(y)) > 1
        expected.append(
            (a, b, len(x), np.corrcoef(x, y)[0, 1] if has_variance else None)
        )
    df = table(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    corr_df = correlations(df, df.columns)
    assert_rows_equal(corr_df, expected)
    assert_rows_equal(find_redundant_pairs(corr_df), [("odd_only", "base", 1)])
    assert_rows_equal(
        correlations(df.limit(0), ["base", "none"]), [("base", "none", 0, None)]
    )
