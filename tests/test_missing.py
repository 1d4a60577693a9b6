import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tabwright.functions.significance import two_sided_p_value
from tabwright.operators import missing, proportions
from tests.support import NAN, assert_rows_equal, table


@pytest.fixture
def gaps(spark):
    rows = [
        (1, 1, 2.0, ""),
        (2, 0, NAN, None),
        (3, None, None, None),
        (4, 1, 4.0, "NA"),
    ]
    return table(spark, rows, "id int, y bigint, `a.b` double, note string")


def test_nan_is_missing_but_empty_string_is_not(gaps):
    expected = [("a.b", 3, 2, 50, 1), ("note", 4, 2, 50, 2), ("y", 2, 1, 25, 3)]
    assert_rows_equal(missing.missing_report(gaps), expected)
    assert_rows_equal(gaps.filter(missing.is_complete(gaps)).select("id"), [(1,), (4,)])
    assert_rows_equal(
        missing.missing_pattern_counts(gaps), [("0000", 2), ("0011", 1), ("0111", 1)]
    )


def test_percentages_round_half_to_even(spark):
    df = spark.range(800).selectExpr(
        "nullif(id, 0) AS one", "IF(id < 3, NULL, id) AS three"
    )
    assert_rows_equal(missing.missing_report(df).select("ratio"), [(0.12,), (0.38,)])


def test_flags_are_added_for_columns_with_missing_values(gaps):
    flagged_df = missing.MissingFlags.fit(gaps).transform(gaps)
    assert flagged_df.columns[4:] == ["y_NA_FLAG", "a.b_NA_FLAG", "note_NA_FLAG"]
    assert flagged_df.filter("id = 2").first()[4:] == (0, 1, 1)


def test_columns_with_identical_missingness_are_perfectly_correlated(gaps):
    actual = missing.missing_flag_correlations(gaps.withColumn("none", lit(NAN)))
    r = 1 / math.sqrt(3)
    assert_rows_equal(
        actual, [("y", "a.b", 1, r), ("y", "note", 1, r), ("a.b", "note", 2, 1)]
    )


def test_target_rates_skip_null_targets(gaps):
    rates = missing.target_rates_by_flag(gaps.drop("note"), "y")
    assert_rows_equal(
        rates,
        [("y", 1, None, 0), ("y", 0, 2 / 3, 3), ("a.b", 1, 0, 1), ("a.b", 0, 1, 2)],
    )


def test_z_test_handles_known_and_undefined_cases(spark):
    rows = [
        (1, 204, 136, 687, 206),
        (2, 10, 5, 881, 337),
        (3, 0, 0, 5, 2),
        (4, 3, 3, 4, 4),
    ]
    groups_df = table(
        spark, rows, "id int, n_a bigint, x_a bigint, n_b bigint, x_b bigint"
    )
    actual = proportions.with_z_test(groups_df, "id").select(
        "id", F.round("z", 4), "p_value"
    )
    assert_rows_equal(
        actual, [(1, 9.4597, 0), (2, 0.7596, 0.4475), (3, None, None), (4, None, None)]
    )


def test_two_sided_p_value_has_double_precision(spark):
    z = col("id") / 10
    for z_score, p_value in (
        spark.range(-120, 400).select(z, two_sided_p_value(z)).collect()
    ):
        assert p_value == pytest.approx(
            math.erfc(abs(z_score) / math.sqrt(2)), abs=1e-14, rel=0
        )


def test_missingness_determined_by_level_is_structural(spark):
    rows = [("Y", 3.0, None), ("Y", 5.0, 1), ("N", NAN, None), (None, None, 1)] * 2
    df = table(spark, rows, "owns_car string, car_age double, score int")
    actual = missing.missingness_by_level(df, df.columns, ["owns_car"])
    assert_rows_equal(
        actual,
        [
            ("car_age", "owns_car", 3, 0.5, 0.0, 1.0, 1.0, True),
            ("score", "owns_car", 3, 0.5, 0.0, 1.0, 0.5**0.5, False),
        ],
    )
