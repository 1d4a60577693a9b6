"""Compare job results and output tables with reference results from pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest

from tabwright import Preparation
from tabwright.plans import assessment, density, encoding, features, outliers, scaling
from tabwright.sources.tables import load_table
from tests import brute_force
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def loans(small_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{small_dir}/applications.parquet").set_index(
        "application_id"
    )


@pytest.fixture(scope="module")
def passengers(small_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{small_dir}/passengers.parquet").set_index("passenger_id")


@pytest.fixture(scope="module")
def gems(small_dir) -> pd.DataFrame:
    numeric_pdf = pd.read_parquet(f"{small_dir}/gems.parquet").select_dtypes("number")
    return numeric_pdf.dropna().set_index("gem_id")


@pytest.fixture(scope="module")
def gem_scores(gems) -> pd.Series:
    scores = brute_force.local_outlier_factors(
        gems.index.to_numpy(), gems.to_numpy(float), 20
    )
    return pd.Series(scores, gems.index)


def test_rare_merge_tests_cover_all_rare_levels_of_string_columns(
    spark, small_dir, loans
):
    expected = []
    for name in loans.select_dtypes(object):
        level_stats = loans.groupby(name).target.agg(["size", "sum"]).astype(int)
        rare = level_stats[level_stats["size"] / len(loans) < 0.01]
        n, x = rare.sum()
        expected += [
            (name, level, n_a, x_a, n - n_a, x - x_a)
            for level, n_a, x_a in rare.itertuples()
        ]
    assert {"sector", "clerk_note"} <= {row[0] for row in expected}
    assert_rows_equal(
        assessment.rare_merge_tests(spark, small_dir).drop("z", "p_value"), expected
    )


def test_density_outliers_are_reported_with_percentile_range(
    spark, small_dir, gems, gem_scores
):
    percentiles = gems.quantile([0.01, 0.5, 0.99])
    expected = [
        (
            gem_id,
            name,
            gem_scores[gem_id],
            value,
            low,
            median,
            high,
            not low <= value <= high,
        )
        for (gem_id, name), value in gems[gem_scores < -1.5].stack().items()
        for low, median, high in [percentiles[name]]
    ]
    assert expected
    assert_rows_equal(density.explain_density_outliers(spark, small_dir), expected)


def test_outlier_map_uses_top_two_principal_components(
    spark, small_dir, out, gems, gem_scores
):
    standardised = ((gems - gems.mean()) / gems.std(ddof=0)).to_numpy()
    _, singular_values, axes = np.linalg.svd(standardised, full_matrices=False)
    axes = [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]]
    expected = zip(gems.index, *(standardised @ axis for axis in axes), gem_scores)
    assert_rows_equal(density.gem_outlier_map(spark, small_dir, out.root), expected)
    loadings = [
        (
            f"pc{i + 1}",
            name,
            weight,
            singular_values[i] ** 2 / (singular_values**2).sum(),
        )
        for i, axis in enumerate(axes)
        for name, weight in zip(gems, axis)
    ]
    assert_rows_equal(out.read("gem_components"), loadings)


def test_ticket_group_scores_break_ties_by_ticket(spark, small_dir, passengers):
    aggregations = {"ticket": "size", "age": ["min", "max"], "fare": "max"}
    groups = passengers.groupby("ticket").agg(aggregations).dropna().sort_index()
    scores = brute_force.local_outlier_factors(
        np.arange(len(groups)), groups.to_numpy(float), 20
    )
    expected = [
        (*row, s, -1 if s < -1.5 else 1) for row, s in zip(groups.itertuples(), scores)
    ]
    assert_rows_equal(density.unusual_ticket_groups(spark, small_dir), expected)


def test_levels_are_reported_before_and_after_merging(spark, small_dir, out, loans):
    encoding.consolidate_rare_levels(spark, small_dir, out.root)
    raw = loans.income_type
    is_rare = raw.map(raw.value_counts()) < len(raw) / 100
    stages = {"before": raw, "after": raw.mask(is_rare, "Rare")}
    expected = [
        (stage, *row)
        for stage, levels in stages.items()
        for row in loans.target.groupby(levels).agg(["size", "mean"]).itertuples()
    ]
    report = out.read("levels_before_and_after").where(
        "column_name IN ('income_type', 'sector')"
    )
    assert_rows_equal(
        report.select("stage", "level", "n_rows", "target_mean"), expected
    )


def test_survival_rates_are_written_per_flag_and_group(
    spark, small_dir, out, passengers
):
    assessment.flag_feature_tests(spark, small_dir, out.root)
    features.interaction_features(spark, small_dir, out.root)
    grades = pd.qcut(passengers.age * passengers.pclass, 4, list("DCBA")).astype(object)
    for table_name, column, levels in [
        (
            "survival_by_flag",
            "has_cabin",
            passengers.cabin.notna().astype(int).astype(str),
        ),
        ("survival_by_group", "age_pclass_cut", grades),
    ]:
        rates = (
            out.read(table_name)
            .where(f"column_name = '{column}'")
            .select("level", "target_mean")
        )
        assert_rows_equal(rates, passengers.survived.groupby(levels).mean().items())


def test_minmax_scaling_saves_fitted_bounds(spark, small_dir, out):
    scaling.minmax_scale_gems(spark, small_dir, out.root)
    numeric_pdf = (
        pd.read_parquet(f"{small_dir}/gems.parquet").select_dtypes("number").iloc[:, 1:]
    )
    (scaler,) = Preparation.load(out, "gem_bounds").steps
    assert scaler.bounds == numeric_pdf.agg(["min", "max"]).to_dict("list")


def test_standard_and_robust_scaling_are_saved_and_invertible(
    spark, small_dir, out, loans
):
    scaling.standardise_applications(spark, small_dir, out.root)
    credit = loans.amt_credit
    columns = ("application_id", "amt_credit", "gender", "flag_email")
    raw = (
        load_table(spark, small_dir, "applications")
        .select(*columns)
        .fillna(np.nan)
        .collect()
    )
    for name, params in {
        "standard_scaled": (credit.mean(), credit.std(ddof=0)),
        "robust_scaled": (
            credit.median(),
            credit.quantile(0.75) - credit.quantile(0.25),
        ),
    }.items():
        (scaler,) = Preparation.load(out, f"{name}_fit").steps
        assert (
            scaler.centres["amt_credit"],
            scaler.divisors["amt_credit"],
        ) == pytest.approx(params)
        assert_rows_equal(
            scaler.inverse_transform(out.read(name)).select(*columns).fillna(np.nan),
            raw,
        )


def test_outlier_previews_include_all_passenger_columns(
    spark, small_dir, out, passengers
):
    outliers.outlying_passenger_records(spark, small_dir, out.root)
    q1, q3 = passengers.fare.quantile([0.25, 0.75])
    expected = passengers[passengers.fare > q3 + 1.5 * (q3 - q1)].sort_index().head()
    preview_df = out.read("outlier_previews").where("column_name = 'fare'")
    assert preview_df.columns == ["column_name", "passenger_id", *passengers]
    assert_rows_equal(
        preview_df.select("passenger_id", "full_name"), expected.full_name.items()
    )


def test_unparseable_dates_are_reported(spark, small_dir, out):
    features.review_feature_table(
        spark, small_dir, out.root, formats=["yyyy-MM-dd HH:mm:ss"]
    )
    reviews = pd.read_parquet(f"{small_dir}/course_reviews.parquet").drop_duplicates()
    raw_dates = reviews.melt("review_id", ["reviewed_at", "enrolled_at"]).dropna()
    fmt = "%Y-%m-%d %H:%M:%S"
    round_tripped = pd.to_datetime(
        raw_dates.value, format=fmt, errors="coerce"
    ).dt.strftime(fmt)
    unparsed = raw_dates[(raw_dates.value != "") & (round_tripped != raw_dates.value)]
    assert_rows_equal(out.read("unparsed_dates"), unparsed.itertuples(index=False))
