"""Tests for the auxiliary tables that jobs write in addition to their returned DataFrames."""

import pandas as pd
import pytest

from tabwright import Preparation
from tabwright.plans import encoding, missing_values, preparation, profiling, scaling
from tabwright.sources.tables import load_table
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def loans(small_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{small_dir}/applications.parquet").set_index(
        "application_id"
    )


@pytest.fixture(scope="module")
def passengers(small_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{small_dir}/passengers.parquet")


def test_feature_names_align_with_model_matrix(spark, small_dir, out, loans):
    matrix = preparation.application_model_matrix(spark, small_dir, out.root).toPandas()
    matrix = matrix.set_index("application_id").loc[loans.index]
    entries = out.read("matrix_entries").toPandas().sort_values("entry")
    features = {
        array_name: pd.DataFrame(matrix[array_name].tolist(), loans.index, group.name)
        for array_name, group in entries.groupby("array_name")
    }
    assert (features["numbers"].flag_email == loans.flag_email).all()
    assert (features["indicators"].owns_car_Y == (loans.owns_car == "Y")).all()

    feed_df = load_table(spark, small_dir, "application_feed").selectExpr(
        "*", "owns_car AS raw"
    )
    prepared = Preparation.load(out, "matrix_preparation").transform(feed_df).toPandas()
    assert {len(vector) for vector in prepared.numbers} == {
        len(features["numbers"].columns)
    }
    indicators = pd.DataFrame(
        prepared.indicators.tolist(), columns=features["indicators"].columns
    )
    assert (indicators.owns_car_Y == (prepared.raw == "Y")).all()


def test_every_numeric_column_is_binned_or_rejected(spark, small_dir, out, loans):
    rates_df = scaling.binned_target_rates(spark, small_dir, out.root)
    binned_cols = {row.column_name for row in rates_df.collect()}
    rejected_edges = dict(out.read("refused_columns").collect())
    cardinality = loans.drop(columns="employer_id").select_dtypes("number").nunique()
    assert sorted([*binned_cols, *rejected_edges]) == sorted(
        cardinality.index[cardinality >= 10]
    )
    assert rejected_edges and all(
        len(set(edges)) < 6 for edges in rejected_edges.values()
    )


def test_missing_flags_are_appended_after_original_columns(
    spark, small_dir, out, loans
):
    missing_values.missing_flags(spark, small_dir, out.root)
    flag_cols = [f"{name}_NA_FLAG" for name in loans.columns[loans.isna().any()]]
    assert out.read("flagged_applications").columns == [
        "application_id",
        *loans.columns,
        *flag_cols,
    ]


def test_role_counts_sum_to_column_count(spark, small_dir, out, loans, passengers):
    profiling.column_roles(spark, small_dir, out.root)
    counts_df = out.read("role_counts").selectExpr(
        "table_name",
        "n_rows",
        "n_columns",
        "n_categorical + n_numeric + n_high_cardinality",
    )
    expected = [
        ("passengers", len(passengers), 12, 12),
        ("applications", len(loans), 49, 49),
    ]
    assert_rows_equal(counts_df, expected)


def test_summary_and_histograms_cover_raw_and_scaled_age(
    spark, small_dir, out, passengers
):
    scaling.scale_and_bin_age(spark, small_dir, out.root)
    age = passengers.age.dropna()
    age_columns = {
        "age": age,
        "age_scaled": (age - age.min()) / (age.max() - age.min()),
    }
    summary_df = out.read("age_summary").select("column_name", "p90")
    assert_rows_equal(
        summary_df,
        [(name, values.quantile(0.9)) for name, values in age_columns.items()],
    )
    totals_df = out.read("age_histograms").groupBy("column_name").sum("n_rows")
    assert_rows_equal(totals_df, [(name, len(age)) for name in age_columns])


def test_saved_vocabulary_includes_every_ticket_and_null(
    spark, small_dir, out, passengers
):
    encoding.label_encode_tickets(spark, small_dir, out.root)
    labels = [*sorted(set(passengers.ticket.dropna())), None]
    assert_rows_equal(
        out.read("ticket_vocabulary").select("code", "label"), enumerate(labels)
    )
