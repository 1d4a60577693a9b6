"""Profile missing values and their patterns, to help choose between deletion and imputation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabwright.functions.columns import (
    typed_array,
    nan_to_null,
    numeric_columns,
    quoted,
    sum_sql,
)
from tabwright.operators import missing
from tabwright.operators.proportions import compare_missing_with_present
from tabwright.operators.roles import CATEGORICAL, classify_columns
from tabwright.plans.datasets import APPLICATION_IDS
from tabwright.session import run_concurrently, spread
from tabwright.sources.tables import load_table
from tabwright.sources.workspace import Workspace


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing counts and percentages for incomplete passenger columns, highest first."""
    return missing.missing_report(load_table(spark, data_dir, "passengers"))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position, type, and missing value counts and ratios of every loan column."""
    return missing.completeness(load_table(spark, data_dir, "applications"))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger rows with no missing values."""
    passengers = load_table(spark, data_dir, "passengers")
    return passengers.filter(missing.is_complete(passengers))


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger rows with at least one missing value."""
    passengers = load_table(spark, data_dir, "passengers")
    return nan_to_null(passengers.filter(~missing.is_complete(passengers)))


def complete_case_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how dropping incomplete passenger rows would shift each numeric column's mean."""
    passengers = load_table(spark, data_dir, "passengers")
    return missing.deletion_bias(
        passengers, numeric_columns(passengers, ["passenger_id"])
    )


def missing_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the loans with a 0/1 missing flag per incomplete column, and return the flags."""
    workspace = Workspace(spark, output_dir)
    loans = load_table(spark, data_dir, "applications")
    step = missing.MissingFlags.fit(loans)
    flag_cols = [quoted(name) for name in step.flag_names]
    return workspace.write(
        "flagged_applications", step.transform(spread(loans))
    ).select(
        "application_id",
        typed_array(flag_cols, "int").alias("flags"),
        expr(sum_sql(flag_cols)).alias("n_missing"),
    )


def missing_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare survival rates for missing and present values in each incomplete column."""
    return missing.target_rates_by_flag(
        load_table(spark, data_dir, "passengers"), "survived"
    )


def missingness_significance_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the default rate differs between missing and present values, per loan column."""
    return compare_missing_with_present(
        load_table(spark, data_dir, "applications"), "target"
    )


def structural_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structural missingness by measuring how well categorical loan columns explain it."""
    loans = load_table(spark, data_dir, "applications")
    partly_missing = missing.completeness(loans).filter(
        "n_missing > 0 AND n_present > 0"
    )
    missing_stats, roles = run_concurrently(
        spark, partly_missing.collect, lambda: classify_columns(loans, APPLICATION_IDS)
    )
    incomplete_cols = [row.column_name for row in missing_stats]
    return missing.missingness_by_level(
        loans, incomplete_cols, roles.having(CATEGORICAL)
    )


def nullity_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missingness patterns across loan columns, with their frequencies."""
    loans = load_table(spark, data_dir, "applications")
    return missing.missing_pattern_counts(loans).selectExpr(
        "pattern",
        "length(replace(pattern, '0')) AS n_missing_columns",
        "n_rows",
        f"n_rows / {loans.count()} AS share",
    )


def nullity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the missing flags of the loan columns."""
    return missing.missing_flag_correlations(
        load_table(spark, data_dir, "applications")
    )
