"""Data profiling jobs: table shapes, column roles, distributions and correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabwright.functions.columns import (
    names_containing,
    nan_to_null,
    numeric_columns,
    string_columns,
)
from tabwright.operators import levels, profile
from tabwright.operators.correlation import correlations, find_redundant_pairs
from tabwright.operators.one_hot import FEWEST_LEVELS, MOST_LEVELS
from tabwright.operators.quantiles import estimated_quantiles
from tabwright.operators.reshape import union_all
from tabwright.operators.roles import (
    CATEGORICAL,
    HIGH_CARDINALITY,
    NUMERIC,
    ColumnRoles,
    classify_columns,
    numeric_distributions,
    approx_distinct_counts,
)
from tabwright.plans.datasets import APPLICATION_IDS, SCHEMAS
from tabwright.session import run_concurrently
from tabwright.sources.tables import load_table, create_small_df
from tabwright.sources.workspace import Workspace

# Distinct counts are exact up to this limit, and have a standard error below 1% above it.
MAX_EXACT_DISTINCT = 8000
# The absolute correlation above which a column is considered redundant.
REDUNDANCY_THRESHOLD = 0.92


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape and total missing value count of each raw table."""
    shapes = {
        name: profile.shape(load_table(spark, data_dir, name)) for name in SCHEMAS
    }
    return union_all(
        df.select(lit(name).alias("table_name"), "*") for name, df in shapes.items()
    )


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five passengers with the smallest IDs as a preview."""
    return nan_to_null(
        profile.head(load_table(spark, data_dir, "passengers"), "passenger_id")
    )


def column_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the role of every passenger and loan column, and write role counts per table."""

    def classify_table(table: str) -> tuple[str, int, ColumnRoles]:
        df = load_table(spark, data_dir, table)
        return table, df.count(), classify_columns(df)

    results = run_concurrently(
        spark,
        lambda: classify_table("passengers"),
        lambda: classify_table("applications"),
    )
    summary_rows, column_rows = [], []
    for table, n_rows, table_roles in results:
        numeric_categoricals = table_roles.numeric_but_categorical
        counts = (
            len(table_roles.having(role))
            for role in (CATEGORICAL, NUMERIC, HIGH_CARDINALITY)
        )
        summary_rows.append(
            (table, n_rows, len(table_roles.roles), *counts, len(numeric_categoricals))
        )
        for position, (name, role) in enumerate(table_roles.roles.items(), start=1):
            column_rows.append(
                (table, name, position, role, name in numeric_categoricals)
            )

    summary_schema = """table_name string, n_rows bigint, n_columns int, n_categorical int,
        n_numeric int, n_high_cardinality int, n_numeric_but_categorical int"""
    Workspace(spark, output_dir).write(
        "role_counts", create_small_df(spark, summary_rows, summary_schema)
    )
    schema = """table_name string, column_name string, position int, role string,
        numeric_but_categorical boolean"""
    return create_small_df(spark, column_rows, schema)


def approx_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and exact roles of the loan columns in one scan."""
    loans = load_table(spark, data_dir, "applications")
    cardinalities = approx_distinct_counts(loans, loans.columns, MAX_EXACT_DISTINCT)
    roles = ColumnRoles.of(loans, cardinalities).roles
    rows = [(name, cardinalities[name], role) for name, role in roles.items()]
    return create_small_df(
        spark, rows, "column_name string, distinct_estimate bigint, role string"
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of the loan columns, flagging binary and one-hot candidates."""
    loans = load_table(spark, data_dir, "applications")
    n_distinct = col("n_distinct")
    is_string = col("column_name").isin(string_columns(loans))
    return levels.count_distinct(loans, loans.columns).withColumns(
        {
            "is_binary": is_string & (n_distinct == 2),
            "is_one_hot": n_distinct.between(FEWEST_LEVELS, MOST_LEVELS),
        }
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and exact percentiles of each numeric loan column."""
    loans = load_table(spark, data_dir, "applications")
    columns = numeric_columns(loans, APPLICATION_IDS)
    return profile.describe(loans, columns, percents=(1, 5, 25, 50, 75, 90, 99))


def numeric_summary_by_name(
    spark: SparkSession, data_dir: str, *, piece: str = "score"
) -> DataFrame:
    """Return twelve exact percentiles of each numeric loan column whose name contains ``piece``."""
    loans = load_table(spark, data_dir, "applications")
    columns = names_containing(numeric_columns(loans), piece)
    return profile.describe(loans, columns, profile.DETAILED_PERCENTILES)


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute twelve approximate percentiles of every numeric loan column in one scan."""
    loans = load_table(spark, data_dir, "applications")
    probabilities = [percent / 100 for percent in profile.DETAILED_PERCENTILES]
    distributions = numeric_distributions(
        loans, probabilities, APPLICATION_IDS, estimated_quantiles
    )
    rows = [
        (name, percent, dist.count, dist.quantiles[percent / 100])
        for name, dist in distributions.items()
        for percent in profile.DETAILED_PERCENTILES
    ]
    schema = "column_name string, percent int, n_present bigint, estimate double"
    return create_small_df(spark, rows, schema)


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 20-bin equal-width histogram of every numeric loan column."""
    loans = load_table(spark, data_dir, "applications")
    return profile.histogram(loans, numeric_columns(loans, APPLICATION_IDS))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and percentage for each level of the categorical loan columns."""
    loans = load_table(spark, data_dir, "applications")
    columns = classify_columns(loans, APPLICATION_IDS).having(CATEGORICAL)
    percent = 100 * col("n_rows") / loans.count()
    return levels.level_counts(loans, columns).withColumn("percent", percent)


def ticket_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tickets by the number of passengers who share them."""
    return levels.value_counts(load_table(spark, data_dir, "passengers"), "ticket")


def distinct_values_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ports and cabins, including nulls, in order of first occurrence."""
    passengers = load_table(spark, data_dir, "passengers")
    ports, cabins = run_concurrently(
        spark,
        lambda: levels.first_occurrences(passengers, "embarked", "passenger_id"),
        lambda: levels.first_occurrences(passengers, "cabin", "passenger_id"),
    )
    return ports.unionByName(cabins)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of every pair of numeric loan columns."""
    loans = load_table(spark, data_dir, "applications")
    return correlations(loans, numeric_columns(loans, APPLICATION_IDS))


def screen_high_correlations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return loan columns highly correlated with an earlier one, and write the full matrix."""
    workspace = Workspace(spark, output_dir)
    matrix = workspace.write("correlation_matrix", correlation_matrix(spark, data_dir))
    return find_redundant_pairs(matrix, REDUNDANCY_THRESHOLD)
