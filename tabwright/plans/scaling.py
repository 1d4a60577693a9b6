"""Feature scaling and equal-frequency binning jobs for numeric columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from tabwright.functions.columns import typed_array, array_sql, numeric_columns
from tabwright.operators import binning, profile
from tabwright.operators.quantiles import estimated_quantiles
from tabwright.operators.roles import numeric_distributions
from tabwright.operators.scaling import (
    QUARTILES_AND_MEDIAN,
    CentredScaler,
    MinMaxScaler,
)
from tabwright.operators.steps import Preparation
from tabwright.plans.datasets import APPLICATION_IDS
from tabwright.session import run_concurrently, spread
from tabwright.sources.tables import load_table, create_small_df
from tabwright.sources.workspace import Workspace

NUM_BINS = 5


def minmax_scale_gems(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    low: float = 0.0,
    high: float = 1.0,
) -> DataFrame:
    """Min-max scale the numeric gem columns to [``low``, ``high``] and save the fitted bounds."""
    gems = load_table(spark, data_dir, "gems")
    columns = numeric_columns(gems, ["gem_id"])
    scaler = MinMaxScaler.fit(gems, columns, low, high)
    Preparation([scaler]).save(Workspace(spark, output_dir), "gem_bounds")
    return scaler.transform(gems).select("gem_id", *columns)


def minmax_inverse_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the feed with the saved loan bounds, then inverse-transform it to original units."""
    workspace = Workspace(spark, output_dir)
    columns = ["amt_income", "amt_credit", "flag_mobile"]
    fitted_scaler = MinMaxScaler.fit(
        load_table(spark, data_dir, "applications"), columns
    )
    Preparation([fitted_scaler]).save(workspace, "application_bounds")
    (scaler,) = Preparation.load(workspace, "application_bounds").steps

    feed = load_table(spark, data_dir, "application_feed")
    scaled_df = scaler.transform(feed.select("message_id", *columns).distinct())
    restored_df = scaler.inverse_transform(
        scaled_df.withColumn("scaled", struct(*columns))
    )
    stack_args = ", ".join(f"'{name}', scaled.{name}, {name}" for name in columns)
    return restored_df.selectExpr(
        "message_id",
        f"stack({len(columns)}, {stack_args}) AS (column_name, scaled, restored)",
    )


def standardise_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply standard (mean/stddev) and robust (median/IQR) scaling to the numeric loan columns.

    Each scaler is saved and its output is written as a table. The result holds both as arrays.
    """
    workspace = Workspace(spark, output_dir)
    loans = load_table(spark, data_dir, "applications")
    distributions = numeric_distributions(loans, QUARTILES_AND_MEDIAN, APPLICATION_IDS)
    scalers = {
        "standard_scaled": CentredScaler.fit_standard(loans, list(distributions)),
        "robust_scaled": CentredScaler.of_quartiles(distributions),
    }
    for name, scaler in scalers.items():
        Preparation([scaler]).save(workspace, f"{name}_fit")
    workspace.write_all(
        **{name: scaler.transform(spread(loans)) for name, scaler in scalers.items()}
    )
    arrays = {
        name: typed_array(scaler.scaled_sql(loans).values(), "double")
        for name, scaler in scalers.items()
    }
    return loans.withColumns(arrays).select("application_id", *arrays)


def scale_and_bin_age(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale ages and bin them into quintiles; write raw and scaled percentiles and histograms."""
    workspace = Workspace(spark, output_dir)
    passengers = load_table(spark, data_dir, "passengers")
    bins = binning.QuantileBins.fit(passengers, "age", "age_bin", NUM_BINS)
    bounds = [min(bins.edges, default=None), max(bins.edges, default=None)]
    ages = passengers.selectExpr("passenger_id", "age", "age AS age_scaled")
    ages, age_columns = MinMaxScaler({"age_scaled": bounds}).transform(ages), [
        "age",
        "age_scaled",
    ]
    run_concurrently(
        spark,
        lambda: workspace.write(
            "age_summary",
            profile.describe(ages, age_columns, profile.DETAILED_PERCENTILES),
        ),
        lambda: workspace.write("age_histograms", profile.histogram(ages, age_columns)),
    )
    return bins.transform(ages).withColumns(bins.limits(ages)).drop("age")


def approx_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every application from D to A by approximate quartiles of ``score_2``."""
    scores = load_table(spark, data_dir, "applications").select(
        "application_id", "score_2"
    )
    bins = binning.QuantileBins.fit(
        scores,
        "score_2",
        "grade",
        binning.GRADES,
        strict=False,
        method=estimated_quantiles,
    )
    inner_edges = expr(array_sql(bins.edges[1:-1], "double"))
    return bins.transform(scores).select(
        "application_id", inner_edges.alias("edges"), "grade"
    )


def binned_target_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the target rate in five equal-frequency bins of each numeric loan column.

    Columns with duplicate bin edges are skipped and reported in the ``refused_columns`` table.
    """
    loans = load_table(spark, data_dir, "applications")
    distributions = numeric_distributions(
        loans, binning.edge_probabilities(NUM_BINS), APPLICATION_IDS
    )
    bin_edges = {
        name: binning.get_bin_edges(dist) for name, dist in distributions.items()
    }
    invalid_edges = {
        name: edges
        for name, edges in bin_edges.items()
        if binning.has_duplicate_edges(edges)
    }
    report = create_small_df(
        spark, invalid_edges.items(), "column_name string, edges array<double>"
    )
    Workspace(spark, output_dir).write("refused_columns", report)
    valid_edges = {
        name: edges for name, edges in bin_edges.items() if name not in invalid_edges
    }
    return binning.target_rates_by_bin(loans, valid_edges, "target")
