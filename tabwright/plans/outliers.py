"""Detect, report and cap outliers using per-column IQR fences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from tabwright.functions.columns import (
    as_double_sql,
    nan_to_null,
    numeric_columns,
    with_sql_columns,
)
from tabwright.operators.group_outliers import outliers_by_group
from tabwright.operators.missing import is_complete
from tabwright.operators.outliers import (
    Fences,
    box_plot_stats,
    count_outliers,
    melt_with_fences,
    outlier_records,
    outlier_report,
    outlier_aggregates,
    outlier_values,
    outlier_summary,
    preview_outliers,
)
from tabwright.operators.quantiles import (
    QUARTILES,
    estimated_quantiles,
    exact_quantiles,
)
from tabwright.operators.reshape import literal_at_position, union_all
from tabwright.operators.roles import numeric_distributions
from tabwright.operators.trimming import compute_trim_history
from tabwright.plans.datasets import AMOUNT_COLUMNS, APPLICATION_IDS
from tabwright.session import spread
from tabwright.sources.tables import load_table
from tabwright.sources.workspace import Workspace

FENCE_SETTINGS = {"quartiles": QUARTILES, "wide": (0.05, 0.95)}


def scan_application_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fences, outlier counts and outlier status of each numeric loan column."""
    loans = load_table(spark, data_dir, "applications")
    return outlier_summary(loans, Fences.fit_numeric(loans, APPLICATION_IDS))


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each outlier in the numeric loan columns, with its application ID and fence side."""
    loans = load_table(spark, data_dir, "applications")
    return outlier_values(
        loans, Fences.fit_numeric(loans, APPLICATION_IDS), "application_id"
    )


def outlier_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview outliers per numeric gem column: all if at most ten, otherwise the first five."""
    gems = load_table(spark, data_dir, "gems")
    return preview_outliers(
        gems, Fences.fit(gems, numeric_columns(gems, ["gem_id"])), "gem_id"
    )


def outlying_passenger_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the full passenger rows with outliers; also write per-column previews."""
    workspace = Workspace(spark, output_dir)
    passengers = load_table(spark, data_dir, "passengers")
    fences = Fences.fit_numeric(passengers, ["passenger_id"])
    records = outlier_records(nan_to_null(passengers), fences, "passenger_id")
    records = workspace.write("outlying_passengers", records)
    preview_col = explode("previewed_in").alias("column_name")
    workspace.write(
        "outlier_previews", records.select(preview_col, *passengers.columns)
    )
    return records


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fences and outlier counts for complete gem rows, at quartiles and wider quantiles."""
    gems = load_table(spark, data_dir, "gems")
    numeric_cols = numeric_columns(gems, ["gem_id"])
    gems = gems.filter(is_complete(gems, numeric_cols))
    distributions = exact_quantiles(
        gems, numeric_cols, [p for pair in FENCE_SETTINGS.values() for p in pair]
    )

    def build_report(setting: str, probs: tuple[float, float]) -> DataFrame:
        q_low, q_high = (
            literal_at_position(dist.quantiles[p] for dist in distributions.values())
            for p in probs
        )
        return outlier_report(gems, Fences.of(distributions, probs)).select(
            "column_name",
            lit(setting).alias("setting"),
            q_low.alias("q_low"),
            q_high.alias("q_high"),
            "low_fence",
            "high_fence",
            "n_outliers",
        )

    return union_all(
        build_report(setting, probs) for setting, probs in FENCE_SETTINGS.items()
    )


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for passenger age and fare."""
    return box_plot_stats(load_table(spark, data_dir, "passengers"), ["age", "fare"])


def cap_passenger_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cap the numeric passenger columns; write the table and before/after outlier summaries."""
    workspace = Workspace(spark, output_dir)
    passengers = load_table(spark, data_dir, "passengers")
    fences = Fences.fit_numeric(passengers, ["passenger_id"])
    capped, _ = workspace.write_all(
        capped_passengers=fences.transform(passengers),
        outliers_before=outlier_summary(passengers, fences),
    )
    workspace.write(
        "outliers_after",
        outlier_summary(capped, Fences.fit(capped, list(fences.limits))),
    )
    cast_exprs = {
        name: as_double_sql(capped, name)
        for name in numeric_columns(capped, ["passenger_id"])
    }
    return with_sql_columns(capped, cast_exprs).select("passenger_id", *cast_exprs)


def cap_and_recheck_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cap the numeric loan columns, write the table, and report changes and remaining outliers."""
    workspace = Workspace(spark, output_dir)
    loans = load_table(spark, data_dir, "applications")
    fences = Fences.fit_numeric(loans, APPLICATION_IDS)
    capped = workspace.write("capped_applications", fences.transform(spread(loans)))
    n_remaining = literal_at_position(
        count_outliers(capped, list(fences.limits)).values()
    )
    report = outlier_report(loans, fences).withColumn(
        "n_outliers_after", n_remaining.cast("long")
    )
    return report.selectExpr(
        "column_name",
        "n_outliers AS n_capped",
        "mean_value AS mean_before",
        "capped_mean AS mean_after",
        "capped_min AS min_after",
        "capped_max AS max_after",
        "n_outliers_after",
    )


def approx_outlier_capping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cap the numeric loan columns using single-pass approximate quartiles, and write the table."""
    workspace = Workspace(spark, output_dir)
    loans = load_table(spark, data_dir, "applications")
    distributions = numeric_distributions(
        loans, QUARTILES, APPLICATION_IDS, estimated_quantiles
    )
    fences = Fences.of(distributions)
    workspace.write("capped_applications", fences.transform(spread(loans)))
    q1, q3 = (
        literal_at_position(dist.quantiles[p] for dist in distributions.values())
        for p in QUARTILES
    )
    return outlier_report(loans, fences).select(
        "column_name",
        "n_present",
        q1.alias("q1"),
        q3.alias("q3"),
        "low_fence",
        "high_fence",
        "n_below",
        "n_above",
        "capped_mean",
    )


def capping_effect_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier counts and raw and capped means per event type, using global fences."""
    events = load_table(spark, data_dir, "events")
    return (
        melt_with_fences(events, Fences.fit(events, ["value"]), [col("event_type")])
        .filter("event_type IS NOT NULL")
        .groupBy("event_type")
        .agg(count("*").alias("n_rows"), *outlier_aggregates())
        .select("event_type", "n_rows", "n_outliers", "mean_value", "capped_mean")
    )


def outliers_within_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-employer fences, outlier counts and capped means for the credit amount."""
    loans = load_table(spark, data_dir, "applications")
    return outliers_by_group(loans, "employer_id", "amt_credit").select(
        "employer_id",
        "n_present",
        "low_fence",
        "high_fence",
        "n_outliers",
        "capped_mean",
    )


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each loan amount column is retained when trimming until convergence."""
    return compute_trim_history(
        load_table(spark, data_dir, "applications"), AMOUNT_COLUMNS
    )
