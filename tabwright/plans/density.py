"""Multivariate outlier detection for gems and ticket groups using local outlier factor (LOF)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from tabwright.functions.columns import numeric_columns, nan_to_null_column
from tabwright.operators import density, score_cuts
from tabwright.operators.components import PrincipalComponents
from tabwright.operators.missing import is_complete
from tabwright.operators.outliers import Fences, outlier_summary
from tabwright.operators.quantiles import exact_quantiles
from tabwright.operators.reshape import (
    melt_numeric_columns,
    column_name_at_position,
    literal_at_position,
)
from tabwright.operators.scaling import CentredScaler
from tabwright.operators.steps import Preparation
from tabwright.session import checkpoint, run_concurrently
from tabwright.sources.tables import load_table, create_small_df
from tabwright.sources.workspace import Workspace

# The zero-based rank of the score below which gems are removed.
THRESHOLD_RANK = 3


def lof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact LOF score and label of every complete gem record, using 20 neighbours."""
    return _scores(_load_complete_gems(spark, data_dir))


def approx_lof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate LOF scores and labels by pruning candidates that barely affect a neighbourhood."""
    return _scores(_load_complete_gems(spark, data_dir), exact=False)


def lof_score_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest scores in ascending order, for choosing a threshold visually."""
    return score_cuts.rank_lowest_scores(lof_scores(spark, data_dir))


def lof_elbow_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gems scoring below the elbow of the sorted score curve."""
    return score_cuts.filter_below_elbow(lof_scores(spark, data_dir), "gem_id")


def fence_vs_density_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate gems by univariate (fence) and multivariate (LOF) outlier status."""
    gems_df = _load_complete_gems(spark, data_dir)
    fences, scores_df = run_concurrently(
        spark,
        lambda: Fences.fit(gems_df, _measure_columns(gems_df)),
        lambda: _scores(gems_df),
    )
    return (
        gems_df.select("gem_id", fences.any_outlier(gems_df).alias("fence_outlier"))
        .join(scores_df.selectExpr("gem_id", "label = -1 AS density_outlier"), "gem_id")
        .groupBy("fence_outlier", "density_outlier")
        .agg(count("*").alias("n_gems"))
    )


def remove_gem_density_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove the complete gem records that score below the fourth-lowest score.

    Writes the cleaned table, the removed gems with their scores, and a fence outlier summary per
    measure column.
    """
    workspace = Workspace(spark, output_dir)
    gems_df = _load_complete_gems(spark, data_dir)

    def write_fence_summary() -> None:
        workspace.write(
            "fence_outliers",
            outlier_summary(gems_df, Fences.fit(gems_df, _measure_columns(gems_df))),
        )

    def find_top_outliers() -> DataFrame:
        return broadcast(score_cuts.filter_below_rank(_scores(gems_df), THRESHOLD_RANK))

    outliers_df, _ = run_concurrently(spark, find_top_outliers, write_fence_summary)
    cleaned_df, _ = workspace.write_all(
        cleaned_gems=gems_df.join(outliers_df, "gem_id", "left_anti"),
        removed_gems=gems_df.join(outliers_df, "gem_id"),
    )
    return cleaned_df


def explain_density_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure of every outlier gem with that measure's 1st, 50th and 99th percentiles.

    ``is_extreme`` flags values below the 1st or above the 99th percentile. A gem with no extreme
    values is an outlier only in the combination of its measures.
    """
    gems_df = _load_complete_gems(spark, data_dir)
    measure_cols = _measure_columns(gems_df)
    percentiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    distributions, scores_df = run_concurrently(
        spark,
        lambda: exact_quantiles(gems_df, measure_cols, list(percentiles.values())),
        lambda: _scores(gems_df),
    )
    outliers_df = checkpoint(gems_df.join(scores_df.filter("label = -1"), "gem_id"))
    melted_df = melt_numeric_columns(
        outliers_df, measure_cols, [col("gem_id"), col("score")]
    )
    percentile_cols = (
        literal_at_position(d.quantiles[p] for d in distributions.values()).alias(n)
        for n, p in percentiles.items()
    )
    report_df = melted_df.select(
        "gem_id",
        column_name_at_position(measure_cols),
        "score",
        "value",
        *percentile_cols
    )
    return report_df.withColumn("is_extreme", expr("value < p01 OR value > p99"))


def gem_outlier_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project every complete gem record onto two principal components and attach its LOF score.

    Writes each component's weights and explained variance ratio, and the fitted pipeline for
    projecting new gems.
    """
    workspace = Workspace(spark, output_dir)
    gems_df = _load_complete_gems(spark, data_dir)
    scores_df, scaler, pca = run_concurrently(
        spark,
        lambda: _scores(gems_df),
        lambda: CentredScaler.fit_standard(gems_df, _measure_columns(gems_df)),
        lambda: PrincipalComponents.fit(gems_df, _measure_columns(gems_df)),
    )
    rows = [
        (component, measure, weight, pca.shares[component])
        for component, weights in pca.weights.items()
        for measure, weight in weights.items()
    ]
    schema = (
        "component string, column_name string, weight double, variance_share double"
    )
    workspace.write("gem_components", create_small_df(spark, rows, schema))
    pipeline = Preparation([scaler, pca])
    pipeline.save(workspace, "gem_projection")
    return (
        pipeline.transform(gems_df)
        .join(scores_df, "gem_id")
        .select("gem_id", "pc1", "pc2", "score")
    )


def unusual_ticket_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute LOF scores for ticket groups from their size, age range and maximum fare."""
    passengers_df = load_table(spark, data_dir, "passengers").filter(
        "ticket IS NOT NULL"
    )
    age = nan_to_null_column(passengers_df, "age")
    fare = nan_to_null_column(passengers_df, "fare")
    groups_df = checkpoint(
        passengers_df.groupBy("ticket").agg(
            count("*").alias("n_passengers"),
            F.min(age).alias("min_age"),
            F.max(age).alias("max_age"),
            F.max(fare).alias("max_fare"),
        )
    )
    return groups_df.join(
        density.local_outlier_factor(groups_df, "ticket", groups_df.columns[1:]),
        "ticket",
    )


def _load_complete_gems(spark: SparkSession, data_dir: str) -> DataFrame:
    gems_df = load_table(spark, data_dir, "gems")
    numeric_df = gems_df.select(*numeric_columns(gems_df))
    return numeric_df.filter(is_complete(numeric_df))


def _measure_columns(gems_df: DataFrame) -> list[str]:
    return numeric_columns(gems_df, ["gem_id"])


def _scores(gems_df: DataFrame, exact: bool = True) -> DataFrame:
    return density.local_outlier_factor(
        gems_df, "gem_id", _measure_columns(gems_df), exact=exact
    )
