"""Evaluate raw and derived features using per-level target statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabwright.functions import dates, text
from tabwright.functions.columns import string_columns
from tabwright.operators import levels, proportions
from tabwright.operators.binning import GRADES, QuantileBins
from tabwright.operators.rare_levels import RARE_FREQUENCY_THRESHOLD
from tabwright.operators.roles import categorical_text_columns
from tabwright.plans.features import name_feature_columns, with_interactions
from tabwright.session import spread
from tabwright.sources.tables import load_table
from tabwright.sources.workspace import Workspace

# The pair of levels to compare for each derived flag.
FLAG_GROUPS = {
    "has_cabin": ("1", "0"),
    "is_alone": ("YES", "NO"),
    "name_dr": ("1", "0"),
}


def employer_target_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application count, default rate and non-missing car age count per employer."""
    loans_df = load_table(spark, data_dir, "applications")
    return levels.group_summary(loans_df, ["employer_id"], ["target", "car_age"]).drop(
        "car_age_mean"
    )


def title_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival rate, non-missing age count and mean age per passenger title."""
    passengers_df = load_table(spark, data_dir, "passengers")
    with_title_df = passengers_df.withColumn("title", text.title(col("full_name")))
    summary_df = levels.group_summary(with_title_df, ["title"], ["survived", "age"])
    return summary_df.select("title", "survived_mean", "age_count", "age_mean")


def derived_feature_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival rate and count for each level of the derived passenger features."""
    passengers_df = with_interactions(load_table(spark, data_dir, "passengers"))
    binner = QuantileBins.fit(
        passengers_df, "age_pclass", "age_pclass_cut", GRADES, strict=False
    )
    feature_cols = ["has_cabin", "is_alone", "sex_cat", "age_pclass_cut"]
    rates_df = levels.target_rates(
        binner.transform(passengers_df), feature_cols, "survived"
    )
    return rates_df.withColumnRenamed("column_name", "feature")


def review_calendar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-exported reviews and summarise ratings by year, month, weekday and hour."""
    reviews_df = load_table(spark, data_dir, "course_reviews")
    review_ts = dates.parse_timestamp(col("reviewed_at")).alias("written")
    deduplicated_df = reviews_df.select("review_id", "rating", review_ts).distinct()
    date_parts = dates.calendar_fields(col("written"))
    features = {
        name: date_parts[name].cast("string")
        for name in ("year", "month", "day_name", "hour")
    }
    return levels.level_counts(
        deduplicated_df.withColumns(features), list(features), "rating"
    ).selectExpr(
        "column_name AS feature",
        "level",
        "n_rows AS n_reviews",
        "target_count AS rating_count",
        "try_divide(target_sum, target_count) AS rating_mean",
    )


def flag_feature_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test whether having a cabin, travelling alone or being a doctor is associated with survival.

    Writes the passenger table with the three flags, and survival statistics per flag value.
    """
    workspace = Workspace(spark, output_dir)
    passengers_df = load_table(spark, data_dir, "passengers")
    features_df = with_interactions(spread(passengers_df)).withColumn(
        "name_dr", name_feature_columns()["n_dr"]
    )
    flagged_df = workspace.write(
        "flagged_passengers", features_df.select(*passengers_df.columns, *FLAG_GROUPS)
    )
    counts_df = levels.level_counts(flagged_df, list(FLAG_GROUPS), "survived")
    counts_df = workspace.write(
        "survival_by_flag", levels.level_report(counts_df, flagged_df.count())
    )
    results_df = proportions.compare_level_pairs(counts_df, FLAG_GROUPS)
    return results_df.withColumnRenamed("column_name", "feature")


def level_significance_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-vs-rest test for each level of the loan table's categorical string columns."""
    loans_df = load_table(spark, data_dir, "applications")
    counts_df = levels.level_counts(
        loans_df, categorical_text_columns(loans_df), "target"
    )
    return proportions.compare_levels_with_rest(counts_df)


def rare_merge_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each rare level of the loan table's string columns against its column's other rare levels.

    A small ``p_value`` indicates that merging them into ``Rare`` would hide a real difference.
    """
    loans_df = load_table(spark, data_dir, "applications")
    counts_df = levels.level_counts(loans_df, string_columns(loans_df), "target")
    rare_df = levels.level_report(counts_df, loans_df.count()).filter(
        col("ratio") < RARE_FREQUENCY_THRESHOLD
    )
    return proportions.compare_levels_with_rest(rare_df)
