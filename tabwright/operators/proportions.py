"""Two-proportion z-tests that compare the rate of a binary target between two groups of rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tabwright.functions.columns import literal_sql
from tabwright.functions.significance import pooled_z_score, two_sided_p_value
from tabwright.operators.missing import target_by_missingness

P_VALUE_DECIMALS = 4


def with_z_test(groups_df: DataFrame, *keys: str) -> DataFrame:
    """Return ``keys``, the group sizes ``n_*`` and target sums ``x_*``, ``z`` and ``p_value``."""
    z = pooled_z_score(*map(col, ("x_a", "n_a", "x_b", "n_b")))
    z_scores_df = groups_df.select(*keys, "n_a", "x_a", "n_b", "x_b", z.alias("z"))
    return z_scores_df.withColumn(
        "p_value", F.round(two_sided_p_value(col("z")), P_VALUE_DECIMALS)
    )


def compare_level_pairs(
    counts_df: DataFrame, pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Test each column's first level in ``pairs`` against its second, using ``level_counts`` rows."""

    def level_sum_sql(measure: str, name: str, level: str) -> str:
        condition = (
            f"column_name = {literal_sql(name)} AND level = {literal_sql(level)}"
        )
        return f"coalesce(sum(IF({condition}, {measure}, NULL)), 0)"

    structs_sql = ", ".join(
        f"struct({literal_sql(name)} AS column_name, "
        f"{level_sum_sql('n_rows', name, a)} AS n_a, {level_sum_sql('target_sum', name, a)} AS x_a, "
        f"{level_sum_sql('n_rows', name, b)} AS n_b, {level_sum_sql('target_sum', name, b)} AS x_b)"
        for name, (a, b) in pairs.items()
    )
    groups_df = counts_df.selectExpr(f"array({structs_sql}) AS tests").selectExpr(
        "inline(tests)"
    )
    return with_z_test(groups_df, "column_name")


def compare_levels_with_rest(counts_df: DataFrame) -> DataFrame:
    """Run a one-vs-rest test for each level in ``level_counts``, within its column."""
    levels_df = counts_df.selectExpr(
        "column_name", "level", "n_rows AS n_a", "coalesce(target_sum, 0) AS x_a"
    )
    totals_df = levels_df.groupBy("column_name").agg(
        F.sum("n_a").alias("n"), F.sum("x_a").alias("x")
    )
    groups_df = levels_df.join(broadcast(totals_df), "column_name")
    groups_df = groups_df.selectExpr("*", "n - n_a AS n_b", "x - x_a AS x_b")
    return with_z_test(groups_df, "column_name", "level")


def compare_missing_with_present(df: DataFrame, target: str) -> DataFrame:
    """Test missing against non-missing rows for each partially missing column except the target."""
    groups_df = target_by_missingness(df, target)
    partly_missing_df = groups_df.filter(
        (col("n_b") > 0) & (col("column_name") != target)
    )
    return with_z_test(partly_missing_df, "column_name")
