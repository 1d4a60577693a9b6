"""Missing-value analysis: completeness, co-occurrence patterns and association with a target."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from tabwright.functions.columns import (
    typed_array,
    as_double_sql,
    literal_sql,
    missing_flag_sql,
    nan_to_null_column,
    nan_to_null_sql,
    with_sql_columns,
)
from tabwright.operators.levels import aggregate_by_level
from tabwright.operators.reshape import (
    melt,
    melt_numeric_columns,
    column_name_at_position,
    pad_column_positions,
)
from tabwright.operators.steps import Step
from tabwright.session import checkpoint

FLAG_SUFFIX = "_NA_FLAG"
BITS_PER_WORD = 16


@dataclass(frozen=True)
class MissingFlags(Step):
    """Add a ``<column>_NA_FLAG`` indicator that is 1 where the column is missing and 0 otherwise."""

    columns: list[str]

    @classmethod
    def fit(cls, df: DataFrame) -> "MissingFlags":
        """Select the columns with at least one missing value, in schema order."""
        incomplete_df = (
            completeness(df).filter("has_missing").select("position", "column_name")
        )
        return cls([name for _, name in sorted(incomplete_df.collect())])

    @property
    def flag_names(self) -> list[str]:
        """Names of the added flag columns, in order."""
        return [name + FLAG_SUFFIX for name in self.columns]

    def transform(self, df: DataFrame) -> DataFrame:
        flags = (missing_flag_sql(df, name) for name in self.columns)
        return with_sql_columns(df, dict(zip(self.flag_names, flags)))


@dataclass(frozen=True)
class ConstantFill(Step):
    """Impute missing values in numeric columns with one fitted constant per column."""

    values: dict[str, float]

    def transform(self, df: DataFrame) -> DataFrame:
        fill_exprs = {
            name: f"coalesce({as_double_sql(df, name)}, {literal_sql(value)})"
            for name, value in self.values.items()
        }
        return with_sql_columns(df, fill_exprs)


def is_complete(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a predicate for rows with no missing values in ``columns`` (default: all columns)."""
    names = df.columns if columns is None else columns
    return expr(
        " AND ".join(f"{nan_to_null_sql(df, name)} IS NOT NULL" for name in names)
    )


def completeness(df: DataFrame) -> DataFrame:
    """Return each column's position, type, and missing and present counts and proportions.

    ``rank`` orders the columns by descending missing count.
    """
    entries_sql = ", ".join(
        f"struct(count({nan_to_null_sql(df, name)}) AS n_present, {i} AS place)"
        for i, name in enumerate(df.columns)
    )
    counts_df = df.selectExpr(
        "count(*) AS n_rows", f"sort_array(array({entries_sql})) AS entries"
    )
    ranked_df = counts_df.selectExpr(
        "n_rows", "posexplode(entries) AS (rank, entry)"
    ).selectExpr("n_rows", "rank", "entry.*", "n_rows - entry.n_present AS n_missing")
    return ranked_df.select(
        column_name_at_position(df.columns, "place"),
        expr("place + 1 AS position"),
        column_name_at_position(
            [data_type for _, data_type in df.dtypes], "place"
        ).alias("data_type"),
        "n_missing",
        "n_present",
        expr("try_divide(n_missing, n_rows) * 100 AS percent_missing"),
        expr("try_divide(n_present, n_rows) AS fraction_present"),
        expr("n_missing > 0 AS has_missing"),
        expr("rank + 1 AS rank"),
    )


def missing_report(df: DataFrame) -> DataFrame:
    """Return the columns with missing values, ranked by descending missing count ``n_miss``.

    ``ratio`` is the percentage of missing values, rounded to two decimals.
    """
    incomplete_df = completeness(df).filter("has_missing")
    ratio_sql = "rint(percent_missing * 100) / 100 AS ratio"
    return incomplete_df.selectExpr(
        "column_name", "position", "n_missing AS n_miss", ratio_sql, "rank"
    )


def target_by_missingness(df: DataFrame, target: str) -> DataFrame:
    """Aggregate the target over rows where each incomplete column is missing (a) or present (b).

    For each group, ``n_`` is the row count, ``known_`` is the count of non-missing targets and
    ``x_`` is their sum.
    """
    flags = [missing_flag_sql(df, name) for name in df.columns]
    aggregates = (
        expr(sql)
        for suffix, flag in (("a", 1), ("b", 0))
        for sql in (
            f"count_if(value = {flag}) AS n_{suffix}",
            f"count(IF(value = {flag}, target, NULL)) AS known_{suffix}",
            f"sum(IF(value = {flag}, coalesce(target, 0), 0)) AS x_{suffix}",
        )
    )
    melted_df = melt(df, flags, "int", [nan_to_null_column(df, target).alias("target")])
    agg_df = melted_df.groupBy("position").agg(*aggregates).filter("n_a > 0")
    return agg_df.select(column_name_at_position(df.columns), "*").drop("position")


def target_rates_by_flag(df: DataFrame, target: str) -> DataFrame:
    """Return ``target_mean`` and ``target_count`` per incomplete column and observed ``na_flag``."""
    unpivot_sql = (
        "stack(2, 1, n_a, known_a, x_a, 0, n_b, known_b, x_b) AS (na_flag, n, known, x)"
    )
    groups_df = (
        target_by_missingness(df, target)
        .selectExpr("column_name", unpivot_sql)
        .filter("n > 0")
    )
    return groups_df.selectExpr(
        "column_name",
        "na_flag",
        "try_divide(x, known) AS target_mean",
        "known AS target_count",
    )


def deletion_bias(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each numeric column's mean over all rows, complete rows and incomplete rows."""
    melted_df = melt_numeric_columns(df, columns, [is_complete(df).alias("complete")])
    agg_df = (
        pad_column_positions(melted_df, columns)
        .groupBy("position")
        .agg(
            expr("count(value) AS n_all"),
            expr("avg(value) AS mean_all"),
            expr("count_if(complete) AS n_complete"),
            expr("avg(IF(complete, value, NULL)) AS mean_complete"),
            expr("avg(IF(complete, NULL, value)) AS mean_dropped"),
        )
    )
    return agg_df.select(column_name_at_position(columns), "*").drop("position")


def missingness_by_level(
    df: DataFrame, incomplete_columns: Sequence[str], by_columns: Sequence[str]
) -> DataFrame:
    """Measure how strongly the level of each ``by_column`` predicts another column's missingness.

    Missing values in ``by_column`` count as a level. ``strength`` is the correlation ratio: 0 if
    all levels have the same missing rate, and 1 if the missingness is ``structural``, meaning that
    every level's missing rate is 0 or 1. Each of ``incomplete_columns`` must have both missing and
    present values.
    """
    flags = [
        expr(f"{missing_flag_sql(df, name)} AS gap_{i}")
        for i, name in enumerate(incomplete_columns)
    ]
    missing_counts = typed_array(
        (f"sum(gap_{i})" for i in range(len(incomplete_columns))), "bigint"
    ).alias("sums")
    levels_df = aggregate_by_level(
        df, by_columns, count("*").alias("n"), missing_counts, keep=flags
    ).selectExpr(
        "column_name AS by_column", "n", "posexplode(sums) AS (position, missing)"
    )
    window_sql = "OVER (PARTITION BY position, by_column)"
    rates_df = levels_df.selectExpr(
        "*", "missing / n AS rate", f"sum(missing) {window_sql} / sum(n) {window_sql} p"
    )
    report_df = rates_df.groupBy("position", "by_column").agg(
        expr("int(count(*)) AS n_groups"),
        expr("max(p) AS missing_rate"),
        expr("min(rate) AS min_rate"),
        expr("max(rate) AS max_rate"),
        expr(
            "least(1, sqrt(sum(n * pow(rate - p, 2)) / sum(n * p * (1 - p)))) AS strength"
        ),
        expr("bool_and(missing IN (0, n)) AS structural"),
    )
    return (
        report_df.select(column_name_at_position(incomplete_columns), "*")
        .drop("position")
        .filter("column_name != by_column")
    )


def missing_pattern_counts(df: DataFrame) -> DataFrame:
    """Return ``n_rows`` per ``pattern``, a bit string with 1 for each missing column, else 0.

    Rows are grouped by flags packed into integer bitmasks, which are formatted as strings only
    after aggregation.
    """
    flags = [missing_flag_sql(df, name) for name in df.columns]
    flag_chunks = [
        flags[i : i + BITS_PER_WORD] for i in range(0, len(flags), BITS_PER_WORD)
    ]
    bitmasks, bit_strings = [], []
    for i, chunk in enumerate(flag_chunks):
        bitmask_sql = " | ".join(
            f"shiftleft({flag}, {bit})" for bit, flag in enumerate(reversed(chunk))
        )
        bitmasks.append(expr(f"{bitmask_sql} AS word_{i}"))
        bit_strings.append(f"lpad(bin(word_{i}), {len(chunk)}, '0')")
    counts_df = df.groupBy(*bitmasks).agg(count("*").alias("n_rows"))
    return counts_df.selectExpr(
        f"concat({', '.join(bit_strings)}) AS pattern", "n_rows"
    )


def missing_flag_correlations(df: DataFrame) -> DataFrame:
    """Return Pearson ``r`` between the missing flags of each pair of partially missing columns."""
    n_rows, n_columns = df.count(), len(df.columns)
    missing_positions_sql = "array_compact(transform(split(pattern, ''), (flag, i) -> IF(flag = '1', i, NULL)))"
    observed_df = (
        missing_pattern_counts(df)
        .selectExpr("n_rows", f"{missing_positions_sql} AS gaps")
        .selectExpr("*", "explode_outer(gaps) AS a")
        .selectExpr("a", "explode_outer(gaps) AS b", "n_rows")
    )
    all_pairs_df = df.sparkSession.range(n_columns**2, numPartitions=1).selectExpr(
        f"int(id DIV {n_columns}) AS a", f"int(id % {n_columns}) AS b", "0L AS n_rows"
    )
    grouped_pairs = (
        observed_df.unionByName(all_pairs_df).filter("a <= b").groupBy("a", "b")
    )
    pair_counts_df = checkpoint(
        grouped_pairs.agg(F.sum("n_rows").alias("n_both_missing"))
    )
    column_counts_df = pair_counts_df.filter(
        f"a = b AND n_both_missing > 0 AND n_both_missing < {n_rows}"
    )
    column_counts_df = broadcast(
        column_counts_df.selectExpr("a", "double(n_both_missing)")
    )
    covariance_sql = f"double(n_both_missing) * {n_rows} - n_a * n_b"
    variance_product_sql = f"(n_a * ({n_rows} - n_a)) * (n_b * ({n_rows} - n_b))"
    return (
        pair_counts_df.filter("a < b")
        .join(column_counts_df.toDF("a", "n_a"), "a")
        .join(column_counts_df.toDF("b", "n_b"), "b")
        .select(
            column_name_at_position(df.columns, "a").alias("column_a"),
            column_name_at_position(df.columns, "b").alias("column_b"),
            "n_both_missing",
            expr(f"({covariance_sql}) / sqrt({variance_product_sql}) AS r"),
        )
    )
