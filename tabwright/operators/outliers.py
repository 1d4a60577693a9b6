"""Univariate outlier detection: values strictly outside fences derived from two quantiles."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    col,
    collect_set,
    count,
    expr,
)

from tabwright.functions.columns import (
    typed_array,
    column,
    as_double_sql,
    literal_sql,
    with_sql_columns,
)
from tabwright.operators.quantiles import QUARTILES, Distribution, exact_quantiles
from tabwright.operators.reshape import (
    melt_numeric_columns,
    column_name_at_position,
    literal_at_position,
    pad_column_positions,
)
from tabwright.operators.roles import numeric_distributions
from tabwright.operators.steps import Step

# Tukey's fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5
CAPPED_SQL = (
    "CASE WHEN value < low_fence THEN low_fence "
    "WHEN value > high_fence THEN high_fence ELSE value END"
)


def compute_fences(q_low, q_high) -> list:
    """Return the low and high fences for two quantiles, given as numbers or columns."""
    if not isinstance(q_low, Column) and q_low == q_high:
        return [q_low, q_high]
    return [
        q_low - IQR_MULTIPLIER * (q_high - q_low),
        q_high + IQR_MULTIPLIER * (q_high - q_low),
    ]


@dataclass(frozen=True)
class Fences(Step):
    """Low and high outlier fences per column. As a pipeline step, caps values at the fences."""

    limits: dict[str, list[float | None]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        probabilities: Sequence[float] = QUARTILES,
    ) -> "Fences":
        """Fit fences from the exact quantiles at the two ``probabilities``."""
        return cls.of(exact_quantiles(df, columns, probabilities), probabilities)

    @classmethod
    def fit_numeric(cls, df: DataFrame, exclude: Collection[str] = ()) -> "Fences":
        """Fit quartile-based fences for every column with a numeric role."""
        return cls.of(numeric_distributions(df, QUARTILES, exclude))

    @classmethod
    def of(
        cls,
        distributions: dict[str, Distribution],
        probabilities: Sequence[float] = QUARTILES,
    ) -> "Fences":
        """Build fences from precomputed quantiles."""
        return cls(
            {
                n: compute_fences(*(dist.quantiles[p] for p in probabilities))
                for n, dist in distributions.items()
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Cap outliers at the nearest fence. Columns are cast to double, and NaN becomes null."""
        cap_template = (
            "CASE WHEN {0} < {1} THEN {1} WHEN {0} > {2} THEN {2} ELSE {0} END"
        )
        return with_sql_columns(df, self._per_column(df, cap_template))

    def any_outlier(self, df: DataFrame) -> Column:
        """Return a non-null boolean that is true for rows with an outlier in any column."""
        conditions = self._per_column(df, "coalesce({0} < {1} OR {0} > {2}, false)")
        return expr(" OR ".join(["false", *conditions.values()]))

    def outlying_columns(self, df: DataFrame) -> Column:
        """Return an array of the names of the columns in which the row has an outlier."""
        conditions = self._per_column(df, "{0} < {1} OR {0} > {2}")
        names = (
            f"IF({condition}, {literal_sql(name)}, NULL)"
            for name, condition in conditions.items()
        )
        return array_compact(typed_array(names, "string"))

    def cap(self, name: str, value: float | None) -> float | None:
        """Cap a single value like ``transform``. Returns it as is if the column has no fences."""
        low, high = self.limits.get(name, (None, None))
        return value if value is None or low is None else min(max(value, low), high)

    def by_position(self) -> dict[str, Column]:
        """Return ``low_fence`` and ``high_fence`` expressions for rows melted from these columns."""
        return {
            "low_fence": literal_at_position(low for low, _ in self.limits.values()),
            "high_fence": literal_at_position(high for _, high in self.limits.values()),
        }

    def _per_column(self, df: DataFrame, template: str) -> dict[str, str]:
        return {
            name: template.format(as_double_sql(df, name), *map(literal_sql, bounds))
            for name, bounds in self.limits.items()
        }


def outlier_aggregates() -> list[Column]:
    """Return aggregates of ``value``, ``low_fence`` and ``high_fence``. Spark prunes unused ones."""
    inlier_sql = "IF(value >= low_fence AND value <= high_fence, value, NULL)"
    aggregates = {
        "n_present": "count(value)",
        "n_below": "count_if(value < low_fence)",
        "n_above": "count_if(value > high_fence)",
        "n_outliers": "count_if(value < low_fence) + count_if(value > high_fence)",
        "mean_value": "avg(value)",
        "capped_mean": f"avg({CAPPED_SQL})",
        "capped_min": f"min({CAPPED_SQL})",
        "capped_max": f"max({CAPPED_SQL})",
        "whisker_low": f"min({inlier_sql})",
        "whisker_high": f"max({inlier_sql})",
    }
    return [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]


def melt_with_fences(
    df: DataFrame, fences: Fences, keep: Sequence[Column] = ()
) -> DataFrame:
    """Melt the columns in ``fences`` to ``position``, ``value``, ``low_fence``, ``high_fence``."""
    return melt_numeric_columns(df, list(fences.limits), keep).withColumns(
        fences.by_position()
    )


def outlier_report(df: DataFrame, fences: Fences) -> DataFrame:
    """Return one row per column with its fences, ``outlier_aggregates`` and ``has_outliers``."""
    names = list(fences.limits)
    melted_df = pad_column_positions(melt_with_fences(df, fences), names)
    stats_df = (
        melted_df.groupBy("position")
        .agg(*outlier_aggregates())
        .withColumns(fences.by_position())
    )
    return stats_df.select(
        column_name_at_position(names), "*", expr("n_outliers > 0 AS has_outliers")
    )


def outlier_summary(df: DataFrame, fences: Fences) -> DataFrame:
    """Return a subset of ``outlier_report``: each column's fences and outlier counts per side."""
    return outlier_report(df, fences).select(
        "column_name",
        "n_present",
        "low_fence",
        "high_fence",
        "n_below",
        "n_above",
        "has_outliers",
    )


def count_outliers(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Fit fences and count outliers per column.

    Only columns whose minimum or maximum lies outside the fences are scanned again for the count.
    """
    distributions = exact_quantiles(df, columns, QUARTILES)
    fences = Fences.of(distributions)
    counts = dict.fromkeys(columns, 0)
    with_outliers = {
        name: dist
        for name, dist in distributions.items()
        if any(
            fences.cap(name, value) != value for value in (dist.minimum, dist.maximum)
        )
    }
    if with_outliers:
        report_df = outlier_report(df, Fences.of(with_outliers))
        counts.update(report_df.select("column_name", "n_outliers").collect())
    return counts


def outlier_values(df: DataFrame, fences: Fences, id_column: str) -> DataFrame:
    """Return one row per outlier with the row id, ``column_name``, ``value`` and ``side``."""
    return (
        melt_with_fences(df, fences, [column(id_column).alias("id")])
        .filter("value < low_fence OR value > high_fence")
        .select(
            col("id").alias(id_column),
            column_name_at_position(list(fences.limits)),
            "value",
            expr("IF(value < low_fence, 'low', 'high') AS side"),
        )
    )


def preview_outliers(
    df: DataFrame,
    fences: Fences,
    id_column: str,
    truncate_above: int = 10,
    preview_size: int = 5,
) -> DataFrame:
    """Return a preview of each column's outliers.

    Columns with more than ``truncate_above`` outliers show only the first ``preview_size`` by id.
    """
    outliers_df = outlier_values(df, fences, id_column)
    counts_df = outliers_df.groupBy("column_name").agg(count("*").alias("n_outliers"))
    row_number = F.row_number().over(
        Window.partitionBy("column_name").orderBy(column(id_column))
    )
    # Filter on a constant row number so that Spark applies the limit before the shuffle.
    top_df = outliers_df.withColumn("place", row_number).filter(
        col("place") <= max(truncate_above, preview_size)
    )
    return (
        top_df.join(broadcast(counts_df), "column_name")
        .filter((col("n_outliers") <= truncate_above) | (col("place") <= preview_size))
        .select("column_name", column(id_column), "value", "n_outliers")
    )


def outlier_records(
    df: DataFrame,
    fences: Fences,
    id_column: str,
    truncate_above: int = 10,
    preview_size: int = 5,
) -> DataFrame:
    """Return the full rows that contain an outlier, listing those columns in ``outlier_columns``.

    ``previewed_in`` is the subset of those columns for which ``preview_outliers`` includes the row.
    """
    preview_df = preview_outliers(df, fences, id_column, truncate_above, preview_size)
    columns_by_id_df = preview_df.groupBy(column(id_column).alias("_id")).agg(
        collect_set("column_name")
    )
    columns_by_id_df = broadcast(columns_by_id_df.toDF("_id", "_shown"))
    previewed_in = expr("filter(outlier_columns, name -> array_contains(_shown, name))")
    return (
        df.filter(fences.any_outlier(df))
        .withColumn("outlier_columns", fences.outlying_columns(df))
        .join(columns_by_id_df, column(id_column) == col("_id"), "left")
        .withColumn("previewed_in", previewed_in)
        .drop("_id", "_shown")
    )


def box_plot_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return quartiles, whiskers (the extreme values within the fences) and outlier counts."""
    probabilities = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    distributions = exact_quantiles(df, columns, list(probabilities.values()))
    quartiles = (
        literal_at_position(d.quantiles[p] for d in distributions.values()).alias(n)
        for n, p in probabilities.items()
    )
    return outlier_report(df, Fences.of(distributions)).select(
        "column_name", *quartiles, "whisker_low", "whisker_high", "n_below", "n_above"
    )
