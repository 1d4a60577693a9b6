"""Discretize numeric columns into right-closed, equal-frequency bins."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, get, lit, when

from tabwright.functions.columns import array_sql, nan_to_null_column
from tabwright.operators.quantiles import Distribution, exact_quantiles
from tabwright.operators.reshape import (
    melt_numeric_columns,
    column_name_at_position,
    literal_at_position,
)
from tabwright.operators.steps import Step

# Quartile labels, from the lowest bin to the highest.
GRADES = ["D", "C", "B", "A"]


class DuplicateEdgesError(ValueError):
    """Raised when a column has so many tied values that two of its bin edges are equal."""


def edge_probabilities(n_bins: int) -> list[float]:
    """Return the quantile probabilities, from 0 to 1, of the edges of equal-frequency bins."""
    return [i / n_bins for i in range(n_bins + 1)]


def get_bin_edges(distribution: Distribution) -> list[float]:
    """Return a distribution's quantiles as bin edges, or an empty list if it has no values."""
    return list(distribution.quantiles.values()) if distribution.count else []


def has_duplicate_edges(edges: Sequence[float]) -> bool:
    """Return whether any edges are equal, which would produce a zero-width bin."""
    return len(set(edges)) < len(edges)


def bin_index(value: Column, inner_edges: Sequence[float | Column]) -> Column:
    """Return the number of edges strictly below the value, or null if the value is null."""
    return sum(
        ((value > edge).cast("int") for edge in inner_edges), when(value.isNotNull(), 0)
    )


@dataclass(frozen=True)
class QuantileBins(Step):
    """Adds an ``output`` column with each value's bin index, or its label if ``labels`` is set.

    ``edges`` span the minimum to the maximum. Out-of-range values go to the first or last bin.
    """

    column: str
    output: str
    edges: list[float]
    labels: list[str] | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        input_column: str,
        output_column: str,
        bins: int | list[str],
        strict: bool = True,
        method: Callable[..., dict[str, Distribution]] = exact_quantiles,
    ) -> "QuantileBins":
        """Fit edges for a bin count or a list of labels. If ``strict``, raise on duplicate edges."""
        n_bins, labels = (bins, None) if isinstance(bins, int) else (len(bins), bins)
        edges = get_bin_edges(
            method(df, [input_column], edge_probabilities(n_bins))[input_column]
        )
        if strict and has_duplicate_edges(edges):
            raise DuplicateEdgesError(
                f"Cannot cut {input_column} into {n_bins} bins: its edges are {edges}"
            )
        return cls(input_column, output_column, edges, labels)

    def transform(self, df: DataFrame) -> DataFrame:
        if self.labels is None:
            return df.withColumn(self.output, self._number(df))
        return df.withColumn(self.output, get(lit(self.labels), self._number(df)))

    def limits(self, df: DataFrame) -> dict[str, Column]:
        """Return ``bin_low`` and ``bin_high`` expressions for the edges of each value's bin."""
        edges = expr(array_sql(self.edges, "double"))
        index = self._number(df)
        return {"bin_low": get(edges, index), "bin_high": get(edges, index + 1)}

    def _number(self, df: DataFrame) -> Column:
        return bin_index(nan_to_null_column(df, self.column), self.edges[1:-1])


def target_rates_by_bin(
    df: DataFrame, edges: dict[str, list[float]], target_column: str
) -> DataFrame:
    """Compute the row count, target count and target mean per column and non-empty bin in one scan.

    All columns must have the same number of edges.
    """
    column_names = list(edges)
    edge_exprs = [literal_at_position(values) for values in zip(*edges.values())]
    edge_array = array(*edge_exprs).cast("array<double>")
    return (
        melt_numeric_columns(
            df, column_names, [nan_to_null_column(df, target_column).alias("target")]
        )
        .filter("value IS NOT NULL")
        .groupBy("position", bin_index(col("value"), edge_exprs[1:-1]).alias("bin"))
        .agg(
            count("*").alias("n_rows"),
            count("target").alias("target_count"),
            avg("target").alias("target_mean"),
        )
        .select(
            column_name_at_position(column_names),
            "bin",
            edge_array[col("bin")].alias("bin_low"),
            edge_array[col("bin") + 1].alias("bin_high"),
            "n_rows",
            "target_count",
            "target_mean",
        )
    )
