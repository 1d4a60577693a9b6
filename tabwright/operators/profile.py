"""Data profiling: table-level summaries and descriptive statistics for numeric columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    stddev_samp,
)

from tabwright.functions.columns import column, nan_to_null_sql, sum_sql
from tabwright.operators.quantiles import exact_quantiles
from tabwright.operators.reshape import (
    melt_numeric_columns,
    column_name_at_position,
    literal_at_position,
    pad_column_positions,
)

# Percentiles reported in the short and detailed summaries.
QUARTILE_PERCENTILES = (25, 50, 75)
DETAILED_PERCENTILES = (5, 10, 20, 30, 40, 50, 60, 70, 80, 90, 95, 99)


def head(df: DataFrame, id_column: str, n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the smallest ids."""
    return df.orderBy(column(id_column)).limit(n)


def shape(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows``, ``n_columns``, ``n_missing_cells`` and ``has_missing``."""
    counts_sql = ", ".join(f"count({nan_to_null_sql(df, name)})" for name in df.columns)
    counts_df = df.selectExpr("count(*) AS n_rows", f"array({counts_sql}) AS present")
    return counts_df.selectExpr(
        "n_rows",
        "size(present) AS n_columns",
        "aggregate(present, 0L, (total, n) -> total + n_rows - n) AS n_missing_cells",
    ).withColumn("has_missing", col("n_missing_cells") > 0)


def summary_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-missing count, mean, sample standard deviation, min and max of each column."""
    return (
        pad_column_positions(melt_numeric_columns(df, columns), columns)
        .groupBy("position")
        .agg(
            count("value").alias("n_present"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("std"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .select(
            column_name_at_position(columns),
            "n_present",
            "mean",
            "std",
            "min_value",
            "max_value",
        )
    )


def column_min_max(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[float | None]]:
    """Return each numeric column's minimum and maximum, both None if all its values are missing."""
    rows = (
        summary_stats(df, columns)
        .select("column_name", "min_value", "max_value")
        .collect()
    )
    bounds = {name: [low, high] for name, low, high in rows}
    return {name: bounds[name] for name in columns}


def describe(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int] = QUARTILE_PERCENTILES,
) -> DataFrame:
    """Return ``summary_stats`` per column, plus exact percentiles named ``p05``, ``p50``, etc."""
    distributions = exact_quantiles(
        df, columns, [percent / 100 for percent in percents]
    )
    position = array_position(
        lit(list(columns)).cast("array<string>"), col("column_name")
    )
    percentiles = (
        literal_at_position(
            distributions[name].quantiles[percent / 100] for name in columns
        ).alias(f"p{percent:02d}")
        for percent in percents
    )
    return (
        summary_stats(df, columns)
        .withColumn("position", position - 1)
        .select(
            "column_name",
            "n_present",
            "mean",
            "std",
            "min_value",
            *percentiles,
            "max_value",
        )
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Count values in equal-width, left-closed bins. The last bin also includes the maximum.

    Empty bins are included. A constant column spans its value plus and minus 0.5, and a column
    with only missing values has no bins.
    """
    ranges = {
        name: (low - 0.5, high + 0.5) if low == high else (low, high)
        for name, (low, high) in column_min_max(df, columns).items()
        if low is not None
    }
    names = list(ranges)
    bin_params = {
        "low": literal_at_position(low for low, _ in ranges.values()),
        "high": literal_at_position(high for _, high in ranges.values()),
        "width": literal_at_position(
            (high - low) / bins for low, high in ranges.values()
        ),
    }
    # Compare with the bin edges directly, as dividing by the width can round into the wrong bin.
    bin_index_sql = sum_sql(
        [f"int(value >= low + {i} * width)" for i in range(1, bins)]
    )
    binned_df = (
        melt_numeric_columns(df, names)
        .filter("value IS NOT NULL")
        .withColumns(bin_params)
        .selectExpr("position", f"{bin_index_sql} AS bin", "1 AS weight")
    )
    all_bins_df = df.sparkSession.range(len(names) * bins, numPartitions=1).selectExpr(
        f"int(id DIV {bins}) AS position", f"int(id % {bins}) AS bin", "0 AS weight"
    )
    return (
        binned_df.unionByName(all_bins_df)
        .groupBy("position", "bin")
        .agg(F.sum("weight").alias("n_rows"))
        .withColumns(bin_params)
        .select(
            column_name_at_position(names),
            "bin",
            expr("low + bin * width AS bin_low"),
            expr(f"IF(bin = {bins - 1}, high, low + (bin + 1) * width) AS bin_high"),
            "n_rows",
        )
    )
