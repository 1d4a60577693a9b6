"""Counts and target rates per level (distinct value) of a column.

Values are compared exactly, and missing values do not count as a level.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, expr, lit, try_divide
from pyspark.sql.types import DataType, StringType

from tabwright.functions.columns import (
    column,
    to_category_label,
    numeric_columns,
    nan_to_null_column,
    nan_to_null_sql,
)
from tabwright.operators.ranking import with_rank
from tabwright.operators.reshape import melt, column_name_at_position, union_all
from tabwright.sources.tables import create_small_df

MAX_COLLECTED_LEVELS = 10_000


def aggregate_by_level(
    df: DataFrame,
    columns: Sequence[str],
    *aggregates: Column,
    keep: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``aggregates`` per ``column_name`` and ``level``; missing values get a null level.

    Columns of the same type share one aggregation, and values are cast to strings only afterwards.
    """
    columns_by_type: dict[DataType, list[str]] = {} if columns else {StringType(): []}
    for name in columns:
        columns_by_type.setdefault(df.schema[name].dataType, []).append(name)

    def aggregate(data_type: DataType, names: list[str]) -> DataFrame:
        melted_df = melt(
            df,
            [nan_to_null_sql(df, name) for name in names],
            data_type.simpleString(),
            keep,
        )
        agg_df = melted_df.groupBy("position", "value").agg(*aggregates)
        level = to_category_label(col("value"), data_type).alias("level")
        return agg_df.select(column_name_at_position(names), level, *agg_df.columns[2:])

    return union_all(
        aggregate(data_type, names) for data_type, names in columns_by_type.items()
    )


def level_counts(
    df: DataFrame, columns: Sequence[str], target: str | None = None
) -> DataFrame:
    """Return ``n_rows`` per column and level.

    If ``target`` is given, also return ``target_count`` and ``target_sum``.
    """
    aggregates = [count("*").alias("n_rows")]
    keep = []
    if target is not None:
        keep = [nan_to_null_column(df, target).alias("target")]
        aggregates += [
            count("target").alias("target_count"),
            F.sum("target").alias("target_sum"),
        ]
    return aggregate_by_level(df, columns, *aggregates, keep=keep).filter(
        "level IS NOT NULL"
    )


def level_report(counts_df: DataFrame, total_rows: int) -> DataFrame:
    """Add ``ratio`` (fraction of all rows) and ``target_mean`` to ``level_counts`` output.

    The counts must have been computed with a target.
    """
    ratio = try_divide("n_rows", lit(total_rows))
    return counts_df.withColumns({"ratio": ratio, "target_mean": _target_mean()})


def target_rates(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Return the count and mean of non-missing target values per column and level."""
    counts_df = level_counts(df, columns, target).withColumn(
        "target_mean", _target_mean()
    )
    return counts_df.select("column_name", "level", "target_count", "target_mean")


def group_summary(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``n_rows`` per key, with each column's ``<name>_count`` and, if numeric, ``<name>_mean``.

    Rows with a missing key are excluded. Streaming DataFrames are supported.
    """
    aggregates = [count("*").alias("n_rows")]
    for name in columns:
        aggregates.append(count(nan_to_null_column(df, name)).alias(f"{name}_count"))
        if name in numeric_columns(df):
            aggregates.append(avg(nan_to_null_column(df, name)).alias(f"{name}_mean"))
    has_key = " AND ".join(f"{nan_to_null_sql(df, key)} IS NOT NULL" for key in keys)
    return df.filter(has_key).groupBy(*map(column, keys)).agg(*aggregates)


def count_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact distinct counts per column.

    ``n_distinct`` ignores missing values; ``n_distinct_with_missing`` counts them as one value.
    """
    levels_df = aggregate_by_level(df, columns, expr("value IS NOT NULL AS is_present"))
    all_columns_df = create_small_df(
        df.sparkSession, zip(columns), "column_name string"
    )
    return (
        levels_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_if("is_present").alias("n_distinct"),
            count("is_present").alias("n_distinct_with_missing"),
        )
    )


def value_counts(df: DataFrame, col_name: str) -> DataFrame:
    """Return each value's ``n_rows`` and 1-based ``rank``, by descending count, then by value."""
    return with_rank(
        group_summary(df, [col_name], []), [desc("n_rows"), column(col_name)], "rank", 1
    )


def first_occurrences(df: DataFrame, col_name: str, id_column: str) -> DataFrame:
    """Return each value, including missing, with its ``first_id`` and ``position`` by that ID."""
    row_id = column(id_column).alias("id")
    levels_df = aggregate_by_level(
        df, [col_name], F.min("id").alias("first_id"), keep=[row_id]
    )
    ranked_df = with_rank(levels_df, ["first_id"], "position", start=1)
    return ranked_df.select("column_name", "position", "level", "first_id")


def collect_levels(
    df: DataFrame, columns: Sequence[str], max_levels: int = MAX_COLLECTED_LEVELS
) -> dict[str, list[str]]:
    """Collect each column's levels in ascending order: numbers by value, strings by code point.

    The levels are held in driver memory, so more than ``max_levels`` in total raises ValueError.
    """
    rows = level_counts(df, columns).limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise ValueError(
            f"The columns {list(columns)} have over {max_levels} levels; "
            "merge rare levels first, use a Vocabulary or raise max_levels"
        )
    levels = {name: [] for name in columns}
    for row in rows:
        levels[row.column_name].append(row.level)
    sort_keys = dict.fromkeys(numeric_columns(df), Decimal)
    return {
        name: sorted(values, key=sort_keys.get(name)) for name, values in levels.items()
    }


def _target_mean() -> Column:
    return try_divide("target_sum", "target_count")
