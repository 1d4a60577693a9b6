"""Unpivot columns into rows so that one scan and one small aggregation cover all of them."""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tabwright.functions.columns import array_sql, as_double_sql
from tabwright.session import is_underpartitioned, parallelism

COLUMNS_PER_TASK = 8
MAX_SKETCH_PARTITIONS = 256


def melt(
    df: DataFrame,
    value_exprs: Sequence[str],
    value_type: str,
    id_cols: Sequence[Column] = (),
) -> DataFrame:
    """Unpivot SQL expressions into rows of ``id_cols``, zero-based ``position`` and ``value``."""

    def melt_group(group_exprs: Sequence[str]) -> DataFrame:
        array_expr = f"CAST(array({', '.join(group_exprs)}) AS array<{value_type}>)"
        return df.select(
            *id_cols, expr(f"posexplode({array_expr}) AS (position, value)")
        )

    return _split_by_column_groups(df, value_exprs, melt_group)


def partial_sketches(df: DataFrame, sketch_exprs: Sequence[str]) -> DataFrame:
    """Return ``position`` and ``sketch`` per SQL aggregate and bucket of input partitions.

    The caller merges the partial sketches. The number of buckets is capped so that no task
    receives a sketch from every input partition.
    """

    def sketch_group(group_exprs: Sequence[str]) -> DataFrame:
        buckets = df.groupBy(expr(f"spark_partition_id() % {MAX_SKETCH_PARTITIONS}"))
        sketches_df = buckets.agg(expr(f"array({', '.join(group_exprs)}) AS sketches"))
        return sketches_df.selectExpr("posexplode(sketches) AS (position, sketch)")

    return _split_by_column_groups(df, sketch_exprs, sketch_group)


def melt_numeric_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[Column] = ()
) -> DataFrame:
    """Unpivot numeric columns as doubles; ``value`` is null for missing values."""
    return melt(df, [as_double_sql(df, name) for name in columns], "double", id_cols)


def pad_column_positions(melted_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Append one null row per column so that every column is reported, even for empty input."""
    positions_df = melted_df.sparkSession.range(len(columns), numPartitions=1)
    return melted_df.unionByName(
        positions_df.selectExpr("int(id) AS position"), allowMissingColumns=True
    )


def column_name_at_position(
    columns: Sequence[str], position_col: str = "position"
) -> Column:
    """Look up the column name for each row's position, aliased as ``column_name``."""
    return expr(f"{array_sql(columns, 'string')}[{position_col}] AS column_name")


def literal_at_position(values: Iterable[float | None]) -> Column:
    """Look up the literal in ``values`` for each row's position."""
    return expr(f"{array_sql(values, 'double')}[position]")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _split_by_column_groups(
    df: DataFrame,
    expressions: Sequence[str],
    build_fn: Callable[[Sequence[str]], DataFrame],
) -> DataFrame:
    """Parallelise an underpartitioned input by column group; each task reads only its columns."""
    n_tasks = min(
        math.ceil(len(expressions) / COLUMNS_PER_TASK), parallelism(df.sparkSession)
    )
    if n_tasks < 2 or not is_underpartitioned(df):
        return build_fn(expressions)
    return union_all(
        build_fn(expressions[i::n_tasks]).withColumn(
            "position", expr(f"position * {n_tasks} + {i}")
        )
        for i in range(n_tasks)
    )
