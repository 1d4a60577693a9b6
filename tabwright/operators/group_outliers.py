"""Per-group outlier detection that handles skewed group sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    floor,
    row_number,
    when,
)

from tabwright.functions.columns import as_double_sql, nan_to_null_sql
from tabwright.operators.outliers import Fences, compute_fences, outlier_aggregates
from tabwright.operators.quantiles import QUARTILES, series_quantiles
from tabwright.operators.reshape import union_all
from tabwright.session import max_skewed_keys
from tabwright.sources.tables import create_small_df

LARGE_GROUP_ROWS = 20_000


def outliers_by_group(
    df: DataFrame,
    group_column: str,
    value_column: str,
    probabilities: Sequence[float] = QUARTILES,
    large_from: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Return exact fences and ``outlier_aggregates`` for each group with a non-missing value.

    Most groups are shuffled once and sorted. The largest are never moved to a single partition:
    their quantiles come from bucket counts, and their rows are checked without a shuffle. As a
    result, no sorted group exceeds both ``large_from`` rows and a tenth of an average shuffle
    partition.
    """
    values_df = df.selectExpr(
        f"{nan_to_null_sql(df, group_column)} AS key",
        f"{as_double_sql(df, value_column)} AS value",
    )
    values_df = values_df.filter("key IS NOT NULL AND value IS NOT NULL")
    sizes_df = values_df.groupBy("key").count().filter(col("count") >= large_from)
    largest_groups = sizes_df.orderBy(desc("count")).take(
        max_skewed_keys(df.sparkSession)
    )
    skewed_keys = [row.key for row in largest_groups]

    fenced_dfs = [
        _add_fences_by_sorting(
            values_df.filter(~col("key").isin(skewed_keys)), probabilities
        )
    ]
    if skewed_keys:
        fenced_dfs.append(
            _add_fences_by_counting(values_df, skewed_keys, probabilities)
        )
    reports = (
        part.groupBy("key", "low_fence", "high_fence").agg(*outlier_aggregates())
        for part in fenced_dfs
    )
    return union_all(reports).withColumnRenamed("key", group_column)


def _add_fences_by_sorting(
    values_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    group_window = Window.partitionBy("key")
    ranked_df = values_df.withColumns(
        {
            "rank": row_number().over(group_window.orderBy("value")) - 1,
            "size": count("*").over(group_window),
        }
    )

    def value_at(rank: Column) -> Column:
        return F.max(when(col("rank") == rank, col("value"))).over(group_window)

    def quantile(probability: float) -> Column:
        rank = probability * (col("size") - 1)
        lower = value_at(floor(rank))
        upper = value_at(ceil(rank))
        return lower + (upper - lower) * (rank % 1)

    quantiles_df = ranked_df.withColumns(
        dict(zip(("q_low", "q_high"), map(quantile, probabilities)))
    )
    low, high = compute_fences(col("q_low"), col("q_high"))
    return quantiles_df.withColumns({"low_fence": low, "high_fence": high})


def _add_fences_by_counting(
    values_df: DataFrame, skewed_keys: list, probabilities: Sequence[float]
) -> DataFrame:
    schema = f"position int, key {values_df.schema['key'].dataType.simpleString()}"

    def select_groups(keys: Sequence) -> DataFrame:
        positions_df = create_small_df(values_df.sparkSession, enumerate(keys), schema)
        return values_df.join(broadcast(positions_df), "key")

    fences = Fences.of(
        series_quantiles(select_groups, skewed_keys, probabilities), probabilities
    )
    return select_groups(skewed_keys).withColumns(fences.by_position())
