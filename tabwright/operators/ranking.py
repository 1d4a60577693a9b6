"""Global row numbers and running totals that avoid a single-partition window.

The data is range-partitioned by the sort key. Each partition computes its values locally, then
adds an offset that accounts for all preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tabwright.session import checkpoint
from tabwright.sources.tables import create_small_df


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add unique, consecutive row numbers in ``order_by`` order, beginning at ``start``."""
    partitioned_df = _with_range_partition_id(
        df.orderBy(*order_by).withColumn("_row", monotonically_increasing_id())
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_slice").agg(count("*"), F.min("_row")).collect()
    )
    start_ranks = accumulate(
        (row_count for _, row_count, _ in partition_stats), initial=start
    )
    offsets = [
        (pid, start_rank - min_id)
        for (pid, _, min_id), start_rank in zip(partition_stats, start_ranks)
    ]
    return _add_partition_offset(partitioned_df, offsets, output_col, col("_row")).drop(
        "_row"
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer column ``value_col``, including the current row."""
    partitioned_df = _with_range_partition_id(df.repartitionByRange(*order_by))
    partition_totals = sorted(
        partitioned_df.groupBy("_slice").agg(F.sum(value_col)).collect()
    )
    prefix_sums = accumulate((total for _, total in partition_totals), initial=0)
    offsets = [
        (pid, prefix_sum) for (pid, _), prefix_sum in zip(partition_totals, prefix_sums)
    ]
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return _add_partition_offset(
        partitioned_df, offsets, output_col, F.sum(value_col).over(window)
    )


def _with_range_partition_id(df: DataFrame) -> DataFrame:
    """Add the partition ID and checkpoint it, since range bounds come from a random sample."""
    return checkpoint(df.withColumn("_slice", spark_partition_id()))


def _add_partition_offset(
    df: DataFrame, offsets: list, output_col: str, local_value: Column
) -> DataFrame:
    offsets_df = create_small_df(df.sparkSession, offsets, "_slice int, _offset bigint")
    joined_df = df.join(broadcast(offsets_df), "_slice")
    return joined_df.withColumn(output_col, col("_offset") + local_value).drop(
        "_slice", "_offset"
    )
