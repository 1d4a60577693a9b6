"""Compute quantiles of many columns at once, without a global sort or a single-task aggregation.

Spark's ``percentile`` holds all of a column's distinct values in one task. This module instead
counts values in logarithmic buckets 1% wide to locate the bucket containing each target rank.
Later scans split only those buckets 65,536 ways, until the rank is a bucket's first or last value
or the bucket has a single distinct value. Tied data takes two scans and 10^11 distinct values take
three. Only bucket counts are shuffled, and only buckets containing a target rank are collected.
"""

import math
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    kll_merge_agg_double,
    kll_sketch_get_quantile_double,
    theta_sketch_estimate,
    theta_union_agg,
)

from tabwright.functions.columns import array_sql, as_double_sql
from tabwright.operators.reshape import melt_numeric_columns, partial_sketches
from tabwright.sources.tables import create_small_df

QUARTILES = (0.25, 0.75)
# Monotonic in the value. The offset preserves the sign even for the smallest double, and the cap of
# 710, which exceeds the logarithm of the largest double, gives each infinity its own bucket.
COARSE_BUCKET_SQL = (
    "int(signum(value) * (floor(least(ln(abs(value)), 710) * 100) + 80000))"
)
FAN_OUT = 65_536
DISTINCT_SKETCH_BITS = 6


@dataclass(frozen=True)
class Distribution:
    """Statistics of a column's non-missing values. Min, max and quantiles are None if it has none.

    ``fewest_distinct`` and ``most_distinct`` are inclusive bounds on the true distinct count.
    """

    quantiles: dict[float, float | None]
    count: int = 0
    minimum: float | None = None
    maximum: float | None = None
    fewest_distinct: int = 0
    most_distinct: int = 0


class _Bucket(NamedTuple):
    """A bucket of ``size`` values from ``low`` to ``high``, in a series of ``total`` values."""

    key: Hashable
    total: int
    before: int
    size: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        if self.low == self.high or rank == self.before:
            return self.low
        return self.high if rank == self.before + self.size - 1 else None


def bounding_ranks(probability: float, count: int) -> tuple[int, int]:
    """Return the zero-based ranks of the two values that bracket a quantile."""
    return math.floor(probability * (count - 1)), math.ceil(probability * (count - 1))


def interpolate_quantile(
    probability: float, count: int, value_at: Callable[[int], float]
) -> float:
    """Interpolate linearly at rank ``probability * (count - 1)``. Ties return the tied value."""
    lower, upper = map(value_at, bounding_ranks(probability, count))
    if math.isinf(lower):
        return lower
    return lower + (upper - lower) * (probability * (count - 1) % 1)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Distribution]:
    """Compute linearly interpolated quantiles of each numeric column, ignoring missing values."""
    return series_quantiles(
        lambda names: melt_numeric_columns(df, names), columns, probabilities
    )


def series_quantiles(
    read_series: Callable[[Sequence], DataFrame],
    keys: Sequence,
    probabilities: Sequence[float],
) -> dict[Hashable, Distribution]:
    """Compute exact quantiles of a few very long series, such as columns or large groups.

    ``read_series(keys)`` returns those series as rows of ``position`` (the index into ``keys``)
    and ``value``. Later scans request only the series that are still unresolved.
    """
    rows = (
        _collect_target_buckets(_coarse_buckets(read_series(keys)), probabilities)
        if keys
        else []
    )
    rank_values = {key: {} for key in keys}
    buckets = _rows_to_buckets(rows, keys)
    while unresolved := [
        b for b in buckets if not _resolve_bucket(b, probabilities, rank_values[b.key])
    ]:
        buckets = _split_buckets(read_series, unresolved, probabilities)

    result = {key: Distribution(dict.fromkeys(probabilities)) for key in keys}
    for row in rows:
        key = keys[row.position]
        quantiles = {
            p: interpolate_quantile(p, row.total, rank_values[key].get)
            for p in probabilities
        }
        result[key] = Distribution(
            quantiles, row.total, row.minimum, row.maximum, row.fewest, row.most
        )
    return result


def estimated_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.001,
) -> dict[str, Distribution]:
    """Estimate quantiles in one scan. Each is an observed value within ``rank_error`` of its rank.

    The KLL sketches (Karnin, Lang and Liberty, 2016) are sized so that ``rank_error`` is about
    seven standard errors.
    """
    if not columns:
        return {}
    sketch_size = math.ceil(8 / rank_error)
    sketch_template = (
        f"struct(kll_sketch_agg_double({{0}}, {sketch_size}) AS ranks, "
        f"theta_sketch_agg({{0}}, {DISTINCT_SKETCH_BITS}) AS hashes, "
        "count({0}) AS size, min({0}) AS low, max({0}) AS high)"
    )
    merged_sketch = kll_merge_agg_double("sketch.ranks", sketch_size)
    rows = (
        partial_sketches(
            df, [sketch_template.format(as_double_sql(df, name)) for name in columns]
        )
        .filter("sketch.size > 0")
        .groupBy("position")
        .agg(
            kll_sketch_get_quantile_double(
                merged_sketch, expr(array_sql(probabilities, "double"))
            ),
            theta_sketch_estimate(
                theta_union_agg("sketch.hashes", DISTINCT_SKETCH_BITS)
            ),
            F.sum("sketch.size"),
            F.min("sketch.low"),
            F.max("sketch.high"),
        )
        .collect()
    )
    result = {name: Distribution(dict.fromkeys(probabilities)) for name in columns}
    max_exact_distinct = 2 ** (DISTINCT_SKETCH_BITS - 1)
    for position, estimates, n_distinct, count, low, high in rows:
        distinct_bounds = (
            (n_distinct, n_distinct)
            if n_distinct <= max_exact_distinct
            else (max_exact_distinct, count)
        )
        quantiles = dict(zip(probabilities, estimates))
        result[columns[position]] = Distribution(
            quantiles, count, low, high, *distinct_bounds
        )
    return result


def _bucket_aggregates():
    return (
        expr("count(*) AS size"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
    )


def _coarse_buckets(values_df: DataFrame) -> DataFrame:
    buckets_df = (
        values_df.filter("value IS NOT NULL")
        .groupBy("position", expr(COARSE_BUCKET_SQL))
        .agg(*_bucket_aggregates())
    )
    series_aggregates = {
        "total": "sum(size)",
        "minimum": "min(low)",
        "maximum": "max(high)",
        "fewest": "sum(IF(low < high, 2, 1))",
        "most": "sum(IF(low < high, size, 1))",
    }
    window_exprs = (
        f"{sql} OVER (PARTITION BY position) AS {name}"
        for name, sql in series_aggregates.items()
    )
    return buckets_df.selectExpr(
        "position", "size", "low", "high", "0L AS skipped", *window_exprs
    )


def _split_buckets(
    read_series: Callable, buckets: list[_Bucket], probabilities: Sequence[float]
) -> list[_Bucket]:
    """Split the buckets and return the sub-buckets that contain a target rank."""
    positions = {
        key: i for i, key in enumerate(dict.fromkeys(bucket.key for bucket in buckets))
    }
    values_df = read_series(list(positions))
    ranges_df = create_small_df(
        values_df.sparkSession,
        [(positions[b.key], b.total, b.before, b.low, b.high) for b in buckets],
        "position int, total bigint, skipped bigint, bottom double, top double",
    )
    sub_bucket_index = expr(f"int((value - bottom) / (top - bottom) * {FAN_OUT})")
    sub_buckets_df = (
        values_df.join(broadcast(ranges_df), "position")
        .filter("value >= bottom AND value <= top")
        .groupBy("position", "total", "skipped", sub_bucket_index)
        .agg(*_bucket_aggregates())
    )
    return _rows_to_buckets(
        _collect_target_buckets(sub_buckets_df, probabilities), list(positions)
    )


def _collect_target_buckets(
    buckets_df: DataFrame, probabilities: Sequence[float]
) -> list:
    """Collect the buckets that contain a target rank: at most two per series and probability."""
    window = Window.partitionBy("position", "skipped").orderBy("low")
    start_rank = expr("skipped - size") + F.sum("size").over(window)
    contains_rank = (
        "ceil(p * (total - 1)) >= before AND floor(p * (total - 1)) < before + size"
    )
    is_target = f"exists({array_sql(probabilities, 'double')}, p -> {contains_rank})"
    return buckets_df.withColumn("before", start_rank).filter(is_target).collect()


def _rows_to_buckets(rows: list, keys: Sequence) -> list[_Bucket]:
    return [
        _Bucket(keys[r.position], r.total, r.before, r.size, r.low, r.high)
        for r in rows
    ]


def _resolve_bucket(
    bucket: _Bucket, probabilities: Sequence[float], rank_values: dict[int, float]
) -> bool:
    """Add the bucket's known target values to ``rank_values`` and return whether all were known."""
    target_ranks = {
        rank for p in probabilities for rank in bounding_ranks(p, bucket.total)
    }
    bucket_values = {
        r: bucket.value_at(r)
        for r in target_ranks
        if 0 <= r - bucket.before < bucket.size
    }
    rank_values.update(
        {rank: value for rank, value in bucket_values.items() if value is not None}
    )
    return None not in bucket_values.values()
