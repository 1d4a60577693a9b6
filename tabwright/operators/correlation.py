"""Pearson correlations for all column pairs, using pairwise-complete rows.

In SQL this would need thousands of aggregates, far more than Spark can compile. Instead, each task
computes partial moments per pair with a few matrix products, and Spark merges the results.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from tabwright.functions.columns import quoted
from tabwright.operators.reshape import column_name_at_position
from tabwright.session import register_pickle_by_value

PARTIAL_SCHEMA = (
    "a long, b long, n long, products double, "
    "mean_a double, squares_a double, low_a double, high_a double, "
    "mean_b double, squares_b double, low_b double, high_b double"
)
# Guard against catastrophic cancellation: recompute a pair directly if centring leaves at most
# this fraction of its sum of squares.
CANCELLATION_LIMIT = 1e-6

register_pickle_by_value(__name__)


class _Moments(NamedTuple):
    """Pairwise moments as square matrices.

    Entry [i, j] describes column i over the rows where column j is also present.
    """

    n: np.ndarray
    products: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_a``, ``column_b``, ``n_pairs`` and Pearson ``r`` for each column pair.

    ``column_a`` precedes ``column_b`` in ``columns``. ``r`` is null if either column is constant.
    """
    numeric_df = df.selectExpr(
        *(f"double({quoted(name)}) AS c{i}" for i, name in enumerate(columns))
    )
    # Append an all-null row so that empty input still yields a row for every pair.
    null_row_df = df.sparkSession.range(1, numPartitions=1).drop("id")
    partials_df = numeric_df.unionByName(
        null_row_df, allowMissingColumns=True
    ).mapInArrow(_partial_moments, PARTIAL_SCHEMA)
    pair_window = Window.partitionBy("a", "b")
    mean_shifts = {
        f"shift_{side}": col(f"mean_{side}")
        - try_divide(
            expr(f"sum(n * mean_{side})").over(pair_window),
            F.sum("n").over(pair_window),
        )
        for side in "ab"
    }
    merged_df = (
        partials_df.withColumns(mean_shifts)
        .groupBy("a", "b")
        .agg(
            expr("sum(n) AS n_pairs"),
            expr("sum(products + n * shift_a * shift_b) AS products"),
            expr("sqrt(sum(squares_a + n * shift_a * shift_a)) AS spread_a"),
            expr("sqrt(sum(squares_b + n * shift_b * shift_b)) AS spread_b"),
            expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS both_vary"),
        )
    )
    corr_sql = "greatest(-1, least(1, products / spread_a / spread_b))"
    return merged_df.select(
        column_name_at_position(columns, "a").alias("column_a"),
        column_name_at_position(columns, "b").alias("column_b"),
        "n_pairs",
        expr(f"IF(both_vary AND spread_a > 0 AND spread_b > 0, {corr_sql}, NULL) AS r"),
    )


def find_redundant_pairs(corr_df: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Filter ``correlations`` to ``abs(r) > threshold``, marking the later column to be dropped."""
    correlated_df = corr_df.filter(F.abs("r") > threshold)
    return correlated_df.selectExpr(
        "column_b AS drop_column", "column_a AS partner", "abs(r) AS abs_corr"
    )


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows and batch.num_columns:
            values = np.array(
                [array.to_numpy(zero_copy_only=False) for array in batch.columns]
            )
            moments = _batch_moments(values)
            total = moments if total is None else _merge_moments(total, moments)
    if total is not None:
        a, b = np.triu_indices(len(total.n), k=1)
        column_stats = [
            matrix[i, j] for i, j in ((a, b), (b, a)) for matrix in total[2:]
        ]
        arrays = [
            a,
            b,
            total.n[a, b].astype(np.int64),
            total.products[a, b],
            *column_stats,
        ]
        yield pa.record_batch(
            arrays, names=[field.split()[0] for field in PARTIAL_SCHEMA.split(",")]
        )


def _batch_moments(values: np.ndarray) -> _Moments:
    """Compute pairwise moments of an (n_columns, n_rows) array in which NaN means missing."""
    is_present = ~np.isnan(values)
    weights = is_present.astype(float)
    centre = (np.nansum(values, axis=1) / np.maximum(is_present.sum(axis=1), 1))[
        :, None
    ]
    centred = np.where(is_present, values - centre, 0)
    n = weights @ weights.T
    sums = centred @ weights.T
    raw_squares = centred**2 @ weights.T
    shift = sums / np.maximum(n, 1)
    mean = centre + shift
    squares = raw_squares - sums * shift
    products = centred @ centred.T - sums * shift.T

    # The bounds only detect constant columns, so use (-inf, inf) where variance is clearly nonzero.
    low = np.where(n > 0, -np.inf, np.inf)
    high = np.where(n > 0, np.inf, -np.inf)
    for i, j in np.argwhere((n > 0) & (squares <= raw_squares * CANCELLATION_LIMIT)):
        both_present = is_present[i] & is_present[j]
        x = values[i, both_present]
        y = values[j, both_present]
        mean[i, j], low[i, j], high[i, j] = x.mean(), x.min(), x.max()
        x, y = x - mean[i, j], y - y.mean()
        squares[i, j], products[i, j], products[j, i] = x @ x, x @ y, x @ y
    return _Moments(n, products, mean, squares, low, high)


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    n = left.n + right.n
    delta = right.mean - left.mean
    right_weight = right.n / np.maximum(n, 1)
    return _Moments(
        n=n,
        products=left.products
        + right.products
        + delta * delta.T * left.n * right_weight,
        mean=np.where(left.n > 0, left.mean + delta * right_weight, right.mean),
        squares=left.squares + right.squares + delta * delta * left.n * right_weight,
        low=np.minimum(left.low, right.low),
        high=np.maximum(left.high, right.high),
    )
