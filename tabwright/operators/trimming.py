"""Iteratively trim outliers, refitting the fences until no outliers remain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tabwright.functions.columns import literal_sql
from tabwright.operators.outliers import compute_fences
from tabwright.operators.quantiles import (
    QUARTILES,
    interpolate_quantile,
    bounding_ranks,
)
from tabwright.operators.ranking import with_running_total
from tabwright.operators.reshape import melt_numeric_columns
from tabwright.sources.scratch import materialize_to_parquet
from tabwright.sources.tables import create_small_df

HISTORY_SCHEMA = (
    "column_name string, round_no int, n_before bigint, "
    "low_fence double, high_fence double, n_removed bigint"
)


def compute_trim_history(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = QUARTILES
) -> DataFrame:
    """Return one row per column and trimming round, up to the first round that removes nothing.

    The input is scanned once to build a sorted table of distinct values and their ranks. A
    column's remaining values always form a contiguous rank range, so each round only looks up four
    ranks and counts two tails. Parquet statistics let it skip the rest of the data.
    """
    ranked_df = _rank_distinct_values(df, columns)
    rank_bounds = (
        ranked_df.groupBy("position")
        .agg(F.min("first_rank"), F.max("end_rank"))
        .collect()
    )
    remaining_ranks = {
        position: range(first, end) for position, first, end in rank_bounds
    }
    history, round_no = [], 0
    while remaining_ranks:
        round_no += 1
        fences = _compute_fences(ranked_df, remaining_ranks, probabilities)
        outlier_counts = _count_outliers(ranked_df, remaining_ranks, fences)
        for position, ranks in list(remaining_ranks.items()):
            n_below, n_above = outlier_counts[position]
            n_removed = n_below + n_above
            history.append(
                (columns[position], round_no, len(ranks), *fences[position], n_removed)
            )
            remaining_ranks[position] = range(
                ranks.start + n_below, ranks.stop - n_above
            )
            if n_removed in (0, len(ranks)):
                del remaining_ranks[position]
    return create_small_df(df.sparkSession, history, HISTORY_SCHEMA)


def _rank_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    melted_df = melt_numeric_columns(df, columns).filter("value IS NOT NULL")
    counts_df = melted_df.groupBy("position", "value").agg(count("*").alias("n"))
    ranked_df = with_running_total(counts_df, ["position", "value"], "n", "end_rank")
    ranked_df = ranked_df.withColumn("first_rank", expr("end_rank - n"))
    return materialize_to_parquet(ranked_df)


def _compute_fences(
    ranked_df: DataFrame,
    remaining_ranks: dict[int, range],
    probabilities: Sequence[float],
) -> dict:
    target_ranks = {
        ranks[i]
        for ranks in remaining_ranks.values()
        for probability in probabilities
        for i in bounding_ranks(probability, len(ranks))
    }
    rank_predicate = " OR ".join(
        f"(first_rank <= {rank} AND end_rank > {rank})" for rank in target_ranks
    )
    rows = ranked_df.filter(rank_predicate).collect()

    def compute_quantile(ranks: range, probability: float) -> float:
        def value_at(i: int) -> float:
            return next(
                row.value for row in rows if row.first_rank <= ranks[i] < row.end_rank
            )

        return interpolate_quantile(probability, len(ranks), value_at)

    return {
        position: compute_fences(
            *(compute_quantile(ranks, probability) for probability in probabilities)
        )
        for position, ranks in remaining_ranks.items()
    }


def _count_outliers(
    ranked_df: DataFrame, remaining_ranks: dict[int, range], fences: dict
) -> dict:
    """Count each column's remaining values below the lower fence and above the upper fence."""
    tail_predicates = []
    for position, ranks in remaining_ranks.items():
        range_predicate = f"first_rank >= {ranks.start} AND first_rank < {ranks.stop}"
        low, high = map(literal_sql, fences[position])
        tail_predicates += [
            f"({range_predicate} AND value < {low})",
            f"({range_predicate} AND value > {high})",
        ]
    count_exprs = (
        f"coalesce(sum(IF({predicate}, n, 0)), 0)" for predicate in tail_predicates
    )
    counts = (
        ranked_df.filter(" OR ".join(tail_predicates)).selectExpr(*count_exprs).first()
    )
    return dict(zip(remaining_ranks, zip(counts[0::2], counts[1::2])))
