"""Merge infrequent categorical levels into a single level."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, try_divide, when

from tabwright.functions.columns import (
    literal_sql,
    quoted,
    string_columns,
    with_sql_columns,
)
from tabwright.operators.levels import level_counts
from tabwright.operators.steps import Step

# The replacement label, and the fraction of all rows below which a level is considered rare.
RARE_LABEL = "Rare"
RARE_FREQUENCY_THRESHOLD = 0.01


@dataclass(frozen=True)
class RareMerger(Step):
    """Replaces values outside each column's ``frequent`` levels with ``Rare``, preserving nulls.

    A column has at most ``1 / share`` frequent levels, regardless of its cardinality ``n_levels``.
    """

    frequent: dict[str, list[str]]
    n_levels: dict[str, int] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        share: float = RARE_FREQUENCY_THRESHOLD,
    ) -> "RareMerger":
        """Find levels that occur in at least ``share`` of rows. Defaults to all string columns."""
        input_cols = string_columns(df) if columns is None else columns
        return cls.of(level_counts(df, input_cols), input_cols, df.count(), share)

    @classmethod
    def of(
        cls,
        counts_df: DataFrame,
        columns: Sequence[str],
        total_rows: int,
        share: float = RARE_FREQUENCY_THRESHOLD,
    ) -> "RareMerger":
        """Build a merger for ``columns`` from precomputed ``level_counts``."""
        if share <= 0:
            raise ValueError(f"The share must be positive, not {share}")
        is_frequent = try_divide("n_rows", lit(total_rows)) >= share
        summary = counts_df.filter(col("column_name").isin(*columns)).groupBy(
            "column_name"
        )
        summary = summary.agg(
            collect_list(when(is_frequent, col("level"))), F.count("*")
        )
        frequent = {name: [] for name in columns}
        n_levels = dict.fromkeys(columns, 0)
        for name, levels, count in summary.collect():
            frequent[name], n_levels[name] = sorted(levels), count
        return cls(frequent, n_levels)

    def levels_after(self, name: str) -> list[str]:
        """Return the sorted levels of a fitted column after merging."""
        rare_labels = (
            {RARE_LABEL} if self.n_levels[name] > len(self.frequent[name]) else set()
        )
        return sorted({*self.frequent[name], *rare_labels})

    def transform(self, df: DataFrame) -> DataFrame:
        def build_merge_sql(name: str) -> str:
            allowed_sql = ", ".join(
                map(literal_sql, [RARE_LABEL, *self.frequent[name]])
            )
            return f"IF({quoted(name)} NOT IN ({allowed_sql}), '{RARE_LABEL}', {quoted(name)})"

        return with_sql_columns(
            df, {name: build_merge_sql(name) for name in self.frequent}
        )


def merge_rare_counts(
    counts_df: DataFrame,
    string_cols: Sequence[str],
    total_rows: int,
    share: float = RARE_FREQUENCY_THRESHOLD,
) -> DataFrame:
    """Merge rare levels of ``string_cols`` in ``level_counts`` with a target, avoiding a rescan."""
    is_rare = col("column_name").isin(*string_cols) & (
        try_divide("n_rows", lit(total_rows)) < share
    )
    level = when(is_rare, RARE_LABEL).otherwise(col("level")).alias("level")
    totals = (
        F.sum(name).alias(name) for name in ("n_rows", "target_count", "target_sum")
    )
    return counts_df.groupBy("column_name", level).agg(*totals)
