"""Fit the steps that convert a mixed-type table to numeric features, based on column roles."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabwright.functions.columns import numeric_columns, string_columns
from tabwright.operators.one_hot import OneHotEncoder
from tabwright.operators.outliers import Fences
from tabwright.operators.quantiles import Distribution, exact_quantiles
from tabwright.operators.rare_levels import RareMerger
from tabwright.operators.roles import (
    MIN_NUMERIC_CARDINALITY,
    ColumnRoles,
    filter_numeric_distributions,
)
from tabwright.operators.scaling import MinMaxScaler
from tabwright.session import run_concurrently


@dataclass(frozen=True)
class TableFit:
    """Fitted preprocessing state: roles, numeric distributions, fences and frequent levels."""

    columns: list[str]
    roles: ColumnRoles
    numbers: dict[str, Distribution]
    fences: Fences
    merger: RareMerger

    @classmethod
    def fit(cls, df: DataFrame, exclude: Collection[str] = ()) -> "TableFit":
        """Profile numeric and string columns concurrently, reusing the results to infer roles."""
        distributions, merger = run_concurrently(
            df.sparkSession,
            lambda: exact_quantiles(
                df, numeric_columns(df, exclude), (0.25, 0.5, 0.75)
            ),
            lambda: RareMerger.fit(df, string_columns(df, exclude)),
        )
        numeric_dists = filter_numeric_distributions(df, distributions)
        distinct_counts = {
            name: MIN_NUMERIC_CARDINALITY if name in numeric_dists else 0
            for name in distributions
        }
        roles = ColumnRoles.of(df, distinct_counts | merger.n_levels)
        return cls(df.columns, roles, distributions, Fences.of(numeric_dists), merger)

    def scaler(self, capped: bool = True) -> MinMaxScaler:
        """Build a min-max scaler for all numeric-typed columns, using capped or raw bounds."""
        return MinMaxScaler.after_capping(
            self.numbers, self.fences if capped else Fences({})
        )

    def encoder(self, columns: list[str], with_missing: bool = False) -> OneHotEncoder:
        """Build a drop-first one-hot encoder for string ``columns`` after rare-level merging."""
        levels = {name: self.merger.levels_after(name) for name in columns}
        reserved_names = [name for name in self.columns if name not in columns]
        return OneHotEncoder(levels, reserved_names, with_missing=with_missing)
