"""Classify columns as categorical, numeric or high-cardinality by data type and distinct count."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import theta_sketch_estimate, theta_union_agg
from pyspark.sql.types import AtomicType

from tabwright.functions.columns import (
    numeric_columns,
    nan_to_null_sql,
    quoted,
    string_columns,
)
from tabwright.operators.quantiles import Distribution, exact_quantiles
from tabwright.operators.reshape import partial_sketches

CATEGORICAL = "categorical"
NUMERIC = "numeric"
HIGH_CARDINALITY = "high_cardinality"
# Inclusive distinct-count thresholds for numeric (non-string) and categorical (string) columns.
MIN_NUMERIC_CARDINALITY = 10
MAX_TEXT_LEVELS = 20


@dataclass(frozen=True)
class ColumnRoles:
    """The role of each column, in schema order, and the names of the string columns."""

    roles: dict[str, str]
    text: list[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        distinct_counts: dict[str, int],
        min_numeric_cardinality: int = MIN_NUMERIC_CARDINALITY,
        max_text_levels: int = MAX_TEXT_LEVELS,
    ) -> "ColumnRoles":
        """Infer column roles from precomputed distinct counts."""
        string_cols = [name for name in string_columns(df) if name in distinct_counts]

        def infer_role(name: str) -> str:
            if name in string_cols:
                return (
                    CATEGORICAL
                    if distinct_counts[name] <= max_text_levels
                    else HIGH_CARDINALITY
                )
            return (
                CATEGORICAL
                if distinct_counts[name] < min_numeric_cardinality
                else NUMERIC
            )

        return cls(
            {name: infer_role(name) for name in df.columns if name in distinct_counts},
            string_cols,
        )

    def having(self, role: str) -> list[str]:
        """Return the columns with the given role."""
        return [name for name, column_role in self.roles.items() if column_role == role]

    @property
    def categorical_text(self) -> list[str]:
        """The low-cardinality string columns."""
        return [name for name in self.having(CATEGORICAL) if name in self.text]

    @property
    def numeric_but_categorical(self) -> list[str]:
        """The non-string categorical columns."""
        return [name for name in self.having(CATEGORICAL) if name not in self.text]


def classify_columns(
    df: DataFrame,
    exclude: Collection[str] = (),
    min_numeric_cardinality: int = MIN_NUMERIC_CARDINALITY,
    max_text_levels: int = MAX_TEXT_LEVELS,
) -> ColumnRoles:
    """Infer the role of every column not in ``exclude`` in a single scan."""
    columns = [name for name in df.columns if name not in exclude]
    distinct_counts = approx_distinct_counts(
        df, columns, exact_up_to=max(min_numeric_cardinality, max_text_levels)
    )
    return ColumnRoles.of(df, distinct_counts, min_numeric_cardinality, max_text_levels)


def categorical_text_columns(df: DataFrame) -> list[str]:
    """Return the low-cardinality string columns, scanning only string columns."""
    non_string_cols = set(df.columns) - set(string_columns(df))
    return classify_columns(df, exclude=non_string_cols).categorical_text


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str], exact_up_to: int
) -> dict[str, int]:
    """Count distinct non-missing values per column: exact up to ``exact_up_to``, then approximate.

    A theta sketch retains every 64-bit hash until it reaches capacity, so even values that occur
    once are counted. Its size does not grow with the table, and no raw values are shuffled.
    """
    if not columns:
        return {}
    lg_nom_entries = max(6, (2 * exact_up_to).bit_length())
    sketches_df = partial_sketches(
        df,
        [
            f"theta_sketch_agg({_hash_sql(df, name)}, {lg_nom_entries})"
            for name in columns
        ],
    )
    estimate = theta_sketch_estimate(theta_union_agg("sketch", lg_nom_entries))
    counts_by_position = dict(sketches_df.groupBy("position").agg(estimate).collect())
    return {
        name: counts_by_position.get(position, 0)
        for position, name in enumerate(columns)
    }


def numeric_distributions(
    df: DataFrame,
    probabilities: Sequence[float],
    exclude: Collection[str] = (),
    method: Callable[..., dict[str, Distribution]] = exact_quantiles,
) -> dict[str, Distribution]:
    """Identify numeric columns while computing their quantiles, avoiding a role inference scan."""
    return filter_numeric_distributions(
        df, method(df, numeric_columns(df, exclude), probabilities)
    )


def filter_numeric_distributions(
    df: DataFrame,
    distributions: dict[str, Distribution],
    min_numeric_cardinality: int = MIN_NUMERIC_CARDINALITY,
) -> dict[str, Distribution]:
    """Drop low-cardinality columns, recounting only where distinct-count bounds are ambiguous."""
    ambiguous_cols = [
        n
        for n, d in distributions.items()
        if d.fewest_distinct < min_numeric_cardinality <= d.most_distinct
    ]
    distinct_counts = {
        name: dist.fewest_distinct for name, dist in distributions.items()
    }
    distinct_counts |= approx_distinct_counts(
        df, ambiguous_cols, min_numeric_cardinality
    )
    return {
        name: dist
        for name, dist in distributions.items()
        if distinct_counts[name] >= min_numeric_cardinality
    }


def _hash_sql(df: DataFrame, name: str) -> str:
    """Return SQL that hashes a column, yielding null for missing values.

    Spark cannot hash maps, so nested types are cast to string first.
    """
    is_atomic = isinstance(df.schema[name].dataType, AtomicType)
    value_sql = quoted(name) if is_atomic else f"string({quoted(name)})"
    return f"IF({nan_to_null_sql(df, name)} IS NULL, NULL, xxhash64({value_sql}))"
