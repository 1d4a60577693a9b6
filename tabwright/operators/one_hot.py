"""One-hot encode categorical columns as named 0/1 indicator columns."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tabwright.functions.columns import (
    deduplicate_names,
    literal_sql,
    nan_to_null_sql,
    quoted,
)
from tabwright.operators.levels import MAX_COLLECTED_LEVELS, collect_levels
from tabwright.operators.roles import approx_distinct_counts
from tabwright.operators.steps import Step

# Cardinality range suited to one-hot encoding, and the suffix of the missing-value indicator.
FEWEST_LEVELS, MOST_LEVELS = 3, 10
MISSING_LEVEL = "nan"


class Indicator(NamedTuple):
    """An indicator column: 1 where ``source`` equals ``level``, or is missing if ``level`` is None.

    ``label`` is ``<source>_<level>``. The column ``name`` is the label, suffixed with ``__2``,
    ``__3``... if it collides with an earlier column under Spark's case-insensitive name resolution.
    """

    source: str
    level: str | None
    label: str
    name: str


def low_cardinality_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the columns of any type with more than two levels but few enough to one-hot encode."""
    distinct_counts = approx_distinct_counts(
        df, [c for c in df.columns if c not in exclude], MOST_LEVELS
    )
    return [
        name
        for name, count in distinct_counts.items()
        if FEWEST_LEVELS <= count <= MOST_LEVELS
    ]


@dataclass(frozen=True)
class OneHotEncoder(Step):
    """Replaces each column with indicators for its sorted ``levels``, appended to the schema.

    Unseen values are encoded as all zeros, as are missing values unless ``with_missing`` adds an
    indicator for them. ``reserved`` lists the other columns, which indicator names must avoid.
    """

    levels: dict[str, list[str]]
    reserved: list[str]
    drop_first: bool = True
    with_missing: bool = False

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        drop_first: bool = True,
        with_missing: bool = False,
        max_levels: int = MAX_COLLECTED_LEVELS,
    ) -> "OneHotEncoder":
        """Learn the levels of ``columns``. Raises if there are more than ``max_levels`` in total."""
        reserved = [name for name in df.columns if name not in columns]
        return cls(
            collect_levels(df, columns, max_levels), reserved, drop_first, with_missing
        )

    @property
    def indicators(self) -> list[Indicator]:
        """The indicator columns, in output order."""
        pairs = []
        for source, levels in self.levels.items():
            encoded_levels = levels[1:] if self.drop_first else levels
            pairs += [
                (source, level)
                for level in (
                    [*encoded_levels, None] if self.with_missing else encoded_levels
                )
            ]
        labels = [
            f"{source}_{MISSING_LEVEL if level is None else level}"
            for source, level in pairs
        ]
        names = deduplicate_names(labels, self.reserved)
        return [
            Indicator(*pair, label, name)
            for pair, label, name in zip(pairs, labels, names)
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        dtypes = dict(df.dtypes)
        passthrough_columns = (
            quoted(name) for name in df.columns if name not in self.levels
        )
        indicator_exprs = (
            f"int({nan_to_null_sql(df, source)} <=> CAST({literal_sql(level)} AS {dtypes[source]})) "
            f"AS {quoted(name)}"
            for source, level, _, name in self.indicators
        )
        return df.selectExpr(*passthrough_columns, *indicator_exprs)
