"""Min-max, standard and robust scaling of numeric columns, with inverse transforms."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabwright.functions.columns import as_double_sql, literal_sql, with_sql_columns
from tabwright.operators.outliers import Fences
from tabwright.operators.profile import column_min_max, summary_stats
from tabwright.operators.quantiles import Distribution, exact_quantiles
from tabwright.operators.steps import Step

QUARTILES_AND_MEDIAN = (0.25, 0.5, 0.75)


@dataclass(frozen=True)
class MinMaxScaler(Step):
    """Maps each column's fitted minimum to ``low`` and its maximum to ``high``.

    A constant column has a span of 1, so its value maps to ``low``. Values outside the fitted
    range are not clipped, and missing values become null.
    """

    bounds: dict[str, list[float | None]]
    low: float = 0.0
    high: float = 1.0

    def __post_init__(self):
        if not self.low < self.high:
            raise ValueError(f"The target range {self.low} to {self.high} is empty")

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], low: float = 0.0, high: float = 1.0
    ) -> "MinMaxScaler":
        """Fit the bounds on each column's non-missing values."""
        return cls(column_min_max(df, columns), low, high)

    @classmethod
    def after_capping(
        cls, distributions: dict[str, Distribution], fences: Fences
    ) -> "MinMaxScaler":
        """Build a scaler for capped columns without a scan, by capping the known min and max."""
        return cls(
            {
                n: [fences.cap(n, d.minimum), fences.cap(n, d.maximum)]
                for n, d in distributions.items()
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return self._apply(df, "({value} - {minimum}) / {span} * {width} + {low}")

    def inverse_transform(self, df: DataFrame) -> DataFrame:
        """Convert scaled columns back to their original units."""
        return self._apply(df, "({value} - {low}) / {width} * {span} + {minimum}")

    def span(self, name: str) -> float | None:
        """Return a column's fitted max minus min: 1 if constant, None if it had no values."""
        minimum, maximum = self.bounds[name]
        return None if minimum is None else (maximum - minimum) or 1.0

    def _apply(self, df: DataFrame, template: str) -> DataFrame:
        expressions = {
            name: template.format(
                value=as_double_sql(df, name),
                minimum=literal_sql(minimum),
                span=literal_sql(self.span(name)),
                low=literal_sql(self.low),
                width=literal_sql(self.high - self.low),
            )
            for name, (minimum, _) in self.bounds.items()
        }
        return with_sql_columns(df, expressions)


@dataclass(frozen=True)
class CentredScaler(Step):
    """Subtracts each column's centre and divides by its divisor, which is 1 if the spread is zero.

    Values are not clipped, and missing values become null.
    """

    centres: dict[str, float | None]
    divisors: dict[str, float]

    @classmethod
    def fit_standard(cls, df: DataFrame, columns: Sequence[str]) -> "CentredScaler":
        """Fit using the mean and population standard deviation of the non-missing values."""
        centres = dict.fromkeys(columns)
        divisors = dict.fromkeys(columns, 1.0)
        for name, count, mean, std, minimum, maximum in summary_stats(
            df, columns
        ).collect():
            centres[name] = minimum if minimum == maximum else mean
            if minimum != maximum:
                divisors[name] = std * math.sqrt((count - 1) / count)
        return cls(centres, divisors)

    @classmethod
    def fit_robust(cls, df: DataFrame, columns: Sequence[str]) -> "CentredScaler":
        """Fit using the exact median and interquartile range, which are robust to outliers."""
        return cls.of_quartiles(exact_quantiles(df, columns, QUARTILES_AND_MEDIAN))

    @classmethod
    def of_quartiles(cls, distributions: dict[str, Distribution]) -> "CentredScaler":
        """Build a robust scaler from precomputed quartiles and medians."""
        quantiles = {name: dist.quantiles for name, dist in distributions.items()}
        return cls(
            {name: q[0.5] for name, q in quantiles.items()},
            {
                n: 1.0 if q[0.25] == q[0.75] else q[0.75] - q[0.25]
                for n, q in quantiles.items()
            },
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return with_sql_columns(df, self.scaled_sql(df))

    def inverse_transform(self, df: DataFrame) -> DataFrame:
        """Convert scaled columns back to their original units."""
        return with_sql_columns(df, self._per_column(df, "{0} * {2} + {1}"))

    def scaled_sql(self, df: DataFrame) -> dict[str, str]:
        """Return the SQL scaling expression for each column."""
        return self._per_column(df, "({0} - {1}) / {2}")

    def _per_column(self, df: DataFrame, template: str) -> dict[str, str]:
        return {
            name: template.format(
                as_double_sql(df, name),
                *map(literal_sql, (self.centres[name], divisor)),
            )
            for name, divisor in self.divisors.items()
        }
