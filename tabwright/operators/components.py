"""Principal component analysis (PCA) of numeric columns (Pearson, 1901)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tabwright.functions.columns import literal_sql, quoted, sum_sql, with_sql_columns
from tabwright.operators.correlation import correlations
from tabwright.operators.profile import column_min_max
from tabwright.operators.steps import Step

# Weights are rounded to this many decimals when choosing the one that sets a component's sign.
WEIGHT_DECIMALS = 12


@dataclass(frozen=True)
class PrincipalComponents(Step):
    """Add ``pc1``, ``pc2``, etc. as weighted sums of standardised columns.

    ``shares`` holds the explained variance ratio of each component.
    """

    weights: dict[str, dict[str, float]]
    shares: dict[str, float | None]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], n_components: int = 2
    ) -> "PrincipalComponents":
        """Compute the leading eigenvectors of the correlation matrix of complete rows.

        Constant columns contribute zeros to the matrix. Each eigenvector is signed so that its
        largest absolute weight is positive, with ties broken by column order.
        """
        corr_matrix = np.diag(
            [float(low != high) for low, high in column_min_max(df, columns).values()]
        )
        for col_a, col_b, _, r in correlations(df, columns).collect():
            corr_matrix[columns.index(col_b), columns.index(col_a)] = r or 0.0
        variances, eigenvectors = np.linalg.eigh(corr_matrix, UPLO="L")
        weights, variance_ratios = {}, {}
        for i, variance, vector in zip(
            range(1, n_components + 1), variances[::-1], eigenvectors.T[::-1]
        ):
            sign = np.sign(vector[np.abs(vector).round(WEIGHT_DECIMALS).argmax()])
            weights[f"pc{i}"] = dict(zip(columns, (sign * vector).tolist()))
            variance_ratios[f"pc{i}"] = (
                float(variance / corr_matrix.trace()) if corr_matrix.any() else None
            )
        return cls(weights, variance_ratios)

    def transform(self, df: DataFrame) -> DataFrame:
        component_exprs = {
            component: sum_sql(
                [
                    f"{quoted(name)} * {literal_sql(w)}"
                    for name, w in col_weights.items()
                ]
            )
            for component, col_weights in self.weights.items()
        }
        return with_sql_columns(df, component_exprs)
