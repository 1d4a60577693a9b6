"""Label encoding for categorical columns.

The k labels map to 0 through k-1 in code point order, null maps to k and unseen labels map to null.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit
from pyspark.sql.types import BooleanType, DateType, StringType, TimestampNTZType

from tabwright.functions.columns import array_sql, column, quoted, with_sql_columns
from tabwright.operators.levels import MAX_COLLECTED_LEVELS, collect_levels
from tabwright.operators.lookup import join_lookup
from tabwright.operators.ranking import with_rank
from tabwright.operators.roles import approx_distinct_counts
from tabwright.operators.steps import Step

# Non-numeric types with a canonical string representation that preserves sort order.
LABEL_TYPES = BooleanType, DateType, StringType, TimestampNTZType


def binary_columns(df: DataFrame) -> list[str]:
    """Return the string, boolean and date/time columns with exactly two distinct non-null values."""
    names = [
        col_field.name
        for col_field in df.schema
        if isinstance(col_field.dataType, LABEL_TYPES)
    ]
    distinct_counts = approx_distinct_counts(df, names, exact_up_to=2)
    return [name for name, n_distinct in distinct_counts.items() if n_distinct == 2]


@dataclass(frozen=True)
class LabelEncoder(Step):
    """Encode low-cardinality columns as integers using a plain projection."""

    labels: dict[str, list[str]]
    types: dict[str, str] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        max_levels: int = MAX_COLLECTED_LEVELS,
    ) -> "LabelEncoder":
        """Collect the labels of ``columns``, raising if there are over ``max_levels`` in total."""
        types = {name: data_type for name, data_type in df.dtypes if name in columns}
        return cls(collect_levels(df, columns, max_levels), types)

    def transform(self, df: DataFrame) -> DataFrame:
        def encode_sql(col_name: str) -> str:
            position_sql = f"nullif(array_position({self._labels_sql(col_name)}, {quoted(col_name)}), 0)"
            return f"IF({quoted(col_name)} IS NULL, {len(self.labels[col_name])}, int({position_sql}) - 1)"

        return with_sql_columns(df, {name: encode_sql(name) for name in self.labels})

    def inverse_transform(self, df: DataFrame) -> DataFrame:
        """Decode integer codes back to their labels."""
        label_exprs = {
            name: f"get({self._labels_sql(name)}, {quoted(name)})"
            for name in self.labels
        }
        return with_sql_columns(df, label_exprs)

    def _labels_sql(self, col_name: str) -> str:
        return array_sql(self.labels[col_name], self.types.get(col_name, "string"))


@dataclass(frozen=True)
class Vocabulary:
    """Encode one column of any cardinality using a lookup table of label, code and n_rows.

    ``spread_by`` names a high-cardinality column, such as the ID, used to salt skewed keys; see
    ``join_lookup``.
    """

    table: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, col_name: str) -> "Vocabulary":
        """Count and rank the column's labels. Null has an entry even if it never occurs."""
        labels_df = df.select(column(col_name).alias("label"), lit(1).alias("n_rows"))
        null_row_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
            "string(NULL)", "0"
        )
        counts_df = (
            labels_df.union(null_row_df)
            .groupBy("label")
            .agg(F.sum("n_rows").alias("n_rows"))
        )
        return cls(with_rank(counts_df, [asc_nulls_last("label")], "code"))

    def encode(
        self, df: DataFrame, input_column: str, output_column: str, spread_by: str
    ) -> DataFrame:
        """Add ``output_column`` with the code for each label in ``input_column``."""
        return self._translate(
            df, {"label": input_column, "code": output_column}, input_column, spread_by
        )

    def decode(
        self, df: DataFrame, input_column: str, output_column: str, spread_by: str
    ) -> DataFrame:
        """Add ``output_column`` with the label for each code in ``input_column``."""
        return self._translate(
            df, {"code": input_column, "label": output_column}, input_column, spread_by
        )

    def _translate(
        self, df: DataFrame, aliases: dict, join_key: str, spread_by: str
    ) -> DataFrame:
        lookup_df = self.table.select(
            *(col(name).alias(alias) for name, alias in aliases.items())
        )
        return join_lookup(df, lookup_df, [join_key], spread_by)
