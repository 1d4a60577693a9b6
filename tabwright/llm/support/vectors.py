"""Deduplicate and validate vectors before comparing them."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tabwright.functions.columns import column
from tabwright.llm.support.rows import deduplicate_by_id, integer_id_column

IS_VALID_VECTOR_SQL = (
    "forall(vector, x -> abs(x) < double('Infinity')) AND exists(vector, x -> x != 0)"
)


class ValidVectors(NamedTuple):
    """A DataFrame of ``id`` and ``vector``, with its vector dimension and row count."""

    rows: DataFrame
    dimension: int
    size: int


def vectors_by_id(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Select ``id`` and ``vector``, keeping the lexicographically smallest vector for each id."""
    columns = integer_id_column(df, id_column), column(vector_column).alias("vector")
    return deduplicate_by_id(df.select(*columns), "vector")


def filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> ValidVectors:
    """Keep finite, non-zero vectors that have a non-null id and the expected dimension.

    ``dimension`` defaults to the most common vector length.
    """
    valid_df = vectors.filter("id IS NOT NULL").filter(IS_VALID_VECTOR_SQL)
    length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    if dimension is not None:
        length_counts = length_counts.filter(col("length") == dimension)
    length, n_rows = length_counts.orderBy(desc("count"), "length").first() or (
        dimension or 0,
        0,
    )
    return ValidVectors(valid_df.filter(F.size("vector") == length), length, n_rows)
