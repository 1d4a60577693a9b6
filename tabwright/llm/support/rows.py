"""Helpers for reading input columns safely and passing them through to an operator's output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.types import IntegralType, NullType

from tabwright.functions.columns import column


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def integer_id_column(df: DataFrame, name: str) -> Column:
    """Cast an integer column to a long ``id``. Reject other types, whose values could collide."""
    if not isinstance(
        df.select(column(name)).schema[0].dataType, (IntegralType, NullType)
    ):
        raise ValueError(f"The id column {name!r} must hold whole numbers")
    return column(name).cast("long").alias("id")


def row_key(id_column: str, *content_columns: Column) -> Column:
    """Build a key that distinguishes rows with null or duplicate ids. Identical rows share a key."""
    hashes = xxhash64(column(id_column)).alias("id"), xxhash64(*content_columns).alias(
        "content"
    )
    return struct(*hashes).alias("row_key")


def deduplicate_by_id(df: DataFrame, value_column: str) -> DataFrame:
    """Keep the minimum ``value_column`` for each ``id``. All rows with a null id are retained.

    The values are shuffled only if there are duplicate ids.
    """
    non_null_df = df.filter("id IS NOT NULL")
    if not non_null_df.groupBy("id").count().filter("count > 1").count():
        return df
    return (
        non_null_df.groupBy("id")
        .agg(F.min(value_column).alias(value_column))
        .unionByName(df.filter("id IS NULL"))
    )


def pack_row(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``extra_columns``."""
    return df.select(struct(*map(column, df.columns)).alias("row"), *extra_columns)


def unpack_row(df: DataFrame, **outputs: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``outputs``, which replace columns of the same name."""
    fields = {
        name.lower(): col("row")[name].alias(name)
        for name in df.select("row.*").columns
    }
    fields |= {name.lower(): value.alias(name) for name, value in outputs.items()}
    return df.select(*fields.values())
