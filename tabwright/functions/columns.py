"""Helpers for column naming, column selection and missing values (defined here as null or NaN).

Expressions applied to every column of a wide table are built as SQL strings. This takes one JVM
call per column, whereas the Column API takes dozens.
"""

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, expr, lit
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

# Enough optional digits to format the smallest double without scientific notation.
PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return expr(quoted(name))


def deduplicate_names(labels: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Suffix duplicate names with ``__2``, ``__3``, etc., ignoring case as Spark does."""
    seen = {name.casefold() for name in reserved}
    names = []
    for label in labels:
        candidates = chain([label], (f"{label}__{n}" for n in count(2)))
        names.append(
            next(
                candidate
                for candidate in candidates
                if candidate.casefold() not in seen
            )
        )
        seen.add(names[-1].casefold())
    return names


def literal_sql(value: str | float | None) -> str:
    """Build a SQL string or double literal. Strings that would need escaping are hex-encoded."""
    if value is None:
        return "NULL"
    if not isinstance(value, str):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if set(value).isdisjoint("'\\$"):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def array_sql(values: Iterable[str | float | None], element_type: str) -> str:
    """Build a SQL array literal, which may be empty."""
    return (
        f"CAST(array({', '.join(map(literal_sql, values))}) AS array<{element_type}>)"
    )


def typed_array(expressions: Iterable[str], element_type: str) -> Column:
    """Build an array column from SQL expressions, keeping the element type even when empty."""
    return expr(f"CAST(array({', '.join(expressions)}) AS array<{element_type}>)")


def sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced expression tree to avoid deep recursion in Spark."""
    if len(terms) < 2:
        return terms[0] if terms else "0"
    return (
        f"({sum_sql(terms[: len(terms) // 2])} + {sum_sql(terms[len(terms) // 2 :])})"
    )


def is_floating(data_type: DataType) -> bool:
    """Return whether the type is floating-point and can therefore hold NaN."""
    return isinstance(data_type, (FloatType, DoubleType))


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return _columns_of_type(df, NumericType, exclude)


def string_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns in schema order."""
    return _columns_of_type(df, StringType, exclude)


def names_containing(names: Iterable[str], substring: str) -> list[str]:
    """Return the names that contain ``substring`` (case-sensitive)."""
    return [name for name in names if substring in name]


def nan_to_null_sql(df: DataFrame, name: str) -> str:
    """Build SQL that replaces NaN with null in a column."""
    if is_floating(df.schema[name].dataType):
        return f"IF(isnan({quoted(name)}), NULL, {quoted(name)})"
    return quoted(name)


def as_double_sql(df: DataFrame, name: str) -> str:
    """Build SQL that casts a numeric column to double, with null for missing values."""
    return f"CAST({nan_to_null_sql(df, name)} AS DOUBLE)"


def missing_flag_sql(df: DataFrame, name: str) -> str:
    """Build SQL that evaluates to 1 for missing values and 0 otherwise."""
    return f"CAST({nan_to_null_sql(df, name)} IS NULL AS INT)"


def nan_to_null_column(df: DataFrame, name: str) -> Column:
    """Replace NaN with null in a column so that aggregates and comparisons skip it."""
    return expr(nan_to_null_sql(df, name))


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace multiple columns in a single projection."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column."""
    return df.selectExpr(
        *(f"{nan_to_null_sql(df, name)} AS {quoted(name)}" for name in df.columns)
    )


def to_category_label(value: Column, data_type: DataType) -> Column:
    """Format a value as a category label, using plain decimals with no trailing ``.0``."""
    if is_floating(data_type):
        shortest = value.cast("string").cast("double")
        return call_function("format_number", shortest, lit(PLAIN_DECIMAL_FORMAT))
    return value.cast("string")


def _columns_of_type(df: DataFrame, dtype: type, exclude: Collection[str]) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, dtype) and f.name not in exclude
    ]
