"""Helpers for building small DataFrames and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tabwright.sources.tables import create_small_df

NAN = math.nan
SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "INTEGER[]": "array<int>",
    "DOUBLE[]": "array<double>",
    "VARCHAR[]": "array<string>",
}


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``rows`` with ``n_partitions`` partitions."""
    return create_small_df(spark, rows, schema).repartition(n_partitions)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, counting duplicates and allowing float tolerance."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    mismatches = [pair for pair in zip(actual, expected) if not _values_match(*pair)]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's result for ``sql`` on the ``data_dir`` tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        rows = connection.execute(sql).fetchall()
        duckdb_types = [
            (name, str(dtype)) for name, dtype, *_ in connection.description
        ]
    assert result_df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in duckdb_types
    ]
    assert_rows_equal(result_df, rows)


def _values_match(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (a != a and b != b)
    return a == b


def _row_sort_key(row: tuple) -> list[str]:
    return [
        f"{value:.12g}" if isinstance(value, float) else repr(value) for value in row
    ]
