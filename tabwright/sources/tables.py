"""Load input tables by name from ``<data_dir>/<name>.parquet``, either a file or a directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table."""
    return spark.read.parquet(table_path(data_dir, name))


def find_schema_mismatches(df: DataFrame, expected_ddl: str) -> list[str]:
    """Return a message for each expected column that is missing or has the wrong type in ``df``."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(expected_ddl)
    }
    return [
        f"{name} should be {data_type} but is {actual_types.get(name, 'absent')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from local rows, via Arrow so no Python workers start."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, schema=to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
