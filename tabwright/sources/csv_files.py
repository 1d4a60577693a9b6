"""Read CSV files with headers, tracking the status of every line and quarantining invalid ones.

Spark's built-in CSV source supports only one null marker, silently closes unclosed quotes and
cannot distinguish too few fields from too many. These functions read the files as text, in batch
or streaming mode, and assign each line a ``status``. Lines are parsed independently, so fields
cannot contain line breaks unless ``multiline`` is enabled.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.streaming import DataStreamReader

from tabwright.functions import csv_fields
from tabwright.functions.columns import (
    array_sql,
    deduplicate_names,
    literal_sql,
    quoted,
)
from tabwright.session import register_pickle_by_value
from tabwright.sources.workspace import Workspace

HEADER = "header"
EMPTY = "empty"
ACCEPTED = "accepted"
OPEN_QUOTE = "open_quote"
TOO_MANY_FIELDS = "too_many_fields"
WRONG_TYPE = "wrong_type"
# Bit flags for the field types observed during schema inference.
MISSING, INTEGER, HUGE_INTEGER, DECIMAL, BOOLEAN, OTHER = (1 << bit for bit in range(6))

register_pickle_by_value(__name__)


def load_csv(
    folder: str,
    workspace: Workspace,
    name: str,
    schema: StructType | None = None,
    multiline: bool = False,
    booleans: bool = True,
) -> DataFrame:
    """Ingest a CSV file or directory as typed rows, inferring the schema if none is given.

    The lines are parsed and written once, to a table partitioned by ``status``, from which
    ``accepted_rows`` reads the result. Invalid lines are also written to ``<name>_rejected``, and
    counts per status to ``<name>_line_counts``. Column names that differ only in case are
    deduplicated with suffixes ``__2``, ``__3`` and so on. See ``read_records`` for ``multiline``.
    """
    column_names = (
        read_header_names(workspace.spark, folder) if schema is None else schema.names
    )
    if multiline:
        lines = read_records(workspace.spark, folder, len(column_names))
    else:
        lines = read_lines(workspace.spark.read, folder)
    if schema is None:
        schema = infer_schema(lines, column_names, booleans)
    parsed_df = workspace.write_partitioned(
        name, drop_accepted_line_text(parse_lines(lines, schema)), by="status"
    )
    reports = {
        f"{name}_rejected": rejected_lines(parsed_df),
        f"{name}_line_counts": parsed_df.groupBy("status").agg(
            count("*").alias("n_lines")
        ),
    }
    workspace.write_all(**reports)
    return accepted_rows(parsed_df)


def write_csv(df: DataFrame, columns: Mapping[str, Column], folder: str) -> None:
    """Write ``columns`` as UTF-8 CSV files with headers. Names differing only in case are allowed."""
    header = csv_fields.record(map(lit, columns))
    record = csv_fields.record(columns.values())
    # The lower 33 bits of this ID are the row index within a partition, which becomes one file.
    is_first_row = monotonically_increasing_id() % (1 << 33) == 0
    records = df.select(concat_ws("\n", when(is_first_row, header), record))
    header_df = df.sparkSession.range(1, numPartitions=1).select(header)
    (header_df if df.isEmpty() else records).write.option("maxRecordsPerFile", 0).text(
        folder
    )


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Recursively read all files in ``folder`` as ``file``, ``is_header`` and ``line_text``.

    ``reader`` is ``spark.read`` or ``spark.readStream``.
    """
    lines = reader.text(folder, recursiveFileLookup=True)
    return lines.select(*_file_metadata_columns(), col("value").alias("line_text"))


def read_records(spark: SparkSession, folder: str, num_fields: int) -> DataFrame:
    """Read like ``read_lines``, but allow quoted line breaks and add a ``fields`` column.

    Spark's built-in CSV reader determines the record boundaries. It reads each file in one task
    and skips empty lines, and an unclosed quote consumes the lines that follow it.
    """
    field_names = [f"field_{i}" for i in range(num_fields)]
    records = spark.read.csv(
        folder,
        ", ".join(f"{name} string" for name in [*field_names, "irregular"]),
        escape='"',
        multiLine=True,
        columnNameOfCorruptRecord="irregular",
        recursiveFileLookup=True,
    )
    # The reader pads or truncates records with the wrong field count, but keeps their raw text.
    corrupt_record = regexp_replace("irregular", r"\A[\r\n]+|[\r\n]+\z", "")
    parsed_fields = [coalesce(name, lit("")) for name in field_names]
    return records.select(
        *_file_metadata_columns(),
        coalesce(corrupt_record, csv_fields.record(parsed_fields)).alias("line_text"),
        coalesce(csv_fields.fields(corrupt_record), array(*parsed_fields)).alias(
            "fields"
        ),
    )


def read_header_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the column names from one file's header, or an empty list if there are no files."""
    lines = spark.read.text(folder, recursiveFileLookup=True)
    first_splits = lines.filter("_metadata.file_block_start = 0").select(
        csv_fields.fields(col("value"))
    )
    return next((names for (names,) in first_splits.take(1)), [])


def split_lines(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add ``fields`` and a structural validation ``status``. A header mismatch fails the job."""
    text, fields = col("line_text"), col("fields")
    error_message = concat(
        lit(f"Expected the header {','.join(column_names)} in "), col("file")
    )
    header_status = when(fields == expr(array_sql(column_names, "string")), HEADER)
    status = (
        when(col("is_header"), header_status.otherwise(raise_error(error_message)))
        .when(text == "", EMPTY)
        .when(csv_fields.has_unclosed_quote(text), OPEN_QUOTE)
        .when(size(fields) > len(column_names), TOO_MANY_FIELDS)
        .otherwise(ACCEPTED)
    )
    if "fields" not in lines.columns:
        lines = _with_column_evaluated_once(lines, "fields", csv_fields.fields(text))
    return _with_column_evaluated_once(lines, "status", status)


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return ``file``, ``line_text``, ``status`` and a typed ``record``; absent fields are null."""
    text_exprs = {
        f"_text_{i}": _null_if_missing_sql(f"get(fields, {i})")
        for i in range(len(schema))
    }
    split_df = split_lines(lines, schema.names)
    split_df = split_df.selectExpr(
        "*", *(f"{sql} AS {text_col}" for text_col, sql in text_exprs.items())
    )
    cast_exprs, cast_failures = [], []
    for text_col, field, name in zip(
        text_exprs, schema, deduplicate_names(schema.names)
    ):
        cast_exprs.append(f"{_cast_sql(text_col, field.dataType)} AS {quoted(name)}")
        cast_failures.append(
            f"({text_col} IS NOT NULL AND record.{quoted(name)} IS NULL)"
        )
    records = _with_column_evaluated_once(
        split_df, "record", expr(f"struct({', '.join(cast_exprs)})")
    )
    validated_df = reject_where(records, expr(" OR ".join(cast_failures)), WRONG_TYPE)
    return validated_df.select("file", "line_text", "status", "record")


def reject_where(parsed_df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``status`` to ``reason`` for accepted lines that match ``condition``."""
    should_reject = (col("status") == ACCEPTED) & condition
    return parsed_df.withColumn(
        "status", when(should_reject, reason).otherwise(col("status"))
    )


def drop_accepted_line_text(parsed_df: DataFrame) -> DataFrame:
    """Set ``line_text`` to null for accepted lines, whose data is already in ``record``."""
    return parsed_df.withColumn(
        "line_text", when(col("status") != ACCEPTED, col("line_text"))
    )


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted records as typed columns."""
    return parsed_df.filter(col("status") == ACCEPTED).select("record.*")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the ``file``, ``line_text`` and ``reason`` of the lines to quarantine."""
    rejected_df = parsed_df.filter(~col("status").isin(HEADER, EMPTY, ACCEPTED))
    return rejected_df.selectExpr("file", "line_text", "status AS reason")


def infer_schema(
    lines: DataFrame, column_names: Sequence[str], booleans: bool = True
) -> StructType:
    """Infer a schema that fits every accepted line, using a single aggregation.

    Integer columns are bigint if no value is missing, and string on overflow to preserve all
    digits. Other numeric columns are double, ``True``/``False`` columns are boolean if
    ``booleans`` is set, and everything else is string.
    """
    accepted_df = split_lines(lines, column_names).filter(col("status") == ACCEPTED)
    type_flag_sql = f"""CASE WHEN {_null_if_missing_sql("field")} IS NULL THEN {MISSING}
        WHEN field RLIKE {literal_sql(csv_fields.INTEGER_PATTERN)}
            THEN IF(try_cast(field AS bigint) IS NULL, {HUGE_INTEGER}, {INTEGER})
        WHEN field RLIKE {literal_sql(csv_fields.DECIMAL_PATTERN)} THEN {DECIMAL}
        WHEN {booleans} AND field IN ('True', 'False') THEN {BOOLEAN} ELSE {OTHER} END"""
    accepted_df = accepted_df.selectExpr(
        f"transform(fields, field -> {type_flag_sql}) AS kinds"
    )
    agg_exprs = (
        f"nvl(bit_or(nvl(get(kinds, {i}), {MISSING})), 0)"
        for i in range(len(column_names))
    )
    (type_masks,) = accepted_df.selectExpr(f"array({', '.join(agg_exprs)})").first()
    return StructType(
        list(map(StructField, column_names, map(_infer_column_type, type_masks)))
    )


def _infer_column_type(kinds: int) -> DataType:
    if kinds | INTEGER == INTEGER:
        return LongType()
    if kinds | MISSING == MISSING | BOOLEAN:
        return BooleanType()
    is_string = (
        kinds & (BOOLEAN | OTHER) or kinds & (HUGE_INTEGER | DECIMAL) == HUGE_INTEGER
    )
    return StringType() if is_string else DoubleType()


def _file_metadata_columns() -> list[Column]:
    file = col("_metadata.file_path")
    offset = col("_metadata.file_block_start")
    is_split_start = arrow_udf(_differs_from_previous, "boolean").asNondeterministic()
    is_header = is_split_start(xxhash64(file, offset)) & (offset == 0)
    return [file.alias("file"), is_header.alias("is_header")]


def _null_if_missing_sql(field: str) -> str:
    markers = ", ".join(map(literal_sql, csv_fields.MISSING_MARKERS))
    return f"IF({field} IN ({markers}), NULL, {field})"


def _cast_sql(text_col: str, data_type: DataType) -> str:
    """Build SQL for a cast that yields null on failure. Numbers must be plain numeric literals."""
    cast_expr = f"try_cast({text_col} AS {data_type.simpleString()})"
    if not isinstance(data_type, NumericType):
        return cast_expr
    is_integral = isinstance(data_type, IntegralType)
    pattern = csv_fields.INTEGER_PATTERN if is_integral else csv_fields.DECIMAL_PATTERN
    return f"IF({text_col} RLIKE {literal_sql(pattern)}, {cast_expr}, NULL)"


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator, so that filters on it do not re-evaluate it."""
    return df.withColumn(name, explode(array(value)))


def _differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    previous = None
    for batch in batches:
        values = batch.to_numpy()
        yield pa.array(np.r_[values[0] != previous, values[1:] != values[:-1]])
        previous = values[-1]
