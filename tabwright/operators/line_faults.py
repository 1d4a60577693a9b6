"""Detect malformed CSV lines in a DataFrame of ``file_id``, ``line_no`` and ``line_text``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from tabwright.functions.csv_fields import field_count, has_unclosed_quote
from tabwright.operators.lookup import join_lookup
from tabwright.session import checkpoint


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return data lines that are empty, have an unclosed quote or have the wrong field count.

    Adds ``fault`` (the first failed check), ``n_fields`` (null if the line cannot be parsed) and
    ``n_expected`` (the field count of the file's header).
    """
    text = col("line_text")
    headers_df = lines_df.groupBy("file_id").agg(
        F.max(when(col("line_no") == 1, field_count(text))).alias("n_expected")
    )
    parse_error = when(text == "", "empty").when(has_unclosed_quote(text), "open_quote")
    data_df = lines_df.filter("line_no > 1").withColumn("fault", parse_error)
    data_df = data_df.withColumn(
        "n_fields", when(col("fault").isNull(), field_count(text))
    )
    field_count_error = expr(
        "CASE WHEN n_fields > n_expected THEN 'too_many_fields' "
        "WHEN n_fields < n_expected THEN 'too_few_fields' END"
    )
    return (
        join_lookup(
            data_df.drop("line_text"), checkpoint(headers_df), ["file_id"], "line_no"
        )
        .withColumn("fault", coalesce("fault", field_count_error))
        .filter("fault IS NOT NULL")
    )
