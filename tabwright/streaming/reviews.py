"""Streaming ingestion and aggregation of course reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, year
from pyspark.sql.types import StructType

from tabwright.functions.dates import is_invalid_timestamp, parse_timestamp
from tabwright.operators.levels import group_summary
from tabwright.plans.datasets import SCHEMAS
from tabwright.plans.loading import restore_csv_files
from tabwright.sources import csv_files
from tabwright.sources.workspace import Workspace
from tabwright.streaming.runner import (
    append_to_table,
    create_file_stream_reader,
    upsert_aggregates,
    deduplicate_stream,
    stream_table,
)


def ingest_review_files(input_dir: str, out: Workspace) -> DataFrame:
    """Append the lines of new CSV files in ``input_dir`` to a table and return all valid reviews.

    The table is partitioned by ``status``, so the same pass also quarantines invalid lines.
    """
    lines = csv_files.read_lines(create_file_stream_reader(out.spark), input_dir)
    parsed = csv_files.parse_lines(lines, StructType.fromDDL(SCHEMAS["course_reviews"]))
    is_invalid = is_invalid_timestamp(col("record.reviewed_at"))
    parsed = csv_files.reject_where(parsed, is_invalid, "invalid_timestamp")
    timestamp = parse_timestamp(col("record.reviewed_at"))
    parsed = parsed.withColumn(
        "record", col("record").withField("reviewed_at", timestamp)
    )
    stored = append_to_table(
        csv_files.drop_accepted_line_text(parsed), out, "review_lines", "status"
    )
    return csv_files.accepted_rows(stored).withColumnRenamed(
        "reviewed_at", "reviewed_ts"
    )


def stream_load_review_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archived review files once, then ingest them and any new files as a stream."""
    out = Workspace(spark, output_dir)
    return ingest_review_files(
        restore_csv_files(out, data_dir, "course_reviews", reuse=True), out
    )


def stream_monthly_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain review counts and mean ratings per course and month.

    No watermark is set: a review dated far in the future would cause all others to be dropped
    as late data.
    """
    reviewed_ts = parse_timestamp(col("reviewed_at"))
    key = ["course_id", "year", "month"]
    reviews = stream_table(spark, data_dir, "course_reviews")
    dated = reviews.withColumns(
        {"year": year(reviewed_ts), "month": month(reviewed_ts)}
    )
    deduplicated = deduplicate_stream(
        dated.select("review_id", *key, "rating"), "review_id"
    )
    aggregates = group_summary(deduplicated, key, ["rating"]).withColumnRenamed(
        "n_rows", "n_reviews"
    )
    return upsert_aggregates(
        aggregates, Workspace(spark, output_dir), "monthly_ratings", key
    )
