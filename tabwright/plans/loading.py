"""Validate and load CSV files, both those archived in ``csv_lines`` and exported documents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tabwright.operators.line_faults import find_malformed_lines
from tabwright.operators.missing import completeness
from tabwright.operators.reshape import union_all
from tabwright.plans.datasets import SCHEMAS
from tabwright.session import run_concurrently, spread
from tabwright.sources import line_archive
from tabwright.sources.csv_files import read_header_names, load_csv, write_csv
from tabwright.sources.tables import load_table, create_small_df
from tabwright.sources.workspace import Workspace

CSV_DATASETS = ["passengers", "applications", "course_reviews"]
TYPE_REPORT_SCHEMA = (
    "dataset string, column_name string, position int, inferred_type string, "
    "n_rows bigint, n_present bigint"
)


def restore_csv_files(
    workspace: Workspace, data_dir: str, dataset: str, reuse: bool = False
) -> str:
    """Write a dataset's archived lines as CSV files and return their directory."""
    name = f"{dataset}_csv"
    if reuse and workspace.has(name):
        return workspace.newest(name)
    lines = load_table(workspace.spark, data_dir, "csv_lines").filter(
        col("dataset") == dataset
    )
    return workspace.publish(name, partial(line_archive.write_files, lines))


def validate_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each malformed line with its location and error type, without loading the files."""
    malformed = find_malformed_lines(load_table(spark, data_dir, "csv_lines"))
    return malformed.select(
        "file_id", "line_no", "dataset", "fault", "n_fields", "n_expected"
    )


def load_passenger_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the passenger CSV files with their declared schema, quarantining bad records."""
    workspace = Workspace(spark, output_dir)
    csv_dir = restore_csv_files(workspace, data_dir, "passengers")
    return load_csv(
        csv_dir, workspace, "passengers", StructType.fromDDL(SCHEMAS["passengers"])
    )


def load_csv_inferred_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each dataset with a schema inferred from all its lines, and profile its columns."""
    workspace = Workspace(spark, output_dir)

    def load_and_profile(dataset: str) -> DataFrame:
        csv_dir = restore_csv_files(workspace, data_dir, dataset)
        if not read_header_names(spark, csv_dir):
            return create_small_df(spark, [], TYPE_REPORT_SCHEMA)
        return completeness(
            load_csv(csv_dir, workspace, f"{dataset}_inferred", booleans=False)
        ).select(
            lit(dataset).alias("dataset"),
            "column_name",
            "position",
            col("data_type").alias("inferred_type"),
            expr("n_missing + n_present AS n_rows"),
            "n_present",
        )

    return union_all(
        run_concurrently(
            spark, *(partial(load_and_profile, dataset) for dataset in CSV_DATASETS)
        )
    )


def load_multiline_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the documents as multiline CSV and load them back with schema inference.

    The files contain both ``lang`` and ``Lang``, a True/False flag for English documents.
    """
    workspace = Workspace(spark, output_dir)
    documents = load_table(spark, data_dir, "documents")
    columns = {name: col(name) for name in ("doc_id", "text", "lang")}
    columns["Lang"] = expr("initcap(string(lang = 'en'))")
    csv_dir = workspace.publish(
        "documents_csv", partial(write_csv, spread(documents), columns)
    )
    loaded = load_csv(csv_dir, workspace, "documents", multiline=True)
    # Cast explicitly: an all-null column has no inferable type and is loaded as double.
    return loaded.toDF("doc_id", "text", "lang", "is_english").selectExpr(
        "doc_id", "string(text)", "string(lang)", "boolean(is_english)"
    )
