"""Encode categorical columns: label encoding, one-hot encoding and rare level merging."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array_compact, col, count, lit

from tabwright.functions.columns import (
    typed_array,
    literal_sql,
    numeric_columns,
    quoted,
    string_columns,
)
from tabwright.operators.labels import LabelEncoder, Vocabulary, binary_columns
from tabwright.operators.levels import level_counts, level_report
from tabwright.operators.one_hot import OneHotEncoder, low_cardinality_columns
from tabwright.operators.rare_levels import RareMerger, merge_rare_counts
from tabwright.operators.reshape import melt, column_name_at_position, union_all
from tabwright.operators.roles import (
    CATEGORICAL,
    MIN_NUMERIC_CARDINALITY,
    ColumnRoles,
    classify_columns,
    approx_distinct_counts,
)
from tabwright.operators.steps import Preparation
from tabwright.plans.datasets import APPLICATION_IDS
from tabwright.session import checkpoint, run_concurrently, spread
from tabwright.sources.tables import load_table
from tabwright.sources.workspace import Workspace


def encode_binary_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode binary loan columns as 0 and 1, with 2 for null; write the table and the encoder."""
    workspace = Workspace(spark, output_dir)
    loans = load_table(spark, data_dir, "applications")
    columns = binary_columns(loans)
    encoder = LabelEncoder.fit(loans, columns)
    Preparation([encoder]).save(workspace, "binary_labels")
    encoded = workspace.write(
        "binary_encoded_applications", encoder.transform(spread(loans))
    )
    codes = melt(
        encoded, [quoted(name) for name in columns], "int", [col("application_id")]
    )
    return codes.select(
        "application_id", column_name_at_position(columns), col("value").alias("code")
    )


def label_encode_tickets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode tickets in alphabetical order, at any cardinality, and write the vocabulary."""
    workspace = Workspace(spark, output_dir)
    passengers = load_table(spark, data_dir, "passengers")
    tickets = passengers.select("passenger_id", "ticket")
    vocabulary = Vocabulary(
        workspace.write("ticket_vocabulary", Vocabulary.fit(tickets, "ticket").table)
    )
    return vocabulary.encode(tickets, "ticket", "code", spread_by="passenger_id")


def label_decode_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode and decode the feed's occupations with a saved vocabulary fitted on the loans."""
    workspace = Workspace(spark, output_dir)
    loans = load_table(spark, data_dir, "applications")
    workspace.write(
        "occupation_vocabulary", Vocabulary.fit(loans, "occupation_type").table
    )
    vocabulary = Vocabulary(workspace.read("occupation_vocabulary"))
    feed = load_table(spark, data_dir, "application_feed")
    messages = feed.select("message_id", "occupation_type").distinct()
    encoded = vocabulary.encode(
        messages, "occupation_type", "code", spread_by="message_id"
    )
    codes = encoded.select("message_id", "code")
    return vocabulary.decode(codes, "code", "decoded", spread_by="message_id")


def one_hot_low_cardinality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the passenger columns with 3 to 10 levels, dropping the first level."""
    passengers = load_table(spark, data_dir, "passengers")
    encoder = OneHotEncoder.fit(
        passengers, low_cardinality_columns(passengers, ["passenger_id"])
    )
    return _write_indicators(passengers, encoder, Workspace(spark, output_dir))


def one_hot_with_missing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode ``sex`` and ``embarked``, keeping all levels and adding missing indicators."""
    passengers = load_table(spark, data_dir, "passengers")
    columns = ["sex", "embarked"]
    encoder = OneHotEncoder.fit(
        passengers, columns, drop_first=False, with_missing=True
    )
    return _write_indicators(passengers, encoder, Workspace(spark, output_dir))


def rare_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report count, ratio and target rate per categorical loan level, before and after merging."""
    loans = load_table(spark, data_dir, "applications")
    roles = classify_columns(loans, APPLICATION_IDS)
    n_rows = loans.count()
    counts = checkpoint(level_counts(loans, roles.having(CATEGORICAL), "target"))
    return _build_rare_level_report(counts, roles, n_rows)


def consolidate_rare_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge string levels in under 1% of loans into ``Rare``; write the table and level report."""
    workspace = Workspace(spark, output_dir)
    loans = load_table(spark, data_dir, "applications")
    string_cols = string_columns(loans)
    string_counts, n_rows = run_concurrently(
        spark,
        lambda: checkpoint(level_counts(loans, string_cols, "target")),
        loans.count,
    )
    merger = RareMerger.of(string_counts, string_cols, n_rows)

    def write_report() -> None:
        cardinalities = approx_distinct_counts(
            loans, numeric_columns(loans, APPLICATION_IDS), MIN_NUMERIC_CARDINALITY
        )
        roles = ColumnRoles.of(loans, cardinalities | merger.n_levels)
        numeric_counts = level_counts(loans, roles.numeric_but_categorical, "target")
        counts = string_counts.unionByName(checkpoint(numeric_counts))
        workspace.write(
            "levels_before_and_after", _build_rare_level_report(counts, roles, n_rows)
        )

    merged, _ = run_concurrently(
        spark,
        lambda: workspace.write("merged_applications", merger.transform(spread(loans))),
        write_report,
    )
    return merged.select("application_id", *map(quoted, string_columns(merged)))


def _build_rare_level_report(
    counts: DataFrame, roles: ColumnRoles, n_rows: int
) -> DataFrame:
    """Build the before/after report for categorical columns from materialized ``level_counts``."""
    before = counts.filter(col("column_name").isin(*roles.having(CATEGORICAL)))
    stages = {"before": before, "after": merge_rare_counts(before, roles.text, n_rows)}
    combined = union_all(
        df.withColumn("stage", lit(stage)) for stage, df in stages.items()
    )
    n_levels = count("*").over(Window.partitionBy("stage", "column_name")).cast("int")
    return level_report(combined.withColumn("n_levels", n_levels), n_rows).select(
        "stage", "column_name", "level", "n_levels", "n_rows", "ratio", "target_mean"
    )


def _write_indicators(
    passengers: DataFrame, encoder: OneHotEncoder, workspace: Workspace
) -> DataFrame:
    """Write the encoded table and the encoder; return each row's indicators and active labels."""
    Preparation([encoder]).save(workspace, "one_hot_levels")
    encoded = workspace.write("one_hot_passengers", encoder.transform(passengers))
    indicator_cols = [quoted(indicator.name) for indicator in encoder.indicators]
    label_exprs = (
        f"IF({quoted(i.name)} = 1, {literal_sql(i.label)}, NULL)"
        for i in encoder.indicators
    )
    return encoded.select(
        "passenger_id",
        typed_array(indicator_cols, "int").alias("indicators"),
        array_compact(typed_array(label_exprs, "string")).alias("hot_names"),
    )
