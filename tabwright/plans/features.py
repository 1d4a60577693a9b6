"""Derive features from names, free text, timestamps and column interactions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit

from tabwright.functions import dates, interactions, text
from tabwright.functions.columns import nan_to_null_column
from tabwright.operators.binning import GRADES, QuantileBins
from tabwright.operators.labels import LabelEncoder, binary_columns
from tabwright.operators.levels import target_rates
from tabwright.operators.steps import Step
from tabwright.session import checkpoint, spread
from tabwright.sources.tables import load_table
from tabwright.sources.workspace import Workspace

DOCTOR_TITLE_PREFIX = "Dr"
SEXES = ["male", "female"]
# Elapsed time is measured to a fixed date by default, so that results are reproducible.
REVIEWS_AS_OF = date(2025, 1, 1)
REVIEW_FORMATS = (*dates.ISO_FORMATS, "dd/MM/yyyy")


def name_feature_columns() -> dict[str, Column]:
    """Return the feature expressions derived from a passenger's ``full_name``."""
    name = col("full_name")
    return {
        "n_chars": text.char_count(name),
        "n_words": text.word_count(name),
        "tokens": text.tokens(name),
        "n_dr": text.count_tokens_with_prefix(text.tokens(name), DOCTOR_TITLE_PREFIX),
        "title": text.title(name),
    }


def with_interactions(passengers: DataFrame) -> DataFrame:
    """Add the flags and interaction features that require no fitting."""
    age = nan_to_null_column(passengers, "age")
    n_relatives = col("sibsp") + col("parch")
    return passengers.withColumns(
        {
            "has_cabin": interactions.presence_flag(col("cabin")),
            "is_alone": interactions.zero_flag(n_relatives),
            "family_size": n_relatives + 1,
            "age_pclass": age * col("pclass"),
            "sex_cat": interactions.cross_features(
                interactions.age_band(age), col("sex"), SEXES
            ),
        }
    )


@dataclass(frozen=True)
class PassengerFeatures(Step):
    """Replace free-text passenger columns with derived features, without using the label."""

    def transform(self, df: DataFrame) -> DataFrame:
        derived = with_interactions(df).withColumns(name_feature_columns())
        return derived.drop("full_name", "tokens", "ticket", "cabin")


def name_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract length, word count, tokens, doctor prefix count and title from passenger names."""
    feature_cols = name_feature_columns()
    passengers = load_table(spark, data_dir, "passengers")
    return (
        spread(passengers)
        .withColumns(feature_cols)
        .select("passenger_id", *feature_cols)
    )


def document_text_features(
    spark: SparkSession, data_dir: str, *, prefix: str = "Th"
) -> DataFrame:
    """Extract length, word, token, prefix and regex features from each document's full text."""
    body = col("text")
    documents = spread(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return documents.withColumn("tokens", text.tokens(body)).select(
        "doc_id",
        text.char_count(body).alias("text_length"),
        text.word_count(body).alias("n_words"),
        array_size("tokens").alias("n_tokens"),
        text.count_tokens_with_prefix(col("tokens"), prefix).alias("n_prefixed"),
        text.first_match(body, text.TITLE_PATTERN).alias("first_match"),
    )


def review_date_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date | None = REVIEWS_AS_OF,
) -> DataFrame:
    """Parse review timestamps and add calendar, time-of-day and elapsed-time features.

    Writes the enriched table and the reviews with invalid timestamps. ``as_of=None`` means today.
    """
    reviews = load_table(spark, data_dir, "course_reviews")
    raw_ts = col("reviewed_at")
    reviewed_ts = col("reviewed_ts")
    is_invalid = dates.is_invalid_timestamp(raw_ts)
    parsed = (
        spread(reviews)
        .filter(~is_invalid)
        .withColumn("reviewed_ts", dates.parse_timestamp(raw_ts))
    )
    feature_cols = dates.calendar_fields(reviewed_ts) | dates.elapsed_fields(
        reviewed_ts, as_of
    )
    enriched, _ = Workspace(spark, output_dir).write_all(
        dated_reviews=parsed.withColumns(feature_cols),
        rejected_reviews=reviews.filter(is_invalid),
    )
    return enriched.select("review_id", "reviewed_ts", *feature_cols)


def review_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    formats: Sequence[str] = REVIEW_FORMATS,
) -> DataFrame:
    """Write deduplicated reviews with parsed timestamps, months enrolled and encoded flags.

    A flag is encoded only if both values occur. Dates that match no format are written separately.
    """
    workspace = Workspace(spark, output_dir)
    reviews = load_table(spark, data_dir, "course_reviews")
    source_cols = {"reviewed_ts": "reviewed_at", "enrolled_ts": "enrolled_at"}
    parsed_cols = {
        name: dates.parse_timestamp(col(raw), formats)
        for name, raw in source_cols.items()
    }
    flags = {
        "finished": nan_to_null_column(reviews, "progress") >= 100,
        "asked": nan_to_null_column(reviews, "questions_asked") > 0,
    }
    months = dates.calendar_months_between(col("enrolled_ts"), col("reviewed_ts"))
    df = (
        reviews.distinct()
        .withColumns(parsed_cols)
        .withColumns({"months_enrolled": months} | flags)
    )
    df = checkpoint(df)

    binary_cols = {f"{name}_code": col(name) for name in binary_columns(df)}
    default_codes = {f"{name}_code": lit(None).cast("int") for name in flags}
    encoder_input = df.withColumns(default_codes | binary_cols)
    stack_args = ", ".join(
        f"'{raw}', {raw}, {name}" for name, raw in source_cols.items()
    )
    unpivoted = df.selectExpr(
        "review_id", f"stack(2, {stack_args}) AS (column_name, text, parsed)"
    )
    features, _ = workspace.write_all(
        review_features=LabelEncoder.fit(encoder_input, list(binary_cols)).transform(
            encoder_input
        ),
        unparsed_dates=unpivoted.filter("text != '' AND parsed IS NULL").drop("parsed"),
    )
    return features.select(
        "review_id", *parsed_cols, "months_enrolled", *flags, *default_codes
    )


def interaction_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive passenger flags, interactions and quartile bins; write survival rates per group."""
    raw = load_table(spark, data_dir, "passengers")
    derived = with_interactions(raw)
    binned = QuantileBins.fit(
        derived, "age_pclass", "age_pclass_cut", GRADES
    ).transform(derived)
    survival_rates = target_rates(binned, ["sex_cat", "age_pclass_cut"], "survived")
    Workspace(spark, output_dir).write("survival_by_group", survival_rates)
    return binned.select("passenger_id", *binned.columns[len(raw.columns) :])
