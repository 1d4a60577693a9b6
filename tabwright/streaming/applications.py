"""Preprocess and monitor the loan application feed, deduplicating messages with no watermark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, try_divide

from tabwright.functions.columns import typed_array, missing_flag_sql, quoted
from tabwright.operators.labels import Vocabulary
from tabwright.operators.levels import level_counts
from tabwright.operators.missing import MissingFlags
from tabwright.operators.outliers import Fences, melt_with_fences, outlier_aggregates
from tabwright.operators.quantiles import QUARTILES, exact_quantiles
from tabwright.operators.rare_levels import RARE_FREQUENCY_THRESHOLD, RareMerger
from tabwright.operators.reshape import melt, column_name_at_position
from tabwright.operators.roles import categorical_text_columns
from tabwright.operators.scaling import MinMaxScaler
from tabwright.operators.steps import Preparation, Step
from tabwright.plans.datasets import AMOUNT_COLUMNS
from tabwright.sources.tables import load_table, create_small_df
from tabwright.sources.workspace import Workspace
from tabwright.streaming.runner import (
    append_to_table,
    upsert_aggregates,
    deduplicate_stream,
    stream_table,
)

# Sentinel column name and level for the row that holds the total message count.
ALL_MESSAGES = "*"


def stream_prepare_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cap, scale, merge, encode and flag incoming applications with steps fitted on the loan table.

    The fitted state is saved before the stream first starts and reused on every restart.
    """
    out = Workspace(spark, output_dir)

    def fit_steps() -> list[Step]:
        loans = load_table(spark, data_dir, "applications")
        out.write("owns_car_vocabulary", Vocabulary.fit(loans, "owns_car").table)
        quartiles = exact_quantiles(loans, ["amt_income", "amt_credit"], QUARTILES)
        fences = Fences.of(quartiles)
        merger = RareMerger.fit(loans, ["occupation_type"])
        scaler = MinMaxScaler.after_capping(quartiles, fences)
        return [fences, scaler, merger, MissingFlags(["score_3"])]

    preparation = Preparation.fitted_once(out, "feed_preparation", fit_steps)
    prepared = preparation.transform(stream_table(spark, data_dir, "application_feed"))
    vocabulary = Vocabulary(out.read("owns_car_vocabulary"))
    encoded = vocabulary.encode(
        prepared, "owns_car", "code", spread_by="message_id"
    ).selectExpr(
        "message_id",
        "application_id",
        "amt_income AS income_scaled",
        "amt_credit AS credit_scaled",
        "occupation_type",
        "int(code) AS owns_car_code",
        "score_3_NA_FLAG AS score_3_na_flag",
    )
    return append_to_table(
        deduplicate_stream(encoded, "message_id"), out, "prepared_feed"
    )


def stream_missing_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain missing-value counts per day and column; late messages update earlier days."""
    out = Workspace(spark, output_dir)
    feed = stream_table(spark, data_dir, "application_feed")
    flags = typed_array(
        (missing_flag_sql(feed, name) for name in feed.columns), "tinyint"
    )
    report = (
        _deduplicate_dated_messages(feed.withColumn("flags", flags), "flags")
        .selectExpr("day", "posexplode(flags) AS (position, flag)")
        .groupBy("day", "position")
        .agg(count("*").alias("n_messages"), F.sum("flag").alias("n_miss"))
        .filter("n_miss > 0")
        .select("day", column_name_at_position(feed.columns), "n_messages", "n_miss")
        .withColumn("percent_missing", expr("100 * n_miss / n_messages"))
    )
    return upsert_aggregates(report, out, "daily_missing", ["day", "column_name"])


def stream_daily_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of amounts outside the outlier fences fitted on the loan table."""
    out = Workspace(spark, output_dir)

    def fit_steps() -> list[Step]:
        return [Fences.fit(load_table(spark, data_dir, "applications"), AMOUNT_COLUMNS)]

    (fences,) = Preparation.fitted_once(out, "amount_fences", fit_steps).steps
    messages = _deduplicate_dated_messages(
        stream_table(spark, data_dir, "application_feed"), *AMOUNT_COLUMNS
    )
    counts = (
        melt_with_fences(messages, fences, [col("day")])
        .groupBy("day", "position")
        .agg(*outlier_aggregates())
        .select(
            "day",
            column_name_at_position(AMOUNT_COLUMNS),
            "n_present",
            "n_below",
            "n_above",
        )
    )
    return upsert_aggregates(counts, out, "daily_outliers", ["day", "column_name"])


def stream_level_shares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the feed's level counts and compare their shares with the loan table baseline.

    ``newly_frequent`` marks levels that are frequent in the feed but that the fitted state would
    still merge into ``Rare``.
    """
    out = Workspace(spark, output_dir)
    if not out.has("fitted_shares"):
        out.write(
            "fitted_shares",
            _baseline_level_shares(load_table(spark, data_dir, "applications")),
        )
    baseline = out.read("fitted_shares")
    columns = sorted({row.column_name for row in baseline.collect()})

    feed = stream_table(spark, data_dir, "application_feed")
    messages = deduplicate_stream(
        feed.select("message_id", *map(quoted, columns)), "message_id"
    )
    aggregates = (
        melt(messages, [f"'{ALL_MESSAGES}'", *map(quoted, columns)], "string")
        .filter("value IS NOT NULL")
        .groupBy("position", "value")
        .agg(count("*").alias("n_messages"))
        .select(
            column_name_at_position([ALL_MESSAGES, *columns]),
            col("value").alias("level"),
            "n_messages",
        )
    )
    counts = upsert_aggregates(
        aggregates, out, "level_counts", ["column_name", "level"]
    )

    is_total = col("column_name") == ALL_MESSAGES
    total_messages = counts.filter(is_total).agg(F.sum("n_messages")).scalar()
    newly_frequent = (col("feed_share") >= RARE_FREQUENCY_THRESHOLD) & (
        col("fitted_share") < RARE_FREQUENCY_THRESHOLD
    )
    return (
        counts.filter(~is_total)
        .withColumn("feed_share", col("n_messages") / total_messages)
        .join(broadcast(baseline), ["column_name", "level"], "left")
        .fillna({"fitted_share": 0.0})
        .withColumn("newly_frequent", newly_frequent)
    )


def _deduplicate_dated_messages(feed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate messages with a timestamp, adding ``day``.

    Only ``message_id``, ``day`` and ``columns`` are selected, to reduce the shuffle size.
    """
    dated = feed.filter("changed_at IS NOT NULL")
    dated = dated.select(
        "message_id", col("changed_at").cast("date").alias("day"), *columns
    )
    return deduplicate_stream(dated, "message_id")


def _baseline_level_shares(loans: DataFrame) -> DataFrame:
    """Return the share of each level in the categorical text columns.

    An extra row with a null level records each monitored column.
    """
    columns = categorical_text_columns(loans)
    share = try_divide("n_rows", lit(loans.count())).alias("fitted_share")
    monitored_columns = create_small_df(
        loans.sparkSession, zip(columns), "column_name string"
    )
    shares = level_counts(loans, columns).select("column_name", "level", share)
    return shares.unionByName(monitored_columns, allowMissingColumns=True)
