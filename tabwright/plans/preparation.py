"""Build model-ready tables from the operators, and persist the fitted state for new data."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tabwright.functions import text
from tabwright.operators.impute import fill_by_group_mean
from tabwright.operators.labels import LabelEncoder, Vocabulary
from tabwright.operators.outliers import Fences
from tabwright.operators.quantiles import QUARTILES, exact_quantiles
from tabwright.operators.rare_levels import RareMerger
from tabwright.operators.scaling import MinMaxScaler
from tabwright.operators.steps import ArrayPacker, Preparation, Step
from tabwright.operators.table_fit import TableFit
from tabwright.plans.datasets import APPLICATION_IDS
from tabwright.plans.features import with_interactions
from tabwright.session import checkpoint, run_concurrently, spread
from tabwright.sources.keyed_table import KeyedTable
from tabwright.sources.tables import load_table, create_small_df
from tabwright.sources.workspace import Workspace
from tabwright.streaming.runner import for_each_batch, stream_table

NON_FEATURE_COLUMNS = [*APPLICATION_IDS, "target"]
STATE_TABLE = "preparation_state"
STATE_SCHEMA = """column_name string, role string, low_fence double, high_fence double,
    min_value double, max_value double, frequent_levels array<string>"""


def passenger_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write passenger features: merged and encoded titles, imputed and scaled numeric columns."""
    passengers = with_interactions(load_table(spark, data_dir, "passengers"))
    title = text.title(col("full_name")).alias("title")
    # Checkpoint so that the fits below do not each parse the names again.
    df = checkpoint(
        passengers.select(
            "passenger_id", "survived", "sex", "age", "fare", "family_size", title
        )
    )
    merger, sex_vocabulary = run_concurrently(
        spark, lambda: RareMerger.fit(df, ["title"]), lambda: Vocabulary.fit(df, "sex")
    )
    df = fill_by_group_mean(merger.transform(df), "age", "title", "age", "passenger_id")
    distributions = exact_quantiles(df, ["age", "fare"], QUARTILES)
    fences = Fences.of(distributions)
    title_encoder = LabelEncoder({"title_code": merger.levels_after("title")})
    pipeline = Preparation(
        [fences, MinMaxScaler.after_capping(distributions, fences), title_encoder]
    )
    df = pipeline.transform(df.withColumn("title_code", col("title")))
    features = sex_vocabulary.encode(
        df, "sex", "sex_code", spread_by="passenger_id"
    ).selectExpr(
        "passenger_id",
        "survived",
        "title",
        "title_code",
        "int(sex_code) AS sex_code",
        "age AS age_scaled",
        "fare AS fare_scaled",
        "family_size",
    )
    return Workspace(spark, output_dir).write("passenger_features", features)


def application_model_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the loans as capped, scaled ``numbers`` and one-hot ``indicators``, plus feature names.

    The saved pipeline produces the same features in the same order for new raw rows.
    """
    workspace = Workspace(spark, output_dir)
    loans = load_table(spark, data_dir, "applications")
    fitted = TableFit.fit(loans, NON_FEATURE_COLUMNS)
    encoder = fitted.encoder(fitted.roles.categorical_text)
    packers = (
        ArrayPacker(list(fitted.numbers), "numbers", "double"),
        ArrayPacker(
            [indicator.name for indicator in encoder.indicators], "indicators", "int"
        ),
    )
    pipeline = Preparation(
        [fitted.fences, fitted.scaler(), fitted.merger, encoder, *packers]
    )
    pipeline.save(workspace, "matrix_preparation")
    matrix = pipeline.transform(spread(loans))
    matrix = matrix.select("application_id", "target", "numbers", "indicators")
    entries = [("numbers", i, name) for i, name in enumerate(fitted.numbers)]
    entries += [
        ("indicators", i, indicator.label)
        for i, indicator in enumerate(encoder.indicators)
    ]
    feature_names = create_small_df(
        spark, entries, "array_name string, entry int, name string"
    )
    return workspace.write_all(model_matrix=matrix, matrix_entries=feature_names)[0]


def fit_preparation_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each loan column's role, fences, min/max and frequent levels, and read them back."""
    fitted = TableFit.fit(
        load_table(spark, data_dir, "applications"), NON_FEATURE_COLUMNS
    )
    fences = fitted.fences.limits
    bounds = fitted.scaler(capped=False).bounds
    null_pair = [None, None]
    rows = [
        (
            c,
            role,
            *fences.get(c, null_pair),
            *bounds.get(c, null_pair),
            fitted.merger.frequent.get(c),
        )
        for c, role in fitted.roles.roles.items()
    ]
    workspace = Workspace(spark, output_dir)
    workspace.write(STATE_TABLE, create_small_df(spark, rows, STATE_SCHEMA))
    return workspace.read(STATE_TABLE)


def load_preparation_state(workspace: Workspace) -> Preparation:
    """Rebuild the capping, scaling and rare level steps saved by ``fit_preparation_state``."""
    limits, min_max, frequent_levels = {}, {}, {}
    for row in workspace.read(STATE_TABLE).collect():
        if row.frequent_levels is not None:
            frequent_levels[row.column_name] = row.frequent_levels
        else:
            min_max[row.column_name] = [row.min_value, row.max_value]
        if row.low_fence is not None:
            limits[row.column_name] = [row.low_fence, row.high_fence]
    fences = Fences(limits)
    bounds = {
        name: [fences.cap(name, value) for value in pair]
        for name, pair in min_max.items()
    }
    return Preparation([fences, MinMaxScaler(bounds), RareMerger(frequent_levels)])


def prepare_feed_with_saved_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the loans' saved capping, scaling and rare level merging to the deduplicated feed.

    The state is fitted only if it does not already exist in the output directory.
    """
    workspace = Workspace(spark, output_dir)
    if not workspace.has(STATE_TABLE):
        fit_preparation_state(spark, data_dir, workspace.root)
    messages = load_table(spark, data_dir, "application_feed").distinct()
    return workspace.write(
        "prepared_messages", load_preparation_state(workspace).transform(messages)
    )


def upsert_prepared_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, loads: int = 2
) -> DataFrame:
    """Upsert the feed into the prepared loan table, in ``loads`` batches split by arrival time.

    The latest version of each application is kept. The fitted state and initial table are created
    once, and each feed file is merged once, so restarted or scheduled runs process only new data.
    """
    workspace = Workspace(spark, output_dir)
    loans = load_table(spark, data_dir, "applications")
    feed = stream_table(spark, data_dir, "application_feed")
    version_cols = ["changed_at", "message_id"]
    output_cols = [
        "application_id",
        "message_id",
        "target",
        "amt_income",
        "amt_credit",
        "income_type",
    ]

    def fit_steps() -> list[Step]:
        return run_concurrently(
            spark,
            lambda: Fences.fit(loans, ["amt_income", "amt_credit"]),
            lambda: RareMerger.fit(loans, ["income_type"]),
        )

    pipeline = Preparation.fitted_once(workspace, "upsert_preparation", fit_steps)
    table = KeyedTable(
        workspace, "prepared_applications", ["application_id"], version_cols
    )
    if not table.exists():
        initial_df = loans.withColumns(
            {c: lit(None).cast(feed.schema[c].dataType) for c in version_cols}
        )
        table.replace(pipeline.transform(initial_df).select(*output_cols, "changed_at"))

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        for load_df in _split_by_arrival_time(batch_df, loads):
            table.merge(load_df.drop("received_at"))

    prepared = pipeline.transform(feed).select(
        *output_cols, "changed_at", "received_at"
    )
    for_each_batch(prepared, workspace, "prepared_applications", upsert_batch)
    return table.read().select(*output_cols)


def _split_by_arrival_time(feed: DataFrame, n_intervals: int) -> list[DataFrame]:
    """Split the rows into ``n_intervals`` equal-length intervals of ``received_at``."""
    received_at = col("received_at")
    min_ts, max_ts = feed.agg(F.min(received_at), F.max(received_at)).first()
    if min_ts is None:
        return []
    cutoffs = (
        min_ts + (max_ts - min_ts) * i / n_intervals for i in range(1, n_intervals)
    )
    cutoff_filters = [
        received_at >= lit(cutoff.isoformat()).cast("timestamp_ntz")
        for cutoff in cutoffs
    ]
    bounds = pairwise([lit(True), *cutoff_filters, lit(False)])
    return [feed.filter(after_start & ~after_end) for after_start, after_end in bounds]
