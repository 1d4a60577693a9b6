"""Rank columns by random forest feature importance (Breiman, "Random Forests", 2001)."""

from collections import Counter

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, first, lead, lit, pmod, xxhash64

from tabwright.functions.columns import column
from tabwright.operators.models import ModelInputs
from tabwright.operators.reshape import column_name_at_position, literal_at_position
from tabwright.sources.tables import create_small_df

RANDOM_FOREST_PARAMS = {"numTrees": 30, "maxDepth": 6, "seed": 7}
# Derive the partition count from the row count alone, as random sampling depends on partitioning.
FEWEST_PARTS, ROWS_PER_PART = 8, 50_000
# A column is worth keeping if its loss increase exceeds this many standard errors.
NUM_STANDARD_ERRORS = 2
RANKING_SCHEMA = """column_name string, rank int, importance double, loss_increase double,
    standard_error double, worth_keeping boolean"""


def column_importance(
    train_df: DataFrame, test_df: DataFrame, id_column: str, label: str
) -> DataFrame:
    """Train a random forest on ``train_df`` and return two importance measures per column.

    ``importance`` is the column's share of the total impurity decrease and determines ``rank``. It
    is biased towards high-cardinality columns, so ``loss_increase`` reports permutation importance
    as a cross-check: the increase in squared error on ``test_df`` when the column is permuted.
    """
    inputs = ModelInputs.fit(train_df, [id_column, label])
    if not inputs.n_rows:
        return create_small_df(train_df.sparkSession, [], RANKING_SCHEMA)
    n_partitions = max(FEWEST_PARTS, inputs.n_rows // ROWS_PER_PART)
    row_id = column(id_column).alias("id")
    examples_df = inputs.examples(train_df, label, row_id).repartition(
        n_partitions, "id"
    )
    model = RandomForestClassifier(**RANDOM_FOREST_PARAMS).fit(
        examples_df.sortWithinPartitions("id")
    )
    importances = Counter()
    for source, importance in zip(
        inputs.sources.values(), model.featureImportances.toArray()
    ):
        importances[source] += importance
    names = list(importances)

    def with_loss(df: DataFrame, features_sql: str, output_column: str) -> DataFrame:
        scored_df = model.transform(
            df.withColumn("features", array_to_vector(expr(features_sql)))
        )
        error = 1 - vector_to_array(col("probability"))[0] - col("label")
        return scored_df.select(*df.columns, F.pow(error, 2).alias(output_column))

    baseline_df = with_loss(
        _with_permuted_inputs(test_df, inputs, id_column, label), "inputs", "loss"
    )
    permuted_sql = ", ".join(
        f"IF(position = {names.index(source)}, other[{i}], inputs[{i}])"
        for i, source in enumerate(inputs.sources.values())
    )
    exploded_df = baseline_df.withColumn(
        "position", expr(f"explode(sequence(0, {len(names) - 1}))")
    )
    loss_increase_df = (
        with_loss(exploded_df, f"array({permuted_sql})", "swapped_loss")
        .groupBy("position")
        .agg(
            expr("avg(swapped_loss - loss) AS loss_increase"),
            expr("stddev(swapped_loss - loss) / sqrt(count(*)) AS standard_error"),
        )
    )
    ranks = {
        name: rank for rank, (name, _) in enumerate(importances.most_common(), start=1)
    }
    return loss_increase_df.select(
        column_name_at_position(names),
        literal_at_position(ranks[name] for name in names).cast("int").alias("rank"),
        literal_at_position(importances.values()).alias("importance"),
        "loss_increase",
        "standard_error",
        expr(
            f"loss_increase > {NUM_STANDARD_ERRORS} * standard_error AS worth_keeping"
        ),
    )


def _with_permuted_inputs(
    test_df: DataFrame, inputs: ModelInputs, id_column: str, label: str
) -> DataFrame:
    """Add ``other``, the inputs of the next row in the same hash bucket, wrapping at the end.

    Rows are ordered by a hash of their ID, so the permutation is pseudorandom but deterministic.
    """
    n_buckets = max(FEWEST_PARTS, test_df.count() // ROWS_PER_PART)
    vectors_df = inputs.vectors(
        test_df, column(id_column).alias("id"), column(label).alias("label")
    )
    vectors_df = vectors_df.withColumn("ring", pmod(F.hash("id"), lit(n_buckets)))
    bucket_window = Window.partitionBy("ring").orderBy(xxhash64("id"))
    next_inputs = coalesce(
        lead("inputs").over(bucket_window), first("inputs").over(bucket_window)
    )
    return vectors_df.repartitionById(n_buckets, "ring").withColumn(
        "other", next_inputs
    )
