"""Baseline binary classifiers for evaluating preprocessed and engineered features.

Everything is fitted on the training set only. The id and label columns are never used as features.
"""

import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, when, xxhash64

from tabwright.functions.columns import (
    typed_array,
    column,
    literal_sql,
    quoted,
    sum_sql,
)
from tabwright.operators.missing import ConstantFill, MissingFlags
from tabwright.operators.steps import Preparation, Step
from tabwright.operators.table_fit import TableFit
from tabwright.session import checkpoint, parallelism, spread

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
TEST_SPLIT_MODULUS = 5
# Training normally stops at the tolerance. maxIter only guards against non-convergence.
LOGISTIC_REGRESSION_PARAMS = {
    "family": "binomial",
    "elasticNetParam": 0.5,
    "maxIter": 10_000,
    "tol": 1e-4,
}
# Divided by the square root of the row count, since spurious correlations shrink at that rate.
REGULARIZATION_STRENGTH = 0.8
# Rows times features. Spark ML caches a task's training data using at most 8 bytes per value.
VALUES_PER_TASK = 16_000_000


@dataclass(frozen=True)
class ModelInputs:
    """Preprocessing steps that produce non-null numeric features, and each one's source column."""

    preparation: Preparation
    sources: dict[str, str]
    n_rows: int

    @classmethod
    def fit(cls, train: DataFrame, exclude: Collection[str]) -> "ModelInputs":
        """Fit the preprocessing steps on the training set.

        Numeric columns get missing flags, median imputation, outlier capping and scaling. String
        columns get level merging and one-hot encoding.
        """
        table_fit = TableFit.fit(train, exclude)
        n_rows = train.count()
        numeric_stats = {
            name: stats for name, stats in table_fit.numbers.items() if stats.count
        }
        flags = MissingFlags(
            [name for name, stats in numeric_stats.items() if stats.count < n_rows]
        )
        imputer = ConstantFill(
            {name: stats.quantiles[0.5] for name, stats in numeric_stats.items()}
        )
        encoder = table_fit.encoder(table_fit.roles.text, with_missing=True)
        sources = {name: name for name in numeric_stats} | dict(
            zip(flags.flag_names, flags.columns)
        )
        sources |= {
            indicator.name: indicator.source for indicator in encoder.indicators
        }
        steps = [
            flags,
            imputer,
            table_fit.fences,
            table_fit.scaler(),
            table_fit.merger,
            encoder,
        ]
        return cls(Preparation(steps), sources, n_rows)

    def vectors(self, df: DataFrame, *keep: Column) -> DataFrame:
        """Return the ``keep`` columns and ``inputs``, an array of doubles in ``sources`` order."""
        inputs = typed_array(map(quoted, self.sources), "double").alias("inputs")
        return self.preparation.transform(df).select(*keep, inputs)

    def examples(self, df: DataFrame, label: str, *keep: Column) -> DataFrame:
        """Return the ``keep`` columns, ``label`` and ``features`` for Spark ML.

        The result is checkpointed so that it is not recomputed on each training pass.
        """
        prepared_df = self.preparation.transform(self._in_bounded_parts(df))
        aliases = {f"input_{i}": name for i, name in enumerate(self.sources)}
        input_exprs = (
            f"double({quoted(name)}) AS {alias}" for alias, name in aliases.items()
        )
        input_df = prepared_df.select(
            *keep, *map(expr, [f"double({quoted(label)}) AS label", *input_exprs])
        )
        assembler = VectorAssembler(inputCols=list(aliases), outputCol="features")
        return checkpoint(assembler.transform(input_df).drop(*aliases))

    def _in_bounded_parts(self, train: DataFrame) -> DataFrame:
        """Repartition the training set by its preprocessed size, many times its size on disk."""
        n_partitions = math.ceil(self.n_rows * len(self.sources) / VALUES_PER_TASK)
        if n_partitions <= 1:
            return spread(train)
        n_cores = parallelism(train.sparkSession)
        return train.repartition(n_cores * math.ceil(n_partitions / n_cores))


@dataclass(frozen=True)
class LogisticScore(Step):
    """Adds ``probability`` by applying a fitted logistic regression to preprocessed features."""

    weights: dict[str, float]
    intercept: float
    iterations: int = 0
    converged: bool = True

    def transform(self, df: DataFrame) -> DataFrame:
        terms = [
            f"{quoted(name)} * {literal_sql(weight)}"
            for name, weight in self.weights.items()
        ]
        margin = sum_sql([literal_sql(self.intercept), *terms])
        return df.withColumn("probability", expr(f"1 / (1 + exp(-{margin}))"))


def assign_split(id_column: str, label: str) -> Column:
    """Assign each row to ``train``, ``test`` (20%, by id hash) or ``unlabelled`` (null label)."""
    is_test = pmod(xxhash64(column(id_column), lit(TEST)), lit(TEST_SPLIT_MODULUS)) == 0
    return when(column(label).isNull(), UNLABELLED).when(is_test, TEST).otherwise(TRAIN)


def fit_classifier(
    train: DataFrame, label: str, exclude: Collection[str]
) -> Preparation:
    """Fit a preprocessing and logistic regression pipeline that adds ``probability`` to raw rows."""
    inputs = ModelInputs.fit(train, [label, *exclude])
    if not inputs.n_rows:
        return Preparation([LogisticScore({}, 0.0)])
    estimator = LogisticRegression(
        regParam=REGULARIZATION_STRENGTH / inputs.n_rows**0.5,
        **LOGISTIC_REGRESSION_PARAMS,
    )
    model = estimator.fit(inputs.examples(train, label))
    weights = dict(zip(inputs.sources, model.coefficients.toArray().tolist()))
    iterations = model.summary.totalIterations
    scorer = LogisticScore(
        weights, model.intercept, iterations, iterations < estimator.getMaxIter()
    )
    return Preparation([*inputs.preparation.steps, scorer])


def evaluate_predictions(scored_df: DataFrame, label: str) -> DataFrame:
    """Return one row of metrics for ``probability``, including the majority-class baseline."""
    predictions_df = scored_df.select(
        column(label).cast("double").alias("label"), "probability"
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(predictions_df)
    return predictions_df.selectExpr(
        "count(*) AS n_rows",
        f"IF(min(label) < max(label), {literal_sql(auc)}, NULL) AS area_under_roc",
        "avg(int(int(probability >= 0.5) = label)) AS accuracy",
        "greatest(avg(label), 1 - avg(label)) AS commoner_outcome_share",
        "avg(probability) AS mean_probability",
        "avg(label) AS mean_label",
    )
