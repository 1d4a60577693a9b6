"""Baseline models for evaluating the preprocessing on held-out data."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tabwright.operators import models
from tabwright.operators.binning import GRADES, QuantileBins
from tabwright.operators.importance import column_importance
from tabwright.operators.steps import Preparation
from tabwright.plans.datasets import APPLICATION_IDS, SCHEMAS
from tabwright.plans.features import PassengerFeatures
from tabwright.plans.loading import restore_csv_files
from tabwright.session import checkpoint, run_concurrently, spread
from tabwright.sources.csv_files import load_csv
from tabwright.sources.tables import load_table
from tabwright.sources.workspace import Workspace

PREDICTED_LABEL_SQL = "int(probability >= 0.5)"


def survival_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a survival classifier, score all passengers, and write the model and test metrics."""
    workspace = Workspace(spark, output_dir)
    passengers = load_table(spark, data_dir, "passengers")
    scores = _fit_and_score(
        passengers,
        "passenger_id",
        "survived",
        _fit_survival_model,
        workspace,
        "survival",
    )
    return scores.withColumn("predicted", expr(PREDICTED_LABEL_SQL))


def score_new_passengers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a survival model on all labelled passengers, then score the CSV files."""
    workspace = Workspace(spark, output_dir)
    passengers = load_table(spark, data_dir, "passengers")
    _, csv_dir = run_concurrently(
        spark,
        lambda: _fit_survival_model(passengers.filter("survived IS NOT NULL")).save(
            workspace, "survival_model"
        ),
        lambda: restore_csv_files(workspace, data_dir, "passengers"),
    )
    return score_passenger_files(csv_dir, workspace)


def score_passenger_files(csv_dir: str, workspace: Workspace) -> DataFrame:
    """Score raw CSV files using only the saved survival model; write the scores and metrics.

    Bad records are quarantined, and metrics are computed on the labelled rows only.
    """
    raw = load_csv(
        csv_dir, workspace, "new_passengers", StructType.fromDDL(SCHEMAS["passengers"])
    )
    scored = Preparation.load(workspace, "survival_model").transform(raw)
    scored = scored.select("passenger_id", "survived", "probability")
    scores = workspace.write(
        "new_passenger_scores",
        scored.withColumn("predicted", expr(PREDICTED_LABEL_SQL)),
    )
    labelled = scores.filter("survived IN (0, 1)")
    workspace.write(
        "new_passenger_quality", models.evaluate_predictions(labelled, "survived")
    )
    return scores


def default_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a loan default classifier, score all loans, and write the model and test metrics.

    No class weighting is applied, so the mean predicted probability matches the base rate.
    """
    workspace = Workspace(spark, output_dir)
    loans = load_table(spark, data_dir, "applications")
    fit_model = partial(models.fit_classifier, label="target", exclude=APPLICATION_IDS)
    return _fit_and_score(
        loans, "application_id", "target", fit_model, workspace, "default_risk"
    )


def derived_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the original and derived passenger features by importance for predicting survival."""
    raw = load_table(spark, data_dir, "passengers")
    passengers = checkpoint(PassengerFeatures().transform(spread(raw)))
    split = models.assign_split("passenger_id", "survived")
    train, test = (
        passengers.filter(split == name) for name in (models.TRAIN, models.TEST)
    )
    bins = QuantileBins.fit(train, "age_pclass", "age_pclass_cut", GRADES, strict=False)
    train = bins.transform(train)
    test = bins.transform(test)
    ranking = column_importance(train, test, "passenger_id", "survived")
    is_derived = ~col("column_name").isin(raw.columns)
    return ranking.withColumn("is_derived", is_derived).withColumnRenamed(
        "column_name", "feature"
    )


def _fit_survival_model(train: DataFrame) -> Preparation:
    """Fit a pipeline that maps raw passenger rows to a survival ``probability``."""
    features = PassengerFeatures()
    # Checkpoint so that the fits below do not each parse the names again.
    derived = checkpoint(features.transform(spread(train)))
    classifier = models.fit_classifier(derived, "survived", ["passenger_id"])
    return Preparation([features, *classifier.steps])


def _fit_and_score(
    df: DataFrame,
    id_column: str,
    label: str,
    fit_model: Callable[[DataFrame], Preparation],
    workspace: Workspace,
    name: str,
) -> DataFrame:
    split = models.assign_split(id_column, label).alias("subset")
    model = fit_model(df.filter(split == models.TRAIN))
    model.save(workspace, f"{name}_model")
    scores = model.transform(spread(df)).select(id_column, label, split, "probability")
    scores = workspace.write(f"{name}_scores", scores)
    test_scores = scores.filter(col("subset") == models.TEST)
    regression = model.steps[-1]
    fit_stats = {
        attr: lit(getattr(regression, attr)) for attr in ("iterations", "converged")
    }
    workspace.write(
        f"{name}_quality",
        models.evaluate_predictions(test_scores, label).withColumns(fit_stats),
    )
    return scores.drop(label)
