import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tabwright.operators import models
from tabwright.operators.importance import column_importance
from tabwright.operators.steps import Preparation
from tabwright.plans import modelling
from tabwright.plans.preparation import prepare_feed_with_saved_state
from tabwright.sources.tables import load_table
from tabwright.statements import load_sql_statements
from tests.brute_force import area_under_roc
from tests.support import assert_matches_sql, assert_rows_equal, table


def held_out(scores, raw: pd.DataFrame, label: str) -> pd.DataFrame:
    rows = scores.toPandas().merge(raw, how="outer", validate="1:1")
    assert len(rows) == len(raw) and rows.probability.between(0, 1).all()
    assert (rows.subset == "unlabelled").equals(rows[label].isna())
    assert 0.15 <= (rows.subset == "test").sum() / rows[label].count() <= 0.25
    return rows[rows.subset == "test"]


@pytest.fixture
def examples(spark):
    rng, n = np.random.default_rng(0), 2000
    signal = rng.normal(size=n)
    labels = (signal + rng.normal(size=n) > 0).astype(int).tolist()
    rows = zip(range(n), labels, signal, rng.random(n), rng.choice(["a", "b", None], n))
    return table(
        spark, rows, "id bigint, y bigint, signal double, noise double, kind string"
    )


def test_survival_model_beats_baseline_and_reproduces_scores_after_reload(
    spark, medium_dir, out
):
    scores = modelling.survival_model(spark, medium_dir, out.root)
    test = held_out(
        scores, pd.read_parquet(f"{medium_dir}/passengers.parquet"), "survived"
    )
    auc = area_under_roc(test.survived.to_numpy(), test.probability.to_numpy())
    accuracy = (test.predicted == test.survived).mean()
    assert auc >= 0.76 and accuracy > test.survived.value_counts(normalize=True).max()

    report = out.read("survival_quality").first()
    assert (report.area_under_roc, report.accuracy) == pytest.approx((auc, accuracy))
    assert report.converged and report.iterations > 0
    passengers = load_table(spark, medium_dir, "passengers")
    rescored_df = Preparation.load(out, "survival_model").transform(passengers)
    columns = "passenger_id", "probability"
    assert_rows_equal(rescored_df.select(*columns), scores.select(*columns).collect())


def test_default_risk_model_is_predictive_and_matches_base_rate(spark, medium_dir, out):
    scores = modelling.default_risk_model(spark, medium_dir, out.root)
    test = held_out(
        scores, pd.read_parquet(f"{medium_dir}/applications.parquet"), "target"
    )
    assert area_under_roc(test.target.to_numpy(), test.probability.to_numpy()) >= 0.66
    assert abs(test.probability.mean() - test.target.mean()) <= 0.025

    report = out.read("default_risk_quality").first()
    auc = area_under_roc(test.target.to_numpy(), test.probability.to_numpy())
    assert report.converged and report.area_under_roc == pytest.approx(auc)
    loans = load_table(spark, medium_dir, "applications")
    columns = scores.columns[::2]
    rescored_df = Preparation.load(out, "default_risk_model").transform(loans)
    assert_rows_equal(rescored_df.select(columns), scores.select(columns).collect())


def test_saved_model_scores_new_passenger_files(spark, medium_dir, out):
    scores = modelling.score_new_passengers(spark, medium_dir, out.root)
    accepted_sql = f"SELECT passenger_id, survived FROM ({load_sql_statements()['load_passenger_csv']})"
    assert_matches_sql(
        scores.select("passenger_id", "survived"), accepted_sql, medium_dir
    )
    rows = scores.toPandas()
    assert rows.probability.between(0, 1).all()
    rows = rows.dropna(subset="survived")
    accuracy = (rows.predicted == rows.survived).mean()
    assert area_under_roc(rows.survived.to_numpy(), rows.probability.to_numpy()) >= 0.76
    assert accuracy > rows.survived.value_counts(normalize=True).max()
    assert out.read("new_passenger_quality").first().accuracy == pytest.approx(accuracy)


def test_train_test_split_depends_only_on_id(examples):
    def split(df):
        return df.select("id", models.assign_split("id", "y"))

    flipped_df = examples.withColumn("y", 1 - col("y")).repartition(7)
    assert_rows_equal(split(flipped_df), split(examples).collect())


@pytest.mark.parametrize(
    ("kept", "expected"), [("y = 1", 1.0), ("y = 0", 0.0), ("false", 0.5)]
)
def test_single_class_or_empty_training_set_yields_constant_probability(
    examples, kept, expected
):
    model = models.fit_classifier(examples.where(kept), "y", ["id"])
    assert not {"id", "y"} & set(model.steps[-1].weights)
    assert_rows_equal(
        model.transform(examples).select("probability").distinct(), [(expected,)]
    )


def test_training_partition_size_is_bounded_without_changing_model(
    examples, monkeypatch
):
    train = examples.coalesce(1)
    expected = models.fit_classifier(train, "y", ["id"]).steps[-1]
    monkeypatch.setattr(models, "VALUES_PER_TASK", 400, raising=False)
    inputs = models.ModelInputs.fit(train, ["id", "y"])
    partition_counts = inputs.examples(train, "y").groupBy(spark_partition_id()).count()
    sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == inputs.n_rows and max(sizes) * len(inputs.sources) <= 400

    actual = models.fit_classifier(train, "y", ["id"]).steps[-1]
    assert actual.weights == pytest.approx(expected.weights)
    assert actual.intercept == pytest.approx(expected.intercept)


def test_column_importance_separates_signal_from_noise(examples):
    train = examples.where("id < 1400")
    test = examples.where("id >= 1400")
    ranking = column_importance(train, test, "id", "y")
    actual = ranking.selectExpr("column_name", "rank = 1", "worth_keeping")
    assert_rows_equal(
        actual,
        [("signal", True, True), ("noise", False, False), ("kind", False, False)],
    )
    repartitioned_ranking = column_importance(
        train.repartition(7), test.repartition(2), "id", "y"
    )
    assert_rows_equal(repartitioned_ranking, ranking.collect())


def test_feature_importance_ranks_all_passenger_features(spark, medium_dir):
    ranking = modelling.derived_feature_importance(spark, medium_dir).toPandas()
    ranking = ranking.set_index("feature").sort_values("rank")
    assert list(ranking["rank"]) == list(range(1, len(ranking) + 1))
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1)
    assert ranking.index[0] in {"sex", "title", "sex_cat"}
    assert ranking.is_derived["title"] and not ranking.is_derived["fare"]


def test_feed_is_transformed_with_state_fitted_on_loans(spark, medium_dir):
    loans = pd.read_parquet(f"{medium_dir}/applications.parquet")
    feed = pd.read_parquet(f"{medium_dir}/application_feed.parquet")
    feed = feed.drop_duplicates("message_id").set_index("message_id").sort_index()
    actual = prepare_feed_with_saved_state(spark, medium_dir).toPandas()
    actual = actual.set_index("message_id").sort_index()
    for name, train_col in loans.iloc[:, 3:].items():
        feed_col = feed[name]
        if train_col.dtype == object:
            keep_mask = feed_col.isna() | (
                feed_col.map(train_col.value_counts() / len(loans)) >= 0.01
            )
            assert actual[name].equals(feed_col.where(keep_mask, "Rare"))
            continue
        if train_col.nunique() >= 10:
            q1, q3 = train_col.quantile([0.25, 0.75])
            fences = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            train_col = train_col.astype(float).clip(*fences)
            feed_col = feed_col.astype(float).clip(*fences)
        expected = (feed_col - train_col.min()) / (
            (train_col.max() - train_col.min()) or 1
        )
        np.testing.assert_allclose(actual[name], expected, atol=1e-12)
