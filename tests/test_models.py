"""Evaluate trained models on held-out data, with metrics recomputed independently."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from payrisk.ml.classifiers import (
    apply_class_weights,
    to_examples,
    train_boosted,
    train_forest,
    train_logistic,
)
from payrisk.ml.encoding import FeatureEncoder
from payrisk.ml.kernel_svm import train_svm
from payrisk.ml.model import FraudModel
from payrisk.ml.registry import ModelRegistry, NoSavedModel
from payrisk.operators.scoring import RISK_FEATURES
from payrisk.plans import payment_model, scoring_sql
from payrisk.plans.intake import process_payment_requests_with_model
from payrisk.sources import files
from payrisk.sources.tables import create_local_df
from tests.support import index_by_key, run_selected_jobs, run_sql, stopped_at


def compute_auc(labels, scores) -> float:
    is_fraud = np.array(labels) == 1
    ranks = pd.Series(list(scores)).rank().to_numpy()
    fraud_count = is_fraud.sum()
    return (ranks[is_fraud].sum() - fraud_count * (fraud_count + 1) / 2) / (
        fraud_count * (len(ranks) - fraud_count)
    )


@pytest.fixture(scope="module")
def ring(spark):
    """Return a dataset that is not linearly separable: fraud points form a ring around the rest."""
    points = np.random.RandomState(0).normal(size=(600, 2))
    rows = [(n, x, y, int(x * x + y * y > 2)) for n, (x, y) in enumerate(points)]
    return create_local_df(
        spark, rows, "id int, x double, y double, label int"
    ).coalesce(1)


@pytest.fixture(scope="module")
def model_root(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def card_scores(request, spark, medium_dir, model_root):
    return run_selected_jobs(
        request,
        lambda job: job(spark, medium_dir, f"{model_root}/{job.__name__}").toPandas(),
    )


def test_svm_converges_before_max_iterations(ring):
    svm = train_svm(
        to_examples(ring, FeatureEncoder.unscaled(["x", "y"])), directions=16
    )
    assert svm.linear.summary().totalIterations < svm.linear.getMaxIter()


def test_random_forest_is_independent_of_partitioning(ring):
    examples_df = to_examples(ring, FeatureEncoder.unscaled(["x", "y"]))
    forest_a, forest_b = (
        train_forest(examples_df.repartition(num_partitions), trees=3)
        for num_partitions in (1, 5)
    )
    assert (
        forest_a.featureImportances == forest_b.featureImportances
        and forest_a.getMaxDepth() >= 10
    )


def test_logistic_regression_minimises_weighted_l2_regularised_loss(ring):
    df = ring.withColumn("x", F.col("x") * F.col("x") * 10)
    classifier = train_logistic(
        apply_class_weights(
            to_examples(df, FeatureEncoder.unscaled(["x", "y"])), {0: 1, 1: 9}
        ),
        c=0.01,
    )
    pdf = df.toPandas()
    coefficients = classifier.coefficients.toArray()
    features = pdf[["x", "y"]].to_numpy()
    weights = 1 + 8 * pdf.label.to_numpy()
    residuals = weights * (
        1 / (1 + np.exp(-features @ coefficients - classifier.intercept))
        - pdf.label.to_numpy()
    )
    assert -0.01 * features.T @ residuals == pytest.approx(coefficients, abs=1e-3)


def test_balanced_class_weights_have_equal_totals(ring):
    weight_totals_df = (
        apply_class_weights(to_examples(ring, FeatureEncoder.unscaled(["x"])))
        .groupBy("label")
        .sum("weight")
    )
    assert dict(weight_totals_df.collect()) == pytest.approx({0: 300, 1: 300})


def test_registry_serves_latest_complete_version(spark, ring, tmp_path):
    encoder = FeatureEncoder.unscaled(["x"])
    registry = ModelRegistry(spark, str(tmp_path))
    model = FraudModel(encoder, train_logistic(to_examples(ring, encoder)))
    with pytest.raises(NoSavedModel):
        registry.load()
    assert [registry.register(model), registry.register(model)] == [1, 2]
    with stopped_at(files, "create_json"):
        registry.register(model)
    assert registry.describe()["version"] == 2
    assert registry.register(model) == 4


def test_registry_rejects_model_that_scores_differently_after_reload(
    spark, ring, tmp_path, monkeypatch
):
    encoder = FeatureEncoder.unscaled(["x"])
    registry = ModelRegistry(spark, str(tmp_path))
    classifier = train_logistic(to_examples(ring, encoder))
    monkeypatch.setattr(
        ModelRegistry,
        "_restore",
        lambda *_: FraudModel(FeatureEncoder.unscaled(["y"]), classifier),
    )
    with pytest.raises(RuntimeError, match="scores differently"):
        registry.register(FraudModel(encoder, classifier), check_on=ring)
    with pytest.raises(NoSavedModel):
        registry.describe()


def test_payment_model_is_linear_persisted_and_falls_back_to_rules(
    spark, medium_dir, tmp_path
):
    predictions_pdf = (
        payment_model.train_payment_model(spark, medium_dir, str(tmp_path))
        .toPandas()
        .set_index("transaction_id")
    )
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    assert len(test_pdf) == math.ceil(len(predictions_pdf) / 5)
    assert compute_auc(test_pdf.label, test_pdf.probability) >= 0.7

    registry = ModelRegistry(spark, str(tmp_path))
    layout_df = spark.read.parquet(f"{registry.folder(1)}/feature_layout")
    assert index_by_key(layout_df, "place", "feature") == dict(enumerate(RISK_FEATURES))
    accuracy = ((test_pdf.probability > 0.5) == test_pdf.label).mean()
    assert registry.describe()["details"]["test_accuracy"] == pytest.approx(accuracy)
    features_pdf = (
        pd.DataFrame(run_sql(medium_dir, scoring_sql.RISK_FEATURES))
        .set_index("transaction_id")
        .astype(float)
    )
    classifier = registry.load().classifier
    expected = 1 / (
        1
        + np.exp(
            -features_pdf @ classifier.coefficients.toArray() - classifier.intercept
        )
    )
    assert predictions_pdf.probability.to_numpy() == pytest.approx(
        expected[predictions_pdf.index].to_numpy()
    )

    scores = index_by_key(
        payment_model.payment_model_scores(spark, medium_dir, str(tmp_path)),
        "transaction_id",
    )
    assert len(scores) == len(features_pdf) and expected.isna().any()
    for rule_row in run_sql(medium_dir, scoring_sql.RULE_SCORES):
        row, probability = (
            scores[rule_row["transaction_id"]],
            expected[rule_row["transaction_id"]],
        )
        if math.isnan(probability):
            assert row == {name: rule_row.get(name, "rule_based") for name in row}
        else:
            assert (row["scorer"], row["probability"]) == (
                "logistic_regression",
                pytest.approx(probability),
            )
            assert (row["score"], row["flagged"]) == (
                int(100 * row["probability"]),
                row["probability"] >= 0.7,
            )

    requests_pdf = process_payment_requests_with_model(
        spark, medium_dir, model_dir=str(tmp_path)
    ).toPandas()
    assert (
        (requests_pdf.ml_fraud_probability * 100).astype(int)
        == requests_pdf.fraud_score
    ).all()
    mean_by_high_amount = requests_pdf.groupby(
        requests_pdf.amount > 500
    ).ml_fraud_probability.mean()
    assert (
        mean_by_high_amount[True] >= 3 * mean_by_high_amount[False]
        and requests_pdf.velocity_1h.max() > 0
    )
    assert requests_pdf.ml_fraud_probability.nunique() > 101
