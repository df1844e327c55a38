"""Jobs that train and apply the logistic regression payment model, and evaluate the stored probabilities."""

import logging
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.times import utc_date
from payrisk.ml import evaluation
from payrisk.ml.classifiers import to_examples, train_logistic
from payrisk.ml.encoding import FeatureEncoder
from payrisk.ml.model import FraudModel, score_with_fallback
from payrisk.ml.registry import ModelRegistry
from payrisk.ml.sampling import SEED, random_split
from payrisk.operators.scoring import DEFAULT_POLICY, RISK_FEATURES, decide
from payrisk.plans.scoring import load_payment_features
from payrisk.sources.scratch import resolve_work_dir, materialize
from payrisk.sources.tables import read_table

_log = logging.getLogger(__name__)


def train_payment_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Train and register the payment model, and return its predicted probability for every labelled payment.

    The registered version records the feature order and the accuracy on the 20% test split.
    """
    registry = ModelRegistry(spark, resolve_work_dir(spark, model_dir))
    split_df = _train_and_register(
        materialize(load_payment_features(spark, data_dir, "is_fraud")), registry, seed
    )
    return (
        registry.load()
        .score(split_df)
        .select("transaction_id", "label", "split", "probability")
    )


def payment_model_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score all payments with the latest registered model and assign each a status.

    Payments that the model cannot score fall back to the rules. If ``model_dir`` is omitted, a model is
    trained first, as in :func:`train_payment_model`.
    """
    registry = ModelRegistry(spark, resolve_work_dir(spark, model_dir))
    features = load_payment_features(spark, data_dir, "is_fraud")
    if model_dir is None:
        features = materialize(features)
        _train_and_register(features, registry, SEED)
    decisions = decide(score_with_fallback(features, registry.load()))
    return decisions.select(
        "transaction_id", "scorer", "probability", "score", "flagged", "status"
    )


def score_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the thresholded stored probabilities against the fraud labels."""
    return evaluation.confusion_matrix(_read_stored_predictions(spark, data_dir))


def score_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 of the stored probabilities per class, with their averages."""
    return evaluation.classification_report(_read_stored_predictions(spark, data_dir))


def score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve and AUC of the stored probabilities."""
    return evaluation.roc_curve(_read_stored_predictions(spark, data_dir))


def daily_model_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics for the stored probabilities and check them against the release gate."""
    return evaluation.daily_gate(
        _read_stored_predictions(spark, data_dir).filter(F.isnotnull("date"))
    )


def _train_and_register(
    features: DataFrame, registry: ModelRegistry, seed: int
) -> DataFrame:
    """Register a model trained on 80% of the labelled payments, and return all labelled rows with their split."""
    labelled_df = features.dropna(subset=["created_at", "is_fraud"]).select(
        "transaction_id", F.col("is_fraud").cast("int").alias("label"), *RISK_FEATURES
    )
    split_df = random_split(labelled_df, "transaction_id", seed=seed)
    encoder = FeatureEncoder.unscaled(RISK_FEATURES)
    model = FraudModel(
        encoder,
        train_logistic(
            to_examples(split_df.filter("split = 'train'"), encoder), max_iter=1000
        ),
    )
    test_df = split_df.filter("split = 'test'")
    accuracy = evaluation.binary_metrics(model.score(test_df)).first().accuracy
    version = registry.register(
        model, {"seed": seed, "test_accuracy": accuracy}, check_on=test_df
    )
    _log.info("Payment model version %d has a test accuracy of %.4f", version, accuracy)
    return split_df


def _read_stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    probability = F.col("ml_fraud_probability")
    labelled_df = read_table(spark, data_dir, "payments").filter(
        F.isnotnull("is_fraud") & probability.isNotNull()
    )
    return labelled_df.select(
        utc_date("created_at").alias("date"),
        F.col("is_fraud").cast("int").alias("label"),
        probability.alias("score"),
        (probability >= Decimal(DEFAULT_POLICY.flag_score) / 100)
        .cast("int")
        .alias("prediction"),
    )


JOBS = (
    train_payment_model,
    payment_model_scores,
    score_confusion_matrix,
    score_classification_report,
    score_roc_curve,
    daily_model_gate,
)
