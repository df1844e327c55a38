"""A fitted model bundled with its feature encoder, and functions that score cards and payments with it."""

import json
from dataclasses import dataclass
from datetime import datetime

from pyspark import Broadcast
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.ml.encoding import FeatureEncoder
from payrisk.ml.forest_scoring import fraud_probability
from payrisk.ml.kernel_svm import KernelSvm
from payrisk.operators.card_features import with_features
from payrisk.operators.scoring import DEFAULT_POLICY, RiskPolicy, rule_score

Classifier = ProbabilisticClassificationModel | KernelSvm


@dataclass(frozen=True)
class FraudModel:
    """A classifier and its feature encoder. A loaded random forest has broadcast ``trees`` for faster scoring."""

    encoder: FeatureEncoder
    classifier: Classifier
    trees: Broadcast | None = None

    @property
    def output(self) -> str:
        """The name of the risk score column: ``probability``, or ``margin`` for an SVM."""
        return "margin" if isinstance(self.classifier, KernelSvm) else "probability"

    def parameters(self) -> str:
        """Return the classifier's explicitly set parameters as JSON."""
        model = (
            self.classifier.linear
            if isinstance(self.classifier, KernelSvm)
            else self.classifier
        )
        return json.dumps(
            {
                param.name: model.getOrDefault(param)
                for param in model.params
                if model.isSet(param)
            }
        )

    def score(self, df: DataFrame, output_col: str | None = None) -> DataFrame:
        """Add ``output_col`` (default :attr:`output`) and ``prediction`` (1 for fraud). Neither is ever null."""
        output_col = output_col or self.output
        encoded_df = self.encoder.encode(df)
        source_col, threshold = (
            ("rawPrediction", 0.0) if output_col == "margin" else ("probability", 0.5)
        )
        if self.trees and source_col == "probability":
            scored_df = encoded_df.select(
                *df.columns, fraud_probability(self.trees).alias(output_col)
            )
        else:
            scored_df = self.classifier.transform(encoded_df).select(
                *df.columns, vector_to_array(source_col)[1].alias(output_col)
            )
        return scored_df.withColumn(
            "prediction", (F.col(output_col) > threshold).cast("int")
        )


def predict_cards(cards: DataFrame, model: FraudModel, as_of: datetime) -> DataFrame:
    """Add ``probability`` and ``prediction`` to raw purchases using any of the card models."""
    return model.score(with_features(cards, as_of), "probability").select(
        *cards.columns, "probability", "prediction"
    )


def score_with_fallback(
    features: DataFrame, model: FraudModel, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Score payments with the model, falling back to rules when ``hour`` is null, and record the ``scorer`` used."""
    scored_df = (
        model.score(features)
        .drop("prediction")
        .withColumnRenamed("probability", "_modelled")
    )
    probability = F.col("_modelled")
    has_hour = F.isnotnull("hour")
    model_cols = {
        "probability": probability,
        "score": F.floor(probability * 100).cast("int"),
        "flagged": probability >= policy.flag_score / 100,
    }
    return (
        rule_score(scored_df, policy)
        .withColumns(
            {
                name: F.when(has_hour, value).otherwise(F.col(name))
                for name, value in model_cols.items()
            }
        )
        .withColumn(
            "scorer", F.when(has_hour, "logistic_regression").otherwise("rule_based")
        )
        .drop("_modelled")
    )
