"""Tests that batch scoring with a loaded forest exactly matches MLlib's row-by-row scoring."""

import numpy as np
import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.linalg import Vectors

from payrisk.ml import classifiers, forest_scoring
from payrisk.ml.encoding import FeatureEncoder
from payrisk.ml.model import FraudModel
from payrisk.ml.registry import ModelRegistry
from payrisk.sources.tables import create_local_df
from tests.support import calls_of, settings


@pytest.mark.parametrize("depth", [0, 10])
def test_loaded_forest_batch_scores_match_mllib_exactly(spark, tmp_path, depth):
    rng = np.random.RandomState(0)
    # Train on even values only, so the odd values fall exactly on split thresholds.
    rows = [
        (n, float(n % 40), "abcdefg"[n % 7], int(rng.rand() < n % 40 / 80 + n % 7 / 20))
        for n in range(900)
    ]
    points_df = create_local_df(
        spark,
        [*rows, (900, None, "new", 0)],
        "id int, x double, kind string, label int",
    ).coalesce(2)
    train_df = points_df.filter("x % 2 = 0")
    categorical_encoder = FeatureEncoder.fit(train_df, ["kind"])
    encoder = FeatureEncoder(
        {"x": (0.0, 1.0)},
        categorical_encoder.indicators,
        codes=categorical_encoder.codes,
    )
    examples_df = classifiers.apply_class_weights(
        classifiers.to_examples(train_df, encoder)
    )
    fitted_model = FraudModel(
        encoder, classifiers.train_forest(examples_df, trees=12, depth=depth)
    )
    registry = ModelRegistry(spark, str(tmp_path))
    loaded_model = registry.load(registry.register(fitted_model))
    with calls_of(
        RandomForestClassificationModel, "_transform"
    ) as mllib_transform_calls:
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "77"}):
            scored_rows = loaded_model.score(points_df).collect()
        assert loaded_model.score(points_df.filter("id < 0")).collect() == []
    assert not mllib_transform_calls and sorted(scored_rows) == sorted(
        fitted_model.score(points_df).collect()
    )


@pytest.mark.parametrize(("bins", "value_bytes"), [(64, 1), (600, 2)])
def test_compact_rank_encoding_preserves_predictions(
    spark, tmp_path, bins, value_bytes
):
    df = spark.range(600, numPartitions=1).selectExpr(
        "id * 2 AS x", "pmod(hash(id), 2) AS label"
    )
    examples_df = classifiers.to_examples(df, FeatureEncoder.unscaled(["x"]))
    mllib_model = RandomForestClassifier(
        numTrees=12, maxDepth=12, maxBins=bins, seed=1
    ).fit(examples_df)
    mllib_model.save(f"{tmp_path}/forest")
    values = np.array([*range(-1, 1201), -np.inf, np.inf, np.nan])
    with calls_of(forest_scoring._Tree, "votes") as vote_calls:
        probabilities = forest_scoring.read_trees(
            spark, f"{tmp_path}/forest"
        ).value.fraud_shares(values, np.arange(1205))
    assert {ranks.itemsize for _, ranks, _ in vote_calls} == {value_bytes}
    assert probabilities.tolist() == [
        mllib_model.predictProbability(Vectors.dense(value))[1]
        for value in values.tolist()
    ]
