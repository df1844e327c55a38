"""Tests for block-based random forest training. The size threshold that enables it is lowered here."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from payrisk.ml import classifiers, forest
from payrisk.ml.encoding import FeatureEncoder
from payrisk.ml.forest_model import LEAF, TreeLevel
from payrisk.ml.model import FraudModel
from payrisk.sources.tables import create_local_df
from tests.support import calls_of, settings

ROWS = 2000
ENCODER = FeatureEncoder.unscaled(["x", "y"])


@pytest.fixture(scope="module")
def points(spark):
    """Return 2D points labeled as fraud outside a noisy circle, quantized so each distinct value gets its own bin."""
    rng = np.random.RandomState(0)
    coords = np.round(rng.normal(size=(ROWS, 2)) * 6) / 6
    rows = [
        (n, x, y, int(x * x + y * y + rng.normal() > 2))
        for n, (x, y) in enumerate(coords)
    ]
    return create_local_df(
        spark, rows, "row_id int, x double, y double, label int"
    ).coalesce(1)


@pytest.fixture(scope="module")
def examples(points):
    """Return training examples with non-uniform weights to avoid ties between candidate splits."""
    return classifiers.to_examples(points, ENCODER, "row_id").withColumn(
        "weight", 2 + F.sin("row_id")
    )


@pytest.fixture
def in_blocks(monkeypatch):
    monkeypatch.setattr(classifiers, "_MIN_DRAWS_FOR_BLOCKS", 1)
    monkeypatch.setattr(classifiers, "_MIN_TASK_ROWS", ROWS // 3)
    with calls_of(RandomForestClassifier, "_fit") as mllib_fit_calls:
        yield
    assert not mllib_fit_calls


def predict_probabilities(classifier, points) -> list[float]:
    return [
        row.probability
        for row in FraudModel(ENCODER, classifier).score(points).collect()
    ]


def test_tree_matches_mllib_on_same_bootstrap_sample(spark, points, examples):
    estimator = RandomForestClassifier(
        numTrees=1, maxDepth=4, maxBins=64, seed=7, weightCol="weight"
    )
    model = forest.fit_block_forest(examples, estimator)
    bootstrap_counts = forest._POISSON_LOOKUP[
        np.random.default_rng([7, 2, 0, 0]).integers(2**16, size=ROWS, dtype=np.uint16)
    ]
    counts_df = create_local_df(
        spark, enumerate(bootstrap_counts.tolist()), "row_id int, draws int"
    )
    bootstrap_df = examples.join(counts_df, "row_id").withColumn(
        "weight", F.col("weight") * F.col("draws")
    )
    mllib_model = estimator.setBootstrap(False).fit(bootstrap_df.where("draws > 0"))
    in_bag_df = points.where(
        F.col("row_id").isin(np.flatnonzero(bootstrap_counts).tolist())
    )
    assert model.totalNumNodes == mllib_model.totalNumNodes > 7
    assert model.featureImportances.toArray() == pytest.approx(
        mllib_model.featureImportances.toArray()
    )
    assert predict_probabilities(model, in_bag_df) == pytest.approx(
        predict_probabilities(mllib_model, in_bag_df)
    )


def test_each_tree_bootstraps_independently_across_all_blocks_and_partitions(
    spark, tmp_path
):
    df = spark.range(200_000).selectExpr(
        "id", "id AS x", "sin(id) AS y", "int(id % 4 = 0) AS label"
    )
    with calls_of(RandomForestClassifier, "_fit") as mllib_fit_calls:
        model = classifiers.train_forest(
            classifiers.to_examples(df, ENCODER, "id"), depth=1
        )
    model.save(f"{tmp_path}/forest")
    roots_df = (
        spark.read.parquet(f"{tmp_path}/forest/data")
        .where("nodeData.id = 0")
        .select("nodeData.impurityStats")
    )
    class_counts = np.array([weights for (weights,) in roots_df.collect()])
    assert not mllib_fit_calls and len(np.unique(class_counts, axis=0)) == 100
    assert class_counts == pytest.approx(np.tile([150_000, 50_000], (100, 1)), rel=0.02)


def test_deep_forest_is_independent_of_partitioning_and_batch_size(
    spark, points, examples, in_blocks
):
    model = classifiers.train_forest(examples, trees=3, depth=12)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "77"}):
        repartitioned_model = classifiers.train_forest(
            examples.repartition(5), trees=3, depth=12
        )
    scores = predict_probabilities(model, points)
    assert (
        scores == predict_probabilities(repartitioned_model, points)
        and max(tree.depth for tree in model.trees) == model.getMaxDepth() == 12
    )


def test_forest_holdout_error_is_close_to_mllib(points, examples):
    estimator = RandomForestClassifier(
        numTrees=40, maxDepth=10, maxBins=64, seed=7, weightCol="weight"
    )
    train_df = examples.where("row_id % 2 = 0")
    holdout_df = points.where("row_id % 2 = 1")
    labels = holdout_df.toPandas().label.to_numpy()
    models = (forest.fit_block_forest(train_df, estimator), estimator.fit(train_df))
    mse, mllib_mse = (
        np.mean((predict_probabilities(model, holdout_df) - labels) ** 2)
        for model in models
    )
    assert mse == pytest.approx(mllib_mse, rel=0.05)


def test_histogram_skips_leaf_rows_and_preserves_bootstrap_counts():
    rng = np.random.default_rng(0)
    params = forest._ForestParams(width=4, bins=8, seed=7)
    bins = rng.integers(8, size=(ROWS + 1, 4), dtype=np.uint8)
    labels = rng.integers(2, size=ROWS + 1, dtype="u1")
    columns = {"bins": bins, "labels": labels, "weights": rng.random(ROWS + 1)}
    block_slices = (slice(800), slice(800, None))
    blocks = [
        {"part": 3}
        | {name: column[block_slice].tobytes() for name, column in columns.items()}
        for block_slice in block_slices
    ]
    root = TreeLevel(
        np.array([2]),
        np.array([5]),
        np.ones(1),
        np.ones((1, 2, 2)),
        np.array([[LEAF, 0]]),
    )
    with calls_of(forest, "_cells") as lookup_calls:
        histogram = forest._tree_histogram(params, 0, [root], blocks)

    bootstrap_counts = forest._POISSON_LOOKUP[
        np.random.default_rng([7, 2, 0, 3]).integers(
            2**16, size=ROWS + 1, dtype=np.uint16
        )
    ]
    active_mask = (bins[:, 2] > 5) & (bootstrap_counts > 0)
    expected = np.zeros((2, 8, 2))
    for feature_histogram, feature in zip(
        expected, params.candidates(0, 1, 1)[0], strict=True
    ):
        np.add.at(
            feature_histogram,
            (bins[active_mask, feature], labels[active_mask]),
            (columns["weights"] * bootstrap_counts)[active_mask],
        )
    assert histogram.tolist() == [expected.tolist()]
    assert (
        sum(len(offsets) for _, offsets, *_ in lookup_calls)
        == np.count_nonzero(bootstrap_counts) + 2 * active_mask.sum()
    )


def test_single_class_input_produces_root_only_trees(points, examples, in_blocks):
    model = classifiers.train_forest(examples.where("label = 0"), trees=2, seed=-1)
    assert model.totalNumNodes == 2 and set(predict_probabilities(model, points)) == {0}


def test_rejects_non_binary_labels(examples, in_blocks):
    with pytest.raises(ValueError, match="label of 0 or 1"):
        classifiers.train_forest(
            examples.withColumn("label", F.col("label") * 2), trees=2
        )
