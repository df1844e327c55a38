"""Train fraud classifiers on the full training set and return them as MLlib models.

Each trainer takes *examples*: rows with a ``features`` vector, a ``label`` of 0 or 1 and a ``weight``. The
parameter ``c`` is the inverse L2 regularisation strength, relative to the sum of the weighted losses.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.ml import forest
from payrisk.ml.encoding import FeatureEncoder
from payrisk.ml.sampling import SEED, class_sizes
from payrisk.operators.ordering import rank_top_n
from payrisk.sources.scratch import materialize
from payrisk.sources.tables import create_local_df

# Each tree level needs a full scan that costs more than the last. Every job with a forest exposes this as ``depth``.
FOREST_DEPTH = 10
# Fraud cases lie in the tails of the feature distributions, where the default of 32 quantile bins is too coarse.
_TREE_BINS = 64
_TASKS_FOR_SMALL_TABLES = 8
_MIN_TASK_ROWS = 10_000
_MAX_SMALL_TABLE_ROWS = 1_000_000
# A forest of 100 trees stores about 600 bytes per row, and a task scans all of its rows for every level.
_MAX_TASK_ROWS = 500_000
# Partitioning for tree training must not depend on the cluster. Multiples of this divide evenly by common core counts.
_TASK_STEP = 24
# Minimum rows * trees at which clustering similar rows is worth the cost.
_MIN_DRAWS_TO_GROUP = 10_000_000
# Minimum rows * trees at which block aggregation is worth the overhead of Python workers.
_MIN_DRAWS_FOR_BLOCKS = 20_000_000


def materialize_training_table(
    rows: DataFrame, key: str, total: int | None = None
) -> DataFrame:
    """Materialize the rows for repeated fitting. Pass the row count as ``total`` if it is known."""
    return materialize(
        rows.repartition(_num_tasks(total or rows.count()), key).sortWithinPartitions(
            key
        )
    )


def validated_class_sizes(
    rows: DataFrame, label: str = "is_fraud"
) -> dict[int | None, int]:
    """Return :func:`class_sizes`, raising ``ValueError`` if either class has fewer than two rows."""
    sizes = class_sizes(rows, label)
    if min(sizes[0], sizes[1]) < 2:
        raise ValueError(
            f"Training needs two rows of each class; found {sizes[0]} legitimate, {sizes[1]} fraud"
        )
    return sizes


def to_examples(rows: DataFrame, encoder: FeatureEncoder, *keep: str) -> DataFrame:
    """Encode rows that have a ``label`` column as equally weighted training examples."""
    return encoder.encode(rows).select(
        *keep, "features", "label", F.lit(1.0).alias("weight")
    )


def apply_class_weights(
    examples: DataFrame, weights: Mapping[int, float] | None = None
) -> DataFrame:
    """Apply the given class weights, defaulting to balanced weights that give both classes the same total."""
    if weights is None:
        sizes = class_sizes(examples, "label")
        weights = {
            label: (sizes[0] + sizes[1]) / (2 * max(sizes[label], 1))
            for label in (0, 1)
        }
    return examples.withColumn(
        "weight",
        F.when(F.col("label") == 1, float(weights[1])).otherwise(float(weights[0])),
    )


def mllib_penalty(examples: DataFrame, c: float) -> float:
    """Convert ``c`` to ``regParam``, scaling by the total weight because MLlib regularises the mean loss."""
    total_weight = examples.agg(F.sum("weight")).first()[0]
    if not total_weight:
        raise ValueError("There are no training rows")
    return 1 / (c * total_weight)


def train_logistic(
    examples: DataFrame, c: float = 1.0, max_iter: int = 100
) -> LogisticRegressionModel:
    """Train a logistic regression with an intercept. The penalty applies to the features without standardisation."""
    reg_param = mllib_penalty(examples, c)
    estimator = LogisticRegression(
        regParam=reg_param, maxIter=max_iter, standardization=False, family="binomial"
    )
    return estimator.setWeightCol("weight").fit(_with_binary_label_metadata(examples))


def train_forest(
    examples: DataFrame, trees: int = 100, depth: int = FOREST_DEPTH, seed: int = SEED
) -> RandomForestClassificationModel:
    """Train a random forest that considers sqrt(feature count) candidate features at each split."""
    estimator = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="sqrt",
        maxBins=_TREE_BINS,
        seed=seed,
    )
    if _should_use_block_trainer(examples, trees, depth):
        return forest.fit_block_forest(
            _repartition_deterministically(examples), estimator.setWeightCol("weight")
        )
    return _fit_trees(estimator, _repartition_deterministically(examples, trees))


def train_boosted(
    examples: DataFrame,
    trees: int = 100,
    depth: int = 3,
    rate: float = 0.1,
    seed: int = SEED,
) -> GBTClassificationModel:
    """Train gradient-boosted trees with logistic loss."""
    estimator = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=rate, maxBins=_TREE_BINS, seed=seed
    )
    return _fit_trees(estimator, _repartition_deterministically(examples))


def feature_importance(
    model: RandomForestClassificationModel, layout_df: DataFrame, limit: int = 10
) -> DataFrame:
    """Rank the features in an encoder's layout by their share of the forest's impurity decrease."""
    nonzero = [
        (index, score)
        for index, score in enumerate(model.featureImportances.toArray().tolist())
        if score
    ]
    scores_df = layout_df.join(
        create_local_df(
            layout_df.sparkSession, nonzero, "place int, importance double"
        ),
        "place",
        "left",
    )
    ranked_df = rank_top_n(
        scores_df.fillna(0.0, ["importance"]), [F.desc("importance"), "feature"], limit
    )
    return ranked_df.select("rank", "feature", "importance")


def _num_tasks(rows: int) -> int:
    """Return the task count for a row count. Small tables get few tasks because a fit runs hundreds of short jobs."""
    if rows <= _MAX_SMALL_TABLE_ROWS:
        return max(1, min(_TASKS_FOR_SMALL_TABLES, rows // _MIN_TASK_ROWS))
    return _TASK_STEP * math.ceil(rows / (_TASK_STEP * _MAX_TASK_ROWS))


def _should_use_block_trainer(examples: DataFrame, trees: int, depth: int) -> bool:
    """Return whether to use the block trainer instead of MLlib.

    MLlib handles small tables, as well as very deep or wide forests, whose nodes it processes in batches.
    """
    if (
        not 0 < depth <= forest.MAX_DEPTH
        or examples.count() * trees < _MIN_DRAWS_FOR_BLOCKS
    ):
        return False
    return examples.select("features").first().features.size <= forest.MAX_FEATURES


def _fit_trees(
    estimator: RandomForestClassifier | GBTClassifier, partitioned_df: DataFrame
) -> RandomForestClassificationModel | GBTClassificationModel:
    """Fit the estimator, persisting the input so that MLlib does not repeat the shuffle and sort on each pass."""
    partitioned_df.persist(StorageLevel.DISK_ONLY)
    try:
        return estimator.setWeightCol("weight").fit(
            _with_binary_label_metadata(partitioned_df)
        )
    finally:
        partitioned_df.unpersist()


def _repartition_deterministically(
    examples: DataFrame, parallel_trees: int = 1
) -> DataFrame:
    """Repartition and sort by row content. Trees sample per partition, so this makes fits reproducible on any cluster.

    For a forest on a large table, rows are also Z-ordered by their features. Similar rows reach the same nodes,
    so clustering them keeps those nodes' histograms in the CPU cache, which is far too small for all nodes.
    """
    row_hash = F.xxhash64(*examples.columns)
    row_count = examples.count()
    if parallel_trees == 1 or row_count * parallel_trees < _MIN_DRAWS_TO_GROUP:
        return examples.repartition(
            _num_tasks(row_count), row_hash
        ).sortWithinPartitions(row_hash)
    keys = {
        "_cell": F.arrow_udf(_z_order, "binary")(vector_to_array("features")),
        "_content": row_hash,
    }
    return (
        examples.withColumns(keys)
        .repartition(_num_tasks(row_count), "_content")
        .sortWithinPartitions(*keys)
        .drop(*keys)
    )


def _z_order(vectors: pa.Array) -> pa.Array:
    """Compute Z-order keys: quantise each feature to a byte, most finely around zero, and interleave the bits."""
    feature_matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    quantised = (
        127.5 + 255 / np.pi * np.arctan(2 * np.arcsinh(feature_matrix))
    ).astype(np.uint8)
    bits = np.unpackbits(quantised[:, np.newaxis], axis=1).reshape(len(vectors), -1)
    return pa.array([key.tobytes() for key in np.packbits(bits, axis=1)], pa.binary())


def _with_binary_label_metadata(examples: DataFrame) -> DataFrame:
    """Mark the label as binary, which saves MLlib a scan and keeps two classes even in a fold with no fraud."""
    return examples.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
