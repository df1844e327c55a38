"""Convert trained trees to a standard MLlib random forest model that can be saved, loaded and applied as usual."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from payrisk.session import run_concurrently
from payrisk.sources.scratch import create_scratch_dir
from payrisk.sources.tables import create_local_df

LEAF = -1

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""
_NO_SPLIT = {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}
# Scores and feature importances depend only on weights, so a node's row count is left unknown.
_LEAF_FIELDS = {
    "rawCount": -1,
    "gain": -1.0,
    "leftChild": LEAF,
    "rightChild": LEAF,
    "split": _NO_SPLIT,
}


@dataclass(frozen=True)
class TreeLevel:
    """The best split of each node at one depth of a tree. A node without a positive gain remains a leaf.

    A row goes left if its bin is at most the node's entry in ``last_bins``. ``sides`` holds the total weight by
    node, child and class, and ``children`` holds each child's index in the next level, or ``LEAF``.
    """

    features: np.ndarray
    last_bins: np.ndarray
    gains: np.ndarray
    sides: np.ndarray
    children: np.ndarray


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the rows at indices known to be in bounds. NumPy is about twice as fast without the bounds check."""
    return values.take(indices, axis=0, mode="wrap")


def gini(
    legit_weight: np.ndarray | float, fraud_weight: np.ndarray | float
) -> np.ndarray | float:
    """Compute the Gini impurity from the total weight of each class."""
    return 2 * legit_weight * fraud_weight / (legit_weight + fraud_weight) ** 2


def to_mllib_forest(
    spark: SparkSession,
    trees: Sequence[Sequence[TreeLevel]],
    bin_edges: Sequence[np.ndarray],
    estimator: RandomForestClassifier,
) -> RandomForestClassificationModel:
    """Write the trees as a saved model and load it, since MLlib has no other way to import trained trees."""

    def build_metadata(model_type: str, uid: str, params: dict, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
            "uid": uid,
            "timestamp": 0,
        }
        return json.dumps(
            header
            | {"sparkVersion": spark.version, "paramMap": params, "defaultParamMap": {}}
            | extra
        )

    params = {
        param.name: estimator.getOrDefault(param)
        for param in estimator.params
        if estimator.isSet(param)
    }
    sizes = {"numFeatures": len(bin_edges), "numClasses": 2, "numTrees": len(trees)}
    forest_metadata = [
        (
            build_metadata(
                "RandomForest", estimator.uid, params | {"impurity": "gini"}, **sizes
            ),
        )
    ]
    tree_metadata = [
        (tree, build_metadata("DecisionTree", f"{estimator.uid}_{tree}", {}), 1.0)
        for tree in range(len(trees))
    ]
    nodes = [
        (tree, node)
        for tree, levels in enumerate(trees)
        for node in _build_node_records(levels, bin_edges)
    ]
    model_dir = create_scratch_dir(spark)
    write_tasks = [
        partial(
            create_local_df(spark, forest_metadata, "value string")
            .coalesce(1)
            .write.text,
            f"{model_dir}/metadata",
        ),
        partial(
            create_local_df(spark, tree_metadata, _TREE_SCHEMA)
            .coalesce(1)
            .write.parquet,
            f"{model_dir}/treesMetadata",
        ),
        partial(
            create_local_df(spark, nodes, _NODE_SCHEMA).write.parquet,
            f"{model_dir}/data",
        ),
    ]
    run_concurrently(spark, write_tasks)
    return RandomForestClassificationModel.read().session(spark).load(model_dir)


def _build_node_records(
    levels: Sequence[TreeLevel], bin_edges: Sequence[np.ndarray]
) -> list[dict]:
    """Return a tree's nodes in preorder. As in MLlib, sibling leaves that predict the same class are pruned."""
    nodes = []

    def add_subtree(
        depth: int, index: int, legit_weight: float, fraud_weight: float
    ) -> dict:
        impurity_fields = {
            "impurity": (
                gini(legit_weight, fraud_weight) if legit_weight + fraud_weight else 0.0
            ),
            "impurityStats": [legit_weight, fraud_weight],
        }
        node = (
            {"id": len(nodes), "prediction": float(fraud_weight > legit_weight)}
            | impurity_fields
            | _LEAF_FIELDS
        )
        nodes.append(node)
        if index == LEAF or levels[depth].gains[index] <= 0:
            return node
        level = levels[depth]
        children = zip(
            level.children[index].tolist(), level.sides[index].tolist(), strict=True
        )
        left, right = (
            add_subtree(depth + 1, child, *weights) for child, weights in children
        )
        if (
            left["leftChild"] == right["leftChild"] == LEAF
            and left["prediction"] == right["prediction"]
        ):
            del nodes[-2:]
            return node
        feature = int(level.features[index])
        split = {
            "featureIndex": feature,
            "leftCategoriesOrThreshold": [bin_edges[feature][level.last_bins[index]]],
        }
        node.update(
            gain=level.gains[index],
            leftChild=left["id"],
            rightChild=right["id"],
            split=_NO_SPLIT | split,
        )
        return node

    add_subtree(0, 0, *levels[0].sides[0].sum(axis=0).tolist())
    return nodes
