"""Score batches of rows with a saved random forest, producing the same probabilities as MLlib.

MLlib passes one row at a time through all trees, whose nodes are far too large for the CPU cache. Scoring a batch
one tree at a time needs only that tree's nodes in the cache. The rows also fit once each value has been replaced by
its rank among the forest's thresholds for that feature.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from payrisk.ml.forest_model import LEAF, take_unchecked


@dataclass(frozen=True)
class _Tree:
    """A tree as arrays indexed by node. ``onward`` holds (right, left) child pairs; a leaf points to itself."""

    features: np.ndarray
    thresholds: np.ndarray
    onward: np.ndarray
    shares: np.ndarray
    depth: int

    @classmethod
    def of(cls, nodes: pd.DataFrame) -> "_Tree":
        children = nodes[["rightChild", "leftChild"]].to_numpy(np.intp)
        weights = np.stack(nodes.impurityStats)
        level, depth = children[0], 0
        while (level != LEAF).any():
            level = children[level[level != LEAF]]
            depth = depth + 1
        next_nodes = np.where(
            children == LEAF, np.arange(len(nodes))[:, np.newaxis], children
        ).ravel()
        totals = weights.sum(axis=1, keepdims=True)
        probabilities = weights / np.where(totals == 0, 1, totals)
        return cls(
            nodes.featureIndex.to_numpy(np.intp).clip(0),
            nodes.threshold.to_numpy(),
            next_nodes,
            probabilities,
            depth,
        )

    def votes(self, values: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        """Return each row's leaf class probabilities. ``row_offsets`` gives the start of each row in ``values``."""
        node = np.zeros_like(row_offsets)
        for _ in range(self.depth):
            indices = take_unchecked(self.features, node)
            indices += row_offsets
            goes_left = take_unchecked(values, indices) <= take_unchecked(
                self.thresholds, node
            )
            node += node
            node += goes_left
            node = take_unchecked(self.onward, node)
        return take_unchecked(self.shares, node)


@dataclass(frozen=True)
class _Forest:
    """Each feature's thresholds in ascending order, and trees that store thresholds as ranks in those arrays."""

    borders: list[np.ndarray]
    trees: list[_Tree]

    @classmethod
    def of(cls, nodes: pd.DataFrame) -> "_Forest":
        bin_edges = []
        ranks = np.zeros(len(nodes), np.intp)
        for feature in range(max(0, nodes.featureIndex.max()) + 1):
            uses_feature = (
                (nodes.featureIndex == feature) & (nodes.leftChild != LEAF)
            ).to_numpy()
            thresholds, ranks[uses_feature] = np.unique(
                nodes.threshold[uses_feature], return_inverse=True
            )
            bin_edges.append(thresholds)
        ranked_nodes = nodes.assign(threshold=ranks.astype(_rank_type(bin_edges)))
        return cls(
            bin_edges,
            [
                _Tree.of(tree)
                for _, tree in ranked_nodes.sort_values("id").groupby("treeID")
            ],
        )

    def fraud_shares(self, values: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        """Return each row's fraud probability. ``row_offsets`` gives the start of each row in ``values``."""
        ranks = np.empty(
            (len(row_offsets), len(self.borders)), _rank_type(self.borders)
        )
        for feature, thresholds in enumerate(self.borders):
            ranks[:, feature] = thresholds.searchsorted(
                values.take(row_offsets + feature)
            )
        rank_offsets = np.arange(len(row_offsets)) * len(self.borders)
        votes = sum(tree.votes(ranks.ravel(), rank_offsets) for tree in self.trees)
        return votes[:, 1] / votes.sum(axis=1)


def _rank_type(bin_edges: list[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, bin_edges)))


def read_trees(spark: SparkSession, path: str) -> Broadcast | None:
    """Load and broadcast the MLlib forest at ``path``. Return None if it has categorical splits or is not binary."""
    model_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    nodes = model_df.select(
        "*", "split.*", F.get("split.leftCategoriesOrThreshold", 0).alias("threshold")
    )
    nodes = nodes.drop("split", "leftCategoriesOrThreshold").toArrow().to_pandas()
    if (nodes.numCategories >= 0).any() or len(nodes.impurityStats[0]) != 2:
        return None
    return spark.sparkContext.broadcast(_Forest.of(nodes))


def fraud_probability(broadcast_forest: Broadcast) -> Column:
    """Return a column with the forest's fraud probability for each row's ``features``."""

    def score_batch(vectors: pa.Array) -> pa.Array:
        offsets = vectors.offsets.to_numpy().astype(np.intp)
        values = vectors.values.to_numpy()
        return pa.array(broadcast_forest.value.fraud_shares(values, offsets[:-1]))

    return F.arrow_udf(score_batch, "double")(vector_to_array("features"))
