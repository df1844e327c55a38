"""Train a random forest on a large table, with one Spark job per level across all trees.

The algorithm is MLlib's: every tree takes a Poisson bootstrap of all rows, and a node splits at the quantile bin
with the best Gini gain among a random subset of features. MLlib traverses the trees one row at a time and caches
each row's bootstrap counts. Here a row is cached as one byte per feature, the counts are regenerated from the seed,
and tasks aggregate blocks of rows into histograms. These are shuffled by tree and node; only the best splits are
collected.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.ml.forest_model import (
    LEAF,
    TreeLevel,
    to_mllib_forest,
    gini,
    take_unchecked,
)

# The histogram for one tree level must fit in a task's memory. These limits keep it within 100 MB.
MAX_DEPTH = 13
MAX_FEATURES = 128

# As in MLlib, only the bin edges are computed from a sample, which has about this many rows.
_BIN_EDGE_SAMPLE_ROWS = 10_000
# Small enough for a block to stay in the CPU cache during tree traversal.
_BLOCK_ROWS = 16_384
_NODES_PER_GROUP = 64
# Inverse CDF lookup table that maps a uniform 16-bit integer to a Poisson count with mean 1.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(n) for n in range(12)]),
    np.arange(2**16) + 0.5,
)

_BLOCK_SCHEMA = "part int, bins binary, labels binary, weights binary"
_HISTOGRAM_SCHEMA = "tree bigint, first_node bigint, nodes bigint, part bigint, cells binary, weights binary"
_SPLIT_SCHEMA = "tree bigint, node bigint, choice bigint, last_bin bigint, gain double, sides array<double>"


@dataclass(frozen=True)
class _ForestParams:
    width: int
    bins: int
    seed: int

    @property
    def choices(self) -> int:
        return math.ceil(math.sqrt(self.width))

    def candidates(self, tree: int, depth: int, nodes: int) -> np.ndarray:
        """Sample the candidate split features for each node of a level."""
        random_keys = np.random.default_rng([self.seed, 1, tree, depth]).random(
            (nodes, self.width)
        )
        return random_keys.argsort(axis=1)[:, : self.choices]


def fit_block_forest(
    partitioned_df: DataFrame, estimator: RandomForestClassifier
) -> RandomForestClassificationModel:
    """Fit a forest using the estimator's tree count, depth, bins and seed.

    The result is deterministic for the same rows, partitioning and row order.
    """
    partitioned_df.persist(StorageLevel.DISK_ONLY)
    try:
        bin_edges = _compute_bin_edges(
            partitioned_df, estimator.getMaxBins(), estimator.getSeed()
        )
        blocks_df = (
            _points(partitioned_df)
            .mapInArrow(partial(_binned_blocks, bin_edges), _BLOCK_SCHEMA)
            .persist()
        )
        try:
            settings = _ForestParams(
                len(bin_edges), estimator.getMaxBins(), estimator.getSeed() % 2**64
            )
            trees = _grow_trees(
                blocks_df, settings, estimator.getNumTrees(), estimator.getMaxDepth()
            )
        finally:
            blocks_df.unpersist()
    finally:
        partitioned_df.unpersist()
    return to_mllib_forest(partitioned_df.sparkSession, trees, bin_edges, estimator)


def _points(examples: DataFrame) -> DataFrame:
    numeric_cols = [F.col(name).cast("double") for name in ("label", "weight")]
    return examples.select(
        F.spark_partition_id().alias("part"),
        vector_to_array("features").alias("point"),
        *numeric_cols,
    )


def _batch_to_numpy(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    feature_matrix = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
    labels, weights = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("label", "weight")
    )
    if not (
        np.isfinite(feature_matrix).all()
        and (np.isin(labels, (0, 1)) & np.isfinite(weights) & (weights >= 0)).all()
    ):
        raise ValueError(
            "Examples need finite features, a label of 0 or 1 and a finite weight of 0 or more"
        )
    # Copy the weights, since a view would keep the whole batch in memory.
    return feature_matrix, labels.astype(np.uint8), weights.copy()


def _compute_bin_edges(examples: DataFrame, bins: int, seed: int) -> list[np.ndarray]:
    """Return each feature's bin edges: midpoints between values that give bins of roughly equal weight."""
    sample_df = examples.sample(
        fraction=min(1.0, _BIN_EDGE_SAMPLE_ROWS / examples.count()), seed=seed
    )
    feature_matrix, _, weights = _batch_to_numpy(
        _points(sample_df).toArrow().combine_chunks().to_batches()[0]
    )
    bin_edges = []
    for feature in feature_matrix.T:
        values, value_indices = np.unique(feature, return_inverse=True)
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(values) > bins:
            cum_weights = np.bincount(value_indices, weights).cumsum()
            midpoints = midpoints[
                np.unique(
                    np.searchsorted(
                        cum_weights[:-2], cum_weights[-1] * np.arange(1, bins) / bins
                    )
                )
            ]
        bin_edges.append(midpoints)
    return bin_edges


def _binned_blocks(
    borders: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin a partition's rows and pack them into blocks that are independent of the Arrow batch size."""
    binned = []
    for batch in filter(len, batches):
        partition_id, (feature_matrix, labels, weights) = batch["part"][
            :1
        ], _batch_to_numpy(batch)
        bins = np.column_stack(
            [*map(np.searchsorted, borders, feature_matrix.T)]
        ).astype(np.uint8)
        binned.append((bins, labels, weights))
    columns = [np.concatenate(chunks) for chunks in zip(*binned)]
    for start in range(0, len(columns[0]) if columns else 0, _BLOCK_ROWS):
        packed = [
            pa.array([column[start : start + _BLOCK_ROWS].tobytes()])
            for column in columns
        ]
        yield pa.record_batch(
            [partition_id, *packed], ["part", "bins", "labels", "weights"]
        )


def _grow_trees(
    blocks_df: DataFrame, settings: _ForestParams, num_trees: int, max_depth: int
) -> list[list[TreeLevel]]:
    trees: list[list[TreeLevel]] = [[] for _ in range(num_trees)]
    for depth in range(max_depth):
        growing = {
            tree: levels
            for tree, levels in enumerate(trees)
            if _count_open_nodes(levels)
        }
        if not growing:
            break
        broadcast_trees = blocks_df.sparkSession.sparkContext.broadcast(growing)
        try:
            histograms = blocks_df.mapInArrow(
                partial(_partition_histograms, settings, broadcast_trees),
                _HISTOGRAM_SCHEMA,
            ).groupBy("tree", "first_node")
            splits = (
                histograms.applyInArrow(
                    lambda group: _find_best_splits(settings, group), _SPLIT_SCHEMA
                )
                .toArrow()
                .to_pandas()
            )
        finally:
            broadcast_trees.destroy()
        for tree, tree_splits in splits.sort_values("node").groupby("tree"):
            features = settings.candidates(tree, depth, len(tree_splits))[
                tree_splits.node, tree_splits.choice
            ]
            gains = tree_splits.gain.to_numpy()
            child_weights = np.stack(tree_splits.sides).reshape(-1, 2, 2)
            is_open = (
                (gains > 0)[:, np.newaxis]
                & (child_weights > 0).all(axis=2)
                & (depth + 1 < max_depth)
            )
            children = np.where(is_open, is_open.cumsum().reshape(-1, 2) - 1, LEAF)
            trees[tree].append(
                TreeLevel(
                    features,
                    tree_splits.last_bin.to_numpy(),
                    gains,
                    child_weights,
                    children,
                )
            )
    return trees


def _count_open_nodes(levels: Sequence[TreeLevel]) -> int:
    return int((levels[-1].children != LEAF).sum()) if levels else 1


def _partition_histograms(
    settings: _ForestParams, growing: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero cells of :func:`_tree_histogram`, with one row per tree and node group."""
    blocks = [block for batch in batches for block in batch.to_pylist()]
    if not blocks:
        return
    for tree, levels in growing.value.items():
        histogram = _tree_histogram(settings, tree, levels, blocks)
        groups = []
        for first_node in range(0, len(histogram), _NODES_PER_GROUP):
            group = np.ascontiguousarray(
                histogram[first_node : first_node + _NODES_PER_GROUP]
            )
            cells = np.flatnonzero(group > 0)
            sparse_fields = {
                "cells": cells.astype(np.int32).tobytes(),
                "weights": group.take(cells).tobytes(),
            }
            groups.append(
                {
                    "tree": tree,
                    "first_node": first_node,
                    "nodes": len(group),
                    "part": blocks[0]["part"],
                }
                | sparse_fields
            )
        yield pa.RecordBatch.from_pylist(groups)


def _tree_histogram(
    settings: _ForestParams,
    tree: int,
    levels: Sequence[TreeLevel],
    blocks: Sequence[dict],
) -> np.ndarray:
    """Sum a tree's bootstrapped row weights in one partition by open node, candidate feature, bin and class.

    Rows that have reached a leaf are routed to a sentinel node at the end of each level and are excluded.
    """
    num_nodes = _count_open_nodes(levels)
    routing_tables = [_step(level, settings.bins) for level in levels]
    candidates = np.ascontiguousarray(
        settings.candidates(tree, len(levels), num_nodes).T
    )
    histogram = np.zeros((settings.choices, num_nodes * 2 * settings.bins))
    rng = np.random.PCG64([settings.seed, 2, tree, blocks[0]["part"]])
    poisson_lookup = _POISSON_LOOKUP.astype(np.uint8)
    for block in blocks:
        bins, labels = (
            np.frombuffer(block[name], np.uint8) for name in ("bins", "labels")
        )
        bootstrap_counts = take_unchecked(
            poisson_lookup, _random_uint16(rng, len(labels))
        )
        sampled = np.flatnonzero(bootstrap_counts > 0)
        row_offsets = sampled * settings.width
        node = np.zeros_like(sampled)
        for features, next_nodes in routing_tables:
            node = take_unchecked(
                next_nodes,
                _cells(bins, row_offsets, features, node, node * settings.bins),
            )
        if not (is_open := node < num_nodes).all():
            active = np.flatnonzero(is_open)
            sampled = take_unchecked(sampled, active)
            row_offsets = take_unchecked(row_offsets, active)
            node = take_unchecked(node, active)
        weights = take_unchecked(
            np.frombuffer(block["weights"]), sampled
        ) * take_unchecked(bootstrap_counts, sampled)
        base_offsets = (2 * node + take_unchecked(labels, sampled)) * settings.bins
        for features, candidate_histogram in zip(candidates, histogram, strict=True):
            np.add.at(
                candidate_histogram,
                _cells(bins, row_offsets, features, node, base_offsets),
                weights,
            )
    return histogram.reshape(settings.choices, num_nodes, 2, settings.bins).transpose(
        1, 0, 3, 2
    )


def _random_uint16(rng: np.random.PCG64, count: int) -> np.ndarray:
    """Generate random uint16 values, four from each 64-bit word of the generator."""
    return (
        rng.random_raw(math.ceil(count / 4))
        .astype("<u8", copy=False)
        .view("<u2")[:count]
    )


def _cells(
    bins: np.ndarray,
    row_offsets: np.ndarray,
    features: np.ndarray,
    node: np.ndarray,
    base_offsets: np.ndarray,
) -> np.ndarray:
    """Return each row's flat cell index: its base offset plus its bin for the feature used by its node."""
    indices = take_unchecked(features, node)
    indices += row_offsets
    return np.add(base_offsets, take_unchecked(bins, indices), out=indices)


def _step(level: TreeLevel, bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a level's routing table: each node's split feature and the next-level node for each of its bins."""
    children = np.vstack([level.children, [LEAF, LEAF]])
    left, right = np.hsplit(
        np.where(children == LEAF, _count_open_nodes([level]), children), 2
    )
    next_nodes = np.where(
        np.arange(bins) <= np.append(level.last_bins, 0)[:, np.newaxis], left, right
    )
    return np.append(level.features, 0), next_nodes.ravel()


def _find_best_splits(settings: _ForestParams, group: pa.Table) -> pa.Table:
    """Merge a node group's partition histograms in a deterministic order and select each node's best split."""
    partitions = group.sort_by("part").to_pylist()
    tree, first_node, num_nodes = (
        partitions[0][name] for name in ("tree", "first_node", "nodes")
    )
    histogram = np.zeros((num_nodes, settings.choices, settings.bins, 2))
    for partition in partitions:
        np.add.at(
            histogram.ravel(),
            np.frombuffer(partition["cells"], np.int32),
            np.frombuffer(partition["weights"]),
        )
    left = np.moveaxis(histogram, 3, 0).cumsum(axis=3)
    total = left[..., -1:]
    right = total - left
    with np.errstate(invalid="ignore"):
        gains = gini(*total) - (
            sum(left) * gini(*left) + sum(right) * gini(*right)
        ) / sum(total)
    # The gain is undefined when either child is empty.
    gains = np.nan_to_num(gains, nan=-1.0).reshape(num_nodes, -1)
    node, (candidate, last_bin) = np.arange(num_nodes), np.divmod(
        gains.argmax(axis=1), settings.bins
    )
    child_weights = np.vstack(
        [child[:, node, candidate, last_bin] for child in (left, right)]
    ).T.tolist()
    split = {
        "choice": candidate,
        "last_bin": last_bin,
        "gain": gains.max(axis=1),
        "sides": child_weights,
    }
    return pa.table({"tree": [tree] * num_nodes, "node": first_node + node} | split)
