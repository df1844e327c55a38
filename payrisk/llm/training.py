"""Size-limited training samples and score calibration for the text classifiers."""

from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.documents import null_to_empty


class Sample(NamedTuple):
    """Labelled texts, each weighted by the number of labelled documents it represents."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> Sample:
    """Collect a stratified sample of untruncated texts for ``labels`` (``doc_id``, ``label``), within both limits.

    Rows are sampled by a hash of their id, so the result does not depend on partitioning. Classes are roughly
    balanced where their sizes allow. Null ids, null labels and texts larger than a tenth of ``max_bytes`` are
    excluded. Duplicate documents count once. Unselected texts are filtered out in the scan stage.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    class_sizes = dict(valid_labels.groupBy("label").count().collect())
    if not class_sizes:
        return Sample(pa.array([], pa.string()), np.empty(0), np.empty(0))
    # Scale the hash by the class size to get each row's expected rank within its class.
    class_size = F.create_map(*map(F.lit, chain(*class_sizes.items())))[F.col("label")]
    ranked = valid_labels.withColumn(
        "turn", (F.xxhash64("doc_id") / 2.0**64 + 0.5) * class_size
    )
    selected = F.broadcast(ranked.orderBy("turn", "label").limit(max_documents))

    texts = (
        docs.select("doc_id", "text")
        .join(selected, "doc_id")
        .withColumn("text", F.make_valid_utf8(null_to_empty()))
    )
    distinct = texts.groupBy("turn", "label").agg(F.max("text").alias("text"))
    ordered = (
        distinct.filter(F.octet_length("text") <= max_bytes // 10)
        .orderBy("turn", "label")
        .limit(max_documents)
    )
    cumulative_bytes = F.sum(F.octet_length("text")).over(
        Window.orderBy("turn", "label")
    )
    table = (
        ordered.withColumn("bytes", cumulative_bytes)
        .filter(F.col("bytes") <= max_bytes)
        .toArrow()
    )

    sampled_labels = table["label"].to_numpy()
    classes, class_indices, sampled_counts = np.unique(
        sampled_labels, return_inverse=True, return_counts=True
    )
    weights = np.array([class_sizes[label] for label in classes]) / sampled_counts
    return Sample(
        table["text"].combine_chunks(), sampled_labels, weights[class_indices]
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflowing on large magnitudes."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 0.1
) -> np.ndarray:
    """Fit a logistic regression on a few features using Newton's method. The last coefficient is the intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    coefficients = np.zeros(design.shape[1])
    penalty = ridge * np.eye(design.shape[1])
    for _ in range(100):
        probs = sigmoid(design @ coefficients)
        gradient = design.T @ (weights * (probs - labels)) + penalty @ coefficients
        step = np.linalg.solve(
            (design.T * (weights * probs * (1 - probs))) @ design + penalty, gradient
        )
        coefficients -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return coefficients


def threshold_for_precision(
    scores: np.ndarray, is_correct: np.ndarray, min_precision: float
) -> float:
    """Return the lowest inclusive score threshold that achieves ``min_precision``, or infinity if none does."""
    order = np.argsort(-scores, kind="stable")
    meets_precision = np.cumsum(is_correct[order]) >= min_precision * np.arange(
        1, len(order) + 1
    )
    is_last_in_tie = np.diff(scores[order], append=-np.inf) < 0
    return float(scores[order][meets_precision & is_last_in_tie].min(initial=np.inf))
