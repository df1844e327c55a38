"""A support vector classifier with a Gaussian (RBF) kernel that scales to any number of rows.

An exact solver needs all pairs of training rows. Random Fourier features (Rahimi and Recht, "Random
features for large-scale kernel machines", 2007) map each row independently into a space where dot products
approximate the kernel, and a linear classifier is fitted in that space.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LinearSVCModel, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.ml.classifiers import mllib_penalty
from payrisk.ml.sampling import SEED
from payrisk.sources.scratch import materialize

TOLERANCE = 1e-4
MAX_ITERATIONS = 10_000
_MIN_SLOPE = 1e-3
_MAPPED_TASK_BYTES = 128 * 1024**2

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features for the kernel ``exp(-gamma * squared distance)``, deterministic for a given seed."""

    gamma: float
    inputs: int
    directions: int
    seed: int

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replace ``features`` with the cosine and sine of each random projection."""
        # RandomState is stable across NumPy releases, which saved models rely on.
        rng = np.random.RandomState(self.seed)
        frequencies = rng.normal(
            0, np.sqrt(2 * self.gamma), (self.inputs, self.directions)
        )

        @F.arrow_udf("array<double>")
        def to_fourier_features(vectors: pa.Array) -> pa.Array:
            points = vectors.flatten().to_numpy().reshape(len(vectors), self.inputs)
            angles = np.einsum("ri,id->rd", points, frequencies)
            mapped = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
                self.directions
            )
            offsets = np.arange(len(points) + 1, dtype=np.int32) * mapped.shape[1]
            return pa.ListArray.from_arrays(offsets, mapped.ravel())

        return rows.withColumn(
            "features",
            array_to_vector(to_fourier_features(vector_to_array("features"))),
        )


@dataclass(frozen=True)
class KernelSvm:
    """A linear classifier over Fourier features. Its margin times ``slope`` gives the log-odds of fraud."""

    feature_map: FourierMap
    linear: LinearSVCModel
    slope: float

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``rawPrediction``, ``probability`` and ``prediction``, as MLlib's classifiers do."""
        fraud_prob = 1 / (1 + F.exp(-self.slope * vector_to_array("rawPrediction")[1]))
        scored_df = self.linear.transform(self.feature_map.transform(rows))
        return scored_df.withColumn(
            "probability", array_to_vector(F.array(1 - fraud_prob, fraud_prob))
        )


def train_svm(
    train_df: DataFrame,
    c: float = 1.0,
    directions: int = 128,
    seed: int = SEED,
    tolerance: float = TOLERANCE,
    max_iter: int = MAX_ITERATIONS,
) -> KernelSvm:
    """Fit on all training rows until the objective changes by less than ``tolerance``, then calibrate the margins.

    Gamma is ``1 / (feature count * variance of all values)``. Calibration uses a weighted logistic regression
    with no intercept, so the probability exceeds 0.5 when the margin is positive.
    """
    values_df = train_df.select(
        F.posexplode(vector_to_array("features")).alias("place", "value")
    )
    num_features, variance, num_rows = values_df.agg(
        F.max("place") + 1, F.var_pop("value"), F.count_if(F.col("place") == 0)
    ).first()
    feature_map = FourierMap(
        1 / (num_features * variance) if variance else 1.0,
        num_features,
        directions,
        seed,
    )
    params = {
        "regParam": mllib_penalty(train_df, c),
        "standardization": False,
        "weightCol": "weight",
    }
    mapped_df = feature_map.transform(
        _repartition_for_feature_map(train_df, num_rows, directions)
    )
    linear = LinearSVC(tol=tolerance, maxIter=max_iter, **params).fit(mapped_df)
    if linear.summary().totalIterations >= max_iter:
        _log.warning(
            "The support vector fit has not converged in %d iterations", max_iter
        )

    margin = array_to_vector(F.slice(vector_to_array("rawPrediction"), 2, 1))
    calibrator = LogisticRegression(fitIntercept=False, family="binomial", **params)
    # Fitting scans the input twice, so materialize the margins to avoid recomputing the feature map on each pass.
    fitted = calibrator.fit(
        materialize(
            linear.transform(mapped_df).select(
                margin.alias("features"), "label", "weight"
            )
        )
    )
    return KernelSvm(
        feature_map, linear, max(float(fitted.coefficients[0]), _MIN_SLOPE)
    )


def _repartition_for_feature_map(
    train_df: DataFrame, rows: int, directions: int
) -> DataFrame:
    """Repartition while rows are still narrow, based on their size after mapping (two doubles per direction)."""
    num_tasks = math.ceil(rows * directions * 16 / _MAPPED_TASK_BYTES)
    if num_tasks <= 1:
        return train_df
    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    return train_df.repartition(num_cores * math.ceil(num_tasks / num_cores))
