"""Pearson correlations of many columns, using pairwise complete observations.

With SQL aggregates, fifteen columns need over a thousand aggregation buffers, which disables code generation.
Each task therefore reduces its rows to one set of moments per pair with NumPy, and Spark merges the moments.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.sources.tables import create_local_df

_MOMENTS_SCHEMA = "a string, b string, n bigint, mean_a double, mean_b double, aa double, bb double, ab double"


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``pair_rows`` and ``r`` for every ordered feature pair; ``r`` is null if either feature is constant."""
    numeric_df = df.select(*[F.col(name).cast("double") for name in features])
    partition_moments = numeric_df.mapInArrow(
        partial(_compute_partition_moments, features=list(features)), _MOMENTS_SCHEMA
    )

    # Subtract the minimum partition mean so that the variance of a constant feature is exactly 0.
    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")
    shifts = {
        f"shift_{side}": F.col(f"mean_{side}") - F.min(f"mean_{side}").over(pair_window)
        for side in "ab"
    }

    def merge_comoments(x: str, y: str) -> Column:
        dx, dy = F.col(f"shift_{x}"), F.col(f"shift_{y}")
        return (
            F.sum(x + y) + F.sum(n * dx * dy) - F.sum(n * dx) * F.sum(n * dy) / F.sum(n)
        )

    r = F.try_divide(
        merge_comoments("a", "b"),
        F.sqrt(merge_comoments("a", "a")) * F.sqrt(merge_comoments("b", "b")),
    )
    correlations = (
        partition_moments.withColumns(shifts)
        .groupBy("a", "b")
        .agg(
            F.sum(n).alias("pair_rows"),
            F.when(F.abs(r) > 1, F.signum(r)).otherwise(r).alias("r"),
        )
    )
    cells = [
        (x, y, *sorted((x, y), key=features.index)) for x in features for y in features
    ]
    matrix = create_local_df(
        df.sparkSession, cells, "feature_a string, feature_b string, a string, b string"
    )
    return (
        matrix.join(correlations, ["a", "b"], "left")
        .fillna(0, ["pair_rows"])
        .drop("a", "b")
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], features: list[str]
) -> Iterator[pa.RecordBatch]:
    # Shift each pair by its first values to avoid catastrophic cancellation on large values with low variance.
    offsets, sums = {}, {}
    for batch in batches:
        values = {name: batch[name].to_numpy(zero_copy_only=False) for name in features}
        finite_masks = {name: np.isfinite(column) for name, column in values.items()}
        for a, b in combinations_with_replacement(features, 2):
            both_finite = finite_masks[a] & finite_masks[b]
            x, y = values[a][both_finite], values[b][both_finite]
            if len(x):
                offset_x, offset_y = offsets.setdefault((a, b), (x[0], y[0]))
                x, y = x - offset_x, y - offset_y
                batch_sums = np.array(
                    [
                        len(x),
                        x.sum(),
                        y.sum(),
                        (x * x).sum(),
                        (y * y).sum(),
                        (x * y).sum(),
                    ]
                )
                sums[a, b] = sums.get((a, b), 0) + batch_sums
    moments = [
        {
            "a": a,
            "b": b,
            "n": int(n),
            "mean_a": offsets[a, b][0] + x / n,
            "mean_b": offsets[a, b][1] + y / n,
            "aa": xx - x * x / n,
            "bb": yy - y * y / n,
            "ab": xy - x * y / n,
        }
        for (a, b), (n, x, y, xx, yy, xy) in sums.items()
    ]
    if moments:
        yield pa.RecordBatch.from_pylist(moments)
