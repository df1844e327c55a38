"""Exact k-nearest-neighbour search for imputing missing values, without a cross join against the donors.

Each query is one missing value (a gap) in a row. Distance is the mean squared difference over the features
present in both rows. A sample of the donors partitions the feature space into cells of similar size. The distance
to a query's k-th neighbour in the sample bounds the distance to its true neighbours, so it is routed only to the
cells within that search radius (the ``reach`` column), and one shuffle co-locates each cell's donors and queries.

A *pattern* is a set of features encoded as a bit string. Splits on a feature that a query is missing cannot prune
its search, so each common missingness pattern gets its own cells, built without the missing features.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from payrisk.ml.kd_tree import KdTree, prune_duplicate_points
from payrisk.operators.skew import lookup_join
from payrisk.sources.scratch import materialize
from payrisk.sources.sizes import get_shuffle_partitions, repartition_for_parallelism

# Below this many queries per pattern, searching extra cells is cheaper than shuffling another copy of the donors.
_COMMON_PATTERN_GAPS = 200
_GAPS_PER_TASK = 20_000
_DONORS_PER_TASK = 200_000
_SAMPLES_PER_CELL = 64
_SAMPLE_ONE_IN = 4
# Caps the cell map sent to every task at tens of megabytes. Past the cap, cells grow but task size stays bounded.
_MAX_MAP_VALUES = 4_000_000
_MIN_LEAF_SIZE = 24
_CELL_BITS = 32


def find_nearest_donors(
    donors: DataFrame, queries: DataFrame, key: str, features: Sequence[str], k: int
) -> DataFrame:
    """Return ``(key, target, value)`` for each query's ``k`` nearest donors, breaking ties by lowest donor key.

    Both DataFrames contain ``key`` and the features as nullable doubles. ``target`` is the index of the feature
    to impute. Only donors that have this feature and share at least one other with the query are considered.
    """
    features = list(features)
    null_pattern = F.concat(
        *[F.isnull(name).cast("int").cast("string") for name in features]
    )
    queries = queries.where(F.coalesce(*features).isNotNull())
    query_counts, donor_counts = (
        dict(df.groupBy(null_pattern).count().collect()) for df in (queries, donors)
    )
    common_patterns = [
        pattern
        for pattern, count in query_counts.items()
        if count >= _COMMON_PATTERN_GAPS
    ]
    one_hot = [
        "0" * i + "1" + "0" * (len(features) - i - 1) for i in range(len(features))
    ]
    fallback_patterns = [
        one_hot[i]
        for pattern in query_counts.keys() - common_patterns
        for i in np.flatnonzero(_pattern_to_mask(pattern))
    ]
    ignored = F.when(null_pattern.isin(common_patterns), null_pattern).otherwise(
        F.get(F.lit(one_hot), "target")
    )
    cell_map = _CellMap(
        donors,
        key,
        features,
        k,
        sorted({*common_patterns, *fallback_patterns}),
        donor_counts,
    )

    key_type = donors.schema[key].dataType.simpleString()
    donor_schema = ", ".join(
        [f"`{key}` {key_type}", *(f"`{name}` double" for name in features), "cell long"]
    )
    query_schema = f"{donor_schema}, target int, ignored string, reach double"
    query_cells_df = materialize(
        repartition_for_parallelism(queries)
        .withColumn("ignored", ignored)
        .mapInPandas(cell_map.route, query_schema)
    )
    donor_cells_df = materialize(donors.mapInPandas(cell_map.place, donor_schema))

    def count_salt_buckets(
        rows: DataFrame, rows_per_task: int, output_col: str
    ) -> DataFrame:
        return rows.groupBy("cell").agg(
            F.ceil(F.count("*") / rows_per_task).alias(output_col)
        )

    # Salt skewed cells into a grid of tasks, each pairing one bucket of queries with one bucket of donors.
    grid_df = materialize(
        count_salt_buckets(query_cells_df, _GAPS_PER_TASK, "row").join(
            count_salt_buckets(donor_cells_df, _DONORS_PER_TASK, "column"), "cell"
        )
    )

    def salt_and_group(rows: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        salted_df = lookup_join(rows, grid_df, "cell", spread_by=key).withColumn(
            salt_col, F.pmod(F.xxhash64(key), salt_col)
        )
        replicated_df = salted_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )
        return replicated_df.groupBy("cell", "row", "column")

    candidates_df = (
        salt_and_group(query_cells_df, "row", "column")
        .cogroup(salt_and_group(donor_cells_df, "column", "row"))
        .applyInPandas(
            lambda queries_pdf, donors_pdf: _search_cell(
                queries_pdf, donors_pdf, key, features, k
            ),
            f"`{key}` {key_type}, target int, distance double, donor {key_type}, value double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(key, "target").orderBy("distance", "donor")
    )
    return (
        candidates_df.withColumn("place", rank)
        .where(F.col("place") <= k)
        .select(key, "target", "value")
    )


class _CellMap:
    """A spatial partitioner with one k-d tree of sampled donors per (ignored pattern, donor missingness pattern)."""

    def __init__(
        self,
        donors: DataFrame,
        key: str,
        features: list[str],
        k: int,
        ignored_patterns: list[str],
        donor_counts: dict[str, int],
    ) -> None:
        self._key = key
        self._features = features
        self._k = k
        num_donors = sum(donor_counts.values())
        target_size = (
            max(
                get_shuffle_partitions(donors.sparkSession),
                num_donors / _DONORS_PER_TASK * 2,
            )
            * _SAMPLES_PER_CELL
        )
        sample_size = min(
            target_size,
            num_donors // _SAMPLE_ONE_IN,
            _MAX_MAP_VALUES // (len(features) + len(ignored_patterns)),
        )
        sample_df = donors.select(*features).sample(
            sample_size / max(num_donors, 1), seed=0
        )
        points = self._points(sample_df.toArrow().to_pandas())
        self._trees: list[tuple[str, str, KdTree]] = []
        for ignored in ignored_patterns:
            for missing in sorted(donor_counts):
                axes = _axes(ignored, missing)
                if (
                    _pattern_to_mask(ignored) & ~_pattern_to_mask(missing)
                ).any() and axes.size:
                    rows = prune_duplicate_points(
                        points, _rows_with_missing_pattern(points, missing), axes, k
                    )
                    self._trees.append(
                        (
                            ignored,
                            missing,
                            KdTree(points, rows, axes, _SAMPLES_PER_CELL, k),
                        )
                    )

    def place(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Assign each donor to a cell in every tree built for its missingness pattern."""
        for batch in batches:
            donors = batch.sort_values(self._key)
            points = self._points(donors)
            rows, cells = [], []
            for tree_id, (ignored, missing, tree) in enumerate(self._trees):
                rows.append(
                    prune_duplicate_points(
                        points,
                        _rows_with_missing_pattern(points, missing),
                        _axes(ignored, missing),
                        self._k,
                    )
                )
                cells.append(tree.leaf_of(points[rows[-1]]) + (tree_id << _CELL_BITS))
            if rows:
                yield donors.iloc[np.concatenate(rows)].assign(
                    cell=np.concatenate(cells)
                )

    def route(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Emit each query with its search radius (``reach``) once per cell that may hold one of its nearest donors."""
        for batch in batches:
            for (query_ignored, target), queries in batch.groupby(
                ["ignored", "target"]
            ):
                trees = {
                    tree_id: tree
                    for tree_id, (ignored, missing, tree) in enumerate(self._trees)
                    if ignored == query_ignored and missing[target] == "0"
                }
                points = self._points(queries)
                radius = np.full(len(queries), np.inf)
                for tree in trees.values():
                    tree.nearest(points, self._k, radius).tighten(radius, self._k)
                for tree_id, tree in trees.items():
                    rows, leaves = tree.leaves_within(points, radius)
                    yield queries.iloc[rows].assign(
                        cell=leaves + (tree_id << _CELL_BITS), reach=radius[rows]
                    )

    def _points(self, rows: pd.DataFrame) -> np.ndarray:
        return rows[self._features].to_numpy(dtype=float)


def _search_cell(
    queries: pd.DataFrame, donors: pd.DataFrame, key: str, features: list[str], k: int
) -> pd.DataFrame:
    """Return the ``k`` nearest donors within one cell for each query routed to it."""
    if queries.empty or donors.empty:
        return pd.DataFrame()
    donors = donors.sort_values(key)
    donor_points, query_points = (
        pdf[features].to_numpy(dtype=float) for pdf in (donors, queries)
    )
    axes = np.flatnonzero(
        ~_pattern_to_mask(queries["ignored"].iloc[0]) & ~np.isnan(donor_points[0])
    )
    rows = prune_duplicate_points(donor_points, np.arange(len(donor_points)), axes, k)
    # Use larger leaves when there are too few queries to amortize the cost of building a deep tree.
    leaf_size = max(_MIN_LEAF_SIZE, int(16 * np.sqrt(len(rows) / len(queries))))
    query_idx, distance, donor_idx = KdTree(
        donor_points, rows, axes, leaf_size, k
    ).nearest(query_points, k, queries["reach"].to_numpy())
    targets = queries["target"].to_numpy()[query_idx]
    matches = {
        "target": targets,
        "distance": distance,
        "donor": donors[key].to_numpy()[donor_idx],
    }
    return pd.DataFrame(
        {
            key: queries[key].to_numpy()[query_idx],
            **matches,
            "value": donor_points[donor_idx, targets],
        }
    )


def _pattern_to_mask(pattern: str) -> np.ndarray:
    return np.array([digit == "1" for digit in pattern])


def _rows_with_missing_pattern(points: np.ndarray, pattern: str) -> np.ndarray:
    return np.flatnonzero((np.isnan(points) == _pattern_to_mask(pattern)).all(axis=1))


def _axes(ignored: str, missing: str) -> np.ndarray:
    return np.flatnonzero(~_pattern_to_mask(ignored) & ~_pattern_to_mask(missing))
