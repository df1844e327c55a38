"""An array-backed k-d tree, used both to partition rows into cells and to index the points within a cell.

Points and queries are rows of float matrices. Distance is the mean squared difference over the tree's axes,
skipping those on which the query is NaN.
"""

from typing import NamedTuple

import numpy as np

_LEAF = _NO_POINT = -1
_QUERIES_PER_BATCH = 1024
_PAIRS_PER_BATCH = 50_000
_SPREAD_SAMPLE_SIZE = 64


class Matches(NamedTuple):
    """Query-point pairs, identified by row index, and their distances."""

    query: np.ndarray
    distance: np.ndarray
    point: np.ndarray

    @classmethod
    def best(cls, candidates: list["Matches"], k: int) -> "Matches":
        """Merge the candidates into the sorted ``k`` nearest per query, breaking ties by lowest point index."""
        query, distance, point = map(np.concatenate, zip(*candidates))
        order = np.lexsort((point, distance, query))
        top_k = order[_rank_within_runs(query[order]) < k]
        return cls(query[top_k], distance[top_k], point[top_k])

    def tighten(self, radius: np.ndarray, k: int) -> None:
        """Shrink each query's ``radius`` in place to its k-th match's distance. Call on a result of :meth:`best`."""
        is_kth = _rank_within_runs(self.query) == k - 1
        radius[self.query[is_kth]] = self.distance[is_kth]


class KdTree:
    """A k-d tree over the given ``rows`` of ``points``, split along ``axes``, on which the rows must not be NaN."""

    def __init__(
        self,
        points: np.ndarray,
        rows: np.ndarray,
        axes: np.ndarray,
        leaf_size: int,
        min_leaf: int,
    ) -> None:
        members, nodes = [rows], []
        for node, indices in enumerate(members):
            axis, threshold = (
                _find_best_split(points, indices, axes, min_leaf)
                if len(indices) > leaf_size
                else (_LEAF, 0.0)
            )
            nodes.append((axis, threshold, len(members)))
            if axis != _LEAF:
                is_below = points[indices, axis] < threshold
                members += [indices[is_below], indices[~is_below]]
                members[node] = []
        self._points, self._axes = points, axes
        self._axis, self._cut, self._lower_child = (
            np.array(column) for column in zip(*nodes)
        )
        self._members = np.full(
            (len(members), max(map(len, members))), _NO_POINT, np.int32
        )
        for node, indices in enumerate(members):
            self._members[node, : len(indices)] = indices

    def leaf_of(self, queries: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each query. Missing values follow the lower branch."""
        nodes = np.zeros(len(queries), int)
        while (rows := np.flatnonzero(self._axis[nodes] != _LEAF)).size:
            current = nodes[rows]
            nodes[rows] = self._lower_child[current] + (
                queries[rows, self._axis[current]] >= self._cut[current]
            )
        return nodes

    def leaves_within(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return every ``(query, leaf)`` pair whose leaf may contain a point within the query's search radius."""
        limits = radius * np.isfinite(queries).sum(axis=1) * (1 + 1e-9)
        rows, nodes, offsets = (
            np.arange(len(queries)),
            np.zeros(len(queries), int),
            np.zeros_like(queries),
        )
        matched_rows = [rows[:0]]
        matched_leaves = [nodes[:0]]
        while rows.size:
            is_leaf = self._axis[nodes] == _LEAF
            matched_rows.append(rows[is_leaf])
            matched_leaves.append(nodes[is_leaf])
            rows, nodes, offsets = (
                np.repeat(values[~is_leaf], 2, axis=0)
                for values in (rows, nodes, offsets)
            )
            branch = np.arange(rows.size)
            is_upper, axis = branch % 2, self._axis[nodes]
            split_offset = (queries[rows, axis] - self._cut[nodes]) * (1 - 2 * is_upper)
            offsets[branch, axis] = np.fmax(offsets[branch, axis], split_offset)
            in_range = (offsets**2).sum(axis=1) <= limits[rows]
            rows, nodes, offsets = (
                rows[in_range],
                (self._lower_child[nodes] + is_upper)[in_range],
                offsets[in_range],
            )
        return np.concatenate(matched_rows), np.concatenate(matched_leaves)

    def nearest(self, queries: np.ndarray, k: int, radius: np.ndarray) -> Matches:
        """Return each query's ``k`` nearest points within its ``radius``. Requires at least one query."""
        matches, radius = [], radius.copy()
        for batch in _batch_indices(len(queries), _QUERIES_PER_BATCH):
            initial_leaves = self.leaf_of(queries[batch])
            initial_matches = self._search(queries, radius, batch, initial_leaves, k)
            initial_matches.tighten(radius, k)
            rows, leaves = self.leaves_within(queries[batch], radius[batch])
            unvisited = leaves != initial_leaves[rows]
            matches += [
                initial_matches,
                self._search(
                    queries, radius, batch[rows[unvisited]], leaves[unvisited], k
                ),
            ]
        return Matches.best(matches, k)

    def _search(
        self,
        queries: np.ndarray,
        radius: np.ndarray,
        rows: np.ndarray,
        leaves: np.ndarray,
        k: int,
    ) -> Matches:
        """Run a brute-force search for each query in ``rows`` over the corresponding leaf in ``leaves``."""
        matches = []
        for batch in _batch_indices(
            len(rows), _PAIRS_PER_BATCH // (self._members.shape[1] + 1) + 1
        ):
            query = rows[batch]
            members = self._members[leaves[batch]]
            sum_squares = np.where(members == _NO_POINT, np.nan, 0.0)
            for axis in self._axes:
                sum_squares += np.fmax(
                    (self._points[:, axis][members] - queries[query, axis, None]) ** 2,
                    0,
                )
            num_shared_axes = np.isfinite(queries[np.ix_(query, self._axes)]).sum(
                axis=1, keepdims=True
            )
            distance = sum_squares / np.where(num_shared_axes, num_shared_axes, np.nan)
            limit = radius[query]
            if members.shape[1] > k:
                limit = np.fmin(limit, np.partition(distance, k - 1)[:, k - 1])
            pair_idx, member_idx = np.nonzero(distance <= limit[:, None])
            matches.append(
                Matches(
                    query[pair_idx],
                    distance[pair_idx, member_idx],
                    members[pair_idx, member_idx],
                )
            )
        return Matches.best(matches, k)


def prune_duplicate_points(
    points: np.ndarray, rows: np.ndarray, axes: np.ndarray, k: int
) -> np.ndarray:
    """Drop duplicates on ``axes`` after the first ``k`` from the sorted ``rows``; they can never be in the top k."""
    bits = points[np.ix_(rows, axes)].view(np.uint64)
    # Sort by a hash of the coordinates to group duplicates using a single sort key.
    order = np.argsort(
        bits @ np.arange(1, 2 * len(axes), 2, dtype=np.uint64), kind="stable"
    )
    run_ids = np.cumsum((bits[order] != bits[np.roll(order, 1)]).any(axis=1))
    return np.delete(rows, order[_rank_within_runs(run_ids) >= k])


def _find_best_split(
    points: np.ndarray, rows: np.ndarray, axes: np.ndarray, min_leaf: int
) -> tuple[int, float]:
    """Return the most balanced split on the highest-variance axis that allows at least ``min_leaf`` rows per side."""
    spread = points[rows[:: len(rows) // _SPREAD_SAMPLE_SIZE + 1]][:, axes].std(axis=0)
    for axis in axes[np.argsort(-spread)]:
        values = np.sort(points[rows, axis])
        candidates = np.flatnonzero(values[1:] > values[:-1]) + 1
        candidates = candidates[
            (candidates >= min_leaf) & (candidates <= len(values) - min_leaf)
        ]
        if candidates.size:
            split_idx = candidates[np.abs(candidates - len(values) / 2).argmin()]
            lower = values[split_idx - 1]
            upper = values[split_idx]
            return int(axis), max((lower + upper) / 2, np.nextafter(lower, upper))
    return _LEAF, 0.0


def _rank_within_runs(values: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each sorted value within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(
        np.where(values != np.roll(values, 1), indices, 0)
    )


def _batch_indices(total: int, batch_size: int) -> list[np.ndarray]:
    return np.array_split(np.arange(total), total // batch_size + 1)
