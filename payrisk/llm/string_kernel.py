"""The gap-weighted subsequence kernel on words (Lodhi et al., "Text classification using string kernels", 2002).

A word's features are its three-character subsequences, with both word boundaries counted as characters. Each skipped
character decays a subsequence's weight slightly, so a word with inserted letters stays close to the original.
The kernel is the cosine similarity of two feature vectors, raised to a power to suppress spurious matches.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from payrisk.llm.batches import code_points_with_boundaries, mix_bits

DECAY = 0.8
MAX_SKIPPED = 3
POWER = 3

_KEY_BITS = 20
_WORDS_PER_BATCH = 512
_WORDS_PER_CACHE_BLOCK = 16


class Landmarks:
    """A small set of landmark words, indexed for fast kernel evaluation against any other word."""

    def __init__(self, words: pa.Array) -> None:
        self.words = words
        batches = list(_subsequences(words))
        unique_keys = np.unique(
            np.concatenate([keys.ravel() for _, keys, _, _ in batches])
        )
        # Row 0 stays zero; subsequences that occur in no landmark map to it.
        self._row_of_key = np.zeros(2**_KEY_BITS, np.min_scalar_type(len(unique_keys)))
        self._row_of_key[unique_keys] = np.arange(1, len(unique_keys) + 1)
        self._weights = np.zeros((len(unique_keys) + 1, len(words)), np.float32)
        for word_ids, keys, weights, norms in batches:
            np.add.at(
                self._weights,
                (self._row_of_key[keys], word_ids[:, None]),
                weights / norms[:, None],
            )

    def kernel(
        self, words: pa.Array, projection: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark.

        If ``projection`` is given, return ``kernel @ projection`` without materializing the full kernel matrix.
        """
        result = np.zeros(
            (
                len(words),
                len(self.words) if projection is None else projection.shape[1],
            ),
            np.float32,
        )
        for word_ids, keys, weights, norms in _subsequences(words):
            blocks = np.split(
                self._row_of_key[keys],
                range(_WORDS_PER_CACHE_BLOCK, len(keys), _WORDS_PER_CACHE_BLOCK),
            )
            products = np.vstack(
                [weights @ self._weights.take(block, axis=0) for block in blocks]
            )
            values = math.prod([products / norms[:, None]] * POWER)
            result[word_ids] = values if projection is None else values @ projection
        return result

    def whitening(self) -> np.ndarray:
        """Return the matrix mapping :meth:`kernel` rows to Nystroem features, whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(np.float64)
        )
        is_significant = eigenvalues > 1e-4
        return (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        ).astype(np.float32)


def select_diverse_words(
    candidates: pa.Array, importance: np.ndarray, count: int
) -> pa.Array:
    """Greedily select up to ``count`` words by importance-weighted residual variance (pivoted Cholesky)."""
    residual = Landmarks(candidates).kernel(candidates)
    selected = []
    while len(selected) < count and residual.diagonal().max() > 0.01:
        pivot = int(
            np.argmax(
                np.where(
                    residual.diagonal() > 0.01,
                    importance * residual.diagonal(),
                    -np.inf,
                )
            )
        )
        residual -= np.outer(residual[pivot], residual[pivot] / residual[pivot, pivot])
        selected.append(pivot)
    return candidates.take(selected)


def _subsequences(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield word indices, subsequence hashes, subsequence weights and norms for each batch of equal-length words."""
    code_points, offsets = code_points_with_boundaries(words)
    lengths = np.diff(offsets)
    for length in np.unique(lengths[lengths >= 3]).tolist():
        spans = [
            (i, k)
            for i in range(length)
            for k in range(i + 2, min(length, i + 3 + MAX_SKIPPED))
        ]
        first, second, third = np.array(
            [(i, j, k) for i, k in spans for j in range(i + 1, k)]
        ).T
        skipped = (third - first - 2).astype(np.uint32)
        weights = (DECAY ** np.arange(MAX_SKIPPED + 1)).astype(np.float32)
        same_length = np.flatnonzero(lengths == length)
        for word_ids in np.split(
            same_length, range(_WORDS_PER_BATCH, len(same_length), _WORDS_PER_BATCH)
        ):
            first_hashes = mix_bits(
                code_points[offsets[word_ids, None] + np.arange(length)]
            )
            second_hashes = mix_bits(first_hashes)
            hashes = (
                first_hashes.take(first, 1)
                + second_hashes.take(second, 1)
                + mix_bits(second_hashes).take(third, 1)
            )
            keys = hashes >> (32 - _KEY_BITS)
            yield word_ids, keys, weights[skipped], _norms(keys, skipped, weights)


def _norms(keys: np.ndarray, skipped: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row's feature vector, after summing the weights of duplicate keys."""
    sorted_entries = np.sort(keys << 8 | skipped, axis=1).ravel()
    is_first = np.append(True, (sorted_entries[1:] ^ sorted_entries[:-1]) > 255)
    is_first[:: keys.shape[1]] = True
    run_starts = np.flatnonzero(is_first)
    totals = np.bincount(np.cumsum(is_first) - 1, weights.take(sorted_entries & 255))
    return np.sqrt(
        np.add.reduceat(
            totals**2,
            np.searchsorted(run_starts, np.arange(0, keys.size, keys.shape[1])),
        )
    )
