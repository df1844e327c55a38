"""Anchor keys for grouping identical byte windows, using only one key per several dozen windows.

A window's anchor is the minimum hash of its fixed-length substrings (a minimizer; Roberts et al., 2004).
It depends only on the window's bytes, and adjacent windows usually share it.
"""

from typing import NamedTuple

import numpy as np

from payrisk.llm.ragged import parent_indices, concat_ranges

_WINDOWS_AT_ONCE = 2**15
_HASH_CONSTANTS = np.random.default_rng(0).integers(
    2**64, size=256 + 64, dtype=np.uint64
) | np.uint64(1)
_BYTE_HASHES = _HASH_CONSTANTS[:256]
_MULTIPLIERS = _HASH_CONSTANTS[256:]


class WindowRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor, each with its text index, offset in that text and window count.

    ``sightings`` is 2 if the anchor may repeat within the run, as it does when two windows are equal, otherwise 1.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    sightings: np.ndarray


def group_windows_by_anchor(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> WindowRuns:
    """Group each text's windows into runs of at most ``window`` consecutive windows that share an anchor."""
    num_windows = len(data) - window + 1
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    run_batches = [np.empty((3, 0), np.int64)]
    for batch_start in range(0, num_windows, _WINDOWS_AT_ONCE):
        overlap = min(batch_start, 1)
        window_count = min(_WINDOWS_AT_ONCE, num_windows - batch_start)
        hashes = _substring_hashes(
            data[batch_start - overlap : batch_start + window_count + 2 * window],
            anchor_bytes,
        )
        min_hashes = _sliding_min(hashes, window - anchor_bytes + 1)[
            : overlap + window_count
        ]
        anchor_changed = np.append(True, min_hashes[1:] != min_hashes[:-1])[overlap:]
        min_hashes = min_hashes[overlap:]
        run_starts = np.flatnonzero(
            anchor_changed | is_text_start[batch_start : batch_start + window_count]
        )
        is_duplicate = _is_duplicate_anchor(hashes, min_hashes[run_starts])
        run_batches.append(
            np.stack(
                [
                    batch_start + run_starts,
                    min_hashes[run_starts].view(np.int64),
                    1 + is_duplicate,
                ]
            )
        )

    starts, anchors, occurrences = np.hstack(run_batches)
    text_idx = offsets.searchsorted(starts, "right") - 1
    ends = np.minimum(
        np.append(starts, num_windows)[1:], offsets[text_idx + 1] - window + 1
    )
    num_splits = -(-(ends - starts).clip(0) // window)
    run_idx = parent_indices(num_splits)
    starts = starts[run_idx] + concat_ranges(0, num_splits) * window
    window_count = np.minimum(ends[run_idx] - starts, window)
    return WindowRuns(
        text_idx[run_idx],
        starts - offsets[text_idx[run_idx]],
        window_count,
        anchors[run_idx],
        occurrences[run_idx].astype(np.int32),
    )


def find_anchor_positions(
    data: np.ndarray, window: int, anchor_bytes: int
) -> np.ndarray:
    """Return the position of each window's leftmost minimizer. Equal windows have it at the same relative offset."""
    positions = [np.empty(0, np.int64)]
    position_mask = np.uint64(2**32 - 1)
    for batch_start in range(0, len(data) - window + 1, _WINDOWS_AT_ONCE):
        hashes = _substring_hashes(
            data[batch_start : batch_start + _WINDOWS_AT_ONCE + window - 1],
            anchor_bytes,
        )
        keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        positions.append(
            batch_start
            + (_sliding_min(keys, window - anchor_bytes + 1) & position_mask).view(
                np.int64
            )
        )
    return np.concatenate(positions)


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = _BYTE_HASHES.take(data)
    for step, multiplier in zip(_doubling_steps(length), _MULTIPLIERS):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _is_duplicate_anchor(hashes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Flag anchors that occur more than once in ``hashes``. Anchor values are small, so few hashes need sorting."""
    candidates = np.sort(hashes[hashes <= anchors.max(initial=0)])
    return (
        candidates.searchsorted(anchors, "right") - candidates.searchsorted(anchors) > 1
    )


def _doubling_steps(width: int) -> list[int]:
    """Return the increments that grow a span from 1 to ``width``, at most doubling it at each step."""
    return [
        min(2**power, width - 2**power) for power in range((width - 1).bit_length())
    ]
