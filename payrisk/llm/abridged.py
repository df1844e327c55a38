"""Compact string encoding that preserves equality between sliding windows.

A long anchor covers most of its window. Anchors are dictionary-encoded as short IDs, like phrases in parsing-based
suffix sorting. Two windows are equal if and only if their compact forms are equal and have the anchor ID at the
same offset.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from payrisk.llm.anchors import find_anchor_positions
from payrisk.llm.ragged import concat_ranges

_SUBSTRING_ID_BYTES = 4
_ANCHORS_AT_ONCE = 2**14


class CompactSegments(NamedTuple):
    """Segments of consecutive windows that share an anchor.

    ``start`` is the first window's offset in the data, ``windows`` is the window count and ``name`` is the anchor ID.
    Each entry in ``rows`` holds the bytes before the anchor, the anchor ID and the bytes after it. ``column`` is the
    first window's offset in that row.
    """

    start: np.ndarray
    windows: np.ndarray
    name: np.ndarray
    column: np.ndarray
    rows: np.ndarray

    @property
    def window(self) -> int:
        """The length of a compact window in bytes."""
        return (self.rows.shape[1] + _SUBSTRING_ID_BYTES) // 2

    def echoes(self) -> np.ndarray:
        """Return a mask of segments that duplicate the previous segment, as happens throughout periodic text."""
        same_span = (np.diff(self.column) == 0) & (np.diff(self.windows) == 0)
        return np.append(
            False, same_span & (self.rows[1:] == self.rows[:-1]).all(axis=1)
        )


def build_compact_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> CompactSegments:
    """Group all windows into compact segments. Requires one or more strings, each at least ``window`` bytes long."""
    window_starts = concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)
    anchor_positions = find_anchor_positions(data, window, anchor_bytes)[window_starts]
    boundaries = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    starts = window_starts[boundaries]
    anchor_starts = anchor_positions[boundaries]
    padding = window - anchor_bytes

    anchor_ids = _assign_substring_ids(data, anchor_starts, anchor_bytes)
    contexts = sliding_window_view(np.pad(data, padding), padding)
    rows = np.hstack(
        [
            contexts[anchor_starts],
            anchor_ids.view(np.uint8).reshape(-1, _SUBSTRING_ID_BYTES),
            contexts[anchor_starts + window],
        ]
    )
    return CompactSegments(
        starts,
        np.diff(boundaries, append=len(window_starts)),
        anchor_ids,
        padding - (anchor_starts - starts),
        rows,
    )


def _assign_substring_ids(
    data: np.ndarray, places: np.ndarray, length: int
) -> np.ndarray:
    """Dictionary-encode the substrings starting at the offsets in ``places``, using exact byte comparison."""
    substrings = sliding_window_view(data, length)
    arrow_type = pa.binary(length)
    batches = np.split(places, range(_ANCHORS_AT_ONCE, len(places), _ANCHORS_AT_ONCE))
    chunks = (
        pa.Array.from_buffers(
            arrow_type, len(batch), [None, pa.py_buffer(substrings[batch])]
        )
        for batch in batches
    )
    return (
        pa.chunked_array([chunk.dictionary_encode() for chunk in chunks])
        .combine_chunks()
        .indices.to_numpy()
    )
