"""Ragged arrays stored as flat values plus offsets: sequence ``n`` is ``values[offsets[n]:offsets[n + 1]]``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_sequences(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each sequence along the first axis, using ``fill_value`` for empty sequences."""
    result = np.full((len(offsets) - 1, *values.shape[1:]), fill_value, values.dtype)
    non_empty = np.diff(offsets) > 0
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return result


def batch_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of consecutive sequences totalling at most ``max_elements``. A longer sequence gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + max_elements, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert flat values and offsets to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of an Arrow string or binary array, along with its offsets."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offset_buf, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buf, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def from_flat_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. The inverse of :func:`to_flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
