"""Vectorized processing of text columns with bounded memory and per-word memoization."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.functions import ColumnLike
from payrisk.llm.documents import null_to_empty
from payrisk.llm.ragged import (
    batch_slices,
    to_flat_bytes,
    from_flat_bytes,
    lengths_to_offsets,
)

SLICE_BYTES = 4 * 1024**2
_MEMO_BYTES = 48 * 1024**2


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], text: ColumnLike, result_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF in batches of a few megabytes, without splitting individual texts.

    Nulls are passed as empty strings, and invalid UTF-8 as replacement characters.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in batch_slices(to_flat_bytes(texts)[1], SLICE_BYTES):
                yield func(texts[row_slice])
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, result_type)(
        F.make_valid_utf8(null_to_empty(text))
    )


class Chunks(NamedTuple):
    """Flattened text chunks. The chunks of text ``n`` are ``values[offsets[n] : offsets[n + 1]]``."""

    values: pa.Array
    offsets: np.ndarray


def split_texts(texts: pa.Array, split_before: np.ndarray | None = None) -> Chunks:
    """Split texts before each flagged byte (ASCII whitespace by default). The split is lossless and zero-copy."""
    data, offsets = to_flat_bytes(texts)
    is_boundary = np.append(
        data <= ord(" ") if split_before is None else split_before, True
    )
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return Chunks(from_flat_bytes(data, starts), np.searchsorted(starts, offsets))


class MemoizedStringFunction:
    """A vectorized function with results cached per distinct string. The cache resets once over its size limit."""

    def __init__(self, func: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = func
        self._known: pa.Array | None = None
        self._results: pa.Array | None = None

    def __call__(self, strings: pa.Array) -> pa.Array:
        if (
            self._known is None
            or self._known.nbytes + self._results.nbytes > _MEMO_BYTES
        ):
            self._known = pa.array([""])
            self._results = self._compute(self._known)
        num_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, strings]).dictionary_encode()
        if len(encoded.dictionary) > num_cached:
            self._known = encoded.dictionary
            self._results = pa.concat_arrays(
                [self._results, self._compute(self._known[num_cached:])]
            )
        return self._results.take(encoded.indices[num_cached:])


def extract_lowercase_letters(chunks: pa.Array) -> pa.Array:
    """Lowercase each chunk and keep only letters and their combining marks. Chunks without letters become empty."""
    return pc.replace_substring_regex(pc.utf8_lower(chunks), r"^\PL+|[^\pL\pM]+", "")


def code_points_with_boundaries(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each word in boundary markers (``<word>``) and return the flattened code points and word offsets."""
    wrapped_words = pc.binary_join_element_wise("<", words, ">", "")
    code_points = np.frombuffer(
        to_flat_bytes(wrapped_words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(wrapped_words).to_numpy())


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix 32-bit values so that the high output bits depend on every input bit."""
    values = values * np.uint32(0x9E3779B1)
    return (values ^ (values >> 15)) * np.uint32(0x85EBCA6B)
