"""Column-wise construction of the Burrows-Wheeler transform (BWT), LCP array and suffix array of a string collection.

The strings are treated as left-aligned rows. Iterating over the columns from right to left, each pass inserts one
suffix per string into the sorted list of shorter suffixes (Bauer, Cox and Rosone, "Lightweight algorithms for
constructing and inverting the BWT of string collections", 2013; Cox et al., "Lightweight LCP construction for very
large collections of strings", 2016). The list is stored in a file. Each pass scans it once sequentially, writing
the next file while computing the insertion positions for the following pass.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

BLOCK_SUFFIXES = 2**17

_SYMBOL_SHIFT = 24
_SYMBOL_FLOORS = np.arange(256, dtype=np.uint32) << _SYMBOL_SHIFT


class SuffixIndex(NamedTuple):
    """Index of all suffixes in sorted order, with the empty suffixes first.

    ``symbols`` is the BWT (the byte preceding each suffix, or -1 for a whole string), ``common`` is the length of the
    longest common prefix (LCP) with the previous suffix, and ``starts`` is the suffix's byte offset in the collection.
    """

    symbols: np.ndarray
    common: np.ndarray
    starts: np.ndarray


class Block(NamedTuple):
    """BWT symbols and LCP values for a contiguous range of suffixes."""

    symbols: np.ndarray
    common: np.ndarray


class _Insertions(NamedTuple):
    """Sorted suffixes to insert in one pass: string ids, positions, and LCPs with the previous and next suffix."""

    strings: np.ndarray
    places: np.ndarray
    above: np.ndarray
    below: np.ndarray


def build_index(
    data: np.ndarray,
    offsets: np.ndarray,
    limit: int,
    folder: FileSystem,
    block_suffixes: int = BLOCK_SUFFIXES,
) -> SuffixIndex:
    """Build the suffix index of one or more non-empty strings, with LCP values capped at ``limit``.

    Equal suffixes are ordered longest string first. Intermediate files are written to ``folder``.
    """
    by_length = np.argsort(-np.diff(offsets), kind="stable")
    string_starts = offsets[by_length]
    lengths = np.diff(offsets)[by_length]
    empty_block = Block(np.empty(0, np.uint8), np.empty(0, np.min_scalar_type(limit)))
    blocks = iter([empty_block])
    size = 0
    insertions = _Insertions(*np.empty((4, 0), np.int64))
    for column in range(lengths[0], -1, -1):
        insertions = _with_empty_suffixes(
            insertions, np.count_nonzero(lengths >= column)
        )
        entries = Block(
            data[string_starts[insertions.strings] + column - 1], insertions.above
        )
        extension = _BackwardExtension(len(insertions.strings), limit)
        with _block_writer(
            folder, f"column-{column}", empty_block, block_suffixes
        ) as write:
            for block, positions in _merge_insertions(
                blocks, size, insertions, entries
            ):
                extension.read(block, positions)
                write(block)
        blocks = _consume_blocks(folder, f"column-{column}")
        size = size + len(insertions.strings)
        inserted = insertions
        insertions = extension.of(insertions.strings)

    symbols, lcp = map(np.concatenate, zip(*blocks))
    symbols = symbols.astype(np.int16)
    symbols[inserted.places] = -1
    starts = _suffix_array(
        symbols, inserted.places[inserted.strings.argsort()], string_starts, lengths
    )
    return SuffixIndex(symbols, lcp, starts)


def _suffix_array(
    bwt: np.ndarray,
    positions: np.ndarray,
    string_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Recover the suffix array by following the inverse LF mapping from the position of each whole string."""
    inverse_lf = np.argsort(bwt, kind="stable")
    starts = np.empty(len(bwt), np.int64)
    for column in range(lengths[0] + 1):
        positions = positions[: np.count_nonzero(lengths >= column)]
        starts[positions] = string_starts[: len(positions)] + column
        positions = inverse_lf[positions]
    return starts


class _BackwardExtension:
    """Computes, in a single scan, the insertion position of cX for each new suffix X with preceding byte c.

    The position of cX is the number of smaller bytes in the BWT plus the number of occurrences of c before X (the LF
    mapping). Its neighbours are the extensions of the nearest suffixes on either side that are also preceded by c,
    and its LCP with each is one more than the minimum LCP over the range between X and that suffix.
    """

    def __init__(self, count: int, limit: int) -> None:
        self._limit, self._done = limit, 0
        self._symbol, self._rank, self._above, self._below = np.full(
            (4, count), -1, np.int64
        )
        # State per byte value: occurrence count, minimum LCP since the last occurrence (-1 before the first),
        # and the new suffix at the last occurrence, if its next neighbour has not been found yet.
        self._seen = np.zeros(256, np.int64)
        self._least_since, self._waiting = np.full((2, 256), -1, np.int64)

    def read(self, block: Block, positions: np.ndarray) -> None:
        """Process the next block, whose newly inserted suffixes are at ``positions``."""
        size = len(block.symbols)
        # Pack the byte, position and new-suffix flag into one key, so a plain sort groups the positions by byte.
        keys = np.left_shift(block.symbols, _SYMBOL_SHIFT, dtype=np.uint32)
        keys += np.arange(0, 2 * size, 2, dtype=np.uint32)
        keys[positions] += 1
        keys.sort()

        def get_pos(slot: np.ndarray) -> np.ndarray:
            return (
                keys.take(slot, mode="clip").astype(np.int64) & (2**_SYMBOL_SHIFT - 1)
            ) >> 1

        bounds = np.append(keys.searchsorted(_SYMBOL_FLOORS), size)
        slots = np.flatnonzero((keys.astype(np.uint8) & 1).view(bool))
        slots = slots[get_pos(slots).argsort()]
        suffix_ids = self._done + np.arange(len(slots))
        symbol = block.symbols[positions].astype(np.int64)
        is_first = slots == bounds[symbol]
        is_last = slots + 1 == bounds[symbol + 1]
        prev_pos = np.where(is_first, -1, get_pos(slots - 1))
        next_pos = np.where(is_last, positions, get_pos(slots + 1))

        lcp = np.append(block.common, block.common[-1])
        lcp_above = self._least(lcp, prev_pos, positions)
        lcp_below = self._least(lcp, positions, next_pos)
        self._above[suffix_ids] = np.where(
            is_first, np.minimum(lcp_above, self._least_since[symbol]), lcp_above
        )
        self._below[suffix_ids] = np.where(is_last, -1, lcp_below)
        self._symbol[suffix_ids], self._rank[suffix_ids] = (
            symbol,
            self._seen[symbol] + slots - bounds[symbol],
        )

        present = np.flatnonzero(np.diff(bounds))
        pending = present[self._waiting[present] >= 0]
        min_lcp_to_first = self._least(lcp, -1, get_pos(bounds[pending]))
        self._below[self._waiting[pending]] = np.minimum(
            self._least_since[pending], min_lcp_to_first
        )
        self._least_since = np.minimum(self._least_since, lcp.min())
        self._least_since[present] = self._least(
            lcp, get_pos(bounds[present + 1] - 1), size - 1
        )
        self._waiting[present] = -1
        self._waiting[symbol[is_last]] = suffix_ids[is_last]
        self._seen += np.diff(bounds)
        self._done += len(positions)

    def of(self, string_ids: np.ndarray) -> _Insertions:
        """Return the insertions for the next pass. Call only after every block has been read."""
        positions = (
            len(string_ids)
            + (np.cumsum(self._seen) - self._seen)[self._symbol]
            + self._rank
        )
        order = np.argsort(positions)
        lcp_above, lcp_below = (
            np.minimum(lcp[order] + 1, self._limit)
            for lcp in (self._above, self._below)
        )
        return _Insertions(string_ids[order], positions[order], lcp_above, lcp_below)

    def _least(
        self, lcp: np.ndarray, start: np.ndarray | int, end: np.ndarray | int
    ) -> np.ndarray:
        """Return the minimum of ``lcp`` over each range ``(start, end]``, or the LCP cap for an empty range."""
        is_nonempty = start < end
        bounds = np.empty(2 * len(is_nonempty), np.int64)
        bounds[::2], bounds[1::2] = start + 1, end + 1
        return np.where(
            is_nonempty,
            np.minimum.reduceat(lcp, bounds)[::2].astype(np.int64),
            self._limit,
        )


def _with_empty_suffixes(insertions: _Insertions, num_strings: int) -> _Insertions:
    """Add the empty suffixes of the strings that end at this column. They sort after the existing empty suffixes."""
    new_ids = np.arange(len(insertions.strings), num_strings)
    empty = _Insertions(
        new_ids, new_ids, np.zeros_like(new_ids), np.zeros_like(new_ids)
    )
    return _Insertions(
        *map(
            np.concatenate,
            zip(empty, insertions._replace(places=insertions.places + len(new_ids))),
        )
    )


def _merge_insertions(
    blocks: Iterator[Block], size: int, insertions: _Insertions, entries: Block
) -> Iterator[tuple[Block, np.ndarray]]:
    """Yield each block with the new entries merged in, and their positions. An entry goes in its successor's block."""
    old_ranks = insertions.places - np.arange(len(insertions.places))
    old_start = new_start = 0
    for old_block in blocks:
        old_end = old_start + len(old_block.symbols)
        new_slice = slice(
            new_start,
            len(old_ranks) if old_end == size else old_ranks.searchsorted(old_end),
        )
        positions = insertions.places[new_slice] - old_start - new_start
        is_old = np.ones(len(old_block.symbols) + len(positions), bool)
        is_old[positions] = False
        block = Block(*(np.empty(len(is_old), column.dtype) for column in old_block))
        for column, old_values, new_values in zip(block, old_block, entries):
            column[is_old], column[positions] = old_values, new_values[new_slice]
        has_next = positions + 1 < len(is_old)
        block.common[positions[has_next] + 1] = insertions.below[new_slice][has_next]
        yield block, positions
        old_start, new_start = old_end, new_slice.stop


@contextmanager
def _block_writer(
    folder: FileSystem, name: str, like: Block, block_suffixes: int
) -> Iterator[Callable]:
    """Yield a function that appends blocks to a new file, splitting oversized blocks evenly."""
    schema = pa.record_batch(like._asdict()).schema

    def write(block: Block) -> None:
        num_chunks = -(-len(block.symbols) // block_suffixes)
        writer.write_table(
            pa.table(list(block), schema=schema),
            max_chunksize=-(-len(block.symbols) // num_chunks),
        )

    with folder.open_output_stream(
        name, buffer_size=2**20
    ) as file, pa.ipc.new_stream(file, schema) as writer:
        yield write


def _consume_blocks(folder: FileSystem, name: str) -> Iterator[Block]:
    """Yield the blocks of a file written by :func:`_block_writer`, then delete the file."""
    with folder.open_input_stream(name) as file:
        for batch in pa.ipc.open_stream(file):
            yield Block(*(column.to_numpy() for column in batch.columns))
    folder.delete_file(name)
