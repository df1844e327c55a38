"""Byte-pair encoding and decoding as Spark column expressions.

Each task splits its texts into chunks at safe word boundaries and encodes each distinct chunk once. The symbols of
all uncached words are stored in one flat array. Each iteration merges the lowest-ranked pair in every word, then
looks up the ranks of the new pairs by binary search over the sorted pair keys.
"""

import json
import os
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.functions import ColumnLike
from payrisk.llm.batches import MemoizedStringFunction, split_texts, map_text_batches
from payrisk.llm.pretokenizer import (
    BYTE_TO_CHAR,
    Pretokenizer,
    spelled_bytes,
    find_safe_boundaries,
)
from payrisk.llm.ragged import (
    to_flat_bytes,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_NO_MERGE = np.iinfo(np.int32).max
_UNKNOWN_ID = -1


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: sorted pair ``keys``, their ``ranks``, and merged token IDs (``results``) indexed by rank."""

    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> Self:
        """Build a table from ``(left, right, merged)`` token IDs in rank order."""
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        rank_by_token = {token: rank for rank, (_, _, token) in enumerate(merges)}
        if any(
            rank_by_token.get(part, -1) > rank
            for rank, merge in enumerate(merges)
            for part in merge[:2]
        ):
            raise ValueError("A merge uses a token that a later merge makes")
        keys = left << 32 | right
        order = np.argsort(keys)
        return cls(
            np.append(keys[order], np.iinfo(np.int64).max),
            np.append(order, _NO_MERGE),
            merged,
        )

    def apply(
        self, symbols: np.ndarray, word_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs within each word until no rule applies, and return the tokens and their word indices.

        ``word_idx`` must be sorted in ascending order.
        """
        symbols, ranks = symbols.copy(), np.full(len(symbols), _UNKNOWN_ID, np.int32)
        finished = [(symbols[:0], word_idx[:0])]
        while len(symbols):
            word_ends = np.flatnonzero(np.append(word_idx[1:] != word_idx[:-1], True))
            ranks[word_ends] = _NO_MERGE
            unranked_idx = np.flatnonzero(ranks == _UNKNOWN_ID)
            ranks[unranked_idx] = self._rank(
                symbols[unranked_idx], symbols[unranked_idx + 1]
            )

            lengths = np.diff(word_ends, prepend=-1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_ends - lengths + 1), lengths
            )
            is_active = min_ranks != _NO_MERGE
            finished.append((symbols[~is_active], word_idx[~is_active]))

            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[pair_starts] = self.results[ranks[pair_starts]]
            ranks[pair_starts] = ranks[pair_starts - 1] = _UNKNOWN_ID
            is_active[pair_starts + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            word_idx = word_idx[active_idx]
            ranks = ranks[active_idx]

        tokens, word_idx = map(np.concatenate, zip(*finished))
        order = np.argsort(word_idx, kind="stable")
        return tokens[order], word_idx[order]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        positions = np.searchsorted(self.keys, keys)
        return np.where(self.keys[positions] == keys, self.ranks[positions], _NO_MERGE)


class BytePairCodec:
    """A byte-level BPE tokenizer loaded from a ``tokenizer.json`` file, with an optional end-of-word suffix.

    Output matches the tokenizers library with truncation disabled and no special tokens added or skipped.
    ``path`` is read on the driver and defaults to ``$TOKENIZER_DIR/word_bpe_49k.json``.

    The methods return row-wise column expressions that handle text of any length, are deterministic, and depend on
    no other columns. Null or empty text encodes to an empty array. A null or empty array decodes to an empty string,
    and null or out-of-vocabulary IDs are skipped.
    """

    def __init__(self, path: str | None = None) -> None:
        config = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or decoder not in (None, "ByteLevel")
        ):
            raise ValueError("Only plain byte-level BPE vocabularies are supported")

        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = MergeTable.of(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._byte_ids = np.array([vocab[char] for char in BYTE_TO_CHAR], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + word_suffix] for char in BYTE_TO_CHAR], np.int32
        )
        self._pretokenizer = Pretokenizer(config)

        id_to_token = {
            token_id: token
            for token, token_id in (vocab | self._pretokenizer.special_ids).items()
        }
        to_bytes = spelled_bytes if decoder else str.encode
        self._tokens = pa.array(
            [to_bytes(id_to_token[token_id]) for token_id in range(len(id_to_token))],
            pa.binary(),
        )
        self._separator = b"" if decoder else b" "
        self._chunk_ids = MemoizedStringFunction(self._encode_chunks)

    def encode(self, text: ColumnLike) -> Column:
        """Encode text as an array of token IDs."""
        return map_text_batches(self.encode_batch, text, "array<int>")

    def decode(self, ids: ColumnLike) -> Column:
        """Decode an array of token IDs to text."""

        def decode_ids(batch: pa.Array) -> pa.Array:
            return self._decode_batch(batch)

        return F.arrow_udf(decode_ids, "string")(ids)

    def round_trip(self, text: ColumnLike) -> Column:
        """Encode and decode text in a single Python UDF call, returning a struct of ``ids`` and ``decoded``."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_batch(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode_batch(ids)], ["ids", "decoded"]
            )

        return map_text_batches(
            encode_and_decode, text, "struct<ids: array<int>, decoded: string>"
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow string array as token IDs, for use inside a task."""
        chunks = split_texts(texts, find_safe_boundaries(texts))
        ids = self._chunk_ids(chunks.values)
        return to_list_array(ids.values, ids.offsets.to_numpy()[chunks.offsets])

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words = self._pretokenizer.words(chunks)
        data, offsets = to_flat_bytes(words.spellings)
        symbols = self._byte_ids[data]
        word_ends = offsets[1:] - 1
        symbols[word_ends] = np.where(
            words.special_ids < 0,
            self._last_byte_ids[data[word_ends]],
            words.special_ids,
        )
        tokens, word_idx = self._merges.apply(
            symbols, parent_indices(np.diff(offsets)).astype(np.int32)
        )
        return to_list_array(
            tokens,
            lengths_to_offsets(
                np.bincount(words.chunks[word_idx], minlength=len(chunks))
            ),
        )

    def _decode_batch(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        invalid_idx = np.flatnonzero((flat_ids < 0) | (flat_ids >= len(self._tokens)))
        tokens = to_list_array(
            self._tokens.take(np.delete(flat_ids, invalid_idx)),
            offsets - np.searchsorted(invalid_idx, offsets),
        )
        joined = pc.binary_join(tokens, pa.scalar(self._separator))
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [data.decode(errors="replace") for data in joined.to_pylist()]
            )


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in ``aaaa``), starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_starts) & 1 == 0]
