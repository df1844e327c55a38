"""Pre-tokenization: split text into the words within which byte-pair encoding (BPE) merges are applied."""

import json
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from payrisk.llm.batches import split_texts
from payrisk.llm.ragged import to_flat_bytes

# Byte-level vocabularies map printable bytes to themselves and all others to code points from U+0100 onwards.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
BYTE_TO_CHAR = [
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
]
_CODE_POINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_TO_CHAR)}

_SPACE, _NO_SPACE, _LETTER, _STOP = 1, 2, 4, 8
# Lead bytes of special tokens and of all non-ASCII whitespace characters.
_AMBIGUOUS_LEAD_BYTES = "<\xc2\xe1\xe2\xe3"
_BYTE_KINDS = bytes(
    _SPACE * (char in string.whitespace)
    + _NO_SPACE * (char not in string.whitespace + _AMBIGUOUS_LEAD_BYTES)
    + _LETTER * (char in string.ascii_letters)
    + _STOP * (char in ".,;:!?")
    for char in map(chr, range(256))
)
_PROBE_TEXT = "It's  McÉlan,\nWon't.Stop!\n\nfor 1234 Straße:\tx "


class Words(NamedTuple):
    """Parallel arrays in text order: each word's bytes, source chunk index and special token id (-1 if none)."""

    spellings: pa.Array
    chunks: np.ndarray
    special_ids: np.ndarray


def spelled_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def find_safe_boundaries(texts: pa.Array) -> np.ndarray:
    """Return a mask of the byte positions where text can be split without breaking a word.

    These are the last whitespace byte before a word, and any of ``.,;:!?`` directly after a letter.
    """
    data, offsets = to_flat_bytes(texts)
    kinds = np.frombuffer(b"".join([b" ", data, b" "]).translate(_BYTE_KINDS), np.uint8)
    previous = kinds[:-2]
    current = kinds[1:-1]
    following = kinds[2:]
    is_boundary = ((current == _SPACE) & (following & _NO_SPACE > 0)) | (
        (current >= _STOP) & (previous & _LETTER > 0)
    )
    is_boundary[offsets[offsets > 0] - 1] = False
    return is_boundary


class Pretokenizer:
    """Applies the normalisation and pre-tokenization steps of a ``tokenizer.json``.

    A chunk of Latin-1 letters is a single word and takes a vectorised fast path. All other chunks fall back to the
    configured normaliser and pre-tokenizer, whose Unicode tables define what counts as a letter.
    """

    def __init__(self, config: dict) -> None:
        added_tokens = config["added_tokens"]
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        empty_vocab_config = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_vocab_config))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        sample_bytes = b"".join(word for word, _ in self._split(" A"))
        self._drops_space = len(sample_bytes) == 1
        self._lower_cases = sample_bytes.islower()

        probe = " ".join([_PROBE_TEXT, *self.special_ids])
        chunks = split_texts(pa.array([probe]), find_safe_boundaries(pa.array([probe])))
        has_boundary_rules = any(
            token[rule]
            for token in added_tokens
            for rule in ("single_word", "lstrip", "rstrip")
        )
        if has_boundary_rules or self.words(chunks.values).spellings.to_pylist() != [
            word for word, _ in self._split(probe)
        ]:
            raise ValueError(
                "The tokenizer does not split words at white space and punctuation"
            )

    def words(self, chunks: pa.Array) -> Words:
        """Normalise the chunks and split them into words, preserving order."""
        prefix_pattern = r"[ \n]?" if self._drops_space else " ?"
        is_plain = pc.match_substring_regex(
            chunks, f"^{prefix_pattern}[A-Za-zÀ-ÖØ-öø-ÿ]+$"
        ).to_numpy(zero_copy_only=False)
        plain_indices = np.flatnonzero(is_plain)
        fallback_indices = np.flatnonzero(~is_plain)
        plain_words = (
            pc.ascii_ltrim_whitespace(chunks.take(plain_indices))
            if self._drops_space
            else chunks.take(plain_indices)
        )
        plain_words = pc.utf8_lower(plain_words) if self._lower_cases else plain_words

        fallback_words = [
            (i, *word)
            for i, chunk in zip(
                fallback_indices, chunks.take(fallback_indices).to_pylist()
            )
            for word in self._split(chunk)
        ]
        chunk_indices, word_bytes, special_ids = (
            zip(*fallback_words) if fallback_words else ((), (), ())
        )
        chunk_indices = np.concatenate(
            [plain_indices, np.array(chunk_indices, np.int64)]
        )
        word_bytes = pa.concat_arrays(
            [plain_words.cast(pa.binary()), pa.array(word_bytes, pa.binary())]
        )
        special_ids = np.concatenate(
            [np.full(len(plain_indices), -1), np.array(special_ids, np.int64)]
        )
        order = np.argsort(chunk_indices, kind="stable")
        return Words(word_bytes.take(order), chunk_indices[order], special_ids[order])

    def _split(self, chunk: str) -> Iterator[tuple[bytes, int]]:
        for part in self._special.split(chunk):
            if part in self.special_ids:
                yield b"\0", self.special_ids[part]
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part)
                    if self._normalizer is not None
                    else part
                )
                yield from (
                    (spelled_bytes(word), -1)
                    for word, _ in self._splitter.pre_tokenize_str(normalized)
                )
