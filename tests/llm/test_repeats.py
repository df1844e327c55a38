import os
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from payrisk.llm import abridged, anchors, collection_bwt, repeats
from payrisk.llm.collection_bwt import build_index
from payrisk.llm.ragged import to_flat_bytes
from payrisk.llm.repeats import remove_duplicate_substrings
from tests.llm.corpus import create_documents_df, make_edge_case_documents, prose
from tests.support import assert_same_rows, calls_of


def compute_brute_force_repeats(rows, window: int) -> list[dict]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[n : n + window] for text in texts for n in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for n in range(len(text) - window + 1):
            if counts[text[n : n + window]] > 1:
                duplicate_mask[n : n + window] = b"x" * window
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(text),
                "spans": spans,
                "kept": retained_bytes,
            }
        )
    return results


def assert_finds_unique_windows(
    strings: list[bytes], weights: list[int], window: int, anchor: int, scratch_dir
) -> None:
    data, offsets = to_flat_bytes(pa.array(strings))
    counts, windows = Counter(), {}
    for offset, string, weight in zip(offsets, strings, weights):
        for n in range(len(string) - window + 1):
            windows[offset + n] = string[n : n + window]
            counts[string[n : n + window]] += weight
    segments = abridged.build_compact_segments(data, offsets, window, anchor)
    actual = repeats._find_unique_windows(
        segments,
        np.repeat(weights, np.diff(offsets))[segments.start] == 1,
        str(scratch_dir),
    )
    assert actual.tolist() == [
        start for start, content in windows.items() if counts[content] == 1
    ]


@pytest.mark.parametrize(("limit", "block"), [(3, 3), (200, 7), (300, 1000)])
def test_index_matches_brute_force_suffix_sort(tmp_path, limit, block):
    random = Random(limit)
    scratch_fs = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    for _ in range(15):
        alphabet = b"ab\0\xff"[: random.randint(1, 4)]
        strings = [
            bytes(random.choices(alphabet, k=random.randint(1, 14)))
            for _ in range(random.randint(1, 9))
        ]
        data, offsets = to_flat_bytes(pa.array(strings))
        suffixes, _, starts, symbols = zip(
            *sorted(
                (string[n:], -len(string), offset + n, string[n - 1] if n else -1)
                for offset, string in zip(offsets.tolist(), strings)
                for n in range(len(string) + 1)
            )
        )
        lcp = (
            0,
            *(
                min(limit, len(os.path.commonprefix(pair)))
                for pair in zip(suffixes, suffixes[1:])
            ),
        )
        assert list(
            map(tuple, build_index(data, offsets, limit, scratch_fs, block))
        ) == [symbols, lcp, starts]
    assert not list(tmp_path.iterdir())


def test_repeated_windows_share_an_anchor_counted_at_least_twice(monkeypatch):
    monkeypatch.setattr(anchors, "_WINDOWS_AT_ONCE", 16)
    for seed in range(200):
        random = Random(seed)
        texts = [
            bytes(random.choices(b"aaab", k=random.randrange(40))) for _ in range(3)
        ]
        window_groups = anchors.group_windows_by_anchor(
            *to_flat_bytes(pa.array(texts, pa.binary())), 9, 6
        )
        anchor_counts, anchors_by_window = Counter(), {}
        for text_index, start, num_windows, anchor, count in zip(*window_groups):
            anchor_counts[anchor] += count
            for n in range(start, start + num_windows):
                anchors_by_window.setdefault(texts[text_index][n : n + 9], []).append(
                    anchor
                )
        assert sum(map(len, anchors_by_window.values())) == sum(
            max(0, len(text) - 8) for text in texts
        )
        assert all(
            len(set(window_anchors)) == 1
            and anchor_counts[window_anchors[0]] >= min(2, len(window_anchors))
            for window_anchors in anchors_by_window.values()
        )


@pytest.mark.parametrize(
    ("window", "anchor"), [(1, 1), (5, 5), (7, 1), (9, 6), (20, 18)]
)
def test_compact_segments_keep_windows_distinct_when_text_resembles_encoded_ids(
    tmp_path, monkeypatch, window, anchor
):
    monkeypatch.setattr(anchors, "_WINDOWS_AT_ONCE", 16)
    monkeypatch.setattr(abridged, "_ANCHORS_AT_ONCE", 5)
    for seed in range(40):
        random = Random(seed)
        alphabet = b"\0\1\0\0\0\0\2"[: random.randint(1, 7)]
        strings = [
            bytes(random.choices(alphabet, k=window + random.randrange(30)))
            for _ in range(1 + seed % 8)
        ]
        assert_finds_unique_windows(
            strings, random.choices([1, 1, 2], k=len(strings)), window, anchor, tmp_path
        )


def test_bwt_suffix_reads_per_byte_are_bounded_for_near_duplicates(tmp_path):
    random = Random(3)
    originals = [prose(random, 80).encode()[:300] for _ in range(50)]
    strings = [
        *originals,
        *(text[:260] + b"#" + text[261:] for text in originals),
        b"<" + b"-" * 397 + b">",
    ]
    with calls_of(collection_bwt._BackwardExtension, "read") as read_calls:
        assert_finds_unique_windows(strings, [1] * len(strings), 200, 180, tmp_path)
    assert (
        0
        < sum(len(block.symbols) for _, block, _ in read_calls)
        < 20 * sum(map(len, strings))
    )


def test_matches_brute_force_on_edge_cases_and_repeats_near_window_length(spark):
    random = Random(1)
    rows = make_edge_case_documents(8_000)
    for length in (199, 200, 201, 700):
        passage = ("é" + prose(random, 200))[: length - 1]
        rows += [
            (length, f"{prose(random, 50)}1{passage}2"),
            (-length, f"3{passage}4{prose(random, 50)}"),
        ]
    full_text = prose(random, 100)[:300]
    rows += [
        (20, full_text[:150]),
        (21, full_text[150:]),
        (22, full_text),
        (23, "x" * 200),
        (24, "y" * 201),
    ]
    assert_same_rows(
        remove_duplicate_substrings(create_documents_df(spark, rows)),
        compute_brute_force_repeats(rows, 200),
    )


def test_high_frequency_phrase_is_split_across_collections(spark, as_if_large):
    random = Random(2)

    def generate_noise() -> str:
        return "".join(random.choices("ab", k=random.randrange(30)))

    rows = [(n, f"{generate_noise()}hot phrase{generate_noise()}") for n in range(300)]
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, rows), window=18, collection_strings=16
    )
    assert_same_rows(result_df, compute_brute_force_repeats(rows, 18))


def test_empty_input(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).isEmpty()
