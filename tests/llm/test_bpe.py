import hashlib
import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from payrisk.llm import batches, jobs
from payrisk.llm.bpe import BytePairCodec, MergeTable
from payrisk.sources.tables import create_local_df
from tests.llm.corpus import create_documents_df, make_edge_case_documents
from tests.support import collect_records

WITH_WORD_ENDS = "word_bpe_49k.json"
LOSSLESS = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *(" ", "  ", "\n", "\r\n", "\t", "\xa0", "　", "\x1c", "\x85", "\0"),
    *(
        "a",
        "It",
        "'s",
        "'LL",
        "'",
        ".",
        "!",
        ",",
        "12",
        "aaaaa",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<",
        "̸",
    ),
    *("é", "é", "ΟΣ", "İ", "ß", "×", "日本", "😀"),
]


def get_vocabulary_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.mark.parametrize("name", [WITH_WORD_ENDS, LOSSLESS])
def test_encode_matches_tokenizers_library_on_edge_cases(name, monkeypatch):
    monkeypatch.setattr(batches, "_MEMO_BYTES", 100_000)
    random = Random(0)
    codec = BytePairCodec(get_vocabulary_path(name))
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    for _ in range(4):
        texts = [
            "".join(random.choices(EDGE_CASE_FRAGMENTS, k=random.randrange(12)))
            for _ in range(1500)
        ]
        texts += [
            f"a{chr(random.randrange(0xD800))}B {chr(random.randrange(256))}"
            for _ in range(500)
        ]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert codec.encode_batch(pa.array(texts)).to_pylist() == expected


def test_round_trip_preserves_edge_case_texts(spark):
    codec = BytePairCodec(get_vocabulary_path(LOSSLESS))
    docs_df = create_documents_df(spark, make_edge_case_documents())
    rows = collect_records(
        docs_df.withColumn("back", codec.decode(codec.encode("text")))
    )
    assert len(rows) == len(make_edge_case_documents()) and all(
        row["back"] == (row["text"] or "") for row in rows
    )
    assert docs_df.limit(0).select(codec.round_trip("text")).collect() == []


def test_decode_skips_null_and_unknown_ids_and_replaces_invalid_utf8(spark):
    codec = BytePairCodec(get_vocabulary_path(LOSSLESS))
    ids_df = create_local_df(
        spark, [(None,), ([],), ([0, None, -1, 10**6, 0],), ([127],)], "ids array<int>"
    )
    assert [text for (text,) in ids_df.select(codec.decode("ids")).collect()] == [
        "",
        "",
        "!!",
        "�",
    ]


def test_identical_pairs_merge_left_to_right_within_word_boundaries():
    tokens, word_ids = MergeTable.of([(0, 0, 1), (1, 1, 2)]).apply(
        np.zeros(8, np.int32), np.array([0] * 5 + [1] * 3)
    )
    assert list(zip(tokens, word_ids)) == [(2, 0), (0, 0), (1, 1), (0, 1)]


def test_job_digests_match_tokenizers_library(spark, small_dir):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(WITH_WORD_ENDS))
    expected = []
    for doc_id, text in (
        jobs.read_texts(spark, small_dir).select("doc_id", "text").collect()
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert sorted(jobs.token_digests(spark, small_dir).collect()) == sorted(expected)
