"""Tests for the corpus pipeline. All documents, insults and addresses are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from payrisk.sources.scratch import materialize
from payrisk.sources.tables import create_local_df
from tests.llm.corpus import create_documents_df, make_edge_case_documents, prose
from tests.llm.test_bpe import WITH_WORD_ENDS, get_vocabulary_path
from tests.llm.test_classifiers import insulting
from tests.support import collect_records


@pytest.fixture
def data_folder(spark, tmp_path):
    def write_inputs(rows, labels) -> str:
        docs_df = create_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("bigint")
        )
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        create_local_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write_inputs


def test_each_stage_transforms_input_and_handles_edge_cases(spark, data_folder):
    random = Random(5)
    labelled_rows = [
        (n, (prose if n % 4 else insulting)(random, 40)) for n in range(100, 300)
    ]
    original = prose(random, 400)
    injected_rows = [
        (20, original),
        (21, original.upper()),
        (22, original + "  "),
        (23, "write to kim@example.org today"),
    ]
    input_dir = data_folder(
        [*make_edge_case_documents(), *injected_rows, *labelled_rows],
        [(n, int(n % 4 == 0)) for n, _ in labelled_rows],
    )

    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    input_dtypes, rows_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, input_dir))
        rows_by_stage[name] = collect_records(docs_df)

    def get_unlabelled_ids(stage_name: str) -> list[int]:
        return sorted(
            row["doc_id"] or 0
            for row in rows_by_stage[stage_name]
            if (row["doc_id"] or 0) < 100
        )

    assert get_unlabelled_ids("toxicity") == [
        0,
        0,
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        6,
        7,
        8,
        20,
        21,
        22,
        23,
    ]
    assert get_unlabelled_ids("exact_dedup") == [0, 2, 3, 4, 5, 6, 6, 7, 8, 21, 22, 23]
    assert (
        get_unlabelled_ids("simhash_near_dedup")
        == get_unlabelled_ids("pii")
        == [0, 2, 4, 5, 6, 6, 7, 8, 21, 23]
    )
    assert ("write to [EMAIL] today", 22) in [
        (row["text"], row["n_chars"]) for row in rows_by_stage["pii"]
    ]
    packed_ids = {row["doc_id"] or 0 for row in rows_by_stage["best_fit_packing"]}
    assert packed_ids == {
        *get_unlabelled_ids("pii"),
        *(n for n, _ in labelled_rows if n % 4),
    }


def test_interrupted_build_resumes_and_writes_tokens_of_cleaned_texts(
    spark, data_folder, tmp_path, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    input_dir = data_folder(
        [
            (1, "Mail kim@example.org"),
            (2, "mail kim@example.org"),
            (3, "plain words"),
            (4, None),
        ],
        [],
    )
    output_dir = str(tmp_path / "corpus")
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*stages[:2], *((name, interrupt) for name, _ in stages[2:])],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.build_corpus(spark, input_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, interrupt) for name, _ in stages[:2]), *stages[2:]],
    )
    assert [
        row["rows"]
        for row in collect_records(
            corpus_pipeline.build_corpus(spark, input_dir, output_dir)
        )
    ] == [4, 4, 3, 3, 3, 1]

    (sequence,) = collect_records(spark.read.parquet(f"{output_dir}/sequences"))
    tokenizer = Tokenizer.from_file(get_vocabulary_path(WITH_WORD_ENDS))
    expected_texts = {2: "mail [EMAIL]", 3: "plain words", 4: ""}
    pieces = np.split(np.frombuffer(sequence["ids"], "<u4"), sequence["offsets"][1:])
    assert {
        doc_id: ids.tolist() for doc_id, ids in zip(sequence["doc_ids"], pieces)
    } == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in expected_texts.items()
    }


def test_empty_input(spark, data_folder):
    assert corpus_pipeline.run(spark, data_folder([], [])).isEmpty()
