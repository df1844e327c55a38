import math
import re
from collections import Counter
from random import Random

import pytest

from payrisk.llm import jobs, jobs_sql
from payrisk.llm.quality import NgramRatios, fit_ngram_ratios, score_quality
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    get_physical_plan,
    prose,
    run_documents_sql,
)
from tests.support import assert_same_rows, index_by_key, collect_records

NEUTRAL_RATIOS = NgramRatios([0.0, 0.0])


def extract_ngrams(text: str) -> list:
    tokens = re.findall(r"[^\W_]+|[^\w\s]+", text)
    return [*tokens, *zip(tokens, tokens[1:])]


def test_metrics_match_reference_sql_on_edge_cases_and_repetitive_texts(spark):
    random = Random(1)
    repetitive_texts = [
        "a a a a a",
        "a a a a a a",
        "1 2 3 4 5 x 1 2 3 4\n5 y",
        "x\n\nx\n \n \nx \nx",
        "<#*$%&|>!",
    ]
    repetitive_texts += [
        " ".join(random.choices("ab", k=length)) for length in range(6, 30)
    ]
    docs_df = create_documents_df(
        spark, [*make_edge_case_documents(), *enumerate(repetitive_texts, 100)]
    )
    expected = run_documents_sql(docs_df, jobs_sql.TEXT_METRICS_SQL)
    scored_df = score_quality(docs_df, NEUTRAL_RATIOS)
    actual = collect_records(scored_df)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    assert all(
        row["kept"] is not row["base_failed"] and row["a.b"] == "theirs"
        for row in actual
    )


def test_score_is_mean_ngram_log_ratio(spark):
    texts = ["the cat sat.", "the cat, the dog", "buy $$$ now!!", "", "the dog sat"]
    trusted_counts, raw_counts = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts[:2], texts)
    )
    scale = trusted_counts.total() / raw_counts.total()
    expected = {
        n: sum(
            math.log((trusted_counts[g] + 1) / (raw_counts[g] * scale + 1))
            for g in extract_ngrams(text)
        )
        / max(1, len(extract_ngrams(text)))
        for n, text in enumerate(texts)
    }
    docs_df = create_documents_df(spark, enumerate(texts))
    scored_df = score_quality(
        docs_df, fit_ngram_ratios(docs_df.where("doc_id < 2"), docs_df)
    )
    assert index_by_key(scored_df, "doc_id", "log_ratio") == pytest.approx(
        expected, abs=1e-4
    )


def test_score_threshold_is_inclusive(spark):
    docs_df = create_documents_df(spark, [(1, prose(Random(0), 30))])
    assert [
        score_quality(docs_df, NEUTRAL_RATIOS, threshold).first().kept
        for threshold in (0.0, 1e-9)
    ] == [True, False]


def test_log_ratios_are_zero_without_trusted_text(spark):
    docs_df = create_documents_df(spark, [(1, "a b"), (2, None)])
    empty_df = create_documents_df(spark, [])
    assert set(fit_ngram_ratios(empty_df, docs_df, bucket_bits=3).log_ratios) == {0}
    assert score_quality(
        empty_df, fit_ngram_ratios(empty_df, empty_df, bucket_bits=3)
    ).isEmpty()


def test_separates_low_and_high_quality_on_held_out_data(spark, medium_dir):
    docs_df = jobs.read_texts(spark, medium_dir).join(
        jobs.read_labels(spark, medium_dir), "doc_id", "left"
    )
    ratios = fit_ngram_ratios(docs_df.where("quality = 1 AND doc_id % 2 = 0"), docs_df)
    held_out_pdf = (
        score_quality(docs_df.where("doc_id % 2 = 1"), ratios)
        .select("quality", "kept")
        .toPandas()
    )
    keep_rates = held_out_pdf.groupby("quality").kept.mean()
    assert keep_rates[0] <= 0.05 and keep_rates[1] >= 0.95


def test_job_matches_reference_sql_without_python_udfs(spark, small_dir):
    report_df = jobs.document_quality(spark, small_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report_df))
    expected = run_documents_sql(
        jobs.read_texts(spark, small_dir), jobs_sql.TEXT_METRICS_SQL
    )
    assert_same_rows(report_df.drop("kept", "log_ratio"), expected)
