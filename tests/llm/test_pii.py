"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import re
from random import Random

import numpy as np
import pytest

from payrisk.llm import jobs
from payrisk.llm.boosting import fit_boosted_trees
from payrisk.llm.pii import default_detector, detect_pii, redact
from payrisk.llm.pii_candidates import BASE_KINDS, KINDS, find_base_spans
from payrisk.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import create_documents_df, make_edge_case_documents
from tests.support import index_by_key, collect_records

REFERENCE_PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def find_reference_matches(text: str) -> list[tuple[int, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_sum = sum(
            digit * (1 + n % 2) - 9 * (n % 2 and digit > 4)
            for n, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        (match.start(), kind, match.end())
        for kind, match in matches
        if is_valid(BASE_KINDS[kind], match[0])
    )


def test_base_spans_match_reference_patterns():
    random = Random(0)
    fragments = [
        *"a@.- +1é_",
        "b.c",
        "0255",
        "256",
        "1.2",
        "4242424242424242",
        "+1 (234) 567",
    ]
    for _ in range(20_000):
        line = "".join(random.choices(fragments, k=random.randrange(12)))
        assert sorted(find_base_spans(line)) == find_reference_matches(line), line


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).integers(10, size=(2_000, 4))
    labels = (features[:, 0] > 3) ^ (features[:, 1] > 6)
    model = fit_boosted_trees(features[:1_000], labels[:1_000], trees=10, depth=3)
    assert ((model.log_odds(features[1_000:]) > 0) == labels[1_000:]).all()


def test_precision_and_recall_on_unseen_examples(spark):
    examples = generate_synthetic_examples(600, seed=1)
    result_df = detect_pii(
        create_documents_df(spark, enumerate(example.line for example in examples)),
        default_detector(),
    )
    spans = [
        (row["doc_id"], span)
        for row in collect_records(result_df)
        for span in row["spans"]
    ]
    detected = {
        (n, span["start"], KINDS.index(span["kind"]), span["end"]): span["is_base"]
        for n, span in spans
    }
    expected = {
        (n, *span) for n, example in enumerate(examples) for span in example.spans
    }
    non_base = {span_key for span_key, is_base in detected.items() if not is_base}
    assert (
        len(expected & detected.keys()) >= 0.97 * len(expected)
        and len(expected & non_base) >= 0.97 * len(non_base) > 100
    )


@pytest.mark.parametrize(
    ("unit", "clue"), [("a", "@"), ("1", ""), ("a.", ":"), ("a-", "=")]
)
def test_very_long_words_are_scanned_in_linear_time(spark, unit, clue):
    assert (
        redact(
            create_documents_df(spark, [(1, unit * 200_000 + clue)]), default_detector()
        )
        .select("text")
        .first()
        .text
    )


def test_redaction_replaces_only_pii(spark):
    expected_by_input = {
        "😀é\nmail kim@example.org, or kim [at] example [dot] org": "😀é\nmail [EMAIL], or [EMAIL]",
        "+1 (569) 555-0133 4242424242424242": "[PHONE] [CARD]",
        "call 415-555-0132 from 192.0.2.7\npassword=3da3a2ce706927ddf6": "call [PHONE] from [IP]\npassword=[SECRET]",
        "Version 2.0, order 48213977 of 2024-03-11": "Version 2.0, order 48213977 of 2024-03-11",
    }
    rows = [*make_edge_case_documents(), *enumerate(expected_by_input, 100)]
    redacted = collect_records(
        redact(create_documents_df(spark, rows), default_detector())
    )
    assert [(row["doc_id"], row["text"], row["spans"]) for row in redacted] == [
        (doc_id, expected_by_input.get(text, text), "theirs") for doc_id, text in rows
    ]
    assert (
        detect_pii(create_documents_df(spark, []), default_detector()).collect() == []
    )


def test_job_reports_base_spans(spark, small_dir):
    report = index_by_key(jobs.personal_data(spark, small_dir), "doc_id")
    for doc_id, text in (
        jobs.read_texts(spark, small_dir).select("doc_id", "text").collect()
    ):
        row, base_spans = report[doc_id], [
            f"{KINDS[kind]}:{start}:{end}"
            for start, kind, end in find_reference_matches(text)
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in base_spans)
            for kind in BASE_KINDS
        )
        assert set(base_spans) <= set(row["spans"].split(","))
