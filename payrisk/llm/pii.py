"""Detection and redaction of personally identifiable information (PII).

Four strict base patterns match spans that are always redacted. High-recall generators propose many more candidates,
which may overlap. Boosted trees score them on format and context, and a calibrated threshold per kind filters them.
A vectorised prefilter skips lines that cannot match, and no text is shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions import ColumnLike, as_column
from payrisk.llm.batches import map_text_batches
from payrisk.llm.boosting import BoostedTrees, fit_boosted_trees
from payrisk.llm.pii_candidates import (
    PREFILTER_PATTERN,
    KINDS,
    Span,
    find_base_spans,
    candidates,
    features,
)
from payrisk.llm.pii_examples import Example, generate_synthetic_examples
from payrisk.llm.ragged import lengths_to_offsets
from payrisk.llm.training import (
    fit_logistic_regression,
    sigmoid,
    threshold_for_precision,
)

NUM_TRAINING_EXAMPLES = 4_000
TARGET_PRECISION = 0.95

_MIN_THRESHOLD = 0.3
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, score: double, is_base: boolean>>"
)
_SPAN_FIELDS = dict(
    kind=pa.string(),
    start=pa.int32(),
    end=pa.int32(),
    score=pa.float64(),
    is_base=pa.bool_(),
)

# A span, its score, and whether a base pattern matched it.
Finding = tuple[Span, float, bool]


@dataclass(frozen=True)
class PiiDetector:
    """Boosted-tree PII detector with Platt scaling (slope, intercept) and a probability threshold per kind."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: np.ndarray

    def spans(self, text: ColumnLike) -> Column:
        """Return PII spans sorted by ``start``, then kind. Offsets are in code points, with ``end`` exclusive."""

        def detect_batch(texts: pa.Array) -> pa.Array:
            rows = [
                [
                    (KINDS[s.kind], s.start, s.end, *metadata)
                    for s, *metadata in findings
                ]
                for findings in self._findings(texts)
            ]
            return pa.array(rows, pa.list_(pa.struct(_SPAN_FIELDS)))

        return map_text_batches(detect_batch, text, _SPANS_SCHEMA)

    def redacted(self, text: ColumnLike) -> Column:
        """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans are merged under the first one's tag."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            pairs = zip(texts, self._findings(texts))
            return pa.array(
                [
                    (
                        _replace_spans_with_tags(text.as_py(), findings)
                        if findings
                        else None
                    )
                    for text, findings in pairs
                ],
                pa.string(),
            )

        return F.coalesce(
            map_text_batches(redact_batch, text, "string"), as_column(text)
        )

    def _findings(self, texts: pa.Array) -> list[list[Finding]]:
        text_lines = pc.split_pattern(texts, "\n")
        line_starts = lengths_to_offsets(
            pc.utf8_length(text_lines.values).to_numpy() + 1
        )
        first_lines = text_lines.offsets.to_numpy()
        line_indices = np.flatnonzero(
            pc.match_substring_regex(text_lines.values, PREFILTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
        )
        lines = text_lines.values.take(line_indices).to_pylist()
        text_indices = first_lines.searchsorted(line_indices, "right") - 1
        line_offsets = (
            line_starts[line_indices] - line_starts[first_lines[text_indices]]
        ).tolist()

        findings = [[] for _ in range(len(texts))]
        for line, scored_spans, text_index, offset in zip(
            lines, self._likely_candidates(lines), text_indices, line_offsets
        ):
            for span, *metadata in sorted(_resolve_overlaps(line, scored_spans)):
                findings[text_index].append(
                    (Span(span.start + offset, span.kind, span.end + offset), *metadata)
                )
        return findings

    def _likely_candidates(self, lines: list[str]) -> list[list[tuple[float, Span]]]:
        accepted_by_line = [[] for _ in lines]
        for batch in batched(
            ((i, span) for i, line in enumerate(lines) for span in candidates(line)),
            10_000,
        ):
            log_odds = self.trees.log_odds(
                np.array([features(lines[i], span) for i, span in batch])
            )
            for (i, span), score in zip(
                batch, sigmoid(np.polyval(self.calibration, log_odds)).tolist()
            ):
                if score >= self.thresholds[span.kind]:
                    accepted_by_line[i].append((score, span))
        return accepted_by_line


def fit_detector(
    examples: Sequence[Example], precision: float = TARGET_PRECISION
) -> PiiDetector:
    """Train a PII detector on annotated lines.

    A candidate is labelled positive only if it exactly matches an annotated span. Every fourth line is held out to
    calibrate the scores and to choose, for each kind, the lowest threshold that meets the target ``precision``.
    """
    samples = [
        (i, example, span)
        for i, example in enumerate(examples)
        for span in candidates(example.line)
    ]
    feature_matrix = np.array(
        [features(example.line, span) for _, example, span in samples]
    )
    labels = np.array([span in example.spans for _, example, span in samples])
    is_holdout, kinds = np.array([i % 4 == 3 for i, _, _ in samples]), np.array(
        [span.kind for *_, span in samples]
    )

    trees = fit_boosted_trees(feature_matrix[~is_holdout], labels[~is_holdout])
    log_odds, labels, kinds = (
        trees.log_odds(feature_matrix[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    calibration = fit_logistic_regression(log_odds, labels, np.ones(len(labels)))
    scores = sigmoid(np.polyval(calibration, log_odds))
    thresholds = [
        threshold_for_precision(scores[kinds == i], labels[kinds == i], precision)
        for i in range(len(KINDS))
    ]
    return PiiDetector(trees, calibration, np.maximum(thresholds, _MIN_THRESHOLD))


@cache
def default_detector(examples: int = NUM_TRAINING_EXAMPLES) -> PiiDetector:
    """Return a corpus-independent detector trained on the given number of synthetic examples."""
    return fit_detector(generate_synthetic_examples(examples))


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add a ``spans`` array column with fields ``kind``, ``start``, ``end``, ``score`` and ``is_base``.

    Base spans are always kept, with score 1. Among overlapping candidates the highest-scoring one is kept, with ties
    broken by earliest start. Texts are never truncated, and null or empty texts have no spans. Rows are processed
    independently, so duplicate rows get identical results and empty input gives empty output. An existing ``spans``
    column is overwritten; all other columns are preserved.
    """
    return docs.withColumn("spans", detector.spans("text"))


def redact(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace the spans that :func:`detect_pii` finds in ``text`` with tags. All rows are kept and nulls stay null."""
    return docs.withColumn("text", detector.redacted("text"))


def _resolve_overlaps(
    line: str, scored_spans: list[tuple[float, Span]]
) -> Iterator[Finding]:
    """Yield all base spans, then non-overlapping candidates selected greedily by score.

    Candidates that are fully covered by base spans are omitted.
    """
    base_mask = bytearray(len(line))
    selected_mask = bytearray(len(line))
    for span in find_base_spans(line):
        base_mask[span.start : span.end] = b"\1" * (span.end - span.start)
        yield span, 1.0, True
    for score, span in sorted(scored_spans, key=lambda candidate: -candidate[0]):
        if 1 not in selected_mask[span.start : span.end]:
            selected_mask[span.start : span.end] = b"\1" * (span.end - span.start)
            if 0 in base_mask[span.start : span.end]:
                yield span, score, False


def _replace_spans_with_tags(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for span, _, _ in findings:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{KINDS[span.kind].upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
