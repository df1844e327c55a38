"""Base patterns, candidate generation and feature extraction for PII detection.

Spans never cross a line break, and all patterns run in time linear in the line length.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret")

# Only lines that match this pattern can contain a span.
PREFILTER_PATTERN = r"(?i)[0-9@=:]|[\[(]at[\])]| dot "

_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+){3}")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NUMBER_RUN = re.compile(r"[+(]?[0-9](?:[ ()./+-]{0,3}[0-9])+")
_NUMBER_GROUP = re.compile(r"[+(]?([0-9]+)")
_DOT = r"(?:\.| dot | ?[\[(]dot[\])] ?)"
_CANDIDATE_PATTERNS = (
    (
        "email",
        re.compile(
            rf"(?i)(?<![\w.+-])([\w.+-]{{1,64}}+(?: ?@ ?| ?[\[(]at[\])] ?)[\w-]+(?:{_DOT}[\w-]+)+)"
        ),
    ),
    (
        "email",
        re.compile(r"(?i)(?<![\w.+-])([\w.+-]{1,64}+ at [\w-]+(?: dot [\w-]+)+)"),
    ),
    (
        "ip",
        re.compile(
            r"(?<![\w:])([0-9A-Fa-f]{1,4}(?::{1,2}[0-9A-Fa-f]{1,4}){2,7})(?![\w:])"
        ),
    ),
    (
        "iban",
        re.compile(r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
    ),
    ("secret", re.compile(r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])([A-Za-z0-9_-]{16,})")),
    ("secret", re.compile(r"""[=:] ?["']?([^\s"',;=:]{5,}[^\s"',;=:.])""")),
)

# Keywords that typically precede each kind of PII, and keywords that precede non-PII numbers.
_CONTEXT_KEYWORDS = {
    "email": "mail|contact|write|courriel|correo",
    "ip": r"\bip|host|client|address|login",
    "card": "card|visa|karte|carte|tarjeta|paid",
    "phone": r"phone|\btel|call|mobil|fax|móvil",
    "national_id": "ssn|social|tax",
    "iban": "iban|account|konto|compte|cuenta",
    "secret": "pass|pwd|secret|token|key|bearer",
}
_CONTEXT_PATTERN_BY_KIND = {
    kind: re.compile(keywords) for kind, keywords in _CONTEXT_KEYWORDS.items()
}
_NON_PII_CONTEXT_PATTERN = re.compile(
    r"order|invoice|isbn|version|build|serial|date|total|commit|sha|checksum|\bref|tracking"
)
_CONTEXT_WINDOW_CHARS = 24


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of code points. ``kind`` is an index into ``KINDS``."""

    start: int
    kind: int
    end: int


def find_base_spans(line: str) -> Iterator[Span]:
    """Yield each base pattern's leftmost, non-overlapping matches that pass validation. These are always redacted."""
    min_start = 0
    for match in _AT_DOMAIN.finditer(line):
        start = min_start + len(
            line[min_start : match.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = match.end() if start < match.start() else match.start()
        if start < match.start():
            yield _make_span("email", start, match.end())
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        yield from (
            _make_span(kind, *match.span())
            for match in pattern.finditer(line)
            if _is_valid(kind, match[0])
        )


def candidates(line: str) -> list[Span]:
    """Return all spans that loosely match a PII format.

    Candidates may overlap because every run of consecutive digit groups is considered.
    """
    spans = {
        _make_span(kind, *match.span(1))
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(line)
    }
    for run in _NUMBER_RUN.finditer(line):
        groups = list(_NUMBER_GROUP.finditer(line, *run.span()))
        for i, first_group in enumerate(groups):
            num_digits = 0
            for num_groups, last_group in enumerate(groups[i : i + 7], 1):
                num_digits += len(last_group[1])
                matches_format = {
                    "ip": num_groups == 4
                    and line.count(".", first_group.start(), last_group.end()) == 3,
                    "card": 13 <= num_digits <= 19,
                    "phone": 7 <= num_digits <= 15,
                    "national_id": num_digits == 9,
                }
                spans.update(
                    _make_span(kind, first_group.start(), last_group.end())
                    for kind in matches_format
                    if matches_format[kind]
                )
    return sorted(spans)


def features(line: str, span: Span) -> list[int]:
    """Return a feature vector of small integers encoding the span's kind, format and context."""
    kind = KINDS[span.kind]
    value = line[span.start : span.end]
    group_lengths = [len(group) for group in re.findall(r"[^\W_]+", value)] or [0]
    digits = _extract_digits(value)
    before = line[max(0, span.start - _CONTEXT_WINDOW_CHARS) : span.start].lower()
    after = line[span.end : span.end + 2]
    # A context keyword applies only to the nearest value.
    keyword_context = re.split("[0-9@]", before)[-1]
    format_features = [
        len(value),
        len(digits),
        sum(map(str.islower, value)),
        sum(map(str.isupper, value)),
        len(re.findall("[g-zG-Z]", value)),
        len(group_lengths),
        min(group_lengths),
        max(group_lengths),
        *(group_lengths + [0, 0])[:3],
        group_lengths[-1],
        *map(value.count, " -./:+(_"),
        value.count("(") == value.count(")"),
        value.startswith("+"),
        int(digits[:1] or 0),
        _is_valid(kind, value),
    ]
    context_features = [
        *map(_character_class, (before[-2:-1], before[-1:], after[:1], after[1:])),
        bool(_CONTEXT_PATTERN_BY_KIND[kind].search(keyword_context)),
        bool(_NON_PII_CONTEXT_PATTERN.search(keyword_context)),
    ]
    return [*(kind == other for other in KINDS), *format_features, *context_features]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the final check digit is valid."""
    return (
        sum(map(int, digits[::-2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    ) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_valid(kind: str, value: str) -> bool:
    digits = _extract_digits(value)
    if kind == "ip" and ":" in value:
        return value.count("::") == 1 or value.count(":") == 7
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
        return all(
            octet.isdigit() and len(octet) <= 3 and int(octet) <= 255
            for octet in octets
        )
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_remainder(digits) == 0
    if kind == "phone":
        return 10 <= len(digits) <= 15
    return kind == "iban" and iban_remainder(value) == 1


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _character_class(char: str) -> int:
    """Encode a neighbouring character as an ordinal. Higher values suggest the span is part of a longer token."""
    if not char or char.isspace():
        return 0
    return (
        5
        if char.isdigit()
        else 4 if char.isalpha() else 3 if char in "-/)+" else 2 if char == "." else 1
    )


def _make_span(kind: str, start: int, end: int) -> Span:
    return Span(start, KINDS.index(kind), end)
