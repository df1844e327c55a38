"""Synthetic training examples for the PII detector, for use when no labelled data is available.

All values are randomly generated, not real PII. They are mixed with hard negatives that must not be redacted.
"""

import random
import string
from typing import NamedTuple

from payrisk.llm.pii_candidates import KINDS, Span, iban_remainder, luhn_remainder


class Example(NamedTuple):
    """A line of text annotated with all of its PII spans."""

    line: str
    spans: list[Span]


# Each placeholder in a template is replaced with a random choice from its values.
_PLACEHOLDER_CHARS = {
    "#": string.digits,
    "%": "23456789",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + "234567",
    "&": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
    "?": [str(octet) for octet in range(256)],
}

# (kind, context prefixes, value templates), with alternatives separated by "|". The kind is None for hard negatives.
_TEMPLATES = (
    (
        "email",
        "||mail |write to ",
        "~~~~.##@~~~~#.~~~|~~~~~ [at] ~~~~ [dot] ~~|~~~(at)~~~~~~.~~~|é~~~@~~~~.~~",
    ),
    (
        "email",
        "||mail |contact: ",
        "~~~~~ at ~~~~~ dot ~~~|~~~.~~~~~~ @ ~~~~.~~.~~|~~~~~~~~#[at]~~~~~~~[dot]~~~",
    ),
    (
        "ip",
        "|||ip |host=|login from ",
        "?.?.?.?|?.?.?.?|%#.?.?.#|2&&&:&&&::&&&&:&|&&&&:&&&&:&&:&&&&:&:&&&:&&&&:&&&&",
    ),
    (
        "card",
        "|||card |paid with ",
        "4###############|4### #### #### ####|5###-####-####-####|37## ###### #####",
    ),
    (
        "card",
        "||carte |visa: ",
        "5###############|6011############|4###.####.####.####|34#############",
    ),
    (
        "phone",
        "|||phone: |call |Tel. ",
        "+1 (%##) %##-####|(%##) %##-####|%##-%##-####|%##.%##.####|0% ## ## ## ##",
    ),
    (
        "phone",
        "||mobile |fax ",
        "+%# ### #######|+%# # ## ## ## ##|+%##########|0%## #######|0%# #### ####",
    ),
    (
        "phone",
        "phone: |call |tel |Telefon ",
        "%#########|%##-####|%## ### ###|0%##/######",
    ),
    (
        "national_id",
        "|SSN |social security no. ",
        "%##-##-####|0##-##-####|1##-##-####",
    ),
    ("national_id", "SSN: |tax id ", "#########|### ## ####"),
    (
        "iban",
        "|IBAN |account ",
        "DE00 #### #### #### #### ##|FR00#######################|GB00ABCD##############",
    ),
    (
        "secret",
        "|||key |Bearer ",
        f"AKIA^^^^^^^%^^^^^^^^|~~~_***#{'*' * 32}|~~-***#{'*' * 20}",
    ),
    (
        "secret",
        'password=|token = "|api_key: |secret=|pwd: ',
        f"{'&' * 18}|{'&' * 40}|********|~~~~~~##!|{'*' * 24}",
    ),
    (
        None,
        "||order |invoice |ref: ",
        "%#######|%########|%#########|%###########|%##-#######-#######|20##-######",
    ),
    (
        None,
        "||date: |on ",
        "20##-0%-1#|1#.0%.20##|0%/2#/19##|20##-0%-2# 1#:3#:0#|19##-20##|1#:4#:2#",
    ),
    (None, "||version |build ", "#.##.#|#.#.%###.###|1#.#.%####.%###|v#.#.#-%#####"),
    (
        None,
        "||total |about ",
        "% ### ###|%#.###.###|%.###.###.%##0|#.########|-##.###### ##.######|(19##) %##-%##",
    ),
    (None, "|ISBN |serial ", "978-#-###-#####-#|978##########|^^##^^^^####^^^^ ^^"),
    (
        None,
        "",
        "## ## ## ## ## ##|# # # # # # # #|19## 19## 20## 20##|### ### ### ###|#.# ##.# #.##|%###############",
    ),
    (
        None,
        "|commit |sha: |checksum=",
        f"{'&' * 40}|{'&' * 32}|&&&&&&&&-&&&&-4&&&-&&&&-&&&&&&&&&&&&",
    ),
    (
        None,
        "~~~~: |~~~~~=|note: |see https:|size=",
        "~~~~~~~|~~~~~~~~~~~|//~~~~~.~~~/~~~~#|~~~~_~~~~|%#####|~~~~~(~~)",
    ),
    (
        None,
        "",
        "~~~~~~_~~~~~_v#_~~~~|~~~~~-~~~~~~-20##-~~~|~~~~~~~~~~~~~~~##|&&:&&:&&|~~~~@#.#.#",
    ),
)


def generate_synthetic_examples(count: int, seed: int = 0) -> list[Example]:
    """Generate lines of random words, each with one to three PII or hard-negative values, which may be adjacent."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: random.Random) -> Example:
    line, spans = "", []
    for _ in range(rng.choice((1, 1, 2, 3))):
        kind, prefixes, templates = rng.choice(_TEMPLATES)
        line += _generate_filler(rng) + _fill_template(rng, prefixes)
        value = _with_check_digits(kind, _fill_template(rng, templates))
        if kind:
            spans.append(Span(len(line), KINDS.index(kind), len(line) + len(value)))
        line += (
            value + '"' * line.endswith('"') + rng.choice((" ", " ", " ", ", ", ". "))
        )
    return Example((line + _generate_filler(rng)).rstrip(), spans)


def _generate_filler(rng: random.Random) -> str:
    return "".join(
        _fill_template(rng, "~ |~~ |~~~~ |~~~~~~~, |~~~~~. ")
        for _ in range(rng.randrange(4))
    )


def _fill_template(rng: random.Random, alternatives: str) -> str:
    template = rng.choice(alternatives.split("|"))
    return "".join(
        rng.choice(_PLACEHOLDER_CHARS[char]) if char in _PLACEHOLDER_CHARS else char
        for char in template
    )


def _with_check_digits(kind: str | None, value: str) -> str:
    if kind == "card":
        return value[:-1] + str(
            -luhn_remainder("".join(filter(str.isdigit, value[:-1])) + "0") % 10
        )
    return (
        f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
        if kind == "iban"
        else value
    )
