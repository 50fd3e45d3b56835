"""PII span extraction: strict patterns whose matches are always accepted, and loose ones that generate candidates.

Every pattern runs in linear time, and none matches across a line feed.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "iban", "ssn")


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_LOOSE_EMAIL = re.compile(
    rf"(?<![\w.%+-])(?=([\w.%+-]++{_AT}[\w-]++)((?:{_DOT}[\w-]++){{1,5}}))",
    re.IGNORECASE,
)
_EMAIL_HINT = re.compile(r"@|[\[({](?:at|dot)[\])}]| dot ", re.IGNORECASE)
_DOMAIN_LABEL = re.compile(rf"{_DOT}[\w-]+", re.IGNORECASE)
_LOOSE_IP = re.compile(
    r"(?<![0-9])(?=([0-9]{1,3}(?:(?:\.|\[\.\]| dot )[0-9]{1,3}){3})(?![0-9]))"
)
_IPV6 = re.compile(
    r"(?<![\w:])([0-9a-f]{0,4}(?::[0-9a-f]{0,4}){2,7})(?![\w:])", re.IGNORECASE
)
_IBAN = re.compile(r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b")
_NUMBER_GROUP = re.compile(r"\+?[0-9]+|\([0-9]+\)")
_NUMBER_RUN = re.compile(
    r"(?:\+?[0-9]++|\([0-9]++\))(?:[ ./-]{0,3}(?:[0-9]++|\([0-9]++\)))*+"
)
DIGIT_COUNTS_BY_KIND = {
    "phone": range(7, 16),
    "card": range(13, 20),
    "ssn": range(9, 10),
}
_MAX_DIGITS = max(map(max, DIGIT_COUNTS_BY_KIND.values()))

# Lines that do not match have no base spans or candidates. The regex syntax works in both Python and Arrow.
PREFILTER_PATTERN = r"(?i)[0-9@]|[\[({](?:at|dot)[\])}]| dot |::"


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield each strict pattern's valid, leftmost non-overlapping matches. Spans of different kinds may overlap."""
    min_start = 0
    for match in _AT_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : match.start()].rstrip(_LOCAL_PART))
        if start < match.start():
            yield Span("email", start, match.end())
        min_start = match.end() if start < match.start() else match.start()
    for match in _DOTTED_QUAD.finditer(text):
        if all(
            int(octet.lstrip("0")[:4] or "0") <= 255 for octet in match[0].split(".")
        ):
            yield Span("ip", *match.span())
    for match in _DIGIT_RUN.finditer(text):
        if 16 <= len(extract_digits(match[0])) <= 19 and passes_luhn(
            extract_digits(match[0])
        ):
            yield Span("card", *match.span())
    for match in _INTERNATIONAL_PHONE.finditer(text):
        if 8 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate PII spans. They may overlap with different boundaries or kinds, and most are false positives."""
    for match in _LOOSE_EMAIL.finditer(text) if _EMAIL_HINT.search(text) else ():
        yield from (
            Span("email", match.start(), label.end())
            for label in _DOMAIN_LABEL.finditer(text, *match.span(2))
        )
    for kind, pattern in (("ip", _LOOSE_IP), ("ip", _IPV6), ("iban", _IBAN)):
        yield from (Span(kind, *match.span(1)) for match in pattern.finditer(text))
    for run in _NUMBER_RUN.finditer(text):
        yield from _find_number_spans(text, *run.span())


def _find_number_spans(text: str, run_start: int, run_end: int) -> Iterator[Span]:
    """Yield every span of consecutive digit groups in the run whose digit count is valid for a PII kind."""
    groups = [
        (*group.span(), len(extract_digits(group[0])))
        for group in _NUMBER_GROUP.finditer(text, run_start, run_end)
    ]
    for index, (start, _, _) in enumerate(groups):
        num_digits = 0
        # Each group has at least one digit, so a span of more than _MAX_DIGITS groups is too long for any kind.
        for _, end, group_size in groups[index : index + _MAX_DIGITS]:
            num_digits += group_size
            yield from (
                Span(kind, start, end)
                for kind, valid_counts in DIGIT_COUNTS_BY_KIND.items()
                if num_digits in valid_counts
            )


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 mod-97 remainder, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
