"""Feature extraction for the tree-based PII classifier: a candidate's format and surrounding characters and words."""

import ipaddress
import re

from roadledger.llm.pii.candidates import PII_KINDS, Span, iban_remainder, passes_luhn

CONTEXT_CHARS = 48

# Context keywords that indicate each PII kind, and keywords that indicate non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "correo", "courriel"),
    "ip": ("ip", "host", "client", "server", "address", "login"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social", "security", "taxpayer"),
}
NON_PII_KEYWORDS = tuple(
    "order invoice isbn version build serial tracking ref total date part id".split()
)
COMMON_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "io",
    "info",
    "uk",
    "de",
    "fr",
    "es",
)

_WORD = re.compile(r"[^\W\d_]+")
_BOUNDARY_CHARS = " .,-/:=#$(["
_CARD_LAYOUT = re.compile(
    r"[4-6]\d{3}([ .-]?)\d{4}\1\d{4}\1\d{4}|3[47]\d\d([ .-]?)\d{6}\2\d{5}"
)
_DATE = re.compile(
    r"(?<!\d)(?:(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]\d([./])[0-3]\d\1(?:19|20)\d\d)(?!\d)"
)
_SEPARATOR = re.compile(r"[ ./-]+")
_NEXT_GROUP = re.compile(r"([ ./-]{0,3})[()+]?([0-9]+)")


def extract_features(text: str, span: Span) -> list[float]:
    before = text[max(0, span.start - CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARS]
    value = text[span.start : span.end]
    return [
        PII_KINDS.index(span.kind),
        *_format_features(span.kind, value),
        *_context_features(span.kind, before, after),
        *_run_position_features(value, before, after),
    ]


def _format_features(kind: str, value: str) -> list[float]:
    groups = re.findall("[0-9]+", value) or [""]
    digits = "".join(groups)
    words = _WORD.findall(value.lower()) or [""]
    return [
        len(value),
        len(digits),
        sum(map(len, words)),
        len(groups),
        len(groups[0]),
        len(groups[len(groups) // 2]),
        len(groups[-1]),
        max(map(len, groups)),
        min(map(len, groups)),
        int(digits[:1] or -1),
        *map(value.count, " .-/:(+@["),
        words.count("dot"),
        _is_well_formed(kind, value, groups, words),
        # One in ten substrings of a number run passes the Luhn check by chance, but few also match a card layout.
        kind == "card" and bool(_CARD_LAYOUT.fullmatch(value)) and passes_luhn(digits),
    ]


def _is_well_formed(kind: str, value: str, groups: list[str], words: list[str]) -> bool:
    match kind:
        case "email":
            return words[-1] in COMMON_DOMAINS
        case "ip":
            return _is_ip_address(value if ":" in value else ".".join(groups))
        case "card":
            return passes_luhn("".join(groups))
        case "iban":
            return iban_remainder(value) == 1
        case "ssn":
            return [len(group) for group in groups] == [3, 2, 4]
        case _:
            return [len(group) for group in groups[-3:]] == [3, 3, 4]


def _is_ip_address(value: str) -> bool:
    try:
        return not ipaddress.ip_address(value).is_unspecified
    except ValueError:
        return False


def _context_features(kind: str, before: str, after: str) -> list[float]:
    preceding_words = _WORD.findall(before.lower())[::-1]
    following_words = _WORD.findall(after.lower())
    return [
        _character_class(before[-1:]),
        _character_class(after[:1]),
        before.rstrip(" ./-:)")[-1:].isdigit(),
        after.lstrip(" ./-:(")[:1].isdigit(),
        following_words[:1] == ["dot"] or after[:1] == "." and after[1:2].isalnum(),
        _distance_to_keyword(preceding_words, CONTEXT_KEYWORDS[kind]),
        _distance_to_keyword(preceding_words, NON_PII_KEYWORDS),
        _distance_to_keyword(following_words, CONTEXT_KEYWORDS[kind]),
    ]


def _run_position_features(value: str, before: str, after: str) -> list[float]:
    """Compare a value's internal separators with those between it and adjacent digits to detect number boundaries."""
    separators = _SEPARATOR.findall(value)
    max_weight = max(map(_separator_weight, separators), default=0)

    def measure_boundary(context: str) -> tuple[int, int]:
        adjacent = _NEXT_GROUP.match(context)
        return (
            (len(adjacent[2]), min(_separator_weight(adjacent[1]) - max_weight, 1))
            if adjacent
            else (0, 1)
        )

    adjacent_lengths, margins = zip(
        measure_boundary(before[::-1]), measure_boundary(after)
    )
    dates = _DATE.finditer(before + value + after)
    overlaps_date = any(
        date.start() < len(before + value) and date.end() > len(before)
        for date in dates
    )
    return [
        max_weight,
        len(set(separators)),
        *adjacent_lengths,
        *margins,
        min(margins),
        overlaps_date,
    ]


def _separator_weight(separator: str) -> int:
    """Score how strongly a separator splits numbers. A space counts twice as much as a dash, dot or slash."""
    return len(separator) + separator.count(" ")


def _character_class(character: str) -> int:
    """Encode a boundary character as an integer. The start or end of the text is treated as a space."""
    return (
        len(_BOUNDARY_CHARS) if character.isalnum() else _BOUNDARY_CHARS.find(character)
    )


def _distance_to_keyword(words: list[str], keywords: tuple[str, ...]) -> int:
    return next(
        (index for index, word in enumerate(words) if word in keywords), CONTEXT_CHARS
    )
