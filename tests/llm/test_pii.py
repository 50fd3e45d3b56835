"""Base spans match the reference regexes exactly, and the tree model detects other formats while rejecting non-PII."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadledger.llm import queries
from roadledger.llm.pii import detect_pii, fit_detector, redact_pii
from roadledger.llm.pii.boosting import fit_trees
from roadledger.llm.pii.candidates import Span, find_base_spans, find_candidate_spans
from roadledger.llm.pii.examples import generate_synthetic_examples
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, read_input_rows, edge_case_rows, random_text


def luhn_sum(digits: list[int]) -> int:
    return sum(digits[::-2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
    )


REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in value if char.isdigit()]
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def detector():
    return fit_detector(generate_synthetic_examples([random_text(0, 5000)], 8000))


@settings(max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+- (é\n", "@b.c", "0", "1.", "256", "0000", "4242 ", "+12345678"]
        ),
        max_size=20,
    )
)
def test_base_spans_match_reference_patterns(fragments):
    assert list(find_base_spans("".join(fragments))) == reference_spans(
        "".join(fragments)
    )


def test_pii_spans_match_reference_on_sample_data(spark, sample_dir):
    def format_spans(spans: list[tuple]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    expected = []
    for doc_id, text in read_input_rows(sample_dir, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        # Adjacent card numbers exceed the reference digit limit. They are the only additional spans expected.
        cards = [
            match
            for match in re.finditer(r"\b[0-9]{16}\b", text)
            if luhn_sum([*map(int, match[0])]) % 10 == 0
        ]
        added = {("card", *match.span()) for match in cards} - set(spans)
        all_spans = sorted(
            [*spans, *added],
            key=lambda span: (list(REFERENCE_PATTERNS).index(span[0]), span[1]),
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        digest = hashlib.sha256(format_spans(spans).encode()).hexdigest()
        expected.append((doc_id, *counts, digest, format_spans(all_spans), len(added)))
    assert_same_rows(queries.pii_spans(spark, sample_dir), expected)


def test_precision_and_recall_on_unseen_examples(detector):
    texts, labels = zip(
        *generate_synthetic_examples([random_text(1, 5000)], 2000, seed=1)
    )
    detected = [
        {finding[:3] for finding in findings}
        for findings in detector.find(pa.array(texts))
    ]
    assert (
        np.mean([label[0] in spans for label, spans in zip(labels, detected) if label])
        >= 0.95
    )
    assert (
        np.mean([bool(spans) for label, spans in zip(labels, detected) if not label])
        <= 0.08
    )


REDACTIONS = {
    "🚗 write to kim@mail.example.com.": "🚗 write to [EMAIL].",
    "reach kim.lee [at] example [dot] org today": "reach [EMAIL] today",
    "first\nplease call (202) 555-0143, thanks": "first\nplease call [PHONE], thanks",
    "phone: 2025550143": "phone: [PHONE]",
    "paid with 3782 822463 10005 then": "paid with [CARD] then",
    "from 2001:db8::8a2e and 192[.]0[.]2[.]7": "from [IP] and [IP]",
    "send it to DE89 3704 0044 0532 0130 00 now": "send it to [IBAN] now",
    "+12025550143@example.com": "[EMAIL]",
}
NON_PII_TEXTS = [
    "order 2025550143 shipped",
    "on 2024-01-15 at noon",
    "pi is 3.14159265",
    "ISBN 978-3-16-148410-0",
    "std::map",
]


def test_redaction_changes_only_pii(spark, detector):
    rows = [*edge_case_rows(), *enumerate([*REDACTIONS, *NON_PII_TEXTS], 100)]
    redacted_df = redact_pii(documents(spark, rows), detector)
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [(doc_id, REDACTIONS.get(text, text)) for doc_id, text in rows],
    )
    assert detect_pii(documents(spark, []), detector).isEmpty()


# The numbers in the next two tests are synthetic.


def test_finds_candidate_spans_inside_digit_sequence():
    for kind, value in (
        ("phone", "(202) 555-0143"),
        ("ssn", "123-45-6789"),
        ("card", " ".join("4" + "1" * 18)),
    ):
        assert Span(kind, 90, 90 + len(value)) in find_candidate_spans(
            "12 " * 30 + value + " 34" * 30
        )


def test_redacts_pii_inside_digit_sequence(spark, detector):
    phones = [f"202-555-01{suffix:02d}" for suffix in range(40)]
    expected = {
        "tel 202-555-0143 / 202-555-0144 / 202-555-0145": "tel [PHONE] / [PHONE] / [PHONE]",
        "2024-01-15 4111 1111 1111 1111 12/26": "2024-01-15 [CARD] 12/26",
        "row 17 123-45-6789 2024-01-15": "row 17 [SSN] 2024-01-15",
        "on 2024-01-15 2024-01-16 2024-01-17": "on 2024-01-15 2024-01-16 2024-01-17",
        **{
            sep.join(phones): sep.join(["[PHONE]"] * len(phones))
            for sep in (" ", " / ", " - ")
        },
    }
    redacted_df = redact_pii(documents(spark, enumerate(expected)), detector)
    assert_same_rows(redacted_df.select("doc_id", "text"), enumerate(expected.values()))


def test_detects_pii_after_long_repetitive_prefix(detector):
    prefixes = [
        "a" * 200_000,
        "1" * 200_000,
        "@" * 50_000,
        "+1" + " " * 100_000,
        "7 " * 50_000,
        "a:" * 50_000,
        "a.@" * 30_000,
    ]
    for prefix, findings in zip(
        prefixes,
        detector.find(pa.array([f"{prefix}, kim@example.com" for prefix in prefixes])),
    ):
        assert findings[0][:3] == ("email", len(prefix) + 2, len(prefix) + 17)


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    assert (
        (fit_trees(features[:2000], labels[:2000]).log_odds(features[2000:]) > 0)
        == labels[2000:]
    ).mean() > 0.96
