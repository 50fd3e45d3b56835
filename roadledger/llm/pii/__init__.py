"""Detect and redact PII: email and IP addresses, and card, phone, bank account and social security numbers.

Strict pattern matches are always accepted. Loose patterns generate additional, overlapping candidates, such as a phone
number in national format or an email written as "name [at] host". Boosted trees score each candidate on its format and
context, and the calibrated probability is thresholded. Detection takes one pass over the corpus, without a shuffle.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from roadledger.llm.batches import map_texts
from roadledger.llm.calibration import Calibration, fit_calibration
from roadledger.llm.pii.boosting import BoostedTrees, fit_trees
from roadledger.llm.pii.candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    find_candidate_spans,
)
from roadledger.llm.pii.examples import generate_synthetic_examples
from roadledger.llm.pii.features import extract_features
from roadledger.llm.sampling import sample_training_texts

_FINDINGS_SCHEMA = (
    "array<struct<kind:string, start:int, end:int, base:boolean, probability:double>>"
)
_CANDIDATE_BATCH_SIZE = 4096


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    base: bool
    probability: float


@dataclass(frozen=True)
class Detector:
    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    def find(self, texts: pa.StringArray) -> list[list[Finding]]:
        """Return the findings for each text, sorted by kind and then by start offset."""
        lines = list(_find_candidate_lines(texts))
        findings_by_row = [[] for _ in texts]
        for row, offset, line in lines:
            findings_by_row[row] += [
                Finding(kind, offset + start, offset + end, True, 1.0)
                for kind, start, end in find_base_spans(line)
            ]
        candidates = (
            (row, offset, line, span)
            for row, offset, line in lines
            for span in find_candidate_spans(line)
        )
        for batch in batched(candidates, _CANDIDATE_BATCH_SIZE):
            features = np.array(
                [extract_features(line, span) for _, _, line, span in batch], float
            )
            for (row, offset, _, span), probability in zip(
                batch, self.calibration(self.trees.log_odds(features))
            ):
                if probability >= self.thresholds[span.kind]:
                    findings_by_row[row].append(
                        Finding(
                            span.kind,
                            offset + span.start,
                            offset + span.end,
                            False,
                            probability,
                        )
                    )
        return [_resolve_overlaps(findings) for findings in findings_by_row]


def fit_detector(
    examples: Iterable[tuple[str, Sequence[Span]]], target_precision: float = 0.95
) -> Detector:
    """Train on texts with labelled spans. A candidate is positive only if its kind, start and end all match a label.

    A quarter of the texts are held out to calibrate the probabilities and to select, for each kind, the lowest
    threshold of at least 0.5 that reaches `target_precision` on the holdout set.
    """
    candidates = [
        (
            extract_features(text, span),
            span in true_spans,
            span.kind,
            index // 2 % 4 == 0,
        )
        for index, (text, true_spans) in enumerate(examples)
        for span in find_candidate_spans(text)
    ]
    if all(is_holdout for *_, is_holdout in candidates):
        raise ValueError("the examples have too few candidates to learn from")
    features, labels, kinds, is_holdout = map(np.array, zip(*candidates))
    trees = fit_trees(features[~is_holdout].astype(float), labels[~is_holdout])
    log_odds, labels, kinds = (
        trees.log_odds(features[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    calibration = fit_calibration(log_odds, labels)
    probabilities = calibration(log_odds)
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], target_precision
        )
        for kind in PII_KINDS
    }
    return Detector(trees, calibration, thresholds)


def fit_detector_to_corpus(
    documents: DataFrame, num_examples: int = 8000, max_context_chars: int = 300_000
) -> Detector:
    """Train without annotations, using synthetic values embedded in about `max_context_chars` of sampled text."""
    sampled_rows = (
        sample_training_texts(documents, lit("prose"), max_context_chars)
        .select("text")
        .collect()
    )
    return fit_detector(
        generate_synthetic_examples(
            sorted(text for (text,) in sampled_rows), num_examples
        )
    )


def detect_pii(
    documents: DataFrame, detector: Detector, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's PII `spans`, with kind, start and end in code points, `base` match flag, and probability.

    Null or empty text has no spans. Base spans of different kinds may overlap; model spans never overlap each other.
    """
    return map_texts(
        documents,
        lambda texts: (detector.find(texts),),
        f"spans {_FINDINGS_SCHEMA}",
        keep,
    )


def redact_pii(
    documents: DataFrame, detector: Detector, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Replace PII in `text` with placeholders such as `[EMAIL]`, and add the `spans` found in the original text.

    Null text stays null, and text without findings is unchanged.
    """

    def redact_batch(texts: pa.StringArray) -> tuple[list, list]:
        findings_by_row = detector.find(texts)
        return list(map(_redact, texts.to_pylist(), findings_by_row)), findings_by_row

    flagged_df = documents.withColumn("_has_text", col("text").isNotNull())
    redacted_df = map_texts(
        flagged_df,
        redact_batch,
        f"text string, spans {_FINDINGS_SCHEMA}",
        [*keep, "_has_text"],
    )
    return redacted_df.withColumn("text", when(col("_has_text"), col("text"))).drop(
        "_has_text"
    )


def _find_candidate_lines(texts: pa.StringArray) -> Iterator[tuple[int, int, str]]:
    """Yield the row index, offset and content of each line that matches the prefilter."""
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        for line in re.finditer("[^\n]+", texts[row].as_py()):
            if re.search(PREFILTER_PATTERN, line[0]):
                yield row, line.start(), line[0]


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        selected_labels = labels[probabilities >= threshold]
        if selected_labels.sum() >= target_precision * len(selected_labels):
            return float(threshold)
    return 0.99


def _resolve_overlaps(findings: list[Finding]) -> list[Finding]:
    """Keep all base spans, then add mutually disjoint model spans that extend coverage, highest probability first."""
    if not findings:
        return findings
    size = max(finding.end for finding in findings)
    base_mask = np.zeros(size, bool)
    model_mask = np.zeros(size, bool)
    selected = []
    for finding in sorted(
        findings, key=lambda f: (not f.base, -f.probability, f.start - f.end)
    ):
        span = slice(finding.start, finding.end)
        if finding.base or not (base_mask[span].all() or model_mask[span].any()):
            (base_mask if finding.base else model_mask)[span] = True
            selected.append(finding)
    return sorted(selected, key=lambda f: (PII_KINDS.index(f.kind), f.start, f.end))


def _redact(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for finding in sorted(findings, key=lambda f: (f.start, -f.end)):
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])
