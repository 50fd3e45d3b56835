"""A pair of interpolated Kneser-Ney language models, one per class, that back off to shared counts.

    P(w | h, class) = max(count(h w, class) - D, 0) / count(h, class) + backoff(h, class) * P(w | shorter h, class)

Each class's unigrams back off to a distribution pooled from both classes. An n-gram's class-specific counts are
weighted by the evidence that the classes differ. Rare and neutral n-grams pass their counts to the lower order, as in
the pruned models of Siivola, Hirsimäki and Virpioja (2007), so that they add no noise to the likelihood ratio.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from roadledger.llm.batches import find_sorted
from roadledger.llm.calibration import sigmoid
from roadledger.llm.letters import SEPARATOR, normalize_letters, splitmix64

DISCOUNT = 0.75

# Longer words are split into tokens of this many letters, so that inflected forms share their first token.
TOKEN_LETTERS = 5

# An n-gram is a marker if its rate in class 1 is many times its rate in class 0. The prior assumes markers are rare.
MIN_RATE_RATIO = 10.0
PRIOR_LOG_ODDS = -12.0
MIN_CONFIDENCE = 0.02

# Occurrences within a document are not independent, so cap how many of them count as evidence.
EVIDENCE_PER_DOCUMENT = 4

UNSEEN_TOKEN_PROBABILITY = 2.0**-20


def ngram_hashes(
    texts: Sequence[str], order: int
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return each token's text index and, for n from 0 to `order`, hashes of the n-gram ending there and its context.

    The first n - 1 tokens of a text do not complete an n-gram and get placeholder hashes.
    """
    codes, text_indices = normalize_letters(texts)
    positions = np.arange(len(codes))
    offset_in_token = (
        positions
        - np.maximum.accumulate(np.where(codes == SEPARATOR, positions, 0))
        - 1
    ) % TOKEN_LETTERS
    is_letter = codes != SEPARATOR
    token_starts = np.flatnonzero(offset_in_token[is_letter] == 0)
    token_hashes = np.add.reduceat(
        splitmix64(
            (offset_in_token[is_letter] << 32 | codes[is_letter]).astype(np.uint64)
        ),
        token_starts,
    )
    text_indices = text_indices[is_letter][token_starts]

    is_first_token = np.diff(text_indices, prepend=-1) != 0
    empty_hashes = np.zeros(len(token_hashes), np.uint64)
    hashes = [(empty_hashes, empty_hashes), (token_hashes, empty_hashes)]
    for _ in range(order - 1):
        contexts = np.where(is_first_token, np.uint64(1), np.roll(hashes[-1][0], 1))
        hashes.append((splitmix64(contexts) + token_hashes, contexts))
    return text_indices, hashes


@dataclass(frozen=True)
class NgramCounts:
    """N-grams of one length, sorted by hash, with per-class occurrence (`uses`) and document (`documents`) counts."""

    grams: np.ndarray
    contexts: np.ndarray
    suffixes: np.ndarray
    uses: np.ndarray
    documents: np.ndarray


@dataclass(frozen=True)
class _InterpolationLevel:
    """Discounted probabilities (`own`) and backoff weights (`leftover`). The last row of each is for unseen keys."""

    length: int
    grams: np.ndarray
    own: np.ndarray
    contexts: np.ndarray
    leftover: np.ndarray

    def refine(
        self, grams: np.ndarray, contexts: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        return (
            self.own[find_sorted(self.grams, grams)]
            + self.leftover[find_sorted(self.contexts, contexts)] * lower_order_probs
        )


class ClassModels:
    """Language models for both classes, estimated from n-gram counts of length 0, 1, 2 and so on."""

    def __init__(self, counts: Sequence[NgramCounts]):
        self._levels = list(_estimate_levels(counts))[::-1]

    @property
    def neutral_lead(self) -> float:
        """Per-token log-likelihood ratio of class 1 to class 0 for a text that fully backs off to the shared counts."""
        log_backoff_0, log_backoff_1 = np.log(self._levels[1].leftover[0])
        return log_backoff_1 - log_backoff_0

    def token_probabilities(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's text index and its probability under each class."""
        text_indices, hashes = ngram_hashes(texts, self._levels[-1].length)
        probabilities = np.array(UNSEEN_TOKEN_PROBABILITY)
        for level in self._levels:
            probabilities = level.refine(*hashes[level.length], probabilities)
        return text_indices, probabilities

    def mean_log_likelihoods(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-token log-likelihood under class 0 and class 1. Both are 0 if it has no tokens."""
        text_indices, probabilities = self.token_probabilities(texts)
        token_counts = np.bincount(text_indices, minlength=len(texts)).clip(min=1)
        class_0_ll, class_1_ll = (
            np.bincount(text_indices, np.log(column), len(texts)) / token_counts
            for column in probabilities.T
        )
        return class_0_ll, class_1_ll


def _estimate_levels(counts: Sequence[NgramCounts]) -> Iterator[_InterpolationLevel]:
    """Yield the interpolation levels from the highest order down to the shared unigram distribution."""
    continuations = counts[-1].uses
    is_retained_suffix = np.zeros(len(continuations), bool)
    for length in range(len(counts) - 1, 0, -1):
        table = counts[length]
        lower_order = counts[length - 1]
        context_indices = find_sorted(lower_order.grams, table.contexts)
        totals = lower_order.uses.copy()
        np.subtract.at(totals, context_indices, table.uses)
        totals = totals.clip(min=0)
        np.add.at(totals, context_indices, continuations)
        confidence = _confidence_of_difference(
            table.uses, table.documents, lower_order.uses[context_indices]
        )
        is_retained = is_retained_suffix | (confidence >= MIN_CONFIDENCE)
        discounted_probs = confidence[:, None] * _discounted_probabilities(
            continuations, totals[context_indices]
        )
        yield _build_level(
            length,
            table.grams[is_retained],
            table.contexts[is_retained],
            discounted_probs[is_retained],
        )
        if length == 1:
            shared_probs = _discounted_probabilities(
                continuations.sum(1, keepdims=True),
                totals[context_indices].sum(1, keepdims=True),
            )
            yield _build_level(length, table.grams, table.contexts, shared_probs)
            return
        # A retained n-gram contributes 1 to its suffix's continuation count, regardless of its frequency.
        suffix_indices = find_sorted(lower_order.grams, table.suffixes[is_retained])
        continuations = lower_order.uses.copy()
        np.subtract.at(
            continuations, suffix_indices, (table.uses[is_retained] - 1).clip(min=0)
        )
        is_retained_suffix = (
            np.bincount(suffix_indices, minlength=len(continuations)) > 0
        )


def _discounted_probabilities(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return (counts - DISCOUNT).clip(min=0) / totals.clip(min=1)


def _build_level(
    length: int, grams: np.ndarray, contexts: np.ndarray, discounted_probs: np.ndarray
) -> _InterpolationLevel:
    unique_contexts, context_indices = np.unique(contexts, return_inverse=True)
    backoff_weights = np.ones((len(unique_contexts) + 1, discounted_probs.shape[1]))
    np.subtract.at(backoff_weights, context_indices, discounted_probs)
    return _InterpolationLevel(
        length,
        grams,
        np.vstack([discounted_probs, np.zeros(discounted_probs.shape[1])]),
        unique_contexts,
        backoff_weights,
    )


def is_marker(
    counts: np.ndarray, doc_counts: np.ndarray, context_counts: np.ndarray
) -> np.ndarray:
    """Return whether each n-gram is discriminative enough to keep class-specific counts, given its context's counts."""
    return (
        _confidence_of_difference(counts, doc_counts, context_counts) >= MIN_CONFIDENCE
    )


def _confidence_of_difference(
    counts: np.ndarray, doc_counts: np.ndarray, context_counts: np.ndarray
) -> np.ndarray:
    """Estimate the probability that each n-gram is far more frequent in class 1, using a likelihood-ratio test.

    The test is one-sided: class 0 is the background, and no amount of its words should outweigh class 1 markers.
    """
    capped_counts = np.minimum(counts, EVIDENCE_PER_DOCUMENT * doc_counts)
    expected_shares = context_counts / context_counts.sum(1, keepdims=True).clip(min=1)
    log_ratio = (
        capped_counts
        * np.log(
            capped_counts.clip(min=1)
            / (expected_shares * capped_counts.sum(1, keepdims=True)).clip(min=1e-9)
        )
    ).sum(1)
    rates = capped_counts / context_counts.clip(min=1)
    return sigmoid(log_ratio + PRIOR_LOG_ODDS) * (
        rates[:, 1] >= MIN_RATE_RATIO * rates[:, 0]
    )
