"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit has a logistic classifier over hashed character n-grams. A text is assigned
the language whose codeword is nearest to the predicted bits, using the loss-weighted distance of Escalera, Pujol and
Radeva (2008). The large Hamming distance between codewords tolerates some bit errors. Prediction needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadledger.llm.batches import map_texts
from roadledger.llm.calibration import sigmoid
from roadledger.llm.letters import normalize_letters
from roadledger.llm.sampling import sample_training_texts

UNDETERMINED = "und"
LONGEST_NGRAM = 4
FEATURE_BITS = 17
MAX_CODE_BITS = 63

# Training snippets cycle through these lengths, so the model handles short texts as well as long ones.
_SNIPPET_CHARS = (12, 24, 24, 48, 96, 400)
_EPOCHS = 2
_SNIPPETS_PER_STEP = 512
_LEARNING_RATE = 1.0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. `codewords` (-1 or 1) and `reliability` have one row per language, `weights` one per bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability of each language for each text. A lower codeword loss gives a higher probability."""
        return decode_bits(
            _compute_margins(self.weights, _extract_features(texts), len(texts)),
            self.codewords,
            self.reliability,
        )


def build_codewords(num_languages: int) -> np.ndarray:
    """Build codewords differing pairwise in about half their bits: exhaustive for few languages, otherwise Hadamard."""
    if num_languages <= 5:
        return np.where(
            np.arange(1, 2 ** max(num_languages - 1, 0))
            >> np.arange(num_languages)[:, None]
            & 1,
            1,
            -1,
        )
    columns = np.random.default_rng(0).permutation(
        np.arange(1, 2 ** (num_languages - 1).bit_length())
    )
    # Put the power-of-two columns first, since they are enough to make every codeword unique.
    bits = columns[np.argsort(np.bitwise_count(columns) > 1, kind="stable")][
        :MAX_CODE_BITS
    ]
    return np.where(
        np.bitwise_count(np.arange(num_languages)[:, None] & bits) % 2, 1, -1
    )


def decode_bits(
    margins: np.ndarray, codewords: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Return codeword probabilities, weighting each bit's logistic loss by its accuracy for that language."""
    weights = (
        reliability
        * codewords.shape[1]
        / reliability.sum(axis=1, keepdims=True).clip(min=1e-9)
    )
    losses = sum(
        np.logaddexp(0, -bit * margins) @ (weights * (codewords == bit)).T
        for bit in (1, -1)
    )
    likelihoods = np.exp(losses.min(axis=1, keepdims=True) - losses)
    return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def fit_language_model(
    documents: DataFrame, max_training_chars: int = 3_000_000
) -> LanguageModel:
    """Train a language classifier on the `text` of documents with a non-null `lang` label.

    The training sample is capped at roughly `max_training_chars` characters, split evenly across languages.
    """
    sample_df = sample_training_texts(
        documents, col("lang").cast("string"), max_training_chars
    ).select("label", "text")
    sample = sorted(map(tuple, sample_df.collect()))
    languages = {
        language: index
        for index, language in enumerate(
            dict.fromkeys(language for language, _ in sample)
        )
    }
    codewords = build_codewords(len(languages))
    snippets = [
        (languages[language], snippet)
        for language, text in sample
        for snippet in _split_snippets(text)
    ]

    weights = np.zeros((codewords.shape[1], 2**FEATURE_BITS), np.float32)
    squared_gradients = np.full_like(weights, 1e-2)
    rng = np.random.default_rng(0)
    correct_counts = np.ones(codewords.shape)
    total_counts = np.full(len(languages), 2.0)
    for _ in range(_EPOCHS):
        order = rng.permutation(len(snippets))
        for start in range(0, len(order), _SNIPPETS_PER_STEP):
            labels, texts = zip(
                *(
                    snippets[index]
                    for index in order[start : start + _SNIPPETS_PER_STEP]
                )
            )
            bits = codewords[list(labels)]
            # Progressive validation: evaluate on each snippet before training on it.
            np.add.at(
                correct_counts,
                list(labels),
                _adagrad_step(weights, squared_gradients, texts, bits) * bits > 0,
            )
            total_counts += np.bincount(labels, minlength=len(total_counts))
    return LanguageModel(
        tuple(languages), codewords, weights, correct_counts / total_counts[:, None]
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score_gap: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict `lang_pred` and its `score` (0 to 1), flagging `ambiguous` if the top-two gap is below `min_score_gap`.

    Predictions use only the text, and ties are broken alphabetically. Text that is null or has no letters is labeled
    `und` with score 0 and flagged as ambiguous. The same applies to every text if the model has no languages.
    """

    def predict_batch(column: pa.Array) -> tuple:
        texts = column.to_pylist()
        probabilities = np.zeros((len(texts), len(model.languages) + 2))
        if model.languages:
            has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
            probabilities[:, 2:] = model.probabilities(texts) * has_letter[:, None]
        labels = np.array([UNDETERMINED, UNDETERMINED, *model.languages], object)
        second_score, top_score = np.sort(probabilities, axis=1)[:, -2:].T
        return (
            labels[probabilities.argmax(axis=1)],
            top_score,
            top_score - second_score < min_score_gap,
        )

    return map_texts(
        documents,
        predict_batch,
        "lang_pred string, score double, ambiguous boolean",
        keep,
        slice_bytes=2**17,
    )


def _split_snippets(text: str) -> Iterator[str]:
    start = 0
    for size in cycle(_SNIPPET_CHARS):
        if start >= len(text):
            return
        last_space = text.rfind(" ", start + 1, start + size)
        end = (
            last_space if last_space > 0 and start + size < len(text) else start + size
        )
        yield text[start:end]
        start = end


def _extract_features(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse COO matrix (text index, feature, value) of square-rooted n-gram counts, L2-normalized per row."""
    code_points, text_indices = normalize_letters(texts)
    row_keys = (
        text_indices.astype(np.min_scalar_type(len(texts) << FEATURE_BITS))
        << FEATURE_BITS
    )
    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(LONGEST_NGRAM):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + code_points[offset:] + 1
        ) * _HASH_MULTIPLIER
        keys.append(
            (row_keys[offset:] | hashes >> (32 - FEATURE_BITS))[
                row_keys[offset:] == row_keys[: len(hashes)]
            ]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    text_indices, features = np.divmod(keys.astype(np.int64), 2**FEATURE_BITS)
    return (
        text_indices,
        features,
        np.sqrt(counts / np.bincount(text_indices, counts)[text_indices]).astype(
            np.float32
        ),
    )


def _compute_margins(weights: np.ndarray, matrix: tuple, num_texts: int) -> np.ndarray:
    """Return the log-odds of each bit for each text. Separator padding guarantees at least one feature per text."""
    text_indices, features, values = matrix
    return np.add.reduceat(
        weights.take(features, axis=1) * values,
        np.searchsorted(text_indices, np.arange(num_texts)),
        axis=1,
    ).T


def _adagrad_step(
    weights: np.ndarray,
    squared_gradients: np.ndarray,
    texts: Sequence[str],
    bits: np.ndarray,
) -> np.ndarray:
    """Apply one AdaGrad update to all classifiers in place and return the pre-update margins."""
    text_indices, features, values = matrix = _extract_features(texts)
    margins = _compute_margins(weights, matrix, len(texts))
    active_features, inverse_indices = np.unique(features, return_inverse=True)
    for bit, errors in enumerate((bits * sigmoid(-bits * margins)).T):
        gradient = np.bincount(inverse_indices, errors[text_indices] * values)
        squared_gradients[bit, active_features] += gradient**2
        weights[bit, active_features] += (
            _LEARNING_RATE * gradient / np.sqrt(squared_gradients[bit, active_features])
        )
    return margins
