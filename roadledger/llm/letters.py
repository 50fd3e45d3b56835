"""Convert texts to arrays of lowercase code points for vectorized n-gram hashing."""

import unicodedata
from collections.abc import Sequence

import numpy as np

SEPARATOR = 0


def normalize_letters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased letters and marks of all texts as a flat code point array, and each entry's text index.

    Each run of other characters collapses to one `SEPARATOR`, and every text begins and ends with one.
    """
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
    )
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) + 2 for text in texts]
    )
    lookup = np.bincount(code_points).astype(np.uint32)
    for code in np.flatnonzero(lookup):
        lookup[code] = (
            ord(chr(code).lower()[0])
            if unicodedata.category(chr(code))[0] in "LM"
            else SEPARATOR
        )
    code_points = lookup[code_points]
    mask = np.ones(len(code_points), bool)
    mask[1:] = (
        (code_points[1:] != SEPARATOR)
        | (code_points[:-1] != SEPARATOR)
        | (text_indices[1:] != text_indices[:-1])
    )
    return code_points[mask], text_indices[mask]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return a well-mixed 64-bit hash of each uint64 value, using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
