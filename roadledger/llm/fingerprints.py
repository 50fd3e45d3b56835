"""Fixed-size document fingerprints for computing paragraph-level diffs between versions.

A paragraph is a trimmed, non-blank line. Paragraphs form a multiset (duplicates count, order does not). Identical texts
share a fingerprint, as do null, empty and blank ones. Every function here processes rows independently.
"""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from roadledger.llm.batches import map_columns, map_texts
from roadledger.llm.lookup_sketch import LookupSketch

DEFAULT_CELLS = 24
GROWTH_FACTOR = 4

_CHANGE_SCHEMA = "struct<likeness:double, removed:array<string>, added:array<string>, cells:int, fingerprint:string>"


def paragraph_digests(text: str | None) -> list[int]:
    """Return the XXH64 digest of each paragraph in order, seeded with its number of previous occurrences."""
    digests, occurrences = [], Counter()
    for paragraph in filter(None, map(bytes.strip, (text or "").encode().split(b"\n"))):
        digests.append(xxhash.xxh64_intdigest(paragraph, occurrences[paragraph]))
        occurrences[paragraph] += 1
    return digests


def fingerprint_documents(
    documents: DataFrame,
    num_cells: int = DEFAULT_CELLS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute each row's `fingerprint`. Diffs of fewer than `num_cells` / 2 paragraphs can usually be decoded."""

    def compute_fingerprints(texts: pa.Array) -> tuple[list[str]]:
        return (
            [
                LookupSketch.of(paragraph_digests(text), num_cells).to_text()
                for text in texts.to_pylist()
            ],
        )

    return map_texts(documents, compute_fingerprints, "fingerprint string", keep)


def compare_fingerprints(
    df: DataFrame, old_col: str, new_col: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute the `change` struct (see `compare_versions`) from two stored fingerprint columns, without the texts.

    It is null if either fingerprint is null or the diff is too large to decode; use `compare_versions` for those rows.
    """

    def compare_batch(
        old_fingerprints: pa.Array, new_fingerprints: pa.Array
    ) -> tuple[list]:
        pairs = zip(old_fingerprints.to_pylist(), new_fingerprints.to_pylist())
        return (
            [
                (
                    _compute_change(*map(LookupSketch.from_text, pair), pair[1])
                    if all(pair)
                    else None
                )
                for pair in pairs
            ],
        )

    return map_columns(
        df, [old_col, new_col], compare_batch, f"change {_CHANGE_SCHEMA}", keep
    )


def compare_versions(
    documents: DataFrame,
    version_cols: Sequence[str],
    num_cells: int = DEFAULT_CELLS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute the `fingerprint` of `text` and replace each column in `version_cols` with its diff against `text`.

    Each diff is a struct of `likeness` (Jaccard similarity of the paragraphs; 1 if there are none), the hex digests
    `removed` and `added`, and the version's own `fingerprint`. If peeling fails, both sketches are rebuilt
    `GROWTH_FACTOR` times as large until it succeeds; the `cells` field records the final size.
    """

    def compare_row(text: str | None, *versions: str | None) -> list:
        digests = paragraph_digests(text)
        sketch = LookupSketch.of(digests, num_cells)
        return [
            sketch.to_text(),
            *(
                _reconcile(digests, sketch, paragraph_digests(version))
                for version in versions
            ),
        ]

    def compare_batch(*texts: pa.Array) -> tuple:
        return tuple(zip(*map(compare_row, *(column.to_pylist() for column in texts))))

    input_cols = ["text", *version_cols]
    output_ddl = ", ".join(
        ["fingerprint string", *(f"`{name}` {_CHANGE_SCHEMA}" for name in version_cols)]
    )
    return map_columns(
        documents.withColumns({name: make_valid_utf8(name) for name in input_cols}),
        input_cols,
        compare_batch,
        output_ddl,
        keep,
    )


def _reconcile(
    old_digests: list[int], old_sketch: LookupSketch, new_digests: list[int]
) -> tuple:
    num_cells = len(old_sketch.counts)
    new_sketch = LookupSketch.of(new_digests, num_cells)
    fingerprint = new_sketch.to_text()
    while (change := _compute_change(old_sketch, new_sketch, fingerprint)) is None:
        num_cells *= GROWTH_FACTOR
        old_sketch = LookupSketch.of(old_digests, num_cells)
        new_sketch = LookupSketch.of(new_digests, num_cells)
    return change


def _compute_change(
    old_sketch: LookupSketch, new_sketch: LookupSketch, fingerprint: str
) -> tuple | None:
    difference = old_sketch.difference(new_sketch)
    if difference is None:
        return None
    removed, added = (
        [f"{digest:016x}" for digest in digests] for digests in difference
    )
    union_size = len(old_sketch) + len(added)
    return (
        (len(old_sketch) - len(removed)) / union_size if union_size else 1.0,
        removed,
        added,
        len(old_sketch.counts),
        fingerprint,
    )
