"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Texts are read once and only distinct fingerprints are joined, so exact duplicates add no cost to the similarity join.
"""

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, to_json

from roadledger.llm.batches import map_texts
from roadledger.llm.documents import document_key, apply_preserving_columns
from roadledger.llm.simhash.trie_join import link_by_hamming_distance
from roadledger.operators.graph import connected_components
from roadledger.operators.hot_keys import salted_lookup
from roadledger.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42


def simhash(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute each row's `fingerprint`: the bits set in more than half of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, A to Z are lowercased, and every occurrence of a shingle is counted. Text with
    too few words is treated as a single shingle. Null text or text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> tuple[list[int]]:
        return (
            [
                _compute_fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
        )

    return map_texts(documents, compute_fingerprints, "fingerprint long", keep)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are linked if they differ in at most `max_distance` bits. All texts without words form one group.
    Sharing an id does not link rows. A group whose ids are all null has a null `component_id`.
    """
    fingerprints = _materialize_fingerprints(documents, shingle_words)
    grouped = salted_lookup(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance),
        ["fingerprint"],
        ["document"],
    )
    return grouped.select(
        "document.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all columns: the one with the smallest id, nulls last.

    Ties and duplicate rows are resolved deterministically by row content, never by row order.
    """
    fingerprints = _materialize_fingerprints(documents, shingle_words)
    representatives = (
        _find_group_representatives(fingerprints, max_distance)
        .select(col("first").alias("document"))
        .distinct()
    )

    def keep_representatives(packed: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy("document").orderBy(to_json("details"))
        )
        deduplicated = (
            packed.withColumn("document", document_key())
            .withColumn("place", row_number)
            .filter(col("place") == 1)
        )
        return deduplicated.join(representatives, "document", "left_semi")

    return apply_preserving_columns(documents, keep_representatives)


def _materialize_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    keyed = documents.select(document_key().alias("document"), "text")
    return materialize(simhash(keyed, shingle_words, ["document"]), "simhashes")


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct `fingerprint` to `first`, the smallest document key in its group."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first")),
        "distinct-simhashes",
    )
    edges = link_by_hamming_distance(distinct.select("fingerprint"), max_distance)
    components = connected_components(edges).toDF("fingerprint", "component")
    labelled = distinct.join(components, "fingerprint", "left").withColumn(
        "group", coalesce("component", "fingerprint")
    )
    representatives = labelled.groupBy("group").agg(F.min("first").alias("first"))
    return salted_lookup(
        labelled.select("fingerprint", "group"),
        representatives,
        ["group"],
        ["fingerprint"],
    ).drop("group")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )
