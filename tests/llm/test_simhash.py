"""SimHash near-duplicate groups match a brute-force pairwise comparison of fingerprints."""

import random
import re

import numpy as np
import pytest
import xxhash

from roadledger.llm import queries
from roadledger.llm.simhash import drop_near_duplicates, near_duplicate_groups
from roadledger.llm.simhash.trie_join import link_by_hamming_distance
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, read_input_rows, edge_case_rows, random_text


def fingerprint_by_hand(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_component_ids(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component. The matrix must be symmetric with a True diagonal."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(labels)).min(axis=1), labels
    ):
        labels = next_labels
    return labels


def reference_adjacency(fingerprints: list[int], max_distance: int) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def test_simhash_groups_match_reference_on_sample_data(spark, sample_dir):
    ids, texts = zip(
        *sorted(read_input_rows(sample_dir, "documents", "doc_id", "text"))
    )
    fingerprints = list(map(fingerprint_by_hand, texts))
    roots = reference_component_ids(reference_adjacency(fingerprints, 3))
    expected = [
        (doc_id, f"{value:016x}", ids[root])
        for doc_id, value, root in zip(ids, fingerprints, roots)
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("distance", "subtree_size"), [(3, 10_000), (5, 10_000), (3, 40)]
)
def test_trie_join_components_match_brute_force(spark, distance, subtree_size):
    rng = random.Random(distance)
    values = {2**64 - 1, *(rng.getrandbits(18) for _ in range(300))}
    for _ in range(400):
        value = rng.getrandbits(64)
        for _ in range(4):
            value ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.randint(distance - 1, distance + 1)
                )
            )
            values.add(value)
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    edges_df = link_by_hamming_distance(
        spark.createDataFrame(zip(signed), "value long"), distance, subtree_size
    )

    adjacency = np.eye(len(values), dtype=bool)
    for a, b in (map(signed.index, edge) for edge in edges_df.collect()):
        adjacency[a, b] = adjacency[b, a] = True
    assert (
        reference_component_ids(adjacency).tolist()
        == reference_component_ids(reference_adjacency(values, distance)).tolist()
    )


def test_deduplicates_edge_cases_near_duplicates_and_large_group(spark):
    long_text = dict(edge_case_rows())[50]
    rows = [
        *edge_case_rows(),
        (60, long_text.upper() + " more"),
        *((doc_id, random_text(2)) for doc_id in range(100, 1100)),
    ]
    docs_df = documents(spark, rows)
    group_by_doc_id = {1: 0, 2: 0, 60: 50} | dict.fromkeys(range(100, 1100), 51)
    expected = [
        (
            doc_id,
            fingerprint_by_hand(text),
            0 if text is None else group_by_doc_id.get(doc_id, doc_id),
        )
        for doc_id, text in rows
    ]
    actual = near_duplicate_groups(docs_df).collect()
    assert_same_rows(
        [(doc_id, value % 2**64, group) for doc_id, value, group in actual], expected
    )

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        {row for row in rows if row[0] not in group_by_doc_id} - {(None, None)},
    )
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
