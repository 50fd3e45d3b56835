"""Tests that compaction and publishing keep shuffle and write overhead low."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadledger.operators import dedup
from roadledger.plans.publish import DATASETS
from roadledger.schemas import COMPLAINTS
from tests.builders import ago, complaint, make_df
from tests.comparison import assert_same_rows

UNIQUE_COMPLAINTS = [complaint(odi_number) for odi_number in range(200)]
DUPLICATE_COMPLAINTS = [
    complaint(odi_number, summary=summary, ingested_at=ago(days=days))
    for odi_number in (*range(-40, 0), None)
    for summary, days in [("a", 1), ("c", 2), ("b", 2), ("b", 2), (None, 2)]
]


def test_split_separates_unique_keys_from_duplicate_candidates(spark):
    unique_df, candidates_df = dedup.split_duplicate_candidates(
        make_df(spark, COMPLAINTS, UNIQUE_COMPLAINTS + DUPLICATE_COMPLAINTS),
        COMPLAINTS.key,
    )
    assert_same_rows(unique_df, make_df(spark, COMPLAINTS, UNIQUE_COMPLAINTS))
    assert_same_rows(candidates_df, make_df(spark, COMPLAINTS, DUPLICATE_COMPLAINTS))


@pytest.mark.parametrize("words", [1, dedup.MARK_WORDS])
def test_published_complaints_are_unaffected_by_filter_saturation(
    store_with, monkeypatch, words
):
    monkeypatch.setattr(dedup, "MARK_WORDS", words)
    store = store_with(complaints=UNIQUE_COMPLAINTS + DUPLICATE_COMPLAINTS)
    assert_same_rows(
        DATASETS["complaints"].rows(store),
        dedup.first_complaint(store.read(COMPLAINTS)),
    )


def test_stored_tables_are_compressed_with_zstandard(spark, store):
    store.append(COMPLAINTS, make_df(spark, COMPLAINTS, UNIQUE_COMPLAINTS))
    part_files = Path(store.root).rglob("*.parquet")
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in part_files
    } == {"ZSTD"}
