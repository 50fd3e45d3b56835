"""Tests that sketch decoding recovers exactly the changed paragraphs, at the initial sketch size or a larger one."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit, substring

from roadledger.llm.fingerprints import (
    DEFAULT_CELLS,
    compare_fingerprints,
    compare_versions,
    fingerprint_documents,
    paragraph_digests,
)
from roadledger.llm.lookup_sketch import LookupSketch
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows

digests = st.sets(st.integers(0, 2**64 - 1), max_size=30)


def reference_similarity(*texts: str | None) -> float:
    old, new = (
        Counter(
            filter(None, (line.strip(" \t\r\v\f") for line in (text or "").split("\n")))
        )
        for text in texts
    )
    return (old & new).total() / (old | new).total() if old or new else 1.0


@settings(max_examples=300)
@given(digests, digests, digests)
def test_sketch_difference_is_exact_or_none(shared, old_extra, new_extra):
    old, new = shared | old_extra, shared | new_extra
    old_sketch = LookupSketch.from_text(LookupSketch.of(old, DEFAULT_CELLS).to_text())
    assert old_sketch.difference(LookupSketch.of(new, DEFAULT_CELLS)) in (
        None,
        (sorted(old - new), sorted(new - old)),
    )


def test_compares_edge_case_rows_with_edited_and_null_versions(spark):
    versions = {
        "edited": concat(substring("text", 4, 10**6), lit("\nnew")),
        "blank": lit(None).cast("string"),
    }
    docs_df = documents(spark, edge_case_rows()).withColumns(versions)
    result_df = compare_versions(docs_df, list(versions), keep=["doc_id", "text"])
    assert_same_rows(
        result_df.select("doc_id", "fingerprint"), fingerprint_documents(docs_df)
    )
    for row in result_df.collect():
        for diff, new_text in (
            (row.edited, None if row.text is None else f"{row.text[3:]}\nnew"),
            (row.blank, None),
        ):
            old, new = (
                {f"{digest:016x}" for digest in paragraph_digests(text)}
                for text in (row.text, new_text)
            )
            assert (diff.removed, diff.added) == (sorted(old - new), sorted(new - old))
            assert diff.likeness == reference_similarity(row.text, new_text)
            assert (diff.fingerprint == row.fingerprint) == (old == new)
        if row.doc_id == 50:
            assert row.edited.cells == DEFAULT_CELLS < 1000 < row.blank.cells
    assert compare_versions(docs_df.limit(0), ["edited"]).isEmpty()


def test_compares_stored_fingerprints_without_source_text(spark):
    lines = [f"line {i}" for i in range(999)]
    texts = map("\n".join, (lines, [*lines, "new"], ["other"]))
    original, edited, unrelated = (
        LookupSketch.of(paragraph_digests(text), DEFAULT_CELLS).to_text()
        for text in texts
    )
    pairs_df = spark.createDataFrame(
        [(1, original, edited), (2, original, unrelated), (3, None, original)],
        ["doc_id", "old", "new"],
    )
    result_df = compare_fingerprints(pairs_df, "old", "new")
    assert_same_rows(
        result_df.select("doc_id", "change.likeness"),
        [(1, 0.999), (2, None), (3, None)],
    )
