"""Tests that duplicate line blocks are removed from later documents, regardless of frequency, order or position."""

from hypothesis import given, settings
from hypothesis import strategies as st

from roadledger.llm import queries
from roadledger.llm.line_dedup import (
    MIN_BLOCK_CHARS,
    SECTION_LINES,
    remove_duplicate_blocks,
)
from roadledger.llm.line_dedup.patience import find_matching_blocks
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, read_input_rows, edge_case_rows, random_text

line_lists = st.lists(st.sampled_from("abcdefg"), max_size=15)


def run_line_dedup(spark, docs: list[list[str]]) -> list[list[str]]:
    result_df = remove_duplicate_blocks(
        documents(spark, enumerate(map("\n".join, docs)))
    )
    return [row.text.split("\n") for row in result_df.orderBy("doc_id").collect()]


@settings(max_examples=300)
@given(line_lists, line_lists)
def test_matching_blocks_are_equal_and_ordered_with_no_common_lines_in_gaps(a, b):
    a_end = b_end = 0
    for i, j, size in [*find_matching_blocks(a, b), (len(a), len(b), 0)]:
        assert i >= a_end and j >= b_end and a[i : i + size] == b[j : j + size]
        assert set(a[a_end:i]).isdisjoint(b[b_end:j])
        a_end, b_end = i + size, j + size


def test_alignment_anchors_on_unique_line_over_repeated_lines():
    assert find_matching_blocks(list("x}}}"), list("}}}x")) == [(0, 3, 1)]


def test_removes_long_duplicates_and_keeps_first_occurrences_on_sample_data(
    spark, sample_dir
):
    deduped_by_id = {
        row.doc_id: row
        for row in queries.deduplicated_lines(spark, sample_dir).collect()
    }
    seen = set()
    for doc_id, text in sorted(
        read_input_rows(sample_dir, "documents", "doc_id", "text")
    ):
        before, after = text.split("\n"), deduped_by_id[doc_id].text.split("\n")
        new_lines = [
            [line for line in lines if line and line.strip() not in seen]
            for lines in (before, after)
        ]
        assert new_lines[0] == new_lines[1]
        assert not any(
            line.strip() in seen and len(line.strip()) >= MIN_BLOCK_CHARS
            for line in after
        )
        assert all(source_id < doc_id for source_id in deduped_by_id[doc_id].source_ids)
        seen.update(map(str.strip, before))


def test_removes_moved_and_repeated_blocks_but_keeps_isolated_short_line(spark):
    line_a = random_text(1)
    line_b = random_text(2)
    line_c = random_text(3)
    docs = [
        [line_a, "", "ok", line_b, "end", line_a],
        [line_b, line_c, f" {line_a}\r", "", "ok", "new", line_b],
        ["end", "new"],
        [line_c],
    ]
    assert run_line_dedup(spark, docs) == [docs[0], [line_c, "new"], docs[2], [""]]


def test_removes_block_despite_reordered_short_or_blank_line(spark):
    docs = [
        [random_text(1), "", random_text(2)],
        [random_text(2), "", random_text(3)],
        [random_text(4), "ok", random_text(5)],
        [random_text(5), "ok", random_text(6)],
    ]
    assert run_line_dedup(spark, docs) == [
        docs[0],
        ["", random_text(3)],
        docs[2],
        ["ok", random_text(6)],
    ]


def test_removes_block_whose_lines_first_match_individually(spark):
    block = ["first step", "next step", "last step"]
    first_doc = [
        block[0],
        random_text(1),
        block[1],
        random_text(2),
        block[2],
        random_text(3),
        *block,
        random_text(4),
    ]
    assert run_line_dedup(
        spark, [first_doc, [random_text(5), *block, random_text(6)]]
    ) == [first_doc, [random_text(5), random_text(6)]]


def test_removes_block_of_short_lines_from_thousands_of_documents(spark):
    block = random_text(0).split()
    docs = [[random_text(seed), *block] for seed in range(1, 2001)]
    assert run_line_dedup(spark, docs) == [docs[0], *(lines[:1] for lines in docs[1:])]


def test_removes_block_whose_lines_first_occur_in_other_documents(spark):
    block = [f"step {i}" for i in range(10)]
    docs = [
        *([line] for line in block),
        [random_text(1), *block],
        [*block, random_text(2)],
    ]
    assert run_line_dedup(spark, docs) == [*docs[:-1], [random_text(2)]]


def test_removes_block_spanning_section_boundaries(spark):
    block = ["abcde", "fghij", "klmno", "pqrst"]
    prefix_a = [f"a {i}" for i in range(SECTION_LINES - 1)]
    prefix_b = [f"b {i}" for i in range(2 * SECTION_LINES - 2)]
    assert run_line_dedup(
        spark, [prefix_a + block, prefix_b + block, prefix_b + block]
    ) == [prefix_a + block, prefix_b, [""]]


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (70, random_text(3)),
        (71, random_text(1)),
        (71, random_text(1)),
    ]
    duplicate_rows = [(None, random_text(3)), (71, random_text(1))]
    expected = [(row[0], "", 1) if row in duplicate_rows else (*row, 0) for row in rows]
    assert_same_rows(
        remove_duplicate_blocks(documents(spark, rows)).drop("deleted_blocks"), expected
    )
    assert remove_duplicate_blocks(documents(spark, [])).isEmpty()
