"""Line-level deduplication: remove blocks of lines that a document shares with an earlier document.

Candidate pairs come from shared line hashes, each of which maps to the first document containing that line.
Candidates are aligned rarest line first, and one found only through more frequent lines is aligned only if some of
those lines remain. There is no frequency cutoff, so a passage in a million documents is removed as reliably as one
in two, and the number of pairs grows linearly rather than quadratically with the number of documents.

Documents are paired in sections with a fixed number of lines, which bounds the size and number of candidates per
section regardless of document length. Only line hashes and lengths are shuffled until the final step.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_union,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from roadledger.llm.batches import map_columns
from roadledger.llm.documents import WHITESPACE, document_key, trimmed_lines
from roadledger.llm.line_dedup.patience import extend_match, find_matching_blocks
from roadledger.operators.hot_keys import salted_lookup
from roadledger.scratch import materialize

MIN_BLOCK_CHARS = 20
SECTION_LINES = 256

_BLOCKS_SCHEMA = "array<struct<line:int, n_lines:int, source_id:long, source_line:int>>"


def remove_duplicate_blocks(
    documents: DataFrame,
    min_block_chars: int = MIN_BLOCK_CHARS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's deduplicated `text`, `n_deleted_lines`, and `deleted_blocks` with their source locations.

    Lines are split on line feeds, numbered from 0, and compared after trimming whitespace. Blocks shorter than
    `min_block_chars` characters may match by chance and are kept. Documents are ordered by their integer `doc_id`,
    nulls last, with ties broken by a hash of the text. The first document containing a line always keeps it.

    No rows are dropped: a full duplicate ends up with empty text, and null text stays null. Rows with the same id and
    text count as one document and get the same result. Lines repeated only within one document are kept.
    """
    keyed_df = documents.select(
        *dict.fromkeys([*keep, "text"]), document_key().alias("_document")
    )
    sections_df = materialize(
        _split_sections(keyed_df, min_block_chars), "line-sections"
    )
    align = partial(_align_sections, max(min_block_chars, 1))
    paired_df = sections_df.join(
        _find_candidate_sections(sections_df), "section"
    ).select("section.*", "lines", "partners")
    aligned_df = map_columns(
        paired_df,
        ["start", "lines", "partners"],
        align,
        f"blocks {_BLOCKS_SCHEMA}",
        ["_document"],
    )
    blocks_df = aligned_df.groupBy("_document").agg(
        flatten(collect_list("blocks")).alias("_blocks")
    )
    marked_df = keyed_df.join(blocks_df, "_document", "left").withColumn(
        "text", make_valid_utf8("text")
    )
    output_schema = (
        f"text string, n_deleted_lines long, deleted_blocks {_BLOCKS_SCHEMA}"
    )
    return map_columns(
        marked_df,
        ["text", "_blocks"],
        partial(_delete_blocks, min_block_chars),
        output_schema,
        keep,
    )


def _split_sections(keyed_df: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per `section` (document and first line) with its `lines` (hash and length) and `anchors`."""
    lines = transform(
        trimmed_lines("text"),
        lambda line: struct(
            xxhash64(line).alias("hash"), F.length(line).alias("chars")
        ),
    )

    def build_section(start: Column) -> Column:
        section_lines = F.slice("lines", start + 1, SECTION_LINES)
        run_hashes = transform(
            section_lines, lambda line, index: _run_hash(line, start + index, min_chars)
        )
        anchors = array_union(
            F.filter(section_lines, lambda line: line["chars"] > 0)["hash"],
            array_compact(run_hashes),
        )
        return struct(struct("_document", start.alias("start")), section_lines, anchors)

    sections = transform(
        sequence(lit(0), F.size("lines") - 1, lit(SECTION_LINES)), build_section
    )
    lines_df = keyed_df.select("_document", lines.alias("lines"))
    return lines_df.select(
        inline(sections).alias("section", "lines", "anchors")
    ).distinct()


def _run_hash(line: Column, line_number: Column, min_chars: int) -> Column:
    """Hash a short line together with enough following lines to form a block. Return null for other lines.

    Each short line of a passage may first occur somewhere else, so only the combined hash identifies its source.
    """

    def extend_run(acc: Column, next_line: Column) -> Column:
        extended = acc.withField("hash", xxhash64(acc["hash"], next_line["hash"]))
        return when(acc["chars"] >= min_chars, acc).otherwise(
            extended.withField("chars", acc["chars"] + next_line["chars"])
        )

    run = aggregate(F.slice("lines", line_number + 2, 2 * min_chars), line, extend_run)
    return when(line["chars"].between(1, min_chars - 1), run["hash"])


def _find_candidate_sections(sections_df: DataFrame) -> DataFrame:
    """For each section, find the sections of earlier documents where its anchors first occur, rarest anchor first."""
    anchors_df = sections_df.select("section", explode("anchors").alias("hash"))
    anchor_stats_df = anchors_df.groupBy("hash").agg(
        F.min("section").alias("source"), count("*").alias("holders")
    )
    matches_df = salted_lookup(
        anchors_df, anchor_stats_df.filter(col("holders") > 1), ["hash"], ["section"]
    )
    earlier_df = matches_df.filter(col("source._document") < col("section._document"))
    pairs_df = materialize(
        earlier_df.groupBy("section", "source").agg(F.min("holders").alias("holders")),
        "section-pairs",
    )
    sources_df = sections_df.select(
        col("section").alias("source"), col("lines.hash").alias("hashes")
    )
    candidate = struct("holders", "source._document.doc_id", "source.start", "hashes")
    candidates_df = salted_lookup(pairs_df, sources_df, ["source"], ["section"])
    return candidates_df.groupBy("section").agg(
        sort_array(collect_list(candidate)).alias("partners")
    )


def _align_sections(min_chars: int, *columns: pa.Array) -> tuple[list]:
    return (
        [
            list(_align_section(min_chars, *row))
            for row in zip(*(column.to_pylist() for column in columns))
        ],
    )


def _align_section(
    min_chars: int, start: int, lines: list[dict], candidates: list[dict]
) -> Iterator[tuple]:
    """Yield shared blocks that reach `min_chars`, plus shorter ones that may continue in an adjacent section."""
    remaining_hashes = [line["hash"] for line in lines]
    line_lengths = [line["chars"] for line in lines]
    for candidate in candidates:
        for offset, source_offset, size in _find_shared_blocks(
            min_chars, remaining_hashes, line_lengths, candidate["hashes"]
        ):
            long_enough = sum(line_lengths[offset : offset + size]) >= min_chars
            if long_enough:
                remaining_hashes[offset : offset + size] = [None] * size
            line, source_line = start + offset, candidate["start"] + source_offset
            bounds = (line, line + size, source_line, source_line + size)
            if long_enough or any(
                bound and bound % SECTION_LINES == 0 for bound in bounds
            ):
                yield line, size, candidate["doc_id"], source_line


def _find_shared_blocks(
    min_chars: int, hashes: list, line_lengths: list[int], source_hashes: list[int]
) -> list[tuple[int, int, int]]:
    """Align with one source section until no common lines remain, so moved and repeated blocks are also found.

    Short blocks are masked like long ones, or they would hide every block that crosses them. Later matches can extend
    over masked lines, and the lines of a short block are also tried at their other positions in the source.
    """

    def is_long_enough(block: tuple[int, int, int]) -> bool:
        return sum(line_lengths[block[0] : block[0] + block[2]]) >= min_chars

    def find_long_block(line: int) -> tuple[int, int, int] | None:
        positions = (
            pos
            for pos, line_hash in enumerate(source_hashes)
            if line_hash == hashes[line]
        )
        return next(
            filter(
                is_long_enough,
                (extend_match(hashes, source_hashes, line, pos) for pos in positions),
            ),
            None,
        )

    blocks, unaligned = [], list(hashes)
    while not set(unaligned).isdisjoint(source_hashes):
        for offset, source_offset, size in find_matching_blocks(
            unaligned, source_hashes
        ):
            unaligned[offset : offset + size] = [None] * size
            blocks.append(extend_match(hashes, source_hashes, offset, source_offset))
            if not is_long_enough(blocks[-1]):
                blocks += filter(
                    None,
                    (
                        find_long_block(line)
                        for line in range(offset, offset + size)
                        if line_lengths[line]
                    ),
                )
        # Blank lines cannot form a block on their own, so exclude them from later passes.
        unaligned = [
            line_hash if length else None
            for line_hash, length in zip(unaligned, line_lengths)
        ]
    return list(dict.fromkeys(blocks))


def _delete_blocks(min_chars: int, texts: pa.Array, blocks_by_row: pa.Array) -> tuple:
    rows = zip(texts.to_pylist(), blocks_by_row.to_pylist())
    return tuple(
        zip(
            *(
                (
                    _delete_blocks_from_text(min_chars, text, blocks)
                    if blocks
                    else (text, 0, [])
                )
                for text, blocks in rows
            )
        )
    )


def _delete_blocks_from_text(
    min_chars: int, text: str, blocks: list[dict]
) -> tuple[str, int, list[dict]]:
    lines = text.split("\n")
    keep_mask = [True] * len(lines)
    deleted_blocks = []
    for start, end, members in _merge_adjacent_blocks(blocks):
        if sum(len(line.strip(WHITESPACE)) for line in lines[start:end]) >= min_chars:
            keep_mask[start:end] = [False] * (end - start)
            deleted_blocks += members
    return "\n".join(compress(lines, keep_mask)), keep_mask.count(False), deleted_blocks


def _merge_adjacent_blocks(blocks: list[dict]) -> list[list]:
    """Merge adjacent or overlapping blocks into [start, end, members], rejoining those split at section boundaries."""
    intervals = []
    for block in sorted(blocks, key=lambda block: (block["line"], -block["n_lines"])):
        start = block["line"]
        end = block["line"] + block["n_lines"]
        if not intervals or start > intervals[-1][1]:
            intervals.append([start, end, [block]])
        elif end > intervals[-1][1]:
            intervals[-1][1] = end
            intervals[-1][2].append(block)
    return intervals
