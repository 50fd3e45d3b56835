"""Tests that packing places every token exactly once and uses about as few sequences as best-fit decreasing."""

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from roadledger.llm import queries
from roadledger.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from roadledger.llm.packing.least_squares import fit_pattern_counts
from roadledger.llm.packing.patterns import plan_packing
from roadledger.llm.packing.token_ids import ByteLevelEncoder
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, read_input_rows, edge_case_rows


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(queries.tokenizer_path(queries.PACKING_TOKENIZER))


def reference_pieces(
    tokenizer: Tokenizer, rows: list[tuple], capacity: int
) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = sorted({0, *range(len(ids) - capacity, 0, -capacity)})
        chunks = enumerate(zip(starts, np.split(ids, starts[1:])))
        pieces += [
            (doc_id, i, start, len(chunk), chunk.tobytes())
            for i, (start, chunk) in chunks
        ]
    return pieces


def count_best_fit_sequences(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_gapless(packed_rows: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def test_packing_matches_reference_on_sample_data(spark, sample_dir, tokenizer):
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    pieces = reference_pieces(
        tokenizer, read_input_rows(sample_dir, "documents", "doc_id", "text"), 2048
    )
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    assert assert_gapless(packed_rows, 2048) <= 1.005 * count_best_fit_sequences(
        [piece[3] for piece in pieces], 2048
    )
    assert np.mean([row.by_pattern for row in packed_rows]) > 0.5


def test_packs_and_assembles_edge_case_rows(spark, tokenizer):
    rows = [
        *edge_case_rows(),
        (60, "a" + " a" * 254),
        (61, "a" + " a" * 255),
        (62, "x<|endoftext|>y"),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, rows),
            queries.tokenizer_path(queries.PACKING_TOKENIZER),
            256,
        ),
        256,
    )
    packed_rows = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in packed_rows], reference_pieces(tokenizer, rows, 256)
    )
    assert_gapless(packed_rows, 256)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )
    assert queries.pack_documents(documents(spark, [])).isEmpty()


def test_packs_equal_length_pieces_and_rejects_oversized_pieces(spark):
    pieces_df = spark.range(3000).select(
        col("id").alias("doc_id"), lit(0).alias("piece"), lit(7).alias("length")
    )
    assert assert_gapless(pack_pieces(pieces_df, 100).collect(), 100) == -(-3000 // 14)
    with pytest.raises(ValueError, match="3000 pieces"):
        pack_pieces(pieces_df, 6)


def test_byte_level_encoder_matches_reference_on_unicode_characters(tokenizer):
    encoder = ByteLevelEncoder(tokenizer.to_str())
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    for start in range(0, len(characters), 4096):
        text = "".join(
            f"{character}'s {character}\n"
            for character in characters[start : start + 4096]
        )
        assert (
            encoder.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@settings(max_examples=100)
@given(
    st.sampled_from([1, 17, 1001]),
    st.lists(st.tuples(st.floats(0.001, 1), st.integers(1, 50)), max_size=30),
)
def test_plan_assigns_each_piece_once_within_capacity(capacity, fraction_counts):
    histogram = {
        int(np.ceil(fraction * capacity)): count for fraction, count in fraction_counts
    }
    ranks, token_counts = defaultdict(list), Counter()
    for run in plan_packing(histogram, capacity):
        ranks[run.length] += range(run.first_rank, run.first_rank + run.count)
        for i in range(run.count):
            token_counts[run.first_sequence + i // run.per_sequence] += run.length
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert max(token_counts.values(), default=0) <= capacity and sorted(
        token_counts
    ) == list(range(len(token_counts)))


@pytest.mark.parametrize("typical", [150, 700])
def test_plan_for_billions_of_pieces_is_compact_with_high_utilization(typical):
    histogram = {
        length: int(1e8 * np.exp(-np.log(length / typical) ** 2) * typical / length) + 1
        for length in range(1, 2049)
    }
    runs = plan_packing(histogram, 2048)
    num_sequences = max(
        run.first_sequence + run.count // run.per_sequence for run in runs
    )
    assert len(runs) < 20_000
    assert (
        sum(length * count for length, count in histogram.items())
        > 0.99 * 2048 * num_sequences
    )


def test_least_squares_solution_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    patterns = np.array(
        [
            lengths
            for lengths in combinations_with_replacement(range(25), 3)
            if sum(lengths) == 24
        ]
    )
    target_counts = rng.integers(0, 100, 25).astype(float)
    weights = np.sqrt(np.arange(25))
    matrix = np.array(
        [weights * np.bincount(pattern, minlength=25) for pattern in patterns]
    )
    pattern_counts = fit_pattern_counts(patterns, target_counts, weights)
    gradient = matrix @ (weights * target_counts - pattern_counts @ matrix)
    assert (
        pattern_counts.min() >= 0
        and gradient.max() < 1e-3
        and np.abs(gradient[pattern_counts > 0]).max() < 1e-3
    )
