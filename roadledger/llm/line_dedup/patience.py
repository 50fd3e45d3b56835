"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence


def find_matching_blocks(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return the matching blocks in order, as (start in `a`, start in `b`, length) tuples."""
    blocks = []
    for i, j in sorted(_find_matches(a, b)):
        if blocks and (
            blocks[-1][0] + blocks[-1][2],
            blocks[-1][1] + blocks[-1][2],
        ) == (i, j):
            blocks[-1] = (*blocks[-1][:2], blocks[-1][2] + 1)
        else:
            blocks.append((i, j, 1))
    return blocks


def extend_match(
    a: Sequence[Hashable], b: Sequence[Hashable], i: int, j: int
) -> tuple[int, int, int]:
    """Extend the match `a[i] == b[j]` in both directions and return a block in `find_matching_blocks` format."""
    size = 1
    while i and j and a[i - 1] == b[j - 1]:
        i, j, size = i - 1, j - 1, size + 1
    while i + size < len(a) and j + size < len(b) and a[i + size] == b[j + size]:
        size += 1
    return i, j, size


def _find_matches(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int]]:
    matches, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a_start, a_end, b_start, b_end = gaps.pop()
        while a_start < a_end and b_start < b_end and a[a_start] == b[b_start]:
            matches.append((a_start, b_start))
            a_start, b_start = a_start + 1, b_start + 1
        while a_start < a_end and b_start < b_end and a[a_end - 1] == b[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if a_start == a_end or b_start == b_end:
            continue
        anchors = [
            (a_start + i, b_start + j)
            for i, j in _find_anchors(a[a_start:a_end], b[b_start:b_end])
        ]
        if anchors:
            matches += anchors
            left_bounds, right_bounds = [(a_start - 1, b_start - 1), *anchors], [
                *anchors,
                (a_end, b_end),
            ]
            gaps += [
                (i + 1, next_i, j + 1, next_j)
                for (i, j), (next_i, next_j) in zip(left_bounds, right_bounds)
            ]
    return matches


def _find_anchors(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Match the longest common subsequence of items unique on both sides, falling back to the rarest common item."""
    a_counts, b_counts = Counter(a), Counter(b)
    b_positions = {item: j for j, item in enumerate(b) if b_counts[item] == 1}
    unique_matches = [
        (i, b_positions[item])
        for i, item in enumerate(a)
        if a_counts[item] == 1 and item in b_positions
    ]
    if unique_matches:
        return _longest_increasing_subsequence(unique_matches)
    common_items = [item for item in a_counts if item in b_counts]
    if not common_items:
        return []
    rarest = min(common_items, key=lambda item: a_counts[item] + b_counts[item])
    return [(a.index(rarest), b.index(rarest))]


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the longest subsequence with increasing second values, using patience sorting with backpointers."""
    pile_tops, piles = [], []
    for pair in pairs:
        pile_index = bisect_left(pile_tops, pair[1])
        pile_tops[pile_index : pile_index + 1] = [pair[1]]
        piles[pile_index : pile_index + 1] = [
            (pair, piles[pile_index - 1] if pile_index else None)
        ]
    subsequence, node = [], piles[-1]
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
