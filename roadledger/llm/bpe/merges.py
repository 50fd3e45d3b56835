"""Exact byte-pair merging: merge the lowest-ranked adjacent pair first, breaking ties by leftmost position."""

import heapq
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from roadledger.llm.batches import find_sorted
from roadledger.llm.vocabulary import byte_alphabet

# Words of up to this many bytes use vectorized merging, one per matrix row. Longer words are each merged with a heap.
SHORT_WORD_BYTES = 48

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class BpeMerger:
    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._inner_ids = np.array([vocabulary[symbol] for symbol in byte_alphabet()])
        self._last_ids = np.array(
            [vocabulary[symbol + suffix] for symbol in byte_alphabet()]
        )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        pairs = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )
        self._never = len(merges)
        self._pairs, self._ranks = np.sort(pairs), np.append(
            np.argsort(pairs), self._never
        )

    def merge(self, words: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each non-empty word."""
        indices_by_length = defaultdict(list)
        for index, word in enumerate(words):
            indices_by_length[min(len(word), SHORT_WORD_BYTES + 1)].append(index)
        order = indices_by_length.pop(SHORT_WORD_BYTES + 1, [])
        results = [
            pa.array(
                [self._merge_long(words[index]) for index in order], _TOKEN_IDS_TYPE
            )
        ]

        max_length = max(indices_by_length, default=0)
        word_indices = np.zeros(0, int)
        symbols = np.zeros((0, max_length), np.int64)
        for length in range(max_length, 0, -1):
            word_indices = np.append(
                word_indices, np.array(indices_by_length[length], int)
            )
            symbols = np.vstack(
                [
                    symbols,
                    self._symbols(
                        [words[index] for index in indices_by_length[length]], length
                    ),
                ]
            )
            done, merged = self._merge_once(symbols)
            order += word_indices[done].tolist()
            results.append(
                pa.FixedSizeListArray.from_arrays(symbols[done].ravel(), length).cast(
                    _TOKEN_IDS_TYPE
                )
            )
            word_indices = word_indices[~done]
            symbols = merged
        return pa.concat_arrays(results).take(np.argsort(order))

    def _symbols(self, words: Sequence[bytes], length: int) -> np.ndarray:
        data = np.frombuffer(b"".join(words), np.uint8).reshape(-1, length)
        return np.hstack([self._inner_ids[data[:, :-1]], self._last_ids[data[:, -1:]]])

    def _merge_once(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of fully merged rows, and the remaining rows with their lowest-ranked pair merged."""
        ranks = self._ranks[
            find_sorted(self._pairs, symbols[:, :-1] << 32 | symbols[:, 1:])
        ]
        min_ranks = ranks.min(axis=1, initial=self._never)
        done = min_ranks == self._never
        symbols = symbols[~done]
        ranks = ranks[~done]
        min_ranks = min_ranks[~done]
        if done.all():
            return done, symbols[:, 1:]
        positions = ranks.argmin(axis=1)
        merged = np.where(
            np.arange(ranks.shape[1]) < positions[:, None],
            symbols[:, :-1],
            symbols[:, 1:],
        )
        merged[np.arange(len(merged)), positions] = self._merged_ids[min_ranks]
        return done, merged

    def _merge_long(self, word: bytes) -> list[int]:
        tombstone = -1
        ids = [*self._symbols([word], len(word))[0].tolist(), tombstone]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids) - 1))

        def get_rank(pos: int) -> int | None:
            return (
                None
                if ids[pos] == tombstone
                else self._rank_of_pair.get(ids[pos] << 32 | ids[next_pos[pos]])
            )

        heap = sorted(
            (rank, pos)
            for pos in range(len(word))
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            right = next_pos[pos]
            ids[pos], ids[right] = int(self._merged_ids[rank]), tombstone
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_rank(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return [token for token in ids if token != tombstone]

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))
