"""A lexicon mapping words to token ids, stored as a minimal acyclic transducer (Mihov and Maurel, 2001).

Each arc consumes one byte and emits the next ids common to all words passing through it. Emitting outputs early lets
words with a common suffix share states. The automaton is a flat integer array, so all workers on a machine can
memory-map the same file and use it without parsing.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from roadledger.llm.batches import concat_lists, find_sorted, lengths_to_offsets

_WORD_END = 256
_NUM_LABELS = 257
_CELL_DTYPE = np.dtype("<i8")


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the transducer: the start state and arc count, then the arc keys, targets and outputs."""
    states = {(): 0}

    def build_state(
        words: list[tuple[tuple, tuple]], depth: int, num_emitted: int
    ) -> int:
        """Return the state for a prefix shared by `words`, reusing equivalent states to keep the transducer minimal."""
        arcs = []
        for label, branch in groupby(words, key=lambda word: word[0][depth]):
            branch = list(branch)
            output_prefix = (
                commonprefix([ids for _, ids in branch])
                if len(branch) > 1
                else branch[0][1]
            )
            target = (
                0
                if label == _WORD_END
                else build_state(branch, depth + 1, len(output_prefix))
            )
            arcs.append((label, target, output_prefix[num_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    start = build_state(
        sorted(((*word, _WORD_END), tuple(ids)) for word, ids in entries.items()), 0, 0
    )
    arcs = [
        (state * _NUM_LABELS + label, target, ids)
        for out_arcs, state in states.items()
        for label, target, ids in out_arcs
    ]
    keys, targets, outputs = ([arc[field] for arc in arcs] for field in range(3))
    flat_outputs = [token for ids in outputs for token in ids]
    sections = [
        [start, len(arcs)],
        keys,
        targets,
        lengths_to_offsets([len(ids) for ids in outputs]),
        flat_outputs,
    ]
    return b"".join(np.array(section, _CELL_DTYPE).tobytes() for section in sections)


class Lexicon:
    """A compiled lexicon, memory-mapped from a local file."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, _CELL_DTYPE, mode="r"))
        self._start, self.arcs = data[:2].tolist()
        self._keys, self._targets, offsets, ids = np.split(
            data[2:], [self.arcs, 2 * self.arcs, 3 * self.arcs + 1]
        )
        self._outputs = pa.LargeListArray.from_arrays(offsets, ids)

    def look_up(self, words: Sequence[bytes]) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found, and their token ids. Traversal is vectorized, one byte per step."""
        offsets = lengths_to_offsets([len(word) for word in words])
        labels = np.insert(
            np.frombuffer(b"".join(words), np.uint8).astype(np.int64),
            offsets[1:],
            _WORD_END,
        )
        active = np.arange(len(words))
        positions, states = offsets[:-1] + active, np.full(len(words), self._start)
        found = np.zeros(len(words), bool)
        steps = [np.zeros((2, 0), np.int64)]
        while len(active):
            arcs = find_sorted(self._keys, states * _NUM_LABELS + labels[positions])
            active, positions, arcs = (
                values[arcs >= 0] for values in (active, positions, arcs)
            )
            steps.append(np.array([active, arcs]))
            at_end = labels[positions] == _WORD_END
            found[active[at_end]] = True
            active, positions, states = (
                active[~at_end],
                positions[~at_end] + 1,
                self._targets[arcs[~at_end]],
            )

        word_indices, arcs = np.hstack(steps)
        word_indices, arcs = (
            word_indices[found[word_indices]],
            arcs[found[word_indices]],
        )
        paths = pa.ListArray.from_arrays(
            lengths_to_offsets(np.diff(offsets)[found] + 1),
            arcs[np.argsort(word_indices, kind="stable")],
        )
        return found, concat_lists(self._outputs, paths).cast(pa.list_(pa.int32()))
