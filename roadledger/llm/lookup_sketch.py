"""Invertible Bloom lookup tables over 64-bit digests (Eppstein et al., "What's the Difference?", 2011).

Each digest is added to one cell per subtable. Subtracting two tables cancels all shared digests, however many there
are. A small enough difference can be decoded by peeling: repeatedly remove the digest from a pure cell (one holding
a single digest), which can make other cells pure.
"""

import base64
import struct
from collections.abc import Iterable
from dataclasses import dataclass
from operator import sub, xor

import xxhash

NUM_SUBTABLES = 3


@dataclass
class LookupSketch:
    """A table whose cells each store a digest count, the XOR of the digests, and the XOR of their checksums."""

    counts: list[int]
    digests: list[int]
    checksums: list[int]

    @classmethod
    def of(cls, digests: Iterable[int], num_cells: int) -> "LookupSketch":
        """Build a sketch of distinct unsigned digests. `num_cells` must be a positive multiple of `NUM_SUBTABLES`."""
        if num_cells < NUM_SUBTABLES or num_cells % NUM_SUBTABLES:
            raise ValueError(
                f"the number of cells must be a positive multiple of {NUM_SUBTABLES}, not {num_cells}"
            )
        sketch = cls([0] * num_cells, [0] * num_cells, [0] * num_cells)
        for digest in digests:
            sketch._add(digest, 1, *sketch._locate(digest))
        return sketch

    @classmethod
    def from_text(cls, text: str) -> "LookupSketch":
        return cls(*map(list, zip(*struct.iter_unpack("<iQI", base64.b64decode(text)))))

    def to_text(self) -> str:
        cells = map(
            struct.Struct("<iQI").pack, self.counts, self.digests, self.checksums
        )
        return base64.b64encode(b"".join(cells)).decode()

    def __len__(self) -> int:
        return sum(self.counts) // NUM_SUBTABLES

    def difference(self, other: "LookupSketch") -> tuple[list[int], list[int]] | None:
        """Return the digests only in this sketch and those only in `other`, or None if there are too many to decode."""
        if len(self.counts) != len(other.counts):
            raise ValueError(
                "only sketches with the same number of cells can be subtracted"
            )
        diff = LookupSketch(
            list(map(sub, self.counts, other.counts)),
            list(map(xor, self.digests, other.digests)),
            list(map(xor, self.checksums, other.checksums)),
        )
        decoded = {1: [], -1: []}
        to_visit = list(range(len(diff.counts)))
        while to_visit:
            cell = to_visit.pop()
            count = diff.counts[cell]
            digest = diff.digests[cell]
            if count not in decoded:
                continue
            checksum, cells = diff._locate(digest)
            if checksum == diff.checksums[cell] and cell in cells:
                decoded[count].append(digest)
                diff._add(digest, -count, checksum, cells)
                to_visit += cells
        return (
            None
            if any(diff.counts) or any(diff.digests)
            else (sorted(decoded[1]), sorted(decoded[-1]))
        )

    def _locate(self, digest: int) -> tuple[int, list[int]]:
        checksum, *hashes = struct.unpack(
            "<4I", xxhash.xxh3_128_digest(digest.to_bytes(8, "little"))
        )
        subtable_size = len(self.counts) // NUM_SUBTABLES
        return checksum, [
            i * subtable_size + hash_value % subtable_size
            for i, hash_value in enumerate(hashes)
        ]

    def _add(
        self, digest: int, count_delta: int, checksum: int, cells: list[int]
    ) -> None:
        for cell in cells:
            self.counts[cell] += count_delta
            self.digests[cell] ^= digest
            self.checksums[cell] ^= checksum
