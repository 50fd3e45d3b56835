"""Numbered, immutable version folders for replacing an output atomically.

A writer populates a new folder and then adds a commit marker. Readers see only committed folders, and nothing is
ever overwritten or deleted. Only one process at a time may write under a given path.
"""

import posixpath
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from roadledger.sources.files import HadoopFiles

_COMMIT_MARKER = "_COMPLETE"
_VERSION_NAME_PATTERN = re.compile(r"(\d{8})-([\w.-]+)")


class Version(NamedTuple):
    number: int
    label: str
    path: str


class Versions:
    """Manages the versions under one path, on any file system that Spark can write to."""

    def __init__(self, files: HadoopFiles, path: str):
        self._files = files
        self.path = path

    def complete(self) -> list[Version]:
        """List the committed versions, oldest first."""
        return self._parse(
            map(posixpath.dirname, self._files.glob(f"{self.path}/*/{_COMMIT_MARKER}"))
        )

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.complete()
        if not versions:
            raise FileNotFoundError(f"no complete version under {self.path}")
        return versions[-1].path

    @contextmanager
    def create(self, label: str) -> Iterator[str]:
        """Yield the path of a new version, and commit it only if the block exits without an error."""
        existing = self._parse(self._files.glob(f"{self.path}/*"))
        name = f"{existing[-1].number + 1 if existing else 1:08d}-{label}"
        if not _VERSION_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label may hold only letters, digits and '._-': {label!r}"
            )
        yield f"{self.path}/{name}"
        self._files.write_note(f"{self.path}/{name}/{_COMMIT_MARKER}")

    def _parse(self, folders: Iterable[str]) -> list[Version]:
        matches = filter(
            None,
            (
                _VERSION_NAME_PATTERN.fullmatch(posixpath.basename(folder))
                for folder in folders
            ),
        )
        return sorted(
            Version(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
        )
