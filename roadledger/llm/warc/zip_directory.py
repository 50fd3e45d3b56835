"""Locate the members of a ZIP file from its central directory, using only range reads.

Record layouts and signatures follow the ZIP format specification (APPNOTE), sections 4.3 and 4.5.
"""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

_ZIP64_FIELD = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF


class CorruptArchiveError(ValueError):
    """Raised when archive data does not match the expected format. Not retryable."""


class ZipMember(NamedTuple):
    """A file in the ZIP archive, whose data occupies `size` bytes from offset `start`."""

    name: str
    method: int
    start: int
    size: int


class _RecordLayout(NamedTuple):
    """A ZIP record's signature (`mark`) and the struct format of the fields that follow it."""

    mark: bytes
    fields: str

    @property
    def size(self) -> int:
        return len(self.mark) + struct.calcsize(self.fields)

    def unpack(self, data: bytes) -> tuple:
        if len(data) != self.size or not data.startswith(self.mark):
            raise CorruptArchiveError(f"expected a ZIP record marked {self.mark!r}")
        return struct.unpack_from(self.fields, data, len(self.mark))


_EOCD = _RecordLayout(b"PK\x05\x06", "<4H2IH")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<IQI")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<Q2H2I4Q")
_CENTRAL_DIRECTORY_HEADER = _RecordLayout(b"PK\x01\x02", "<4x2H8x2I3H8xI")
_LOCAL_FILE_HEADER = _RecordLayout(b"PK\x03\x04", "<22x2H")


def read_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members in central directory order, without reading their data."""
    count, size, start = _locate_directory(file)
    directory = read_range(file, start, size)
    offset = 0
    for _ in range(count):
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _CENTRAL_DIRECTORY_HEADER.unpack(
            directory[offset : offset + _CENTRAL_DIRECTORY_HEADER.size]
        )
        name_end = offset + _CENTRAL_DIRECTORY_HEADER.size + name_size
        name = directory[offset + _CENTRAL_DIRECTORY_HEADER.size : name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437", "replace"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset],
            directory[name_end : name_end + extra_size],
        )
        # The local header repeats the name, but its extra field may differ from the one in the central directory.
        local_sizes = _LOCAL_FILE_HEADER.unpack(
            read_range(file, header_offset, _LOCAL_FILE_HEADER.size)
        )
        yield ZipMember(
            name,
            method,
            header_offset + _LOCAL_FILE_HEADER.size + sum(local_sizes),
            compressed_size,
        )
        offset = name_end + extra_size + comment_size


def read_range(file: pa.NativeFile, start: int, size: int) -> bytes:
    if min(start, size) < 0 or start + size > file.size():
        raise CorruptArchiveError(
            f"bytes {start} to {start + size} lie outside the file"
        )
    return file.read_at(size, start)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and start offset of the central directory."""
    tail_size = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES
    )
    tail = read_range(file, file.size() - tail_size, tail_size)
    eocd_offset = len(tail) - _EOCD.size + 1
    while (
        eocd_offset > 0
        and (
            eocd_offset := tail.rfind(_EOCD.mark, 0, eocd_offset + len(_EOCD.mark) - 1)
        )
        >= 0
    ):
        *_, count, size, start, comment_size = _EOCD.unpack(
            tail[eocd_offset : eocd_offset + _EOCD.size]
        )
        # The signature may also occur inside the comment; the real EOCD record's comment ends exactly at EOF.
        if eocd_offset + _EOCD.size + comment_size != len(tail):
            continue
        locator = tail[max(eocd_offset - _ZIP64_EOCD_LOCATOR.size, 0) : eocd_offset]
        if locator.startswith(_ZIP64_EOCD_LOCATOR.mark):
            _, zip64_eocd_offset, _ = _ZIP64_EOCD_LOCATOR.unpack(locator)
            *_, count, size, start = _ZIP64_EOCD.unpack(
                read_range(file, zip64_eocd_offset, _ZIP64_EOCD.size)
            )
        return count, size, start
    raise CorruptArchiveError("no end of central directory")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace each 32-bit sentinel value with the next 64-bit value from the ZIP64 extra field."""
    zip64_data = b""
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<2H", extra)
        zip64_data = extra[4 : 4 + size] if tag == _ZIP64_FIELD else zip64_data
        extra = extra[4 + size :]
    sentinel_count = values.count(_ZIP64_SENTINEL)
    if len(zip64_data) < 8 * sentinel_count:
        raise CorruptArchiveError("a ZIP64 field is missing")
    replacements = iter(struct.unpack_from(f"<{sentinel_count}Q", zip64_data))
    return [
        next(replacements) if value == _ZIP64_SENTINEL else value for value in values
    ]
