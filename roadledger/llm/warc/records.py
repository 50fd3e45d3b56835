"""Serialize and parse WARC 1.1 records. Each is compressed separately so that it can be read by byte range."""

import hashlib
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

from roadledger.llm.warc.zip_directory import CorruptArchiveError

GZIP_WBITS = 16 + zlib.MAX_WBITS

# Terminates both the header and the content block of a record.
BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed WARC record. `payload` is the raw content block with any HTTP headers removed."""

    record_type: str | None = None
    record_id: str | None = None
    url: str | None = None
    captured_at: str | None = None
    page_id: int | None = None
    refers_to_record: str | None = None
    http_status: int | None = None
    payload: bytes | None = None


RECORD_SCHEMA = (
    "record_type string, record_id string, url string, captured_at string, page_id long, refers_to_record string, "
    "http_status int, payload binary"
)


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member, adding the block's digest and length and omitting None-valued fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block),
        level=3,
        wbits=GZIP_WBITS,
    )


def parse_record(data: bytes) -> Record:
    """Parse one gzipped or uncompressed record, validating the gzip checksum and the declared content length."""
    try:
        data = data if data.startswith(b"WARC/") else zlib.decompress(data, GZIP_WBITS)
    except zlib.error as error:
        raise CorruptArchiveError(f"a record does not inflate: {error}") from error
    header, _, body = data.partition(BLANK_LINE)
    fields, length = _parse_head(header)
    if length > len(body):
        raise CorruptArchiveError("not a whole WARC record")

    payload, status = body[:length], None
    if fields.get("content-type", "").startswith("application/http"):
        status_line = re.match(rb"HTTP/\S+ ([0-9]{3})", payload)
        status = int(status_line[1]) if status_line else None
        payload = b"".join(re.split(rb"\r?\n\r?\n", payload, maxsplit=1)[1:])
    header_values = map(
        fields.get, ("warc-type", "warc-record-id", "warc-target-uri", "warc-date")
    )
    return Record(
        *header_values,
        _parse_long(fields.get("page-id")),
        fields.get("warc-refers-to"),
        status,
        payload,
    )


def record_size(data: bytes) -> int:
    """Return the total size of the uncompressed record whose header is at the start of `data`."""
    header = data[: data.index(BLANK_LINE)]
    return len(header) + _parse_head(header)[1] + 2 * len(BLANK_LINE)


def _parse_head(header: bytes) -> tuple[dict[str, str], int]:
    """Return the header fields keyed by lowercase name, and the content length."""
    version, *lines = re.sub("\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = _parse_long(fields.get("content-length"))
    if not version.startswith("WARC/") or length is None or length < 0:
        raise CorruptArchiveError("not a whole WARC record")
    return fields, length


def _parse_long(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch("-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )
