"""Write web pages to ZIP packages in the WACZ layout: a WARC file stored without ZIP compression and its CDXJ index."""

import hashlib
import json
import posixpath
import string
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, sha2, struct

from roadledger.llm.batches import slice_batches
from roadledger.llm.warc.records import format_record
from roadledger.operators.hot_keys import salted_lookup
from roadledger.scratch import materialize
from roadledger.sources.files import arrow_file_system

MIN_REVISIT_BYTES = 100

# Roll over to a new package at either limit. The record limit bounds the index, which each task sorts in memory.
MAX_PACKAGE_BYTES = 2**30
MAX_PACKAGE_RECORDS = 100_000

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_records: int = MAX_PACKAGE_RECORDS,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row, and return each package's `path` and `records` count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest id (nulls last) and
    its exact duplicates are written as responses, and the rest as revisits. A null `html` becomes an empty payload,
    a null `url` becomes `about:blank`, and empty input produces no packages.

    `folder` must be accessible to all executors. Each task attempt writes to new file names, and only files from
    successful attempts are returned, so use the returned paths instead of listing the folder.
    """
    payload = coalesce("html", lit("")).cast("binary")
    page = struct(isnull("page_id").alias("unnamed"), "page_id", "url")
    hashed = pages.select(
        page.alias("page"), payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    by_digest = hashed.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.min("page").alias("original"), count("*").alias("copies")
    ).filter(col("copies") > 1)
    with_originals = salted_lookup(
        hashed,
        materialize(duplicates.drop("copies"), "originals"),
        ["digest"],
        ["page"],
        "left",
    )
    write_partition = partial(
        _write_packages, folder, captured_at.astimezone(timezone.utc), package_records
    )
    return materialize(
        with_originals.mapInArrow(write_partition, "path string, records long"),
        "packages",
    )


def _write_packages(
    folder: str,
    captured_at: datetime,
    max_records: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
    for first_row in rows:
        path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.wacz"
        fs, fs_path = arrow_file_system(path)
        fs.create_dir(posixpath.dirname(fs_path))
        with fs.open_output_stream(fs_path) as stream, zipfile.ZipFile(
            stream, "w"
        ) as package:
            record_count = _write_package_contents(
                package, chain([first_row], rows), captured_at, max_records
            )
        yield pa.record_batch({"path": [path], "records": [record_count]})


def _write_package_contents(
    package: zipfile.ZipFile,
    rows: Iterator[dict],
    captured_at: datetime,
    max_records: int,
) -> int:
    index_lines = []
    size = 0
    checksum = hashlib.sha256()
    with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
        for row in rows:
            record = _record(row, captured_at)
            archive.write(record)
            checksum.update(record)
            index_lines.append(_format_index_line(row, captured_at, size, len(record)))
            size += len(record)
            if len(index_lines) >= max_records or size >= MAX_PACKAGE_BYTES:
                break
    index = "".join(sorted(index_lines)).encode()
    package.writestr(_INDEX, index)
    members = [(_ARCHIVE, checksum, size), (_INDEX, hashlib.sha256(index), len(index))]
    resources = [
        {
            "name": posixpath.basename(path),
            "path": path,
            "hash": f"sha256:{digest.hexdigest()}",
            "bytes": length,
        }
        for path, digest, length in members
    ]
    package.writestr(
        "datapackage.json",
        json.dumps({"profile": "data-package", "resources": resources}),
    )
    return len(index_lines)


def _record(row: dict, captured_at: datetime) -> bytes:
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    fields = {
        "WARC-Type": "revisit" if _is_revisit(row) else "response",
        "WARC-Record-ID": _record_id(row["page"], row["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(row["page"]),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": row["page"]["page_id"],
    }
    http_header = _HTTP_HEAD % len(row["payload"])
    if not _is_revisit(row):
        return format_record(fields, http_header + row["payload"])
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(row["original"], row["digest"], date),
        "WARC-Refers-To-Target-URI": _encode_target_uri(row["original"]),
        "WARC-Refers-To-Date": date,
    }
    return format_record(fields | revisit_fields, http_header)


def _format_index_line(
    row: dict, captured_at: datetime, offset: int, length: int
) -> str:
    url = _encode_target_uri(row["page"])
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    entry = {
        "url": url,
        "mime": "warc/revisit" if _is_revisit(row) else "text/html",
        "status": 200,
        "digest": f"sha256:{row['digest']}",
        "offset": offset,
        "length": length,
        "filename": posixpath.basename(_ARCHIVE),
    }
    return f"{','.join(reversed(host.split('.')))})/{path} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}\n"


def _is_revisit(row: dict) -> bool:
    return row["original"] not in (None, row["page"])


def _encode_target_uri(page: dict) -> str:
    """Return the page URL, percent-encoding spaces, line breaks and other characters that are invalid in a header."""
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{_encode_target_uri(page)} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
