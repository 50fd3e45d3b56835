"""Read WARC records from ZIP packages, such as WACZ files, without extracting them.

`read_index` parses each package's directory and indexes into a DataFrame of byte ranges. It can be filtered, for
example by URL or media type, before `read_records` fetches only those ranges. Ranges are partitioned by their offset in
the package, so a package of any size is read in parallel. Packages can be stored on any file system that Arrow
supports. Corrupt data produces a row with an `error`, whereas an I/O error fails the task, which Spark then retries.
"""

import json
import posixpath
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadledger.llm.batches import slice_batches
from roadledger.llm.warc.records import (
    BLANK_LINE,
    GZIP_WBITS,
    RECORD_SCHEMA,
    parse_record,
    record_size,
)
from roadledger.llm.warc.zip_directory import (
    DEFLATED,
    STORED,
    CorruptArchiveError,
    ZipMember,
    read_members,
    read_range,
)
from roadledger.operators.dedup import distinct_on
from roadledger.operators.hot_keys import salted_lookup, get_shuffle_partitions
from roadledger.sources.files import arrow_file_system

# Records starting in the same offset bucket of this size go to one task, which coalesces nearby ranges into one read.
MAX_RANGE_BYTES = 2**21

_MAX_GAP_BYTES = 2**16
_INDEX_SCHEMA = "path string, start long, length long, url string, mime string, digest string, error string"


def read_index(packages: DataFrame) -> DataFrame:
    """Return the `start`, `length`, `url`, `mime` and `digest` of each record in the packages listed by `path`.

    CDXJ indexes may be stored, deflated or gzipped. Unindexed archives are scanned, whether gzipped or uncompressed.
    Null paths are ignored and duplicate paths are read once.
    """
    paths = (
        packages.select("path")
        .dropna()
        .repartition(get_shuffle_partitions(packages.sparkSession), "path")
        .distinct()
    )
    return _flat_map_rows(paths, _read_index_entries, _INDEX_SCHEMA)


def read_records(index: DataFrame) -> DataFrame:
    """Read each indexed record, returning its `path`, type, id, URL, time, page, status and `payload`, or an `error`."""
    offset_bucket = expr(f"start div {MAX_RANGE_BYTES}")
    ranges = index.select("path", "start", "length", "error")
    sorted_ranges = ranges.repartition(
        get_shuffle_partitions(index.sparkSession), "path", offset_bucket
    ).sortWithinPartitions("path", "start")
    return _flat_map_rows(
        sorted_ranges, _iter_records, f"path string, {RECORD_SCHEMA}, error string"
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from the response it references, and add that response's page id as `refers_to`.

    These are null if the response is missing from `records`. The input is scanned repeatedly, so materialize it first.
    """
    original = struct("page_id", *columns).alias("_original")
    responses = records.where(col("record_type") == "response").select(
        col("record_id").alias("refers_to_record"), original
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = distinct_on(responses, ["refers_to_record"])
    joined = salted_lookup(
        records.where(is_revisit),
        originals,
        ["refers_to_record"],
        ["record_id"],
        "left",
    )
    resolved = joined.withColumns(
        {name: col("_original")[name] for name in columns}
        | {"refers_to": col("_original.page_id")}
    )
    return records.where(~is_revisit).unionByName(
        resolved.drop("_original"), allowMissingColumns=True
    )


def _flat_map_rows(
    df: DataFrame, expand: Callable[[Iterator[dict]], Iterator[dict]], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return df.mapInArrow(
        partial(_expand_in_batches, expand, to_arrow_schema(schema)), schema
    )


def _expand_in_batches(
    expand: Callable, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in expand(
        row for batch in slice_batches(batches) for row in batch.to_pylist()
    ):
        buffer.append(row)
        buffered_bytes += 1024 + len(row.get("payload", b""))
        if buffered_bytes >= 2 * MAX_RANGE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _read_index_entries(packages: Iterator[dict]) -> Iterator[dict]:
    for package in packages:
        fs, fs_path = arrow_file_system(package["path"])
        with fs.open_input_file(fs_path) as file:
            yield from (
                package | entry
                for entry in _capture_archive_errors(_read_package_entries(file))
            )


def _capture_archive_errors(entries: Iterator[dict]) -> Iterator[dict]:
    try:
        yield from entries
    except (CorruptArchiveError, zlib.error) as error:
        yield {"error": str(error)}


def _read_package_entries(file: pa.NativeFile) -> Iterator[dict]:
    members = list(read_members(file))
    archives = [
        member for member in members if member.name.endswith((".warc", ".warc.gz"))
    ]
    if compressed_names := [
        archive.name for archive in archives if archive.method != STORED
    ]:
        raise CorruptArchiveError(
            f"{compressed_names[0]} is compressed by the ZIP file, so its records have no byte ranges"
        )
    archives_by_name = _index_archives_by_name(archives)
    unindexed = dict.fromkeys(archives)
    for index in (
        member
        for member in members
        if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ):
        for line in _iter_lines(_read_content(file, index)):
            if line.strip() and not line.startswith(b"!"):
                entry = _parse_index_entry(line, archives_by_name)
                unindexed.pop(entry.get("archive"), None)
                yield entry
    for archive in unindexed:
        yield from _capture_archive_errors(_scan(file, archive))


def _index_archives_by_name(archives: list[ZipMember]) -> dict[str, ZipMember]:
    """Key archives by their path in the package and by basename if unique, since an index may use either."""
    basenames = [posixpath.basename(archive.name) for archive in archives]
    basename_counts = Counter(basenames)
    by_basename = {
        name: archive
        for name, archive in zip(basenames, archives)
        if basename_counts[name] == 1
    }
    return by_basename | {archive.name: archive for archive in archives}


def _scan(file: pa.NativeFile, archive: ZipMember) -> Iterator[dict]:
    """Scan the archive sequentially and yield the byte range of each record."""
    chunks = _read_chunks(file, archive)
    start = archive.start
    is_gzipped = archive.name.endswith(".gz")
    for size in (
        (size for _, size in _inflate(chunks, GZIP_WBITS) if size)
        if is_gzipped
        else _iter_uncompressed_sizes(chunks)
    ):
        if start + size > archive.start + archive.size:
            raise CorruptArchiveError(f"the last record of {archive.name} is cut off")
        yield {"start": start, "length": size}
        start += size


def _iter_uncompressed_sizes(chunks: Iterator[bytes]) -> Iterator[int]:
    """Yield the size of each uncompressed record based on its header. Content blocks are skipped, not buffered."""
    buffer, bytes_to_skip = b"", 0
    for chunk in chunks:
        buffer = buffer + chunk[bytes_to_skip:]
        bytes_to_skip = max(bytes_to_skip - len(chunk), 0)
        while BLANK_LINE in buffer:
            size = record_size(buffer)
            yield size
            buffer, bytes_to_skip = buffer[size:], max(size - len(buffer), 0)
        if len(buffer) > MAX_RANGE_BYTES:
            break
    if buffer:
        raise CorruptArchiveError("the head of a record does not end")


def _parse_index_entry(line: bytes, archives_by_name: dict[str, ZipMember]) -> dict:
    try:
        entry = json.loads(line.split(b" ", 2)[2])
        name = entry["filename"]
        offset = int(entry["offset"])
        length = int(entry["length"])
        archive = (
            archives_by_name.get(name) or archives_by_name[posixpath.basename(name)]
        )
    except (ValueError, LookupError, TypeError, OverflowError):
        return {"error": f"unusable index line: {line[:80]!r}"}
    if not 0 <= offset <= offset + length <= archive.size:
        return {"error": f"bytes {offset} to {offset + length} lie outside {name}"}
    metadata = {
        key: entry[key]
        for key in ("url", "mime", "digest")
        if isinstance(entry.get(key), str)
    }
    return {
        "archive": archive,
        "start": archive.start + offset,
        "length": length,
        **metadata,
    }


def _read_content(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} uses compression method {member.method}"
        )
    chunks = _read_chunks(file, member)
    if member.method == DEFLATED:
        chunks = (data for data, _ in _inflate(chunks, -zlib.MAX_WBITS))
    return (
        (data for data, _ in _inflate(chunks, GZIP_WBITS))
        if member.name.endswith(".gz")
        else chunks
    )


def _read_chunks(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Fetch a member with large range reads and yield chunks small enough to decompress safely in memory."""
    for offset in range(0, member.size, MAX_RANGE_BYTES):
        data = read_range(
            file, member.start + offset, min(MAX_RANGE_BYTES, member.size - offset)
        )
        yield from (data[start : start + 2**14] for start in range(0, len(data), 2**14))


def _inflate(chunks: Iterator[bytes], wbits: int) -> Iterator[tuple[bytes, int]]:
    """Decompress concatenated streams, yielding (data, compressed stream size) at each stream's end, else (data, 0)."""
    decompressor = zlib.decompressobj(wbits)
    consumed = 0
    for chunk in chunks:
        while chunk:
            data = decompressor.decompress(chunk)
            consumed = consumed + len(chunk) - len(decompressor.unused_data)
            chunk = decompressor.unused_data
            yield data, consumed if decompressor.eof else 0
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
                consumed = 0
    if consumed:
        raise CorruptArchiveError("a compressed stream is cut off")


def _iter_lines(chunks: Iterator[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _iter_records(entries: Iterator[dict]) -> Iterator[dict]:
    pending_entries = []
    for entry in entries:
        if entry["error"]:
            yield entry
            continue
        if pending_entries and not _can_coalesce(pending_entries, entry):
            yield from _read_coalesced(pending_entries)
            pending_entries = []
        pending_entries.append(entry)
    if pending_entries:
        yield from _read_coalesced(pending_entries)


def _can_coalesce(pending_entries: list[dict], entry: dict) -> bool:
    first = pending_entries[0]
    last = pending_entries[-1]
    gap = entry["start"] - last["start"] - last["length"]
    return (
        entry["path"] == first["path"]
        and entry["start"] - first["start"] < MAX_RANGE_BYTES
        and gap <= _MAX_GAP_BYTES
    )


def _read_coalesced(entries: list[dict]) -> Iterator[dict]:
    path = entries[0]["path"]
    start = entries[0]["start"]
    fs, fs_path = arrow_file_system(path)
    with fs.open_input_file(fs_path) as file:
        data = file.read_at(
            max(entry["start"] + entry["length"] for entry in entries) - start, start
        )
    for entry in entries:
        offset = entry["start"] - start
        try:
            yield {
                "path": path,
                **parse_record(data[offset : offset + entry["length"]])._asdict(),
            }
        except CorruptArchiveError as error:
            yield {"path": path, "error": f"at byte {entry['start']}: {error}"}
