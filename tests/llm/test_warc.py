"""Tests for WARC round trips and for reading third-party packages through their ZIP central directories."""

import gzip
import hashlib
import io
import json
import zipfile
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql.functions import isnotnull, lit, md5, substring_index

from roadledger.llm import queries
from roadledger.llm.warc import read_index, read_records, resolve_revisits
from roadledger.llm.warc.records import format_record
from roadledger.llm.warc.writer import write_packages
from roadledger.llm.warc.zip_directory import CorruptArchiveError, read_members
from tests.comparison import assert_same_rows
from tests.llm.corpus import CLASHING_COLUMNS, read_input_rows, random_text

CAPTURED_AT = datetime(2024, 1, 31, tzinfo=timezone.utc)


def make_pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def make_archive(members: dict[str, bytes], comment: bytes = b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        zip_file.comment = comment
        for name, content in members.items():
            zip_file.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if "deflated" in name else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


def test_archived_pages_match_reference_on_sample_data(spark, sample_dir):
    payloads = {
        page_id: html.encode()
        for page_id, html in read_input_rows(sample_dir, "pages", "page_id", "html")
    }
    first_ids = {
        payload: page_id
        for page_id, payload in sorted(payloads.items(), reverse=True)
        if len(payload) >= 100
    }
    expected = []
    for page_id, payload in payloads.items():
        reference = (
            ("response", None)
            if first_ids.get(payload, page_id) == page_id
            else ("revisit", first_ids[payload])
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *reference,
                None,
            )
        )
    assert_same_rows(queries.archived_pages(spark, sample_dir), expected)


def test_edge_case_pages_round_trip_and_duplicate_payloads_become_revisits(
    spark, tmp_path
):
    large = "é" * 50
    small = "x" * 99
    warc_like = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    rows = [
        (9, "http://a.example/", large),
        (-4, None, large),
        (-4, None, large),
        (None, "http://b.example", large),
    ]
    rows += [
        (1, "http://c.example/a b\r\nPage-ID: 7", small),
        (2, "", small),
        (3, "x", None),
        (4, "x", warc_like),
    ]
    rows += [(5, "http://long.example", random_text(5, 600_000))]
    packages_df = write_packages(
        make_pages(spark, rows),
        f"file:{tmp_path}/with space",
        CAPTURED_AT,
        package_records=2,
    )
    for path, record_count in packages_df.collect():
        assert (
            record_count <= 2
            and zipfile.ZipFile(path.removeprefix("file:")).testzip() is None
        )

    index_df = read_index(packages_df)
    actual_df = resolve_revisits(read_records(index_df)).select(
        "page_id", "record_type", "refers_to", md5("payload")
    )
    revisits = dict.fromkeys([9, None], ("revisit", -4))
    expected = [
        (
            page_id,
            *revisits.get(page_id, ("response", None)),
            hashlib.md5((html or "").encode()).hexdigest(),
        )
        for page_id, _, html in rows
    ]
    assert_same_rows(actual_df, expected)
    assert_same_rows(
        read_records(index_df.filter("mime = 'warc/revisit'")).select(
            "page_id", "payload"
        ),
        [(9, b""), (None, b"")],
    )
    assert read_records(
        read_index(write_packages(make_pages(spark, []), str(tmp_path), CAPTURED_AT))
    ).isEmpty()


@pytest.mark.parametrize("zip64", [False, True])
def test_read_members_ignores_eocd_signature_in_comment(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)
    members = {"empty": b"", "first.txt": b"0123456789", "é/second": b"PK\x05\x06" * 9}
    data = make_archive(members, comment=b"PK\x05\x06" + b"made up" * 9)
    assert (b"PK\x06\x06" in data) == zip64
    assert {
        member.name: data[member.start : member.start + member.size]
        for member in read_members(pa.BufferReader(data))
    } == members
    for length in (0, 10, len(data) - 1):
        with pytest.raises(CorruptArchiveError):
            list(read_members(pa.BufferReader(data[:length])))


def test_reads_alternative_layouts_and_reports_corruption(spark, tmp_path):
    records = [
        format_record(
            {"WARC-Type": "resource", "Page-ID": page_id}, random_text(page_id).encode()
        )
        for page_id in (1, 2)
    ]
    with_offsets = zip([0, len(records[0])], records)
    entries = [
        {"filename": "a.warc.gz", "offset": str(offset), "length": len(record)}
        for offset, record in with_offsets
    ]
    index = "".join(f"key 2024 {json.dumps(entry)}\n" for entry in entries).encode()
    archive = {"archive/a.warc.gz": b"".join(records)}
    # The last three packages are intentionally corrupt.
    packages = {
        "deflated": make_archive(archive | {"deflated.cdxj": b"!meta\n" + index}),
        "gzipped": make_archive(
            archive
            | {
                "index.cdx.gz": b"".join(
                    map(gzip.compress, index.splitlines(keepends=True))
                )
            }
        ),
        "unindexed": make_archive(archive),
        "bad_line": make_archive(archive | {"index.cdxj": index + b"no entry\n"}),
        "bad_record": make_archive(
            {
                "archive/a.warc.gz": records[0] + records[1][:-8] + bytes(8),
                "index.cdxj": index,
            }
        ),
        "cut_off": make_archive(archive)[:-5],
    }
    for name, content in packages.items():
        (tmp_path / name).write_bytes(content)
    paths_df = spark.createDataFrame(
        [(None,), *((str(tmp_path / name),) for name in [*packages, "gzipped"])],
        "path string",
    )
    actual_df = read_records(read_index(paths_df)).select(
        substring_index("path", "/", -1), "page_id", isnotnull("error")
    )
    expected = [
        (name, page_id, False) for name in list(packages)[:4] for page_id in (1, 2)
    ] + [("bad_record", 1, False)]
    assert_same_rows(
        actual_df, expected + [(name, None, True) for name in list(packages)[3:]]
    )


def test_reads_uncompressed_archives_with_same_basename_after_truncated_member(
    spark, tmp_path
):
    def make_uncompressed_record(page_id: int, block: bytes) -> bytes:
        return gzip.decompress(
            format_record({"WARC-Type": "resource", "Page-ID": page_id}, block)
        )

    blocks = {
        1: b"",
        2: make_uncompressed_record(9, b"a record within a record"),
        3: b"\r\n\r\n" * 30_000,
        4: b"last",
        5: b"other",
    }
    records = {
        page_id: make_uncompressed_record(page_id, block)
        for page_id, block in blocks.items()
    }
    entry = {"filename": "late/data.warc", "offset": 0, "length": len(records[5])}
    members = {
        # This member is intentionally truncated.
        "cut_off.warc": make_uncompressed_record(6, b"lost" * 9)[:-9],
        "early/data.warc": b"".join(records[page_id] for page_id in range(1, 5)),
        "late/data.warc": records[5],
        "index.cdxj": f"key 2024 {json.dumps(entry)}\n".encode(),
    }
    (tmp_path / "mixed").write_bytes(make_archive(members))
    actual_df = read_records(
        read_index(spark.createDataFrame([(str(tmp_path / "mixed"),)], "path string"))
    )
    expected = [(page_id, block, False) for page_id, block in blocks.items()] + [
        (None, None, True)
    ]
    assert_same_rows(
        actual_df.select("page_id", "payload", isnotnull("error")), expected
    )
