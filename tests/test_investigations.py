"""Tests for parsing and loading investigation archives and their data dictionaries."""

import csv
import io
import json
import zipfile
from itertools import product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, explode

from roadledger.plans.investigations import (
    ARCHIVE_MEMBER_NAME,
    audit_archives,
    load_investigations,
    read_drops,
)
from roadledger.queries import building_blocks, ingestion, monitoring
from roadledger.schemas import (
    INVESTIGATION_DROPS,
    INVESTIGATIONS,
    REJECTED_INVESTIGATIONS,
)
from roadledger.sources.archives import read_zip_records
from roadledger.sources.dictionary import parse_dictionary_fields
from roadledger.sources.tab_records import read_record_blocks
from tests.builders import make_archive, drop, make_df, make_data_dictionary, read_rows
from tests.comparison import assert_same_rows
from tests.drops_by_hand import loaded_rows, parse_drops

FAULTS = (None, "unclosed_quote", "record_too_long")


def test_dictionary_fields_are_parsed_only_from_four_column_lines(spark):
    extra_lines = "\n       wrapped text\n\t2 \tMAKE  CHAR(25)  Make\r\n3  NOTE  CHAR(9)  Two  spaces"
    dictionary = make_data_dictionary(["CASE ID"]) + extra_lines
    drops_df = make_df(
        spark,
        INVESTIGATION_DROPS,
        [
            drop(1, dictionary_text=dictionary),
            drop(2, dictionary_text=dictionary.lower()),
        ],
    )
    expected = [
        (1, 1, "1", "CASE ID", "CHAR(9)", "Some text"),
        (1, 2, "2", "MAKE", "CHAR(25)", "Make"),
    ]
    assert_same_rows(
        parse_dictionary_fields(drops_df, "drop_id", "dictionary_text"), expected
    )


def scanned_records(
    spark, texts: list[str], block_bytes: int, *columns: str
) -> DataFrame:
    drops_df = make_df(
        spark,
        INVESTIGATION_DROPS,
        [drop(drop_id, text) for drop_id, text in enumerate(texts)],
    )
    blocks_df = read_zip_records(
        drops_df.select("drop_id", "zip_bytes"),
        "drop_id",
        ARCHIVE_MEMBER_NAME,
        block_bytes,
    )
    return blocks_df.select("drop_id", explode("records"), *columns)


@pytest.mark.parametrize("block_bytes", [5, 2**20])
def test_archive_member_is_fully_read_across_block_boundaries(spark, block_bytes):
    long_cell = 'x"\n' * 100_000
    escaped_cell = long_cell.replace('"', '""')
    text = f'\ufeffa\rb\t5" \\\r\n\r\n"q\t""\r\n"\t\n"{escaped_cell}"\n""\nlast'
    expected = [["a\rb", '5" \\'], ['q\t"\r\n', ""], [long_cell], [""], ["last"]]
    assert_same_rows(
        scanned_records(spark, [text, ""], block_bytes),
        [(0, cells) for cells in expected],
    )


def test_record_parsing_matches_stdlib_csv_for_all_short_inputs(spark):
    texts = [
        "".join(tokens) + "\nend"
        for tokens in product(['"', "\t", "\n", "\r\n", "é"], repeat=5)
    ]
    expected = [
        list(filter(None, csv.reader(io.StringIO(text, newline=""), delimiter="\t")))
        for text in texts
    ]
    # After an unclosed quote, the csv module reads the remaining text as a single field.
    unclosed_ids = [
        drop_id for drop_id, records in enumerate(expected) if records[-1] != ["end"]
    ]
    actual = scanned_records(spark, texts, 3, "fault").collect()
    assert sorted({drop_id for drop_id, _, fault in actual if fault}) == unclosed_ids
    assert {drop_id for drop_id, cells, _ in actual if cells == ["end"]} == set(
        range(len(texts))
    )
    valid_rows = [
        (drop_id, cells)
        for drop_id, records in enumerate(expected)
        if drop_id not in unclosed_ids
        for cells in records
    ]
    assert_same_rows(
        [
            (drop_id, cells)
            for drop_id, cells, _ in actual
            if drop_id not in unclosed_ids
        ],
        valid_rows,
    )


def test_unterminated_and_oversized_records_are_flagged_in_bounded_blocks():
    data = b'ok\n"open\tx\n' + b"line\n" * 500 + b"y" * 1000 + b"\nlast"
    blocks = list(
        read_record_blocks(io.BytesIO(data), block_bytes=16, max_record_bytes=64)
    )
    assert max(len(block["text"]) for block in blocks) <= 64
    text_by_fault = {
        fault: "".join(block["text"] for block in blocks if block["fault"] == fault)
        for fault in FAULTS
    }
    assert text_by_fault == dict(
        zip(FAULTS, ["ok\n" + "line\n" * 500 + "last", '"open\tx', "y" * 1000])
    )


def test_load_quarantines_unclosed_quote_and_keeps_valid_records(store_with):
    store = store_with(investigation_drops=[drop(1, 'PE1\nPE2\t"ACME\nPE3\n')])
    assert_same_rows(
        load_investigations(store, store.read(INVESTIGATION_DROPS)).select(
            "action_number"
        ),
        [("PE1",), ("PE3",)],
    )
    assert_same_rows(
        store.read(REJECTED_INVESTIGATIONS), [(1, "unclosed_quote", ["PE2", "ACME"])]
    )


def test_corruption_at_end_of_large_member_discards_earlier_blocks(spark):
    # Simulate corruption by changing the last record of an uncompressed archive member.
    corrupt_zip = make_archive(
        "PE1\n" * 9000 + "LAST\n", compression=zipfile.ZIP_STORED
    ).replace(b"LAST", b"LOST")
    drops_df = make_df(
        spark, INVESTIGATION_DROPS, [drop(1, zip_bytes=corrupt_zip), drop(2, "PE2")]
    )
    blocks_df = read_zip_records(
        drops_df.select("drop_id", "zip_bytes"),
        "drop_id",
        ARCHIVE_MEMBER_NAME,
        block_bytes=1000,
    )
    assert_same_rows(
        blocks_df.select("drop_id", "member_count", array_size("records")),
        [(1, None, None), (2, 1, 1)],
    )


def test_archive_with_bad_checksum_yields_no_records(spark):
    # Simulate corruption by changing one byte of an uncompressed archive member.
    corrupt_zip = make_archive("PE1\tACME\n", compression=zipfile.ZIP_STORED).replace(
        b"ACME", b"ACNE"
    )
    audit_df = audit_archives(
        make_df(
            spark,
            INVESTIGATION_DROPS,
            [drop(1, zip_bytes=corrupt_zip), drop(2, zip_bytes=b"")],
        )
    )
    assert_same_rows(
        audit_df,
        [(drop_id, "bad_archive", 11, None, None, None, None) for drop_id in (1, 2)],
    )


def test_load_overwrites_table_and_records_rejections(store_with):
    wide_record = list("abcdefghijkl")
    drops = [
        drop(1, "007\tN/A\t M \n" + "\t".join(wide_record)),
        drop(2, "PE2", dictionary_text=make_data_dictionary(["MAKE"])),
    ]
    store = store_with(
        investigations=[{"action_number": "OLD"}], investigation_drops=drops
    )
    load_investigations(store, store.read(INVESTIGATION_DROPS))
    assert_same_rows(store.read(INVESTIGATIONS), [("007", None, " M ", *[None] * 8)])
    expected_rejections = [
        (1, "too_many_cells", wide_record),
        (2, "bad_dictionary", None),
    ]
    assert_same_rows(store.read(REJECTED_INVESTIGATIONS), expected_rejections)


def test_downloaded_archives_use_data_dictionary_from_same_directory(spark, tmp_path):
    for directory in ("monday", "tuesday"):
        (tmp_path / directory).mkdir()
        (tmp_path / directory / "cases.zip").write_bytes(make_archive("PE1\n"))
    (tmp_path / "monday" / "INV.txt").write_text(make_data_dictionary())
    audit_df = audit_archives(read_drops(spark, str(tmp_path)))
    assert_same_rows(
        audit_df.select("verdict", "record_count"), [("ok", 1), ("bad_dictionary", 1)]
    )


def test_archive_records(spark, data_dir):
    expected = [
        (archive.drop_id, len(cells), cells)
        for archive in parse_drops(data_dir)
        for cells in archive.records or ()
    ]
    actual = building_blocks.archive_records(spark, data_dir).collect()
    assert_same_rows(
        [(row.drop_id, row.cell_count, json.loads(row.cells)) for row in actual],
        expected,
    )


def test_audit_archives(spark, data_dir):
    expected = []
    for archive in parse_drops(data_dir):
        widths = [len(record) for record in archive.records or ()]
        counts = [
            len(widths),
            sum(width < 11 for width in widths),
            sum(width > 11 for width in widths),
        ]
        counts = [None] * 3 if archive.records is None else counts
        expected.append(
            (
                archive.drop_id,
                archive.verdict,
                len(archive.names),
                archive.member_count,
                *counts,
            )
        )
    assert_same_rows(ingestion.audit_archives(spark, data_dir), expected)


def test_load_investigations(spark, data_dir):
    assert_same_rows(
        ingestion.load_investigations(spark, data_dir), loaded_rows(data_dir)
    )


def test_investigation_changes(spark, data_dir):
    old_snapshot = {tuple(row.values()) for row in read_rows(data_dir, INVESTIGATIONS)}
    new_snapshot = {row[1:] for row in loaded_rows(data_dir)}
    cdate_index = INVESTIGATIONS.columns.index("cdate")
    expected = []
    for action_number in {row[0] for row in old_snapshot | new_snapshot} - {None}:
        old, new = (
            {row for row in rows if row[0] == action_number}
            for rows in (old_snapshot, new_snapshot)
        )
        is_newly_closed = all(row[cdate_index] is None for row in old) and any(
            row[cdate_index] is not None for row in new
        )
        change_type = (
            "new"
            if not old
            else "gone" if not new else "closed" if is_newly_closed else "revised"
        )
        if old != new:
            expected.append(
                (
                    action_number,
                    change_type,
                    len(new - old),
                    len(old - new),
                    len(old & new),
                )
            )
    assert_same_rows(monitoring.investigation_changes(spark, data_dir), expected)
