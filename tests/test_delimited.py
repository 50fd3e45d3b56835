"""Tests that CSV and TSV I/O preserves values and is compatible with other readers."""

import csv
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from roadledger.plans.flat_files import load_headerless_tsv
from roadledger.plans.sales import read_sales_sheet
from roadledger.reports.quality import profile_columns
from roadledger.sources.delimited import write_csv, read_csv, read_tsv
from tests.comparison import assert_same_rows

cells = st.none() | st.text(alphabet='",\\\n\r\t #a\0é🚗﻿', max_size=5)


@given(st.lists(st.tuples(cells, cells, cells), min_size=100, max_size=200))
def test_csv_round_trip_preserves_values(spark, tmp_path_factory, rows):
    output_dir = tmp_path_factory.mktemp("csv") / "out"
    df = spark.createDataFrame(rows, "a string, `b c` string, d string")
    write_csv(df, str(output_dir))
    expected = [tuple(cell or None for cell in row) for row in rows]
    assert_same_rows(read_csv(spark, str(output_dir), df.schema), expected)

    stdlib_rows = []
    for part_file in output_dir.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == df.columns
        stdlib_rows += [tuple(cell or None for cell in record) for record in records]
    assert_same_rows(stdlib_rows, expected)


def write(directory: Path, text: str) -> str:
    (directory / "file.txt").write_bytes(text.encode())
    return str(directory / "file.txt")


@pytest.mark.parametrize(("start", "end"), [("", "\n"), ("﻿", "\r\n")])
def test_read_sales_sheet_handles_bom_and_line_endings(spark, tmp_path, start, end):
    text = f'{start}Automaker,Umbrella,Year,Sold Autos,Status,World Rank{end}"A,B,",Group,2023,1000,↑ 8%,{end}'
    assert_same_rows(
        read_sales_sheet(spark, write(tmp_path, text)),
        [("A,B,", "Group", 2023, 1000, "↑ 8%", None)],
    )


def test_unexpected_header_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="is headed"):
        read_sales_sheet(
            spark,
            write(tmp_path, "Umbrella,Automaker,Year,Sold Autos,Status,World Rank\n"),
        )


def test_read_csv_infers_types_without_schema(spark, tmp_path):
    assert read_csv(spark, write(tmp_path, "n,name\n1,x\n")).dtypes == [
        ("n", "int"),
        ("name", "string"),
    ]


def test_read_tsv_keeps_values_as_strings(spark, tmp_path):
    path = write(tmp_path, '001\tN/A\t\t"two\nlines"\n-7\t"NULL"\t 5" \\\t"a\t""b"""\n')
    expected = [("001", None, None, "two\nlines"), ("-7", None, ' 5" \\', 'a\t"b"')]
    assert_same_rows(read_tsv(spark, path, ["CASE ID", "b.c", "c", "d"]), expected)
    expected_profile = [
        (0, 2, 0, 3, "integer"),
        (1, 2, 2, None, "empty"),
        (2, 2, 1, 5, "text"),
        (3, 2, 0, 9, "text"),
    ]
    assert_same_rows(
        profile_columns(read_tsv(spark, path, infer_types=False)), expected_profile
    )


@pytest.mark.parametrize(
    ("names", "columns"), [(None, ["_c0", "_c1"]), (["key", "n"], ["key", "n"])]
)
def test_read_tsv_keeps_extra_fields_and_pads_short_records(
    spark, tmp_path, names, columns
):
    df = read_tsv(spark, write(tmp_path, "a\nb\t2\tx\ty\n"), names, infer_types=False)
    assert df.columns == [*columns, "_c2", "_c3"]
    assert_same_rows(df, [("a", None, None, None), ("b", "2", "x", "y")])


def test_read_tsv_accepts_mixed_line_endings_and_preserves_quoted_newlines(
    spark, tmp_path
):
    path = write(tmp_path, 'a\t1\r\nb\tN/A\r\n\r\nc\t"x\r\ny\nz\r"\r\nd\t4\n')
    assert_same_rows(
        read_tsv(spark, path, ["key", "n"]),
        [("a", "1"), ("b", None), ("c", "x\r\ny\nz\r"), ("d", "4")],
    )


def test_headerless_tsv_infers_first_type_matching_all_values(store, tmp_path):
    column_cases = [
        ("bigint", ["+7", "NULL", str(-(2**63))], [7, None, -(2**63)]),
        ("double", ["1", str(2**63), ""], [1.0, 2.0**63, None]),
        ("double", ["-Infinity", ".5", "1e-3"], [float("-inf"), 0.5, 0.001]),
        ("boolean", ["TRUE", "false", "N/A"], [True, False, None]),
        ("double", ["", "nan", ""], [None] * 3),
        ("string", ["1", "2", " 3"], ["1", "2", " 3"]),
    ]
    expected_types, raw_values, expected_values = zip(*column_cases)
    loaded_df = load_headerless_tsv(
        store, write(tmp_path, "\n".join(map("\t".join, zip(*raw_values)))), "bare"
    )
    assert tuple(dtype for _, dtype in loaded_df.dtypes) == expected_types
    assert_same_rows(loaded_df, zip(*expected_values))


def test_unclosed_quote_raises(spark, tmp_path):
    with pytest.raises(PySparkException, match="unclosed_quote"):
        read_tsv(spark, write(tmp_path, 'a\t"open\nb\t2\n'))
