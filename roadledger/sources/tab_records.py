"""Parse the TSV format used by archives and flat files: UTF-8, LF or CRLF, with optional quoting.

Record boundaries can only be found by reading from the start, so a single task splits each stream into blocks of
complete records, in bounded memory. Splitting the blocks into cells, which is most of the work, runs in parallel.
"""

import codecs
import re
import sys
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    when,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 2**18
MAX_RECORD_BYTES = 2**24

# A cell that starts with a quote may contain tabs, line breaks and doubled quotes up to its closing quote. Any other
# quote is literal text, as is a carriage return not followed by a line feed.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^\t\r\n]++|\r(?!\n))*+"
_CELL = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_CONTENT}'
_CLOSED_CELL = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'
_RECORD = rf"{_CELL}(?:\t{_CELL})*+"
_COMPLETE_RECORDS = re.compile(rf"(?:{_RECORD}\r?\n)*+".encode())
_CLOSED_RECORD = re.compile(rf"{_CLOSED_CELL}(?:\t{_CLOSED_CELL})*+".encode())


def read_record_blocks(
    stream: BinaryIO,
    block_bytes: int = BLOCK_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> Iterator[dict]:
    """Yield the entire stream as blocks with a `text` field. Always yields at least one block.

    If a record is unterminated at EOF or after `max_record_bytes`, its first line is emitted in blocks with
    `fault` set, and parsing resumes at the next line.
    """
    buffer = stream.read(max(block_bytes, len(codecs.BOM_UTF8))).removeprefix(
        codecs.BOM_UTF8
    )
    while True:
        if end := _COMPLETE_RECORDS.match(buffer).end():
            yield _make_block(buffer[:end])
            buffer = buffer[end:]
        # Grow the read size for records longer than a block to avoid rescanning them repeatedly.
        bytes_left = max_record_bytes - len(buffer)
        if bytes_left > 0 and (
            chunk := stream.read(min(bytes_left, max(block_bytes, len(buffer))))
        ):
            buffer += chunk
        elif bytes_left > 0 and _CLOSED_RECORD.fullmatch(buffer):
            yield _make_block(buffer)
            return
        else:
            error_code = (
                "record_too_long"
                if _CLOSED_RECORD.fullmatch(buffer)
                else "unclosed_quote"
            )
            line_end = b""
            while buffer and not line_end:
                line, line_end, buffer = buffer.partition(b"\n")
                yield _make_block(line.removesuffix(b"\r"), error_code)
                buffer = buffer or stream.read(block_bytes)


def batch_blocks(blocks: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group blocks into Arrow record batches of bounded size. A block's `text` field is optional."""
    pending, pending_size = [], 0
    for block in blocks:
        pending.append(block)
        pending_size += len(block.get("text", "")) + 64
        if pending_size >= 4 * BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(pending, schema)
            pending, pending_size = [], 0
    yield pa.RecordBatch.from_pylist(pending, schema)


def split_records(text: Column | str) -> Column:
    """Split a block into records, each an array of cells. Empty lines are skipped."""
    return transform(
        array_remove(regexp_extract_all(text, lit(rf"({_RECORD})(?:\r?\n|\z)"), 1), ""),
        _split_cells,
    )


def _split_cells(record: Column) -> Column:
    def unquote(cell: Column) -> Column:
        # After the opening quote, a doubled quote is an escaped quote. A lone quote ends quoting; the rest is literal.
        unquoted = regexp_replace(substr(cell, lit(2)), r'(?s)"(?:(")|(.*))', "$1$2")
        return when(cell.startswith('"'), unquoted).otherwise(cell)

    cells = regexp_extract_all(concat(lit("\t"), record), lit(rf"\t({_CELL})"), 1)
    return when(record.contains('"'), transform(cells, unquote)).otherwise(
        split(record, "\t")
    )


def _make_block(data: bytes, error_code: str | None = None) -> dict:
    return {"text": data.decode(errors="replace"), "fault": error_code}
