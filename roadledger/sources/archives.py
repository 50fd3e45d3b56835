"""Read tab-separated records from ZIP archives, which Spark does not support natively."""

import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, regexp_replace
from pyspark.sql.pandas.types import to_arrow_schema

from roadledger.schemas import INT, STRING, build_schema
from roadledger.scratch import materialize
from roadledger.sources.tab_records import (
    BLOCK_BYTES,
    batch_blocks,
    read_record_blocks,
    split_records,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Recursively read the files in `directory` whose names match `pattern`, as `path`, `folder` and `content`."""
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(directory)
    )
    return files_df.select(
        "path", regexp_replace("path", r"/[^/]*\z", "").alias("folder"), "content"
    )


def read_zip_records(
    archives_df: DataFrame,
    key_col: str,
    member_name: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Parse a ZIP member, replacing `zip_bytes` with `member_count` and `records` (an array of field arrays).

    A member yields one row per block, and at least one row. An unterminated record yields a row with `fault` set.
    `records` is null if the member is missing; `member_count` is also null if any part of the archive is corrupt.

    Each archive is decompressed once, so a checksum failure is only detected after its blocks have been emitted.
    The blocks are materialized, then those from corrupt archives are removed by an anti join on `key_col`, which
    must be unique per archive.
    """
    schema = build_schema(
        *archives_df.drop("zip_bytes").schema,
        member_count=INT,
        fault=STRING,
        text=STRING
    )
    arrow_schema = to_arrow_schema(schema)

    def decompress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        blocks = (
            row | block
            for row in rows
            for block in _open(row.pop("zip_bytes"), member_name, block_bytes)
        )
        return batch_blocks(blocks, arrow_schema)

    blocks_df = materialize(
        archives_df.hint("rebalance").mapInArrow(decompress_partition, schema),
        "inflated",
    )
    corrupt_keys_df = blocks_df.where(isnull("member_count")).select(
        col(key_col).alias("_damaged")
    )
    filtered_df = blocks_df.join(
        corrupt_keys_df,
        (col(key_col) == col("_damaged")) & isnotnull("member_count"),
        "left_anti",
    )
    return filtered_df.withColumn("records", split_records("text")).drop("text")


def _open(content: bytes, member_name: str, block_bytes: int) -> Iterator[dict]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        metadata = {"member_count": len(archive.infolist())}
        target_entry = (
            archive.getinfo(member_name) if member_name in archive.namelist() else None
        )
        for entry in archive.infolist():
            with archive.open(entry) as stream:
                if entry is target_entry:
                    yield from (
                        metadata | block
                        for block in read_record_blocks(stream, block_bytes)
                    )
                # Read to EOF to trigger the member's checksum verification.
                while stream.read(BLOCK_BYTES):
                    pass
        if target_entry is None:
            yield metadata
    except _CORRUPT_ARCHIVE_ERRORS:
        yield {"member_count": None}
