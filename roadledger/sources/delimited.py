"""Read and write UTF-8 CSV and TSV files, with RFC 4180 quoting and no whitespace trimming."""

import sys
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    concat_ws,
    count,
    explode,
    get,
    isnull,
    left,
    lit,
    lower,
    raise_error,
    size,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadledger.schemas import STRING, build_schema
from roadledger.scratch import materialize
from roadledger.sources.files import arrow_file_system
from roadledger.sources.tab_records import (
    batch_blocks,
    read_record_blocks,
    split_records,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Strings read as null in TSV files. These match the pandas defaults.
NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
ROWS_PER_FILE = 500_000

# Only a doubled quote is an escape. By default Spark would also treat backslashes and NUL characters as escapes.
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"', "multiLine": True}

_BLOCK_SCHEMA = build_schema(path=STRING, fault=STRING, text=STRING)
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_FLOAT_PATTERN = (
    r"\A[+-]?(?:Infinity|(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\z"
)


def write_csv(
    df: DataFrame, path: str, *, separator: str = ",", header: bool = True
) -> None:
    """Write `df` as CSV to a new directory. File names sort in row order; nulls and empty strings are empty fields."""
    df.write.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        path,
        sep=separator,
        header=header,
        escape='"',
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    line_end: str | None = "\n",
) -> DataFrame:
    """Read CSV with a header. With `schema`, fail on a header mismatch or malformed value; otherwise infer types.

    `line_end=None` detects LF or CRLF in each file, but also normalizes line breaks inside fields.
    """
    options = {"header": True, "lineSep": line_end, **_QUOTE_OPTIONS}
    df = spark.read.csv(path, inferSchema=schema is None, **options)
    if schema is None:
        return df
    if df.columns != schema.fieldNames():
        raise ValueError(f"{path} is headed {df.columns}, not {schema.fieldNames()}")
    return spark.read.csv(path, schema, enforceSchema=False, mode="FAILFAST", **options)


def read_tsv(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str] | None = None,
    *,
    infer_types: bool | None = None,
    na_values: Collection[str] = NA_VALUES,
) -> DataFrame:
    """Read headerless TSV files with LF or CRLF line endings. An unterminated quote raises an error.

    The widest record determines the column count, and shorter records are padded with nulls. Columns beyond
    `column_names` are named by position: `_c0`, `_c1` and so on. By default, `with_inferred_types` is applied only
    when no column names are given; set `infer_types` to override this. Without inference, all columns are strings.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path")
    blocks_df = files_df.mapInArrow(_read_blocks, _BLOCK_SCHEMA).hint("rebalance")
    parse_error = raise_error(concat_ws(": ", "path", "fault", left("text", lit(80))))
    parsed_records = when(isnull("fault"), split_records("text")).otherwise(parse_error)
    records_df = materialize(
        blocks_df.select(explode(parsed_records).alias("cells")).withColumn(
            "width", size("cells")
        ),
        "cells",
    )
    named_columns = list(column_names or ())
    columns = named_columns + [
        f"_c{index}"
        for index in range(
            len(named_columns), records_df.agg(F.max("width")).first()[0] or 1
        )
    ]
    untyped_df = records_df.select(
        *(
            null_if_missing(get("cells", index), na_values).alias(name)
            for index, name in enumerate(columns)
        )
    )
    return (
        with_inferred_types(untyped_df)
        if infer_types or (infer_types is None and not column_names)
        else untyped_df
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the first of bigint, double and boolean that matches all of its values.

    Inference scans every row. An all-null column becomes double, and one that matches no type remains a string.
    """
    columns = [df[f"`{name}`"] for name in df.columns]

    def infer_type(column: Column) -> Column:
        return (
            when(
                bool_and(
                    column.rlike(_INTEGER_PATTERN)
                    & (column.isNull() | column.try_cast("bigint").isNotNull())
                ),
                "bigint",
            )
            .when(
                bool_and(column.isNull() | column.rlike(_FLOAT_PATTERN))
                | (count(column) == 0),
                "double",
            )
            .when(bool_and(lower(column).isin("true", "false")), "boolean")
            .otherwise("string")
        )

    data_types = df.agg(*map(infer_type, columns)).first() if columns else ()
    return df.select(
        *(column.cast(data_type) for column, data_type in zip(columns, data_types))
    )


def null_if_missing(column: Column, na_values: Collection[str] = NA_VALUES) -> Column:
    """Replace values that exactly match one of `na_values` with null."""
    return when(~column.isin(*na_values), column)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (row for batch in batches for row in batch.to_pylist()):
        file_system, fs_path = arrow_file_system(file["path"])
        with file_system.open_input_stream(fs_path) as stream:
            yield from batch_blocks(
                (file | block for block in read_record_blocks(stream)),
                to_arrow_schema(_BLOCK_SCHEMA),
            )
