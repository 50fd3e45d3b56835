"""Helpers for building document keys and passing metadata columns through operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    isnull,
    lit,
    split,
    struct,
    xxhash64,
)

WHITESPACE = " \t\n\x0b\x0c\r"


def document_key() -> Column:
    """Return a key that identifies documents and sorts them by `doc_id` (nulls last), then by text hash.

    Rows with the same id and text are treated as the same document.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id"),
        xxhash64("text").alias("digest"),
    )


def trimmed_lines(text: Column | str) -> Column:
    """Split text into lines and trim the whitespace around each. Null text yields one empty line."""
    return F.transform(
        split(coalesce(text, lit("")), "\n"), lambda line: btrim(line, lit(WHITESPACE))
    )


def apply_preserving_columns(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters rows or rewrites `text`, preserving the columns of `documents`.

    The transform receives `doc_id`, `text` and a `details` struct of every column except `text`, and must return
    `text` and `details`. This prevents name collisions between the input columns and those the transform uses.
    """
    detail_cols = [name for name in documents.columns if name != "text"]
    quoted_cols = ["`" + name.replace("`", "``") + "`" for name in detail_cols]
    result = transform(
        documents.select("doc_id", "text", struct(*quoted_cols).alias("details"))
    )
    return result.select(
        *(
            col("details")[name].alias(name) if name in detail_cols else name
            for name in documents.columns
        )
    )
