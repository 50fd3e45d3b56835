"""String helpers, including parsers for comma-separated lists."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    nullif,
    regexp_replace,
    sha2,
    split,
    struct,
    to_json,
    translate,
    trim,
    unhex,
)


def split_list(column: str) -> Column:
    """Split a manually maintained list. Drops one trailing comma but keeps spaces, duplicates and empty entries."""
    return split(regexp_replace(column, r",\z", ""), ",")


def distinct_names(column: str) -> Column:
    """Return the distinct, trimmed, non-empty names in a comma-separated list. Null yields an empty array."""
    entries = split(trim(coalesce(column, lit(""))), " *, *")
    return array_distinct(array_remove(entries, ""))


def null_if_empty(column: str | Column) -> Column:
    """Replace empty strings with null."""
    return nullif(column, lit(""))


def ascii_lower(column: str | Column) -> Column:
    """Lowercase ASCII letters only, regardless of locale."""
    return translate(column, ascii_uppercase, ascii_lowercase)


def fingerprint(*columns: str) -> Column:
    """Hash wide columns with SHA-256 for row comparison. Nulls and empty strings hash differently."""
    return unhex(sha2(to_json(struct(*columns)), 256))
