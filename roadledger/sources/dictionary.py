"""Parse the free-text data dictionaries that define the columns of a flat file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    transform,
)

# Matches the field table's four headers and their underlines, then captures the remaining text as the table body.
_FIELD_TABLE_PATTERN = (
    r"(?s)Field#\s+Name\s+Type/Size\s+Description\s+-{6}\s+-{10}\s+-{9}\s+-{31}\s(.*)"
)
_FIELD_COLUMNS = ("field_number", "field_name", "type_size", "description")


def field_names(text_col: str) -> Column:
    """Return a data dictionary's field names in order, or an empty array if it is null or has no field table."""
    return transform(
        _extract_field_lines(text_col),
        lambda parts: parts[_FIELD_COLUMNS.index("field_name")],
    )


def parse_dictionary_fields(
    dictionaries_df: DataFrame, key_col: str, text_col: str
) -> DataFrame:
    """Return one row per data dictionary and field, with its 1-based position, number, name, type and description."""
    lines_df = dictionaries_df.select(
        key_col, posexplode(_extract_field_lines(text_col)).alias("index", "pieces")
    )
    field_columns = [
        col("pieces")[index].alias(name) for index, name in enumerate(_FIELD_COLUMNS)
    ]
    return lines_df.select(
        key_col, (col("index") + 1).alias("field_position"), *field_columns
    )


def _extract_field_lines(text_col: str) -> Column:
    """Split table lines on 2+ whitespace characters and keep those with four parts, skipping prose and wrapped lines."""
    lines = split(
        regexp_extract(coalesce(text_col, lit("")), _FIELD_TABLE_PATTERN, 1), "\n"
    )
    split_lines = transform(
        lines, lambda line: split(regexp_replace(line, r"\A\s+|\s+\z", ""), r"\s{2,}")
    )
    return F.filter(split_lines, lambda parts: size(parts) == len(_FIELD_COLUMNS))
