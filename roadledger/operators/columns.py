"""Column operations for conforming DataFrames to a table schema."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode
from pyspark.sql.types import StructType

from roadledger.functions.dates import timestamp_literal
from roadledger.functions.text import split_list


def select_strict(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` in order, raising ValueError if any are missing. Names are case-sensitive."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df if df.columns == list(columns) else df.select(*columns)


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add missing `schema` columns as typed nulls, preserving existing columns."""
    existing = set(df.columns)
    missing = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in existing
    }
    return df.withColumns(missing) if missing else df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the `schema` columns in order, adding missing columns as nulls and dropping extra ones."""
    return select_strict(add_missing_columns(df, schema), schema.fieldNames())


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `mapping`, in mapping order. Other columns are dropped."""
    return select_strict(df, list(mapping)).toDF(*mapping.values())


def add_run_timestamp(df: DataFrame, column: str, as_of: datetime) -> DataFrame:
    """Add the run timestamp as a literal column, so retried tasks write identical rows."""
    return df.withColumn(column, timestamp_literal(as_of))


def canonicalize_values(
    df: DataFrame, column: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Replace exact alias matches in `column` with their canonical values, without deduplicating the result."""
    return df.replace(dict(aliases), subset=[column]) if aliases else df


def explode_members(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Explode a comma-separated column into `output_col` and a zero-based `<output_col>_position`."""
    return df.select(
        "*", posexplode(split_list(column)).alias(f"{output_col}_position", output_col)
    )
