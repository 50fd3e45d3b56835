"""Grouped counts and totals. All use partial aggregation before the shuffle, so hot keys add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from roadledger.operators.joins import null_safe_join


def count_by_key(df: DataFrame, keys: Sequence[str], count_column: str) -> DataFrame:
    """Return one row per key, with its row count in `count_column`."""
    return df.groupBy(*keys).agg(count("*").alias(count_column))


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join each group's aggregates back to its rows. Unlike a window, this never buffers a whole group in one task."""
    return null_safe_join(df, df.groupBy(*keys).agg(*aggregates), keys)


def sum_over_members(
    parents: DataFrame, members: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Join each parent that has members to the sum of their `column`. Members are not deduplicated."""
    return null_safe_join(
        parents, members.groupBy(*keys).agg(F.sum(column).alias(column)), keys
    )


def filter_positive(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is greater than 0, excluding nulls."""
    return df.filter(col(column) > 0)
