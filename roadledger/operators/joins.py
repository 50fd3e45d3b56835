"""Equi-joins that tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when

from roadledger.functions.predicates import all_not_null


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left key columns. Pass the skewed side as `left`.

    Spark broadcasts a side only if it is small enough. Otherwise, null-safe keys force a shuffle on each side,
    even one just aggregated by those keys, which lets adaptive query execution split skewed partitions.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of `left` with no matching key in `right`, treating nulls as equal."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_anti")


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of `left` with a matching key in `right`, treating nulls as equal."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_semi")


def exclude_completed(
    df: DataFrame, progress: DataFrame, key: str, is_completed: Column
) -> DataFrame:
    """Drop rows whose key has a `progress` row satisfying `is_completed`. Rows with a null key are always kept."""
    return null_safe_anti_join(
        df, progress.filter(is_completed & all_not_null(key)), [key]
    )


def update_by_key(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    only_matches: bool = False,
) -> DataFrame:
    """Update matching `target` rows with the non-key columns of `updates`, which must have one row per key.

    Keys containing nulls never match. No rows are inserted. Unmatched rows are kept unless `only_matches` is set.
    """
    update_cols = [name for name in updates.columns if name not in keys]
    source = updates.filter(all_not_null(*keys)).select(
        *keys, struct(*update_cols).alias("_update")
    )
    update = col("_update")
    values = {
        name: when(update.isNotNull(), update[name]).otherwise(col(name))
        for name in update_cols
    }
    return (
        null_safe_join(target, source, keys, "inner" if only_matches else "left")
        .withColumns(values)
        .drop("_update")
    )


def lookup_counts(df: DataFrame, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join `counts`, which must have one row per key, filling missing counts with 0. Null keys never match."""
    count_cols = [name for name in counts.columns if name not in keys]
    return null_safe_join(df, counts.filter(all_not_null(*keys)), keys, "left").fillna(
        0, subset=count_cols
    )
