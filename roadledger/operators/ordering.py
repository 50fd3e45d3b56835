"""Sorting, plus deterministic limits and sampling that keep the top `n` rows per task to avoid a full sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, concat_ws, lit, md5


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort globally by `keys`, ascending with nulls last. Strings are ordered by code point."""
    return df.orderBy(*map(asc_nulls_last, keys))


def limit_n(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the `n` rows with the smallest keys."""
    return sort_by_keys(df, keys).limit(n)


def sample_n(df: DataFrame, keys: Sequence[str], n: int, seed: int) -> DataFrame:
    """Sample exactly `n` rows uniformly, or return all rows if there are fewer. Keys must be unique.

    Rows are ranked by a hash of the seed and key, so the sample is stable across task retries and repartitioning.
    """
    sample_hash = md5(
        concat_ws("|", lit(str(seed)), *(col(key).cast("string") for key in keys))
    )
    return limit_n(df.withColumn("_lot", sample_hash), ["_lot", *keys], n).drop("_lot")
