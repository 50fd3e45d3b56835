"""Salted joins that handle key skew regardless of the session configuration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_salt(spark: SparkSession, *salt_cols: str) -> Column:
    """Hash `salt_cols` modulo the shuffle partition count, giving a salt that is stable across task retries."""
    return pmod(xxhash64(*salt_cols), lit(get_shuffle_partitions(spark)))


def salted_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `lookup`, which has one or a few rows per key, salting the join keys with `salt_cols`.

    Each `lookup` row is replicated only for the salts that occur with its key: once for a rare key, and once
    per shuffle partition for a hot key. `df` is read twice.
    """
    salted = df.withColumn("_salt", compute_salt(df.sparkSession, *salt_cols))
    replicated_lookup = (
        salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def with_salted_totals(
    df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group aggregates to each row, using a salted join to handle heavy skew. Keys must be non-null."""
    return salted_lookup(df, df.groupBy(*keys).agg(*agg_exprs), keys, salt_cols)
