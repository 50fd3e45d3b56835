"""Mergeable quantile sketches stored as DataFrames, based on DDSketch (Masson, Rim and Lee, 2019).

A sketch counts values in geometrically growing buckets, which bounds the quantile error by `RELATIVE_ERROR`.
Merging sums the counts, so results are independent of row order and partitioning, and sketches from different sources
or days can be stored and combined. Each group has at most a few thousand buckets, regardless of its row count.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    greatest,
    lit,
    log,
    size,
    sort_array,
    struct,
    when,
)

RELATIVE_ERROR = 0.005

# Smaller values, including zero, are clamped to this minimum.
MIN_INDEXABLE_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Build one sketch per key, as rows of `bucket` and `count`. Null values are ignored."""
    bucket = ceil(
        log(greatest(value_column, lit(MIN_INDEXABLE_VALUE)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return (
        df.filter(col(value_column).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into one per key by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's value `count` and one quantile column per named probability between 0 and 1."""

    def estimate_quantile(probability: float) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            next_acc = entry.withField("count", acc["count"] + entry["count"])
            return when(acc["count"] < probability * col("count"), next_acc).otherwise(
                acc
            )

        bucket = aggregate(
            F.slice("buckets", 2, size("buckets")), col("buckets")[0], accumulate
        )["bucket"]
        return F.pow(lit(_BUCKET_GROWTH_FACTOR), bucket) * (1 - RELATIVE_ERROR)

    buckets = sort_array(collect_list(struct("bucket", "count"))).alias("buckets")
    histograms = sketches.groupBy(*keys).agg(F.sum("count").alias("count"), buckets)
    return histograms.select(
        *keys,
        "count",
        *(estimate_quantile(p).alias(name) for name, p in probabilities.items())
    )
