"""Time-series operations that avoid putting all rows for a key in one window partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from roadledger.operators.joins import null_safe_join
from roadledger.operators.sets import union_all


def day_range_window(
    keys: Sequence[str], start_offset: int | None, end_offset: int
) -> WindowSpec:
    """Build a per-key range window for `with_event_window_totals`. Offsets are in days; a None start is unbounded."""
    start = Window.unboundedPreceding if start_offset is None else start_offset
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date("day"))
        .rangeBetween(start, end_offset)
    )


def with_event_window_totals(
    df: DataFrame, events: DataFrame, keys: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add windowed event totals for each row's key and `day`, without a range join to individual events.

    The remaining `events` columns are summed by key and `day`. `totals` aggregates those sums over `day_range_window`.
    """
    join_keys = [*keys, "day"]
    sums = [F.sum(name).alias(name) for name in events.columns if name not in join_keys]
    lookup_days = df.select(*join_keys, lit(True).alias("_probed"))
    daily_totals = (
        union_all(events, lookup_days)
        .groupBy(*join_keys)
        .agg(bool_or("_probed").alias("_probed"), *sums)
    )
    window_totals = daily_totals.select(
        *join_keys, "_probed", *(total.alias(name) for name, total in totals.items())
    )
    return null_safe_join(
        df, window_totals.filter("_probed").drop("_probed"), join_keys
    )


def build_validity_periods(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Collapse each key's consecutive equal values into validity periods. Expects one row per key and timestamp.

    Returns `key`, `valid_from`, `valid_to`, `value_col`, `previous` and `observations`. The input is range-partitioned
    by key and time, with Spark choosing the partition count unless `num_partitions` is given. Periods are built within
    each partition, and only a key's first and last periods from each partition are then merged in a single task.
    """
    partitioned = df.repartitionByRange(
        *([num_partitions] if num_partitions else []), key, time_col
    )
    initial_periods = partitioned.select(
        key,
        spark_partition_id().alias("_slice"),
        col(time_col).alias("valid_from"),
        lit(None).cast("timestamp").alias("valid_to"),
        value_col,
        when(lit(False), struct(value_col)).alias("_before"),
        lit(1).alias("observations"),
    )
    is_interior = isnotnull("_before") & isnotnull("valid_to")
    local_periods = _merge_adjacent_periods(initial_periods, key, value_col).withColumn(
        "_slice", when(is_interior, col("_slice"))
    )
    periods = _merge_adjacent_periods(local_periods, key, value_col)
    previous = col("_before")[value_col].alias("previous")
    return periods.select(
        key, "valid_from", "valid_to", value_col, previous, "observations"
    )


def _merge_adjacent_periods(periods: DataFrame, key: str, value_col: str) -> DataFrame:
    """Merge adjacent equal-valued periods per key and `_slice`. `_before` and `valid_to` stay null until known."""
    window = Window.partitionBy(key, "_slice").orderBy("valid_from")
    with_boundaries = periods.withColumns(
        {
            "_before": coalesce("_before", lag(struct(value_col)).over(window)),
            "valid_to": coalesce("valid_to", lead("valid_from").over(window)),
        }
    )
    is_new_period = ~col("_before").eqNullSafe(struct(value_col))
    period_start = last(
        when(is_new_period, struct("valid_from", "_before")), ignorenulls=True
    ).over(window)
    return (
        with_boundaries.withColumn("_opening", period_start)
        .groupBy(key, "_slice", "_opening", value_col)
        .agg(
            max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("observations").alias("observations"),
        )
        .select(key, "_slice", "_opening.*", "valid_to", value_col, "observations")
    )
