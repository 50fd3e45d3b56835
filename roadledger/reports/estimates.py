"""Approximate aggregations that trade accuracy for bounded state per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_diff,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from roadledger.functions.dates import parse_date_strict
from roadledger.functions.text import distinct_names, null_if_empty
from roadledger.operators.aggregates import count_by_key
from roadledger.plans.feeds import read_deduplicated_complaints
from roadledger.schemas import COMPLAINTS
from roadledger.sources.store import Store

# 2**14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB.
_LOG2_REGISTERS = 14
_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def approx_distinct_complaints(store: Store) -> DataFrame:
    """Estimate distinct complaints and VIN prefixes per make and model year, with a subtotal per make.

    The table is scanned once, without deduplication. Subtotals merge the yearly sketches and have a null `model_year`.
    """
    sketch_inputs = {
        "complaint_estimate": col("odi_number"),
        "vin_estimate": null_if_empty("vin"),
    }
    sketches = (
        hll_sketch_agg(column, _LOG2_REGISTERS).alias(name)
        for name, column in sketch_inputs.items()
    )
    yearly_sketches = (
        store.read(COMPLAINTS)
        .groupBy("make", "model_year")
        .agg(count("*").alias("row_count"), *sketches)
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_inputs
    )
    return (
        yearly_sketches.withColumn(
            "model_year", explode(array("model_year", lit(None)))
        )
        .groupBy("make", "model_year")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def approx_filing_delay(store: Store, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of days from incident to filing, per make."""
    complaints = read_deduplicated_complaints(
        store, "make", "date_of_incident", "date_complaint_filed"
    )
    delay = date_diff(
        parse_date_strict("date_complaint_filed"), parse_date_strict("date_of_incident")
    )
    quantiles = percentile_approx(
        "delay", list(_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        complaints.select("make", delay.alias("delay"))
        .filter(col("delay") >= 0)
        .groupBy("make")
        .agg(
            count("*").alias("complaint_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES))
        )
    )


def approx_frequent_defects(store: Store, min_share: float = 0.001) -> DataFrame:
    """Return make, model and component combinations with at least `min_share` of all mentions, rounded down.

    The counts are exact. No sketch is needed, because map-side aggregation makes counting cheap relative to deduplication.
    """
    complaints = read_deduplicated_complaints(store, "make", "model", "components")
    mentions = complaints.select(
        "make", "model", explode(distinct_names("components")).alias("component")
    )
    counts = count_by_key(mentions, mentions.columns, "mention_estimate")
    total_mentions = counts.agg(F.sum("mention_estimate")).scalar()
    return counts.withColumn("total_mentions", total_mentions).filter(
        col("mention_estimate") >= floor(min_share * col("total_mentions"))
    )
