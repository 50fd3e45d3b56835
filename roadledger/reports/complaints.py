"""Complaint reports by product, component and month. Every report deduplicates complaints before counting them."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bit_count,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    first,
    grouping_id,
    isnotnull,
    lit,
    posexplode,
    row_number,
    trunc,
    year,
)

from roadledger.functions.dates import parse_date_strict
from roadledger.functions.json_values import json_elements
from roadledger.functions.numbers import safe_divide, total
from roadledger.functions.predicates import all_not_null
from roadledger.functions.text import distinct_names
from roadledger.operators.aggregates import count_by_key
from roadledger.operators.sets import union_all
from roadledger.plans.feeds import read_deduplicated_complaints
from roadledger.schemas import STRING, VEHICLE_KEY, build_schema
from roadledger.sources.responses import with_record_columns
from roadledger.sources.store import Store

# Maps each product column to its JSON field name in a complaint's `products` array.
PRODUCT_FIELDS = {
    "product_type": "type",
    "product_year": "productYear",
    "product_make": "productMake",
    "product_model": "productModel",
    "product_manufacturer": "manufacturer",
}


def complaint_products(store: Store) -> DataFrame:
    """Return one row per product (vehicle, tire or child seat) in a complaint, flagging the requested vehicle."""
    exploded = read_deduplicated_complaints(
        store, "odi_number", *VEHICLE_KEY, "products"
    ).select(
        "odi_number",
        *VEHICLE_KEY,
        posexplode(json_elements(col("products"))).alias("product_index", "record")
    )
    products = with_record_columns(
        exploded, PRODUCT_FIELDS, build_schema(**dict.fromkeys(PRODUCT_FIELDS, STRING))
    )
    is_requested = expr(
        "product_year = model_year AND product_make = make AND product_model = model"
    ).eqNullSafe(True)
    return products.select(
        "odi_number",
        "product_index",
        *PRODUCT_FIELDS,
        is_requested.alias("is_requested_vehicle")
    )


def complaint_harm_totals(store: Store) -> DataFrame:
    """Aggregate complaints, crashes, fires, injuries and deaths at four grains: `vehicle`, `model`, `make` and `all`."""
    group_keys = ("make", "model", "model_year")
    measures = {
        "complaint_count": F.count("*"),
        "crash_count": count_if("crash"),
        "fire_count": count_if("fire"),
        "injuries": total("number_of_injuries"),
        "deaths": total("number_of_deaths"),
    }
    complaints = read_deduplicated_complaints(
        store, *group_keys, "crash", "fire", "number_of_injuries", "number_of_deaths"
    )
    # Pre-aggregate by vehicle, because grouping sets duplicate their input once per grain.
    vehicle_totals = complaints.groupBy(*group_keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    sums = [total(name).alias(name) for name in measures]
    grain = lit(["vehicle", "model", "make"])[bit_count(grouping_id())]
    subtotals = vehicle_totals.groupingSets(
        [group_keys, group_keys[:2], group_keys[:1]], *group_keys
    ).agg(grain.alias("grain"), *sums)
    return union_all(
        subtotals, vehicle_totals.agg(lit("all").alias("grain"), *sums)
    ).select("grain", *group_keys, *measures)


def top_components(store: Store, top_n: int = 3) -> DataFrame:
    """Return the `top_n` most reported components per make and model, with their share of the model's complaints."""
    # Add a null sentinel component to every complaint. It ranks first, and its count is the model's total.
    components = array_prepend(distinct_names("components"), lit(None).cast(STRING))
    complaints = read_deduplicated_complaints(store, "make", "model", "components")
    mentions = complaints.select(
        "make", "model", explode(components).alias("component")
    )
    sort_order = [isnotnull("component"), desc("complaint_count"), "component"]
    rank_window = Window.partitionBy("make", "model").orderBy(*sort_order)
    top_ranked = (
        count_by_key(mentions, mentions.columns, "complaint_count")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n + 1)
    )
    return top_ranked.select(
        "make",
        "model",
        (col("place") - 1).alias("component_rank"),
        "component",
        "complaint_count",
        safe_divide(
            "complaint_count", first("complaint_count").over(rank_window)
        ).alias("complaint_share"),
    ).filter(all_not_null("component"))


def priority_make_trend(store: Store, priority_make: str | None) -> DataFrame:
    """Compare complaint counts for `priority_make` with all other makes, per component and filing month.

    Includes the priority make's rolling 12-month share and running total.
    """
    mentions = _with_filing_month(store, "make", "components").withColumn(
        "component", explode(distinct_names("components"))
    )
    is_priority = col("make").eqNullSafe(priority_make)
    monthly_counts = mentions.groupBy("component", "filed_month").agg(
        count_if(is_priority).alias("priority_count"),
        count_if(~is_priority).alias("other_count"),
    )
    priority_sum = F.sum("priority_count")
    other_sum = F.sum("other_count")
    cumulative_window = _monthly_window("component")
    rolling_window = cumulative_window.rangeBetween(-11, 0)
    share = safe_divide(
        priority_sum.over(rolling_window),
        priority_sum.over(rolling_window) + other_sum.over(rolling_window),
    )
    return monthly_counts.withColumns(
        {
            "priority_share_12m": share,
            "priority_total": priority_sum.over(cumulative_window),
        }
    )


def complaint_spikes(
    store: Store, min_count: int = 5, spike_factor: int = 3
) -> DataFrame:
    """Return months in which a model's complaints reach both `min_count` and `spike_factor` times its prior 12-month mean."""
    monthly_counts = count_by_key(
        _with_filing_month(store, "make", "model"),
        ["make", "model", "filed_month"],
        "complaint_count",
    )
    prior_count = F.sum("complaint_count").over(
        _monthly_window("make", "model").rangeBetween(-12, -1)
    )
    count = col("complaint_count")
    is_spike = (count >= min_count) & (12 * count >= spike_factor * col("prior_count"))
    return monthly_counts.withColumn(
        "prior_count", coalesce(prior_count, lit(0))
    ).filter(is_spike)


def _with_filing_month(store: Store, *columns: str) -> DataFrame:
    """Return complaints with a valid filing date, truncated to the month as `filed_month`."""
    complaints = read_deduplicated_complaints(store, *columns, "date_complaint_filed")
    month = trunc(parse_date_strict("date_complaint_filed"), "month")
    return complaints.select(*columns, month.alias("filed_month")).filter(
        all_not_null("filed_month")
    )


def _monthly_window(*partition_keys: str) -> WindowSpec:
    """Build a window ordered by month index, so that range frames account for months with no rows."""
    return Window.partitionBy(*partition_keys).orderBy(
        year("filed_month") * 12 + F.month("filed_month")
    )
