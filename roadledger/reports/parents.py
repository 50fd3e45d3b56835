"""Reports by parent company."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, rank, trim

from roadledger.functions.numbers import safe_divide, total
from roadledger.functions.predicates import all_not_null
from roadledger.functions.text import ascii_lower
from roadledger.operators.aggregates import filter_positive, with_group_totals
from roadledger.operators.columns import explode_members
from roadledger.operators.joins import (
    null_safe_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from roadledger.operators.sets import union_all
from roadledger.plans.feeds import read_deduplicated_complaints
from roadledger.plans.sales import count_complaints
from roadledger.schemas import (
    CAR_SALES,
    COMPLAINT_COUNTS,
    INVESTIGATIONS,
    RECALLS,
    STRING,
)
from roadledger.scratch import materialize
from roadledger.sources.store import Store

_MAKE_YEAR = COMPLAINT_COUNTS.key


def sales_coverage(store: Store) -> DataFrame:
    """Return makes excluded from the complaint rate because no sales row matches that year, with their likely parent."""
    sales = _read_sales(store)
    sales_makes = explode_members(sales, "automaker", "make")
    counts = count_complaints(read_deduplicated_complaints(store, *_MAKE_YEAR))
    counts = materialize(
        null_safe_semi_join(counts, sales, ["model_year"]), "make_counts"
    )
    counts_with_totals = with_group_totals(
        counts, ["model_year"], F.sum("complaint_count").alias("year_total")
    )
    unmatched = null_safe_anti_join(counts_with_totals, sales_makes, _MAKE_YEAR).select(
        "*", _normalize_name("make")
    )
    parent_lookup = sales_makes.groupBy("model_year", _normalize_name("make")).agg(
        F.min("umbrella").alias("likely_parent")
    )
    return null_safe_join(
        unmatched, parent_lookup, ["model_year", "loose"], "left"
    ).select(
        *_MAKE_YEAR,
        "complaint_count",
        safe_divide("complaint_count", "year_total").alias("year_share"),
        "likely_parent",
    )


def parent_scorecard(store: Store) -> DataFrame:
    """Rank parent companies each year by complaints per 100,000 vehicles sold, with recall and investigation counts."""
    parent_year_key = ["umbrella", "sales_year"]
    sales = filter_positive(
        _read_sales(store).filter(all_not_null(*parent_year_key)), "sold_autos"
    )
    makes = explode_members(sales, "automaker", "make").filter(col("make") != "")
    facts = union_all(
        count_complaints(read_deduplicated_complaints(store, *_MAKE_YEAR)),
        store.read(RECALLS).select(*_MAKE_YEAR, "campaign_number"),
        store.read(INVESTIGATIONS).select(*_MAKE_YEAR, "action_number"),
    )
    parent_facts = null_safe_join(
        facts, makes.select(*parent_year_key, *_MAKE_YEAR).distinct(), _MAKE_YEAR
    )
    metrics = (
        union_all(parent_facts, sales.select(*parent_year_key, "sold_autos"))
        .groupBy(col("umbrella").alias("parent"), col("sales_year").alias("model_year"))
        .agg(
            F.max("sold_autos").alias("autos_sold"),
            total("complaint_count").alias("complaint_count"),
            count_distinct("campaign_number").alias("campaign_count"),
            count_distinct("action_number").alias("investigation_count"),
        )
        .withColumn(
            "complaints_per_100k",
            safe_divide(100_000 * col("complaint_count"), "autos_sold"),
        )
    )
    rank_window = Window.partitionBy("model_year").orderBy(desc("complaints_per_100k"))
    return metrics.withColumn("rate_rank", rank().over(rank_window))


def _read_sales(store: Store) -> DataFrame:
    sales = store.read(CAR_SALES).filter(all_not_null("sales_year"))
    return sales.withColumn("model_year", col("sales_year").cast(STRING))


def _normalize_name(column: str) -> Column:
    return ascii_lower(trim(column)).alias("loose")
