"""Compute complaints per vehicle sold."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadledger.functions.numbers import safe_divide
from roadledger.operators.aggregates import (
    count_by_key,
    filter_positive,
    sum_over_members,
)
from roadledger.operators.columns import (
    canonicalize_values,
    explode_members,
    rename_columns,
)
from roadledger.operators.joins import lookup_counts
from roadledger.plans.feeds import read_deduplicated_complaints
from roadledger.schemas import CAR_SALES, COMPLAINT_COUNTS, COMPLAINT_RATE, build_schema
from roadledger.sources.delimited import read_csv
from roadledger.sources.store import Store

# Maps the sales spreadsheet's headers to `car_sales` column names.
SHEET_COLUMNS = {
    "Automaker": "automaker",
    "Umbrella": "umbrella",
    "Year": "sales_year",
    "Sold Autos": "sold_autos",
    "Status": "sales_status",
    "World Rank": "world_rank",
}

_RATE_COLUMNS = {
    "umbrella": "parent",
    "make": "make",
    "sales_year": "model_year",
    "sold_autos": "parent_autos_sold",
    "world_rank": "world_rank",
    "complaint_count": "parent_model_year_complaints",
    "rate": "parent_model_year_percentage",
}


def read_sales_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained sales CSV as `car_sales` rows, accepting LF or CRLF line endings."""
    csv_schema = build_schema(
        **{
            header: CAR_SALES.schema[name].dataType
            for header, name in SHEET_COLUMNS.items()
        }
    )
    return rename_columns(
        read_csv(spark, path, csv_schema, line_end=None), SHEET_COLUMNS
    )


def count_complaints(complaints: DataFrame) -> DataFrame:
    """Compute `complaint_count` by make and model year. The input must have one row per complaint."""
    return count_by_key(complaints, COMPLAINT_COUNTS.key, "complaint_count")


def count_complaints_by_listed_make(sales: DataFrame, counts: DataFrame) -> DataFrame:
    """Explode each sales row's make list and look up complaint counts, using the sales year as the model year."""
    sales_by_make = explode_members(sales, "automaker", "make").withColumn(
        "model_year", col("sales_year").cast("string")
    )
    return lookup_counts(sales_by_make, counts, COMPLAINT_COUNTS.key)


def count_complaints_by_parent(sales: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each sales row that lists makes, with `complaint_count` summed across those makes."""
    group_keys = ["automaker", "sales_year"]
    make_counts = count_complaints_by_listed_make(
        sales.select(*group_keys).distinct(), counts
    )
    return sum_over_members(sales, make_counts, group_keys, "complaint_count")


def complaint_rate(
    sales: DataFrame, counts: DataFrame, make_aliases: Mapping[str, str]
) -> DataFrame:
    """Compute each parent company's complaints per vehicle sold as a fraction, with one row per listed make.

    The metrics are at parent level and must not be summed across makes. Aliases are applied last, so if a parent
    lists two spellings of a make, complaints for both are counted and the output has two identical rows.
    """
    parent_rates = count_complaints_by_parent(sales, counts).withColumn(
        "rate", safe_divide("complaint_count", "sold_autos")
    )
    rates_by_make = explode_members(
        filter_positive(parent_rates, "rate"), "automaker", "make"
    )
    return canonicalize_values(
        rename_columns(rates_by_make, _RATE_COLUMNS), "make", make_aliases
    )


def refresh_complaint_rate(store: Store, make_aliases: Mapping[str, str]) -> DataFrame:
    """Rebuild the complaint rate table from the stored complaints and sales. Return the new table."""
    counts = count_complaints(
        read_deduplicated_complaints(store, *COMPLAINT_COUNTS.key)
    )
    return store.replace(
        COMPLAINT_RATE, complaint_rate(store.read(CAR_SALES), counts, make_aliases)
    )
