"""User-facing dataset queries: compaction, complaint rates, ad hoc SQL and publishing."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.plans.feeds import (
    COMPLAINT_FEED,
    RATING_FEED,
    RECALL_FEED,
    compact_feed,
)
from roadledger.plans.publish import describe_release, export_dataset, publish_release
from roadledger.plans.sales import refresh_complaint_rate
from roadledger.queries.defaults import RUN, working_store
from roadledger.schemas import COMPLAINTS, INVESTIGATIONS, RATINGS, RECALLS

ROWS_BY_MODEL_YEAR = """
    SELECT table_name, model_year, count(*) AS row_count, count_if(make = :make) AS make_count
    FROM (
        SELECT 'complaints' AS table_name, model_year, make FROM complaints
        UNION ALL SELECT 'recalls', model_year, make FROM recalls
        UNION ALL SELECT 'ratings', CAST(model_year AS STRING), make FROM ratings
        UNION ALL SELECT 'investigations', model_year, make FROM investigations
    )
    GROUP BY table_name, model_year
"""


def complaint_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each parent company's complaints per vehicle sold, by model year and make."""
    return refresh_complaint_rate(working_store(spark, data_dir), RUN.make_aliases)


def compact_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact complaints to the earliest record of each and return them with pre-deduplication row counts."""
    return compact_feed(working_store(spark, data_dir), COMPLAINT_FEED)


def compact_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact ratings to the latest per variant and return them with pre-deduplication row counts."""
    return compact_feed(working_store(spark, data_dir), RATING_FEED)


def compact_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact recalls to one row per campaign and vehicle and return them with pre-deduplication row counts."""
    return compact_feed(working_store(spark, data_dir), RECALL_FEED)


def sql_over_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows per table and model year, in total and for one make, using parameterized SQL."""
    tables = [COMPLAINTS, RECALLS, RATINGS, INVESTIGATIONS]
    return working_store(spark, data_dir).sql(
        ROWS_BY_MODEL_YEAR, {"make": "D'AVRENNE"}, tables
    )


def export_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export deduplicated complaints as CSV and read them back."""
    return export_dataset(working_store(spark, data_dir), "complaints")


def export_car_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export catalog models for model year 2019 or later as CSV and read them back."""
    return export_dataset(working_store(spark, data_dir), "car_models")


def export_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest rating per model and variant as sorted CSV and read it back."""
    return export_dataset(working_store(spark, data_dir), "ratings")


def export_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one recall per campaign, date, component and vehicle as sorted CSV and read it back."""
    return export_dataset(working_store(spark, data_dir), "recalls")


def export_investigations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all investigation rows as CSV and read them back."""
    return export_dataset(working_store(spark, data_dir), "investigations")


def publish_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five datasets as one release and count the non-null values in each column."""
    return describe_release(publish_release(working_store(spark, data_dir)))
