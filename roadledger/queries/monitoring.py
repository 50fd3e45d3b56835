"""Monitoring queries for crawl health and data quality."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.sets import union_all
from roadledger.plans.feeds import FEEDS
from roadledger.queries.defaults import (
    NEXT_DAY_RESPONSES,
    RUN,
    read_input,
    working_store,
)
from roadledger.reports import changes, crawl_health, quality
from roadledger.schemas import API_RESPONSES, INVESTIGATION_DROPS
from roadledger.sources.records import rejected_records


def tracker_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tracker's freshness against the 45-day SLA, by feed and model year."""
    return crawl_health.tracker_freshness(working_store(spark, data_dir), RUN.as_of)


def crawl_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending keys per endpoint and how many are deferred by the per-run limits."""
    return crawl_health.crawl_backlog(working_store(spark, data_dir), RUN)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what a crawl of all recorded responses would quarantine, by feed and reason."""
    responses_df = read_input(spark, data_dir, API_RESPONSES)
    return crawl_health.quarantine_summary(
        union_all(*(rejected_records(feed.unpack(responses_df)) for feed in FEEDS))
    )


def tracker_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles whose stored complaint count does not match the tracker's count."""
    return crawl_health.tracker_reconciliation(working_store(spark, data_dir))


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in API response records."""
    return crawl_health.response_schema_drift(
        read_input(spark, data_dir, API_RESPONSES)
    )


def vanished_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog models that the API no longer lists."""
    store = working_store(spark, data_dir)
    return crawl_health.vanished_models(store, store.read(API_RESPONSES))


def validate_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate years and dates stored as strings against their declared formats."""
    return quality.validate_declared_types(working_store(spark, data_dir))


def complaint_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complaints whose stored duplicates have conflicting values."""
    return quality.complaint_conflicts(working_store(spark, data_dir))


def recall_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the components and action numbers lost by deduplicating recalls on campaign and vehicle."""
    return quality.recall_conflicts(working_store(spark, data_dir))


def make_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find makes that appear to be spelling variants of a more frequent make."""
    return quality.make_spellings(working_store(spark, data_dir))


def investigation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how loading the day's file drops would change the stored investigations."""
    store = working_store(spark, data_dir)
    return quality.investigation_changes(store, store.read(INVESTIGATION_DROPS))


def complaint_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored complaints that were revised or delisted, based on two days of responses."""
    store = working_store(spark, data_dir)
    return changes.complaint_revisions(
        store, [store.read(API_RESPONSES), store.read(NEXT_DAY_RESPONSES)]
    )
