"""End-to-end crawls that run against recorded API responses."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from roadledger.plans import backlog
from roadledger.plans.crawl import refresh_feed
from roadledger.plans.daily import WORKING_TABLES, run_daily, summarize_run
from roadledger.plans.feeds import COMPLAINT_FEED, FEEDS, RATING_FEED, RECALL_FEED
from roadledger.plans.investigations import NoUsableDropError
from roadledger.plans.publish import RELEASES, publish_release
from roadledger.plans.tracking import union_trackers
from roadledger.queries.defaults import (
    NEXT_DAY_DROPS,
    NEXT_DAY_RESPONSES,
    RUN,
    build_recorded_service,
    format_tracker_timestamps,
    working_store,
)
from roadledger.reports import changes
from roadledger.schemas import INVESTIGATION_DROPS, INVESTIGATIONS, MODEL_TRACKER
from roadledger.scratch import new_scratch_path
from roadledger.sources.service import RecordedService
from roadledger.sources.store import Store


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six stages of the daily pipeline and summarize the ten output datasets and tables."""
    store = working_store(spark, data_dir)
    run_daily(store, build_recorded_service(store), RUN)
    return summarize_run(store, RUN)


def second_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline for two days on one store and count rows added and removed on day two, per table and make.

    If none of the second day's file drops can be loaded, the first day's investigations and release are retained.
    """
    store = working_store(spark, data_dir)
    tables = (*(feed.table for feed in FEEDS), INVESTIGATIONS, *WORKING_TABLES)
    run_daily(store, build_recorded_service(store), RUN)
    first_day_revisions = {table.name: store.revision(table) for table in tables}
    store.replace(INVESTIGATION_DROPS, store.read(NEXT_DAY_DROPS))
    next_day_config = replace(RUN.days_later(1), require_usable_drop=True)
    with suppress(NoUsableDropError):
        run_daily(
            store, RecordedService(store.read(NEXT_DAY_RESPONSES)), next_day_config
        )
    return changes.table_changes(store, tables, first_day_revisions)


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a baseline release, run the daily pipeline and return the keys that differ between the two releases."""
    store = working_store(spark, data_dir)
    publish_release(store)
    run_daily(store, build_recorded_service(store), RUN)
    return changes.release_changes(
        store, *(release.path for release in store.versions(RELEASES).complete())
    )


def refresh_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl complaints due for refresh and return the earliest stored record for each complaint."""
    store = working_store(spark, data_dir)
    return refresh_feed(store, build_recorded_service(store), RUN, COMPLAINT_FEED)


def refresh_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl crash ratings due for refresh and return the latest stored rating for each variant."""
    store = working_store(spark, data_dir)
    return refresh_feed(store, build_recorded_service(store), RUN, RATING_FEED)


def refresh_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl recalls due for refresh and return the stored recalls, deduplicated by campaign and vehicle."""
    store = working_store(spark, data_dir)
    return refresh_feed(store, build_recorded_service(store), RUN, RECALL_FEED)


def first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl all feeds into an empty store and return the union of the three resulting trackers."""
    service = build_recorded_service(working_store(spark, data_dir))
    store = Store(spark, new_scratch_path(spark, "store"))
    for feed in FEEDS:
        refresh_feed(store, service, RUN, feed)
    return format_tracker_timestamps(
        union_trackers(store),
        "tracker",
        *MODEL_TRACKER.columns,
        "fetched_ratings",
        "rated"
    )


def backfill_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing ratings for the past seven model years and return the added rows."""
    store = working_store(spark, data_dir)
    return backlog.backfill_ratings(store, build_recorded_service(store), RUN)


def catch_up_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch complaints due for refresh on seven consecutive days and return the fetch count per vehicle."""
    store = working_store(spark, data_dir)
    return backlog.catch_up_complaints(
        store, build_recorded_service(store), RUN, days=7
    )
