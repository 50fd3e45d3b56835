"""Keep the stored catalog and trackers in sync with fetched responses."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from roadledger.concurrency import run_concurrently
from roadledger.config import RunConfig
from roadledger.functions.predicates import any_of, matches_values
from roadledger.operators.joins import null_safe_anti_join
from roadledger.operators.sets import merge_catalog, union_all
from roadledger.operators.trackers import (
    MAKES,
    MODELS,
    TRACKERS,
    VARIANTS,
    Tracker,
    acknowledge_outcomes,
    acknowledge_rating_outcomes,
    get_untracked_entries,
)
from roadledger.schemas import MODEL_YEARS, VEHICLE_CATALOG
from roadledger.scratch import materialize
from roadledger.sources.listings import extract_catalog_entries
from roadledger.sources.records import open_ratings
from roadledger.sources.responses import with_rated_flag, count_response_records
from roadledger.sources.store import Store

# Maps each (feed, endpoint) to the tracker that schedules its requests and is updated from its responses.
TRACKER_BY_ENDPOINT = {
    ("complaints", "models"): MAKES,
    ("complaints", "records"): MODELS,
    ("ratings", "models"): MAKES,
    ("ratings", "variants"): MODELS,
    ("ratings", "records"): VARIANTS,
    ("recalls", "models"): MAKES,
    ("recalls", "records"): MODELS,
}

# The HTTP status that the API returns when a key has no records.
_NO_MATCH_STATUS = 400


def replace_years(store: Store, years: DataFrame, step: str | None = None) -> None:
    """Replace the model years of the feeds in `years`. Absent feeds, e.g. during an outage, keep their stored years."""
    store.replace(
        MODEL_YEARS,
        union_all(null_safe_anti_join(store.read(MODEL_YEARS), years, ["feed"]), years),
        step,
    )


def merge_all_listings(store: Store, responses: DataFrame) -> DataFrame:
    """Merge all entries listed in the responses into the catalog and deduplicate it. Return it with an `is_new` flag."""
    return store.replace(
        VEHICLE_CATALOG,
        merge_catalog(store.read(VEHICLE_CATALOG), extract_catalog_entries(responses)),
    )


def cluster_catalog(store: Store) -> None:
    """Deduplicate the catalog and cluster it by feed and endpoint, unless it has already been rewritten.

    A crawl reads one listing at a time, so clustering lets it skip the others using Parquet page statistics.
    """
    if not store.is_rewritten(VEHICLE_CATALOG):
        # row_number() deduplicates in the same sort that orders the rows, so no task buffers its rows twice.
        row_number = F.row_number().over(
            Window.partitionBy(*VEHICLE_CATALOG.key).orderBy("feed")
        )
        entries = (
            store.read(VEHICLE_CATALOG)
            .withColumn("copy", row_number)
            .filter(col("copy") == 1)
            .drop("copy")
        )
        store.replace(VEHICLE_CATALOG, entries.sortWithinPartitions("feed", "endpoint"))


def add_listing(
    store: Store,
    feed: str,
    endpoints: Sequence[str],
    entries: DataFrame,
    step: str | None = None,
) -> None:
    """Append entries from the given feed and endpoints that are not yet in the catalog."""
    cluster_catalog(store)
    existing_entries = store.read(VEHICLE_CATALOG).filter(
        matches_values(feed=feed) & col("endpoint").isin(*endpoints)
    )
    store.add_new(
        VEHICLE_CATALOG, merge_catalog(existing_entries, entries).filter("is_new"), step
    )


def register_keys(
    store: Store,
    tracker: Tracker,
    catalog: DataFrame,
    as_of: datetime,
    step: str | None = None,
    feed: str | None = None,
) -> None:
    """Add untracked keys from the given catalog entries to a tracker, creating its table if needed.

    If all entries belong to one feed, pass `feed` to avoid reading the tracker's other feeds.
    """
    if set(catalog.columns) & set(tracker.table.columns) == set(tracker.table.key):
        catalog = catalog.select("endpoint", *tracker.table.key)
    new_entries = get_untracked_entries(
        tracker,
        store.keys(tracker.table).filter(_feed_filter(tracker, feed)),
        catalog,
        as_of,
    )
    store.add_new(tracker.table, tracker.as_rows(new_entries), step)


def register_catalog(store: Store, as_of: datetime) -> DataFrame:
    """Add all untracked keys in the stored catalog to their trackers. Return the new entries with a `tracker` column."""
    catalog = store.read(VEHICLE_CATALOG)

    def register_new_entries(tracker: Tracker) -> DataFrame:
        new_entries = materialize(
            get_untracked_entries(tracker, store.read(tracker.table), catalog, as_of),
            "new_keys",
        )
        store.add_new(tracker.table, tracker.as_rows(new_entries))
        return new_entries.select(lit(tracker.name).alias("tracker"), "*").drop(
            "endpoint"
        )

    return union_all(
        *run_concurrently(
            store.spark,
            *(partial(register_new_entries, tracker) for tracker in TRACKERS)
        )
    )


def acknowledge(
    store: Store,
    tracker: Tracker,
    parsed_responses: DataFrame,
    run_config: RunConfig,
    step: str | None = None,
    feed: str | None = None,
) -> None:
    """Update a tracker from the parsed responses to its requests, upserting only the rows for their keys.

    If all responses belong to one feed, pass `feed` to avoid reading the tracker's other feeds.
    """
    tracker_rows = store.read(tracker.table, _feed_filter(tracker, feed))
    if tracker is VARIANTS:
        updates = acknowledge_rating_outcomes(
            tracker_rows,
            with_rated_flag(parsed_responses),
            run_config.as_of,
            only_changed=True,
        )
    else:
        record_count = when(matches_values(http_status=_NO_MATCH_STATUS), 0).otherwise(
            col("record_count")
        )
        outcomes = parsed_responses.withColumn("record_count", record_count)
        updates = acknowledge_outcomes(
            tracker_rows,
            outcomes,
            tracker.required,
            run_config.as_of,
            run_config.acknowledge_failures,
            only_changed=True,
        )
    store.upsert(tracker.table, updates, step)


def acknowledge_responses(
    store: Store, tracker: Tracker, responses: DataFrame, run_config: RunConfig
) -> DataFrame:
    """Update a tracker from raw responses, ignoring endpoints that it does not track. Return the updated table."""
    tracked_endpoints = (
        endpoint_key
        for endpoint_key, endpoint_tracker in TRACKER_BY_ENDPOINT.items()
        if endpoint_tracker is tracker
    )
    tracked_responses = responses.filter(
        any_of(
            matches_values(feed=feed, endpoint=endpoint)
            for feed, endpoint in tracked_endpoints
        )
    )
    parsed_responses = (
        open_ratings(tracked_responses, run_config.field_names)
        if tracker is VARIANTS
        else count_response_records(tracked_responses)
    )
    acknowledge(store, tracker, parsed_responses, run_config)
    return store.read(tracker.table)


def union_trackers(store: Store, trackers: tuple[Tracker, ...] = TRACKERS) -> DataFrame:
    """Union the tracker tables, adding a `tracker` column. Columns missing from a tracker are null."""

    def read_labelled_tracker(tracker: Tracker) -> DataFrame:
        columns = {
            "tracker": lit(tracker.name),
            "model_year": col("model_year").cast("string"),
        }
        if tracker is VARIANTS:
            columns["feed"] = lit("ratings")
        return store.read(tracker.table).withColumns(columns)

    return union_all(*map(read_labelled_tracker, trackers))


def _feed_filter(tracker: Tracker, feed: str | None) -> Column:
    return (
        matches_values(feed=feed) if feed and "feed" in tracker.table.key else lit(True)
    )
