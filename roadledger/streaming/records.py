"""Streaming deduplication and upserts that maintain one row per key."""

from functools import partial

from pyspark.sql import DataFrame

from roadledger.plans.feeds import Feed, store_best, store_unseen
from roadledger.sources.store import Store
from roadledger.streaming.landing import LandingZone, process_available_batches


def stream_dedup(store: Store, landing: LandingZone, feed: Feed) -> DataFrame:
    """Append incoming records with new keys and return the table. Existing rows are never updated."""
    records = landing.stream(store.spark, feed.table)
    process_available_batches(
        store, f"new_{feed.name}", records, partial(store_unseen, store, feed)
    )
    return store.read(feed.table)


def stream_upsert(store: Store, landing: LandingZone, feed: Feed) -> DataFrame:
    """Upsert the top-ranked stored or incoming record per key, regardless of arrival order, and return the table.

    Each batch looks up, ranks and writes only the keys it contains.
    """
    records = landing.stream(store.spark, feed.table)
    process_available_batches(
        store, f"best_{feed.name}", records, partial(store_best, store, feed)
    )
    return store.read(feed.table)
