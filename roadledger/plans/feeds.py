"""Definitions of the three crawled feeds, and helpers for reading and writing their tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadledger.operators.dedup import (
    DedupRule,
    first_complaint,
    latest_rating,
    recall_per_campaign,
)
from roadledger.schemas import COMPLAINTS, RATINGS, RECALLS, Table
from roadledger.sources.field_names import DEFAULT_FIELD_NAMES, FieldNames
from roadledger.sources.records import (
    open_complaints,
    open_ratings,
    open_recalls,
    filter_record_responses,
    unnest_records,
)
from roadledger.sources.store import Store


@dataclass(frozen=True)
class Feed:
    """Parsing, deduplication and storage settings for an API feed.

    Attributes:
        table: The target table, which also gives the feed its name.
        first_year: The earliest model year for which makes are listed.
        open: Parses the responses, adding their typed records.
        survivor: The deduplication rule that selects one record per key.
        stamp: The column to populate with the run timestamp, if any.
        keeps_first: Whether an existing row always takes precedence over one fetched later.
    """

    table: Table
    first_year: int
    open: Callable[[DataFrame, FieldNames], DataFrame]
    survivor: DedupRule
    stamp: str | None = None
    keeps_first: bool = False

    @property
    def name(self) -> str:
        return self.table.name

    def unpack(
        self, responses: DataFrame, field_names: FieldNames = DEFAULT_FIELD_NAMES
    ) -> DataFrame:
        """Extract this feed's records, including invalid ones, from raw responses of any feed or endpoint."""
        return unnest_records(
            self.open(filter_record_responses(responses, self.name), field_names)
        )


COMPLAINT_FEED = Feed(
    COMPLAINTS, 2016, open_complaints, first_complaint, "ingested_at", keeps_first=True
)
RATING_FEED = Feed(RATINGS, 2019, open_ratings, latest_rating, "rating_updated_on")
RECALL_FEED = Feed(RECALLS, 2019, open_recalls, recall_per_campaign)
FEEDS = (COMPLAINT_FEED, RATING_FEED, RECALL_FEED)


def compact_feed(store: Store, feed: Feed) -> DataFrame:
    """Compact a feed's table to one row per key. Return those rows, with each key's original row count in `copies`."""
    return store.compact(feed.table, feed.survivor.with_copies)


def store_unseen(
    store: Store, feed: Feed, records: DataFrame, step: str | None = None
) -> DataFrame:
    """Deduplicate records and append those whose keys are not yet in the feed's table. Return the appended rows."""
    return store.extend(feed.table, feed.survivor(records), step)


def store_best(
    store: Store, feed: Feed, records: DataFrame, step: str | None = None
) -> DataFrame:
    """Deduplicate records together with the existing rows for their keys, then upsert and return the result."""
    return store.upsert(
        feed.table,
        feed.survivor(records.unionByName(store.look_up(feed.table, records))),
        step,
    )


def read_deduplicated_complaints(store: Store, *columns: str) -> DataFrame:
    """Read the given columns with one row per complaint. On a compacted table, only those columns are scanned."""
    return read_deduplicated(store, COMPLAINTS, first_complaint).select(*columns)


def read_deduplicated(store: Store, table: Table, rule: DedupRule) -> DataFrame:
    """Read a table and deduplicate it with `rule`, unless compaction has already made the rule's keys unique."""
    df = store.read(table)
    return (
        df if set(table.key) <= set(rule.keys) and store.is_compact(table) else rule(df)
    )
