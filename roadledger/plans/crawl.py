"""Incremental crawling: fetch years, then makes, then any models, variants and records that are due."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from roadledger.concurrency import run_concurrently
from roadledger.config import RunConfig
from roadledger.functions.predicates import matches_values, year_at_least
from roadledger.operators.columns import conform_to_schema, add_run_timestamp
from roadledger.operators.sets import union_all
from roadledger.operators.trackers import TRACKERS
from roadledger.plans import tracking
from roadledger.plans.due import DUE_RULES
from roadledger.plans.feeds import Feed, store_best, store_unseen
from roadledger.schemas import (
    ISSUED_REQUESTS,
    MODEL_YEARS,
    REJECTED_RESPONSES,
    VEHICLE_CATALOG,
)
from roadledger.sources.endpoints import build_requests
from roadledger.sources.listings import listed_entries, parse_listing
from roadledger.sources.records import (
    accepted_records,
    rejected_records,
    unnest_records,
)
from roadledger.sources.service import Service, land_responses
from roadledger.sources.store import Store


def refresh_feed(
    store: Store, service: Service, run: RunConfig, feed: Feed
) -> DataFrame:
    """Crawl a feed's due keys and return its table, deduplicated by key.

    Keys are acknowledged only after their data is stored, so an interruption may repeat work but cannot lose data.
    A table with duplicates is rewritten once. Later runs write only the keys they fetch.
    """
    crawler = Crawler(store, service, run, feed, "refresh")
    listings = {"makes": crawler.list_makes()}
    results = []
    for endpoint, due_rule in DUE_RULES[feed.name].items():
        result = crawler.fetch(endpoint, due_rule(store, run))
        if endpoint == "records":
            only_unseen = feed.keeps_first and store.is_compact(feed.table)
            store_records = partial(
                crawler.store_records, result.responses, only_unseen
            )
            run_concurrently(
                store.spark, store_records, partial(crawler.store_listing, listings)
            )
        else:
            crawler.register(endpoint, result.responses)
            listings[endpoint] = result.responses
        results.append(result)
    run_concurrently(
        store.spark,
        crawler.compact,
        *(partial(crawler.acknowledge, result) for result in results),
    )
    return store.read(feed.table)


@dataclass(frozen=True)
class FetchResult:
    """The stored requests for one endpoint and their landed responses, including the parsed records."""

    endpoint: str
    requests: DataFrame
    responses: DataFrame


@dataclass(frozen=True)
class Crawler:
    """Reusable steps for building crawl jobs.

    Each write is identified by run timestamp, job, feed and endpoint. A job restarted with the same run
    timestamp therefore skips completed steps and resumes with the keys it originally selected.
    """

    store: Store
    service: Service
    run: RunConfig
    feed: Feed
    job: str

    def step(self, name: str) -> str:
        return f"{self.run.name}-{self.job}-{self.feed.name}-{name}"

    def list_makes(self) -> DataFrame:
        """Fetch model years and register makes from the feed's `first_year` onward, regardless of tracker state.

        Returns the make listing responses.
        """
        responses = self._land(
            "years",
            build_requests(self.feed.name, "years", self.store.spark.range(0, 1, 1, 1)),
        )
        years = listed_entries(responses).select(*MODEL_YEARS.columns).distinct()
        requests = build_requests(
            self.feed.name, "makes", years.filter(year_at_least(self.feed.first_year))
        )
        makes, *_ = run_concurrently(
            self.store.spark,
            lambda: self._land("makes", requests),
            lambda: tracking.replace_years(self.store, years, self.step("years")),
            lambda: tracking.cluster_catalog(self.store),
        )
        self.register("makes", makes)
        return makes

    def fetch(self, endpoint: str, keys: DataFrame) -> FetchResult:
        """Record the requests for `keys`, which must be distinct, then fetch the responses."""
        pending = add_run_timestamp(
            build_requests(self.feed.name, endpoint, keys), "run_at", self.run.as_of
        )
        requests = self.store.append(ISSUED_REQUESTS, pending, self.step(endpoint))
        return FetchResult(
            endpoint,
            requests,
            self._land(endpoint, build_requests(self.feed.name, endpoint, requests)),
        )

    def register(self, endpoint: str, responses: DataFrame) -> None:
        """Register untracked keys from `responses` and the catalog in the listing's tracker."""
        feed = self.feed.name
        tracker = next(tracker for tracker in TRACKERS if tracker.listing == endpoint)
        existing = self.store.read(VEHICLE_CATALOG).filter(matches_values(feed=feed))
        # Deduplication breaks ties in column order, so putting `is_known` first prioritizes existing catalog entries.
        merged = union_all(
            existing.select(lit(True).alias("is_known"), "*"), listed_entries(responses)
        )
        tracking.register_keys(
            self.store, tracker, merged, self.run.as_of, self.step(endpoint), feed
        )

    def store_listing(self, responses: Mapping[str, DataFrame]) -> None:
        """Merge all of the job's listing responses, keyed by endpoint, into the catalog in a single pass."""
        entries = union_all(*map(listed_entries, responses.values()))
        tracking.add_listing(
            self.store, self.feed.name, list(responses), entries, self.step("listing")
        )

    def store_records(self, responses: DataFrame, only_unseen: bool) -> DataFrame:
        """Write valid records (one per new key if `only_unseen`), quarantine rejects, and return the written rows."""
        unnested = unnest_records(responses)
        step = self.step("records")
        records = accepted_records(unnested)
        if self.feed.stamp:
            records = add_run_timestamp(records, self.feed.stamp, self.run.as_of)
        records = conform_to_schema(records, self.feed.table.schema)

        def write_records() -> DataFrame:
            if only_unseen:
                return store_unseen(self.store, self.feed, records, step)
            if self.store.is_compact(self.feed.table):
                return store_best(self.store, self.feed, records, step)
            return self.store.append(self.feed.table, records, step)

        quarantine = partial(
            self.store.append, REJECTED_RESPONSES, rejected_records(unnested), step
        )
        written, _ = run_concurrently(self.store.spark, write_records, quarantine)
        return written

    def compact(self) -> None:
        """Compact the feed's table to one row per key, if needed."""
        if not self.store.is_compact(self.feed.table):
            self.store.compact(self.feed.table, self.feed.survivor.for_rewrite)

    def acknowledge(self, result: FetchResult) -> None:
        """Record a fetch in its tracker. Each request counts as an earlier failed attempt in case it has no response."""
        tracker = tracking.TRACKER_BY_ENDPOINT[self.feed.name, result.endpoint]
        attempts = union_all(result.responses, result.requests)
        tracking.acknowledge(
            self.store,
            tracker,
            attempts,
            self.run,
            self.step(result.endpoint),
            self.feed.name,
        )

    def _land(self, endpoint: str, requests: DataFrame) -> DataFrame:
        def parse_responses(responses: DataFrame) -> DataFrame:
            if endpoint == "records":
                return self.feed.open(responses, self.run.field_names)
            return parse_listing(
                responses, self.feed.name, endpoint, self.run.field_names
            )

        return land_responses(
            self.store, self.service, requests, self.step(endpoint), parse_responses
        )
