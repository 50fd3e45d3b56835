"""Backfill and catch-up jobs for data that the daily run fetches slowly or not at all."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from roadledger.concurrency import run_concurrently
from roadledger.config import RunConfig
from roadledger.functions.predicates import all_not_null, matches_values, year_in_range
from roadledger.operators.joins import null_safe_join, null_safe_anti_join
from roadledger.operators.sets import union_all
from roadledger.operators.trackers import Tier, select_due
from roadledger.plans.crawl import Crawler
from roadledger.plans.due import due_complaints
from roadledger.plans.feeds import COMPLAINT_FEED, RATING_FEED
from roadledger.schemas import MODEL_TRACKER, RATINGS, VEHICLE_KEY
from roadledger.sources.listings import listed_entries
from roadledger.sources.service import Service
from roadledger.sources.store import Store


def backfill_ratings(store: Store, service: Service, run: RunConfig) -> DataFrame:
    """Backfill missing ratings for past model years, whose variants no daily rule lists. Return the inserted rows."""
    crawler = Crawler(store, service, run, RATING_FEED, "backfill")
    past_tier = Tier(
        "past",
        year_in_range(run.as_of, -run.lookback_years, -1)
        & matches_values(feed="ratings"),
    )
    variants = crawler.fetch(
        "variants", select_due(store.read(MODEL_TRACKER), VEHICLE_KEY, past_tier)
    )
    crawler.register("variants", variants.responses)
    crawler.store_listing({"variants": variants.responses})

    listed_ids = listed_entries(variants.responses).select("vehicle_id")
    missing_ids = null_safe_anti_join(
        listed_ids.filter(all_not_null("vehicle_id")).distinct(),
        store.read(RATINGS),
        RATINGS.key,
    )
    records = crawler.fetch("records", missing_ids)
    inserted = crawler.store_records(records.responses, only_unseen=True)
    run_concurrently(
        store.spark,
        *(partial(crawler.acknowledge, result) for result in (variants, records))
    )
    return inserted


def catch_up_complaints(
    store: Store, service: Service, run: RunConfig, days: int = 7
) -> DataFrame:
    """Fetch due complaints for `days` consecutive daily runs, each using the previous run's tracker state.

    No listings are fetched. On restart, the job resumes after the last completed step.
    Returns each vehicle's fetch count, first and last fetch times, and final `record_count`.
    """
    issued_requests = []
    for daily_run in map(run.days_later, range(days)):
        crawler = Crawler(store, service, daily_run, COMPLAINT_FEED, "catch_up")
        result = crawler.fetch("records", due_complaints(store, daily_run))
        crawler.store_records(result.responses, only_unseen=True)
        run_concurrently(
            store.spark, crawler.compact, partial(crawler.acknowledge, result)
        )
        issued_requests.append(result.requests)

    history = (
        union_all(*issued_requests)
        .groupBy(*VEHICLE_KEY)
        .agg(
            count("*").cast("int").alias("fetch_count"),
            F.min("run_at").alias("first_fetched"),
            F.max("run_at").alias("last_fetched"),
        )
    )
    tracker_df = store.read(MODEL_TRACKER).filter(matches_values(feed="complaints"))
    return null_safe_join(
        history,
        tracker_df.groupBy(*VEHICLE_KEY).agg(
            F.max("record_count").alias("record_count")
        ),
        VEHICLE_KEY,
    )
