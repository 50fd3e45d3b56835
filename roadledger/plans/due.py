"""The seven scheduling rules that select which keys a run fetches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from roadledger.config import RunConfig
from roadledger.functions.predicates import (
    is_stale_by_date,
    is_stale_by_elapsed_time,
    matches_values,
    year_in_range,
)
from roadledger.operators.joins import exclude_completed
from roadledger.operators.sets import union_all
from roadledger.operators.trackers import Tier, select_due
from roadledger.schemas import MAKE_TRACKER, MODEL_TRACKER, RATING_TRACKER, VEHICLE_KEY
from roadledger.sources.endpoints import build_requests
from roadledger.sources.store import Store


def due_complaint_models(store: Store, run: RunConfig) -> DataFrame:
    """Select makes due for a complaint model listing: new model years weekly, plus a sample of empty past ones."""
    is_past_year = year_in_range(run.as_of, -run.lookback_years, -1)
    return select_due(
        store.read(MAKE_TRACKER, matches_values(feed="complaints")),
        ["model_year", "make"],
        Tier("current", year_in_range(run.as_of, 0) & is_stale_by_date(run.as_of, 7)),
        Tier(
            "backfill",
            is_past_year
            & is_stale_by_date(run.as_of, 15)
            & matches_values(record_count=0),
            run.backfill_cap,
            run.seed,
        ),
    )


def due_complaints(store: Store, run: RunConfig) -> DataFrame:
    """Select vehicles due for a complaint fetch: the priority make after one day, and a sample of others after four."""
    is_priority = col("make").eqNullSafe(run.priority_make)
    return select_due(
        store.read(MODEL_TRACKER, matches_values(feed="complaints")).filter(
            _within_lookback(run)
        ),
        VEHICLE_KEY,
        Tier("priority", is_priority & is_stale_by_elapsed_time(run.as_of, 1)),
        Tier(
            "sampled",
            ~is_priority & is_stale_by_elapsed_time(run.as_of, 4),
            run.complaint_cap,
            run.seed,
        ),
    )


def due_model_listings(
    store: Store, run: RunConfig, feeds: tuple[str, ...] = ("ratings", "recalls")
) -> DataFrame:
    """Select all makes whose rating or recall model listings have not been refreshed for 15 days."""
    makes = store.read(MAKE_TRACKER, col("feed").isin(*feeds)).filter(
        _within_lookback(run)
    )
    return select_due(
        makes, MAKE_TRACKER.key, Tier("stale", is_stale_by_date(run.as_of, 15))
    ).drop("tier")


due_rating_models = partial(due_model_listings, feeds=("ratings",))
due_recall_models = partial(due_model_listings, feeds=("recalls",))


def due_rating_variants(store: Store, run: RunConfig) -> DataFrame:
    """Select current and future models due for a listing of tested variants: weekly, until they are rated."""
    models = store.read(MODEL_TRACKER, matches_values(feed="ratings")).filter(
        year_in_range(run.as_of, 0)
    )
    unrated = exclude_completed(
        models, store.read(RATING_TRACKER), "vehicle_id", col("rated")
    )
    return select_due(
        unrated, VEHICLE_KEY, Tier("stale", is_stale_by_date(run.as_of, 7))
    ).drop("tier")


def due_ratings(store: Store, run: RunConfig) -> DataFrame:
    """Select variants due for a rating fetch: new, unrated future-year, and (up to a cap) unrated current-year ones."""
    is_unrated = matches_values(rated=False)
    year = col("model_year")
    return select_due(
        store.read(RATING_TRACKER),
        RATING_TRACKER.key,
        Tier("new", matches_values(fetched_ratings=False)),
        Tier("future", is_unrated & (year > run.as_of.year)),
        Tier(
            "recheck",
            is_unrated & (year == run.as_of.year) & is_stale_by_date(run.as_of, 14),
            run.recheck_cap,
        ),
    )


def due_recalls(store: Store, run: RunConfig) -> DataFrame:
    """Sample vehicles whose recalls have not been fetched for 14 days."""
    models = store.read(MODEL_TRACKER, matches_values(feed="recalls")).filter(
        _within_lookback(run)
    )
    return select_due(
        models,
        VEHICLE_KEY,
        Tier("stale", is_stale_by_date(run.as_of, 14), run.recall_cap, run.seed),
    ).drop("tier")


# The scheduling rule for each tracker-driven endpoint, in crawl order within each feed.
DUE_RULES: dict[str, dict[str, Callable[[Store, RunConfig], DataFrame]]] = {
    "complaints": {"models": due_complaint_models, "records": due_complaints},
    "ratings": {
        "models": due_rating_models,
        "variants": due_rating_variants,
        "records": due_ratings,
    },
    "recalls": {"models": due_recall_models, "records": due_recalls},
}

# Maps (feed, endpoint) to its capped tier (None for single-tier rules) and the config field that holds the cap.
CAPPED_TIERS = {
    ("complaints", "models"): ("backfill", "backfill_cap"),
    ("complaints", "records"): ("sampled", "complaint_cap"),
    ("ratings", "records"): ("recheck", "recheck_cap"),
    ("recalls", "records"): (None, "recall_cap"),
}


def get_due_requests(store: Store, run: RunConfig) -> DataFrame:
    """Build the requests due under all seven rules, based on the current tracker state."""
    rules = (
        (feed, endpoint, rule)
        for feed, feed_rules in DUE_RULES.items()
        for endpoint, rule in feed_rules.items()
    )
    return union_all(
        *(
            build_requests(feed, endpoint, rule(store, run))
            for feed, endpoint, rule in rules
        )
    )


def _within_lookback(run: RunConfig) -> Column:
    return year_in_range(run.as_of, -run.lookback_years)
