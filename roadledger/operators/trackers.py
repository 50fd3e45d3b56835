"""Trackers record when each key was last fetched. Keys are registered, selected when due, then acknowledged."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_last, isnull, lit, when

from roadledger.functions.dates import never_refreshed_timestamp, year_as_int
from roadledger.functions.predicates import all_not_null, any_of, matches_values
from roadledger.operators.columns import select_strict, add_run_timestamp
from roadledger.operators.dedup import distinct_on
from roadledger.operators.joins import null_safe_join, update_by_key
from roadledger.operators.ordering import limit_n, sample_n
from roadledger.operators.sets import merge_catalog, union_tiers
from roadledger.schemas import (
    MAKE_TRACKER,
    MODEL_TRACKER,
    RATING_TRACKER,
    STRING,
    VEHICLE_KEY,
    Table,
)

_INITIAL_STATE = {"record_count": 0, "fetched_ratings": False, "rated": False}


@dataclass(frozen=True)
class Tracker:
    """A tracker table, its source listing, and the key columns that must be non-null."""

    name: str
    table: Table
    listing: str
    required: tuple[str, ...]

    def as_rows(self, entries: DataFrame) -> DataFrame:
        """Conform entries from `init_tracker_entries` to the tracker table's schema."""
        year_type = self.table.schema["model_year"].dataType
        if year_type != STRING:
            entries = entries.withColumn("model_year", year_as_int().cast(year_type))
        return select_strict(entries, self.table.columns)


MAKES = Tracker("make", MAKE_TRACKER, "makes", MAKE_TRACKER.key)
MODELS = Tracker("model", MODEL_TRACKER, "models", ("feed", *VEHICLE_KEY))
VARIANTS = Tracker("rating", RATING_TRACKER, "variants", RATING_TRACKER.key)
TRACKERS = (MAKES, MODELS, VARIANTS)


@dataclass(frozen=True)
class Tier:
    """A condition that makes a key due. `cap` limits the tier to a sample if `seed` is set, else the smallest keys."""

    name: str
    condition: Column
    cap: int | None = None
    seed: int | None = None


def init_tracker_entries(
    tracker: Tracker, catalog: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one catalog entry per tracker key with non-null required columns, initialized as never fetched."""
    entries = catalog.filter(
        matches_values(endpoint=tracker.listing) & all_not_null(*tracker.required)
    )
    state = {
        field.name: lit(_INITIAL_STATE[field.name]).cast(field.dataType)
        for field in tracker.table.schema
        if field.name in _INITIAL_STATE
    }
    return distinct_on(entries, tracker.table.key).withColumns(
        {"last_updated": never_refreshed_timestamp(as_of), **state}
    )


def get_untracked_entries(
    tracker: Tracker, tracker_df: DataFrame, catalog: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the entries from `init_tracker_entries` whose keys are missing from `tracker_df`.

    Key-only entries need no tie-breaking, so a single aggregation finds them without a sort.
    """
    key = tracker.table.key
    if set(catalog.columns) != {"endpoint", *key}:
        return null_safe_join(
            init_tracker_entries(tracker, catalog, as_of), tracker_df, key, "left_anti"
        )
    tracked = tracker_df.select(lit(tracker.listing).alias("endpoint"), *key).select(
        *catalog.columns
    )
    return init_tracker_entries(
        tracker, merge_catalog(tracked, catalog).filter("is_new").drop("is_new"), as_of
    )


def select_due(tracker_df: DataFrame, keys: Sequence[str], *tiers: Tier) -> DataFrame:
    """Return each due key once, with the first `tier` matched by any of its rows. Keys containing nulls are skipped."""
    tier_index = coalesce(
        *(when(tier.condition, index) for index, tier in enumerate(tiers))
    )
    is_due = all_not_null(*keys) & any_of(tier.condition for tier in tiers)
    due_keys = (
        tracker_df.filter(is_due).groupBy(*keys).agg(F.min(tier_index).alias("_place"))
    )

    def select_tier_keys(index: int, tier: Tier) -> DataFrame:
        tier_df = due_keys.filter(col("_place") == index).drop("_place")
        if tier.cap is None:
            return tier_df
        return (
            limit_n(tier_df, keys, tier.cap)
            if tier.seed is None
            else sample_n(tier_df, keys, tier.cap, tier.seed)
        )

    return union_tiers(
        **{tier.name: select_tier_keys(index, tier) for index, tier in enumerate(tiers)}
    )


def acknowledge_outcomes(
    tracker_df: DataFrame,
    outcomes: DataFrame,
    keys: Sequence[str],
    as_of: datetime,
    acknowledge_failures: bool = True,
    only_changed: bool = False,
) -> DataFrame:
    """Update each fetched key with the run timestamp and the `record_count` of its latest outcome.

    A null count indicates a failure. It is recorded as 0 if `acknowledge_failures` is set; otherwise the key stays due.
    """
    latest = _get_latest_outcomes(outcomes, keys, "record_count")
    if acknowledge_failures:
        latest = latest.fillna(0, subset=["record_count"])
    updates = add_run_timestamp(
        latest.filter(all_not_null("record_count")), "last_updated", as_of
    )
    return update_by_key(tracker_df, updates, keys, only_changed)


def acknowledge_rating_outcomes(
    tracker_df: DataFrame,
    outcomes: DataFrame,
    as_of: datetime,
    only_changed: bool = False,
) -> DataFrame:
    """Mark variants as fetched and set `rated` from their latest successful outcome. Failures (null) are ignored."""
    latest = _get_latest_outcomes(
        outcomes, VARIANTS.required, "rated", isnull("rated")
    ).filter(all_not_null("rated"))
    updates = add_run_timestamp(latest, "last_updated", as_of).withColumn(
        "fetched_ratings", lit(True)
    )
    return update_by_key(tracker_df, updates, VARIANTS.required, only_changed)


def _get_latest_outcomes(
    outcomes: DataFrame, keys: Sequence[str], column: str, *priority_order: Column
) -> DataFrame:
    order_by = [
        *priority_order,
        desc_nulls_last("fetched_at"),
        desc_nulls_last("response_id"),
    ]
    projected = outcomes.select(*keys, column, "fetched_at", "response_id")
    return distinct_on(projected, keys, order_by).select(*keys, column)
