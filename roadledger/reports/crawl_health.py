"""Crawl monitoring reports: freshness, backlog, reconciliation and changes in API responses."""

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    posexplode_outer,
    when,
)

from roadledger.config import RunConfig
from roadledger.functions.dates import timestamp_literal, whole_days_since
from roadledger.functions.json_values import json_field_types
from roadledger.functions.predicates import all_not_null, matches_values
from roadledger.operators.aggregates import count_by_key, with_group_totals
from roadledger.operators.joins import (
    null_safe_join,
    lookup_counts,
    null_safe_anti_join,
)
from roadledger.operators.sets import union_all
from roadledger.plans.due import CAPPED_TIERS, DUE_RULES
from roadledger.plans.tracking import union_trackers
from roadledger.schemas import (
    COMPLAINTS,
    MAKE_TRACKER,
    MODEL_TRACKER,
    VEHICLE_KEY,
    VEHICLE_CATALOG,
)
from roadledger.scratch import materialize
from roadledger.sources.field_names import DEFAULT_FIELD_NAMES, FieldNames
from roadledger.sources.listings import extract_catalog_entries
from roadledger.sources.responses import explode_envelope, extract_records
from roadledger.sources.store import Store

FRESHNESS_SLA_DAYS = 45

# Tracker timestamps before this cutoff are sentinels for keys that were never fetched.
_NEVER_FETCHED_CUTOFF = datetime(1900, 1, 1, tzinfo=timezone.utc)
_JSON_TYPES = ("array", "boolean", "number", "object", "string")


def tracker_freshness(
    store: Store, as_of: datetime, sla_days: int = FRESHNESS_SLA_DAYS
) -> DataFrame:
    """Report never-fetched keys, keys past the SLA and the age of fetched keys, per tracker, feed and model year."""
    age = when(
        col("last_updated") >= timestamp_literal(_NEVER_FETCHED_CUTOFF),
        whole_days_since("last_updated", as_of),
    )
    return (
        union_trackers(store)
        .withColumn("age", age)
        .groupBy("tracker", "feed", "model_year")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("age")).alias("never_fetched"),
            count_if(col("age") > sla_days).alias("overdue"),
            F.max("age").alias("max_age_days"),
            avg("age").alias("mean_age_days"),
        )
    )


def crawl_backlog(store: Store, run_config: RunConfig) -> DataFrame:
    """Count due keys per feed and endpoint, split into those within the run's caps and those deferred."""
    uncapped_config = replace(
        run_config, **{cap_setting: None for _, cap_setting in CAPPED_TIERS.values()}
    )

    def summarize_backlog(feed: str, endpoint: str, due_keys: DataFrame) -> DataFrame:
        tier, cap_setting = CAPPED_TIERS.get((feed, endpoint), (None, None))
        tier_count = count_if(matches_values(tier=tier)) if tier else count("*")
        deferred_count = greatest(
            tier_count - lit(cap_setting and getattr(run_config, cap_setting)), lit(0)
        )
        return due_keys.groupBy(
            lit(feed).alias("feed"), lit(endpoint).alias("endpoint")
        ).agg(
            count("*").alias("waiting_keys"),
            (count("*") - deferred_count).alias("taken_keys"),
            deferred_count.alias("deferred_keys"),
        )

    rules = (
        (feed, endpoint, rule)
        for feed, endpoint_rules in DUE_RULES.items()
        for endpoint, rule in endpoint_rules.items()
    )
    return union_all(
        *(
            summarize_backlog(feed, endpoint, rule(store, uncapped_config))
            for feed, endpoint, rule in rules
        )
    )


def quarantine_summary(rejected: DataFrame) -> DataFrame:
    """Count quarantined rows and their source responses per feed and reason, with an example response ID."""
    return rejected.groupBy("feed", "reason").agg(
        count("*").alias("rejected_count"),
        count_distinct("response_id").alias("response_count"),
        F.min("response_id").alias("example_response_id"),
    )


def tracked_complaint_rows(store: Store) -> DataFrame:
    """Return the complaint feed's model tracker rows, with each vehicle's complaint row count as `stored_count`."""
    tracker = (
        store.read(MODEL_TRACKER).filter(matches_values(feed="complaints")).drop("feed")
    )
    return lookup_counts(
        tracker,
        count_by_key(store.read(COMPLAINTS), VEHICLE_KEY, "stored_count"),
        VEHICLE_KEY,
    )


def tracker_reconciliation(store: Store) -> DataFrame:
    """Return vehicles whose stored and tracked complaint counts differ, as `missing`, `surplus` or `untracked`."""
    complaints = store.read(COMPLAINTS).select(*VEHICLE_KEY, "odi_number")
    tracker = (
        store.read(MODEL_TRACKER)
        .filter(matches_values(feed="complaints"))
        .select(*VEHICLE_KEY, "record_count")
    )
    counts = (
        union_all(complaints, tracker)
        .groupBy(*VEHICLE_KEY)
        .agg(
            count_distinct("odi_number").alias("stored_count"),
            F.max("record_count").alias("tracked_count"),
        )
    )
    stored = col("stored_count")
    tracked = col("tracked_count")
    status = (
        when(tracked.isNull(), "untracked")
        .when(stored < tracked, "missing")
        .when(stored > tracked, "surplus")
    )
    return counts.withColumn("verdict", status).filter(all_not_null("verdict"))


def response_schema_drift(responses: DataFrame) -> DataFrame:
    """Report present, null and absent counts and observed JSON types per feed, endpoint and record field."""
    source_keys = ["feed", "endpoint"]
    json_objects = explode_envelope(responses, source_keys).filter(
        col("record").startswith("{")
    )
    fields = json_objects.select(
        *source_keys,
        posexplode_outer(json_field_types(col("record"))).alias("place", "field")
    )
    # Each record yields exactly one row at position 0 (null if it has no fields), so the same pass counts records.
    type_counts = fields.groupBy(*source_keys, "field.field_name", "field.type").agg(
        count("*").alias("seen"),
        count_if(coalesce("place", lit(0)) == 0).alias("first"),
    )
    observed_types = [
        when(bool_or(matches_values(type=json_type)), json_type)
        for json_type in _JSON_TYPES
    ]
    present_count = F.sum("seen")
    return (
        with_group_totals(
            materialize(type_counts, "fields"),
            source_keys,
            F.sum("first").alias("records"),
        )
        .filter(all_not_null("field_name"))
        .groupBy(*source_keys, "field_name")
        .agg(
            present_count.alias("present_count"),
            F.sum(when(matches_values(type="null"), col("seen")).otherwise(0)).alias(
                "null_count"
            ),
            (F.max("records") - present_count).alias("absent_count"),
            concat_ws(",", *observed_types).alias("json_types"),
        )
    )


def vanished_models(
    store: Store, responses: DataFrame, field_names: FieldNames = DEFAULT_FIELD_NAMES
) -> DataFrame:
    """Return catalog models missing from every valid listing for their make and year, with the latest fetch time."""
    model_key = ["feed", *VEHICLE_KEY]
    listings = responses.filter(matches_values(endpoint="models"))
    valid_listings = listings.filter(extract_records().isNotNull())
    last_checked = valid_listings.groupBy(*MAKE_TRACKER.key).agg(
        F.max("fetched_at").alias("checked_at")
    )
    listed_models = extract_catalog_entries(
        listings, field_names, from_request=("model_year", "make")
    )
    catalog = store.read(VEHICLE_CATALOG).filter(
        matches_values(endpoint="models") & all_not_null(*VEHICLE_KEY)
    )
    return null_safe_join(
        null_safe_anti_join(
            catalog.select(*model_key).distinct(), listed_models, model_key
        ),
        last_checked,
        MAKE_TRACKER.key,
    )
