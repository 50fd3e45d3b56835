"""Streaming ingestion and health metrics for raw API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, struct

from roadledger.concurrency import run_concurrently
from roadledger.functions.numbers import total
from roadledger.functions.predicates import matches_values
from roadledger.operators.columns import conform_to_schema
from roadledger.operators.joins import null_safe_join, null_safe_semi_join
from roadledger.operators.sets import union_all
from roadledger.plans.feeds import COMPLAINT_FEED, store_unseen
from roadledger.schemas import (
    API_RESPONSES,
    COMPLAINT_SIGHTINGS,
    COMPLAINTS,
    FETCH_HEALTH,
    REJECTED_RESPONSES,
    VEHICLE_KEY,
    VEHICLE_TALLY,
)
from roadledger.sources.records import (
    accepted_records,
    open_complaints,
    rejected_records,
    unnest_records,
)
from roadledger.sources.responses import HTTP_OK, count_response_records
from roadledger.sources.store import Store
from roadledger.streaming.landing import LandingZone, process_available_batches

_HEALTH_STATE_PARTITIONS = 4


def stream_fetch_health(
    store: Store, landing: LandingZone, window: str = "15 minutes"
) -> DataFrame:
    """Update and return fetch attempt counts by outcome, feed, endpoint and time window. Late data is never dropped.

    The running counts are kept in streaming state, which grows with time rather than with the number of responses.
    """
    # Each shuffle partition has its own state files, and state this small needs only a few partitions.
    session = store.spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", _HEALTH_STATE_PARTITIONS)
    status = col("http_status")
    is_success = isnotnull("record_count")
    counts = (
        count_response_records(landing.stream(session, API_RESPONSES))
        .groupBy(
            "feed",
            "endpoint",
            F.window("fetched_at", window)["start"].alias("window_start"),
        )
        .agg(
            count("*").alias("try_count"),
            count_if(is_success).alias("good_count"),
            count_if((status == HTTP_OK) & ~is_success).alias("unreadable_count"),
            count_if(status != HTTP_OK).alias("refused_count"),
            count_if(status.isNull()).alias("unanswered_count"),
        )
    )
    process_available_batches(
        store,
        "fetch_health",
        counts,
        lambda updates, step: store.upsert(FETCH_HEALTH, updates, step),
    )
    return store.read(FETCH_HEALTH)


def stream_response_ingest(store: Store, landing: LandingZone) -> DataFrame:
    """Insert new complaints from landed responses, then update and return the running totals per requested vehicle."""

    def ingest_batch(batch: DataFrame, step: str) -> None:
        parsed_responses = open_complaints(batch).persist()
        try:
            exploded = unnest_records(parsed_responses)
            records = conform_to_schema(
                accepted_records(exploded).withColumnRenamed(
                    "fetched_at", "ingested_at"
                ),
                COMPLAINTS.schema,
            )
            # Materialize the cache with one scan. Concurrent scans would each parse the batch on a different executor.
            store.append(REJECTED_RESPONSES, rejected_records(exploded), step)
            new_complaints, stored_totals = run_concurrently(
                store.spark,
                lambda: store_unseen(store, COMPLAINT_FEED, records, step),
                lambda: store.look_up(VEHICLE_TALLY, parsed_responses),
            )
            new_pairs = store.add_new(
                COMPLAINT_SIGHTINGS,
                _find_new_sightings(store, records, new_complaints),
                step,
            )
            store.upsert(
                VEHICLE_TALLY,
                _updated_tally(stored_totals, parsed_responses, new_pairs),
                step,
            )
        finally:
            parsed_responses.unpersist()

    responses = landing.stream(store.spark, API_RESPONSES).filter(
        matches_values(feed="complaints", endpoint="records")
    )
    process_available_batches(store, "response_ingest", responses, ingest_batch)
    return store.read(VEHICLE_TALLY).drop("last_response_id")


def _find_new_sightings(
    store: Store, records: DataFrame, new_complaints: DataFrame
) -> DataFrame:
    """Return the batch's new complaint-vehicle pairs, for complaints this stream inserted in this or an earlier batch.

    This counts a complaint toward a second vehicle whether that pair arrives in the same batch or a later one.
    """
    stored_pairs = null_safe_semi_join(
        store.read(COMPLAINT_SIGHTINGS), records, COMPLAINTS.key
    )
    batch_pairs = records.select(*COMPLAINT_SIGHTINGS.key).distinct()
    eligible_pairs = null_safe_semi_join(
        batch_pairs, union_all(new_complaints, stored_pairs), COMPLAINTS.key
    )
    return null_safe_join(
        eligible_pairs, stored_pairs, COMPLAINT_SIGHTINGS.key, "left_anti"
    )


def _updated_tally(
    stored_totals: DataFrame, parsed_responses: DataFrame, new_pairs: DataFrame
) -> DataFrame:
    """Merge a batch's responses and new complaint-vehicle pairs into the running totals for its vehicles."""
    response_stats = parsed_responses.select(
        *VEHICLE_KEY,
        lit(1).alias("response_count"),
        col("fetched_at").alias("last_fetched_at"),
        col("response_id").alias("last_response_id"),
        coalesce("record_count", lit(0)).alias("record_count"),
    )
    merged = (
        union_all(
            response_stats,
            new_pairs.select(*VEHICLE_KEY, lit(1).alias("new_complaints")),
            stored_totals,
        )
        .groupBy(*VEHICLE_KEY)
        .agg(
            total("response_count").alias("response_count"),
            F.max(struct("last_fetched_at", "last_response_id", "record_count")).alias(
                "latest"
            ),
            total("new_complaints").alias("new_complaints"),
        )
    )
    return merged.select(*VEHICLE_KEY, "response_count", "latest.*", "new_complaints")
