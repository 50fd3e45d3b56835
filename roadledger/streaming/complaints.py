"""Streaming metrics and alerts for incoming complaints."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadledger.functions.dates import parse_date_strict
from roadledger.functions.predicates import all_not_null
from roadledger.operators.hot_keys import salted_lookup
from roadledger.plans.feeds import (
    COMPLAINT_FEED,
    store_unseen,
    read_deduplicated_complaints,
)
from roadledger.plans.sales import complaint_rate, count_complaints
from roadledger.schemas import (
    CAR_SALES,
    COMPLAINT_COUNTS,
    COMPLAINT_RATE,
    COMPLAINTS,
    RECALL_ALERTS,
    RECALLS,
    VEHICLE_KEY,
)
from roadledger.sources.store import Store
from roadledger.streaming.landing import LandingZone, process_available_batches

_COUNTED_REVISION_PREFIX = "through-"


def stream_complaint_rate(
    store: Store, landing: LandingZone, make_aliases: Mapping[str, str]
) -> DataFrame:
    """Insert new complaints, refresh the complaint rate table after each batch, and return that table.

    Counting is incremental: each batch counts only the complaints added since the previous one, by any job.
    """

    def update_rates(batch: DataFrame, step: str) -> None:
        store_unseen(store, COMPLAINT_FEED, batch, step)
        counts = _update_counts(store)
        store.replace(
            COMPLAINT_RATE, complaint_rate(store.read(CAR_SALES), counts, make_aliases)
        )

    process_available_batches(
        store, "complaint_rate", landing.stream(store.spark, COMPLAINTS), update_rates
    )
    return store.read(COMPLAINT_RATE)


def stream_urgent_recall_alerts(store: Store, landing: LandingZone) -> DataFrame:
    """Store one alert per `incidents_under_urgent_recall` match as complaints land, and return all alerts."""

    def write_alerts(batch: DataFrame, step: str) -> None:
        store.extend(
            RECALL_ALERTS,
            incidents_under_urgent_recall(batch, store.read(RECALLS)),
            step,
        )

    incidents = landing.stream(store.spark, COMPLAINTS).select(
        "odi_number", *VEHICLE_KEY, "date_of_incident"
    )
    process_available_batches(store, "recall_alerts", incidents, write_alerts)
    return store.read(RECALL_ALERTS)


def incidents_under_urgent_recall(
    complaints: DataFrame, recalls: DataFrame
) -> DataFrame:
    """Match complaints to their vehicle's do-not-drive or park-outside recalls reported by the incident date."""
    urgent_recalls = (
        recalls.filter(
            (col("park_it") | col("park_outside")) & all_not_null(*RECALLS.key)
        )
        .groupBy(*RECALLS.key)
        .agg(F.min(parse_date_strict("report_received_date")).alias("reported_on"))
    )
    latest_incident = F.max(parse_date_strict("date_of_incident")).alias("incident_on")
    incidents = complaints.groupBy("odi_number", *VEHICLE_KEY).agg(latest_incident)
    matched = salted_lookup(incidents, urgent_recalls, VEHICLE_KEY, ["odi_number"])
    return (
        matched.filter(col("incident_on") >= col("reported_on"))
        .select(*RECALL_ALERTS.key)
        .distinct()
    )


def _update_counts(store: Store) -> DataFrame:
    """Update the stored complaint counts. Each write's step name records the complaints revision it covers."""
    _, matched_prefix, revision = store.last_step(COMPLAINT_COUNTS).partition(
        _COUNTED_REVISION_PREFIX
    )
    new_complaints = (
        store.added_since(COMPLAINTS, int(revision)) if matched_prefix else None
    )
    if new_complaints is None:
        counts = count_complaints(
            read_deduplicated_complaints(store, *COMPLAINT_COUNTS.key)
        )
    else:
        combined = store.read(COMPLAINT_COUNTS).unionByName(
            count_complaints(new_complaints)
        )
        counts = combined.groupBy(*COMPLAINT_COUNTS.key).agg(
            F.sum("complaint_count").alias("complaint_count")
        )
    return store.replace(
        COMPLAINT_COUNTS,
        counts,
        f"{_COUNTED_REVISION_PREFIX}{store.revision(COMPLAINTS)}",
    )
