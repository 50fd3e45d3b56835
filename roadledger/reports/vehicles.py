"""Reports per vehicle or tested variant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    from_json,
    lit,
    struct,
    to_json,
    when,
)

from roadledger.functions.numbers import safe_divide, parse_star_rating, total
from roadledger.functions.predicates import all_not_null, matches_values
from roadledger.operators.aggregates import count_by_key
from roadledger.operators.dedup import latest_rating
from roadledger.operators.graph import connected_components
from roadledger.operators.hot_keys import with_salted_totals
from roadledger.operators.joins import null_safe_join
from roadledger.operators.sets import union_all
from roadledger.operators.timeline import build_validity_periods
from roadledger.plans.feeds import read_deduplicated_complaints, read_deduplicated
from roadledger.schemas import (
    COMPLAINTS,
    INVESTIGATIONS,
    RATINGS,
    RECALLS,
    STRING,
    VEHICLE_KEY,
    VEHICLE_CATALOG,
)
from roadledger.scratch import materialize
from roadledger.sources.store import Store


def vehicle_safety_profile(store: Store) -> DataFrame:
    """Return one row per catalog vehicle with its complaint, recall and investigation counts and lowest crash rating.

    The five sources are unioned and aggregated together, which takes one shuffle instead of four joins.
    """
    catalog = store.read(VEHICLE_CATALOG).filter(
        matches_values(feed="complaints", endpoint="models")
    )
    facts = union_all(
        catalog.select(*VEHICLE_KEY, lit(True).alias("listed")),
        read_deduplicated_complaints(
            store, *VEHICLE_KEY, "odi_number", "crash", "number_of_injuries"
        ),
        store.read(RECALLS).select(*VEHICLE_KEY, "campaign_number").distinct(),
        store.read(INVESTIGATIONS).select(*VEHICLE_KEY, "action_number").distinct(),
        _get_latest_ratings(store).select(*VEHICLE_KEY, "vehicle_id", "stars"),
    )
    profiles = facts.groupBy(*VEHICLE_KEY).agg(
        bool_or("listed").alias("listed"),
        count("odi_number").alias("complaint_count"),
        count_if("crash").alias("crash_count"),
        total("number_of_injuries").alias("injuries"),
        count("campaign_number").alias("campaign_count"),
        count("action_number").alias("investigation_count"),
        count("vehicle_id").alias("variant_count"),
        F.min("stars").alias("lowest_stars"),
    )
    return profiles.filter(col("listed") & all_not_null(*VEHICLE_KEY)).drop("listed")


def harm_by_rating(store: Store) -> DataFrame:
    """Aggregate crashes and crash injuries by a vehicle's lowest star rating and whether collision warning is standard."""
    has_standard_warning = col("forward_collision_warning").eqNullSafe("Standard")
    vehicle_ratings = (
        _get_latest_ratings(store)
        .filter(all_not_null(*VEHICLE_KEY))
        .groupBy(*VEHICLE_KEY)
        .agg(
            F.min("stars").alias("stars"),
            bool_and(has_standard_warning).alias("warning_standard"),
        )
    )
    measures = {
        "complaint_count": count("*"),
        "crash_count": count_if("crash"),
        "crash_injuries": total(when(col("crash"), col("number_of_injuries"))),
    }
    complaints = read_deduplicated_complaints(
        store, *VEHICLE_KEY, "crash", "number_of_injuries"
    )
    vehicle_totals = complaints.groupBy(*VEHICLE_KEY).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return (
        vehicle_totals.join(vehicle_ratings, list(VEHICLE_KEY), "left")
        .groupBy("stars", "warning_standard")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn("injuries_per_crash", safe_divide("crash_injuries", "crash_count"))
    )


def rating_history(store: Store) -> DataFrame:
    """Return the validity periods of each variant's overall rating. Requires ratings that have not been compacted."""
    observations = (
        store.read(RATINGS)
        .groupBy("vehicle_id", "rating_updated_on")
        .agg(F.min("overall_rating").alias("overall_rating"))
    )
    periods = build_validity_periods(
        observations, "vehicle_id", "rating_updated_on", "overall_rating"
    )
    return periods.withColumnRenamed("previous", "previous_rating")


def linked_vehicles(store: Store) -> DataFrame:
    """Return vehicles transitively linked by shared complaints, with each group's minimum vehicle key and size."""
    complaints = store.read(COMPLAINTS).filter(all_not_null("model"))
    complaint_vehicles = complaints.select(
        "odi_number", struct(*VEHICLE_KEY).alias("vehicle")
    )
    # Count each complaint under its minimum vehicle key (the anchor). Link its other vehicles only to the anchor to avoid pairwise edges.
    key_ranges = complaint_vehicles.groupBy("odi_number").agg(
        F.min("vehicle").alias("anchor"), F.max("vehicle").alias("last")
    )
    complaint_anchors = key_ranges.withColumn(
        "odi_number", when(col("anchor") != col("last"), col("odi_number"))
    )
    anchor_counts = materialize(
        count_by_key(complaint_anchors, ["anchor", "odi_number"], "complaints"),
        "anchors",
    )
    edges = null_safe_join(
        complaint_vehicles,
        anchor_counts.filter(all_not_null("odi_number")),
        ["odi_number"],
    )
    components = connected_components(
        edges.select(to_json("vehicle"), to_json("anchor")).distinct()
    )

    nodes = union_all(
        components, anchor_counts.select(to_json("anchor").alias("node"), "complaints")
    )
    members = nodes.groupBy("node").agg(
        from_json("node", complaint_vehicles.schema["vehicle"].dataType).alias(
            "vehicle"
        ),
        coalesce(F.min("component"), "node").alias("component"),
        F.sum("complaints").alias("complaints"),
    )
    groups = with_salted_totals(
        members,
        ["component"],
        ["node"],
        F.min("vehicle").alias("lead"),
        count("*").alias("vehicle_count"),
        F.sum("complaints").alias("complaint_count"),
    )
    lead_columns = (col("lead")[name].alias(f"lead_{name}") for name in VEHICLE_KEY)
    return groups.filter(col("vehicle_count") > 1).select(
        "vehicle.*", *lead_columns, "vehicle_count", "complaint_count"
    )


def _get_latest_ratings(store: Store) -> DataFrame:
    """Return each variant's latest rating, with parsed `stars` and `model_year` cast to string to match other tables."""
    ratings = read_deduplicated(store, RATINGS, latest_rating)
    return ratings.withColumns(
        {
            "model_year": col("model_year").cast(STRING),
            "stars": parse_star_rating("overall_rating"),
        }
    )
