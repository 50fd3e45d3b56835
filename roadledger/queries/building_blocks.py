"""Standalone queries that run each source, function and operator against its intended table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    explode,
    json_object_keys,
    lit,
    size,
    to_json,
)

from roadledger.functions import dates, predicates
from roadledger.functions.json_values import json_text
from roadledger.functions.numbers import safe_divide
from roadledger.functions.predicates import all_not_null, matches_values
from roadledger.functions.text import split_list
from roadledger.operators import (
    aggregates,
    columns,
    dedup,
    joins,
    ordering,
    sets,
    trackers,
)
from roadledger.plans import sales
from roadledger.plans.feeds import (
    RATING_FEED,
    RECALL_FEED,
    read_deduplicated_complaints,
)
from roadledger.plans.investigations import ARCHIVE_MEMBER_NAME
from roadledger.queries.defaults import (
    BASE_URL,
    RUN,
    read_input,
    format_tracker_timestamps,
    working_store,
)
from roadledger.schemas import (
    API_RESPONSES,
    CAR_SALES,
    COMPLAINTS,
    INVESTIGATION_DROPS,
    INVESTIGATIONS,
    MAKE_TRACKER,
    MODEL_TRACKER,
    MODEL_YEARS,
    RATING_TRACKER,
    RATINGS,
    RECALLS,
    VEHICLE_KEY,
    VEHICLE_CATALOG,
)
from roadledger.scratch import new_scratch_path
from roadledger.sources import endpoints, listings, records, responses
from roadledger.sources.archives import read_zip_records
from roadledger.sources.delimited import write_csv, read_csv
from roadledger.sources.field_names import RATING_FIELDS
from roadledger.sources.store import Store

# Sources and sinks


def response_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record in each successful response, with the record's field names."""
    records_df = responses.explode_envelope(
        read_input(spark, data_dir, API_RESPONSES), ["response_id", "feed", "endpoint"]
    )
    return records_df.withColumn(
        "field_names", concat_ws(",", json_object_keys("record"))
    ).drop("record")


def response_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each response. The count is null for failed responses."""
    return responses.count_response_records(
        read_input(spark, data_dir, API_RESPONSES)
    ).select("response_id", "record_count")


def rated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each rating response contains a rating. The flag is null for failed responses."""
    responses_df = _read_responses(working_store(spark, data_dir), "ratings", "records")
    return responses.with_rated_flag(records.open_ratings(responses_df)).select(
        "response_id", "vehicle_id", "rated"
    )


def listed_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse variant listings, attributing each variant to the requested vehicle."""
    responses_df = _read_responses(
        working_store(spark, data_dir), "ratings", "variants"
    )
    return listings.listed_entries(
        listings.parse_listing(responses_df, "ratings", "variants")
    )


def archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record from the readable archives as a JSON array, with its field count."""
    archives = read_input(spark, data_dir, INVESTIGATION_DROPS).select(
        "drop_id", "zip_bytes"
    )
    records_df = read_zip_records(archives, "drop_id", ARCHIVE_MEMBER_NAME).select(
        "drop_id", explode("records").alias("cells")
    )
    return records_df.select(
        "drop_id", size("cells").alias("cell_count"), to_json("cells").alias("cells")
    )


def appended_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the recalls from the recorded responses and return the table, including duplicates."""
    store = working_store(spark, data_dir)
    store.append(
        RECALLS, records.accepted_records(RECALL_FEED.unpack(store.read(API_RESPONSES)))
    )
    return store.read(RECALLS)


def rebuilt_model_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the model years table with the catalog's valid years and return it."""
    store = working_store(spark, data_dir)
    years = (
        store.read(VEHICLE_CATALOG)
        .filter(dates.year_as_int().isNotNull())
        .select(*MODEL_YEARS.columns)
    )
    store.replace(MODEL_YEARS, years.distinct())
    return store.read(MODEL_YEARS)


def compacted_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the catalog without duplicates and return it."""
    store = working_store(spark, data_dir)
    store.compact(VEHICLE_CATALOG, dedup.distinct_rows)
    return store.read(VEHICLE_CATALOG)


def stale_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracked and stale vehicles per feed and make, using SQL with a parameterized cutoff."""
    query = """
        SELECT feed, make, count(*) AS vehicles, count_if(last_updated < :as_of - INTERVAL 336 HOURS) AS stale
        FROM model_tracker GROUP BY feed, make
    """
    return working_store(spark, data_dir).sql(
        query, {"as_of": RUN.as_of}, [MODEL_TRACKER]
    )


def catalog_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full catalog to CSV with a header and read it back."""
    path = new_scratch_path(spark, "catalog")
    write_csv(read_input(spark, data_dir, VEHICLE_CATALOG), path)
    return read_csv(spark, path, VEHICLE_CATALOG.schema)


# Predicates


def catalog_from_2019(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog entries for model year 2019 or later."""
    return read_input(spark, data_dir, VEHICLE_CATALOG).filter(
        predicates.year_at_least(2019)
    )


def catalog_of_past_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog entries for the seven model years before the run year."""
    in_lookback_window = predicates.year_in_range(RUN.as_of, -RUN.lookback_years, -1)
    return read_input(spark, data_dir, VEHICLE_CATALOG).filter(in_lookback_window)


def makes_stale_since_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return makes last refreshed before midnight 15 days before the run."""
    return format_tracker_timestamps(
        read_input(spark, data_dir, MAKE_TRACKER).filter(
            predicates.is_stale_by_date(RUN.as_of, 15)
        )
    )


def models_stale_for_four_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles last fetched at least 96 hours before the run."""
    return format_tracker_timestamps(
        read_input(spark, data_dir, MODEL_TRACKER).filter(
            predicates.is_stale_by_elapsed_time(RUN.as_of, 4)
        )
    )


def fetched_unrated_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return variants that were fetched but had no rating."""
    is_awaiting_rating = matches_values(fetched_ratings=True, rated=False)
    return format_tracker_timestamps(
        read_input(spark, data_dir, RATING_TRACKER).filter(is_awaiting_rating)
    )


def parents_with_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales rows with a positive complaint rate."""
    return aggregates.filter_positive(parent_rates(spark, data_dir), "rate")


# Columns and values


def rating_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select exactly the 24 rating fields returned by the API."""
    return columns.select_strict(
        read_input(spark, data_dir, RATINGS), list(RATING_FIELDS)
    )


def investigations_as_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the missing recall columns to investigation rows as nulls."""
    return columns.add_missing_columns(
        read_input(spark, data_dir, INVESTIGATIONS), RECALLS.schema
    )


def stamped_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall rating of each complete fetched record, with the run timestamp."""
    ratings_df = records.accepted_records(
        RATING_FEED.unpack(read_input(spark, data_dir, API_RESPONSES))
    )
    return columns.add_run_timestamp(
        ratings_df.select("vehicle_id", "overall_rating"),
        "rating_updated_on",
        RUN.as_of,
    )


def investigated_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename investigation columns to match the recalls schema."""
    column_mapping = {
        "action_number": "action_number",
        "campno": "campaign_number",
        "mfr_name": "manufacturer",
    }
    column_mapping |= {"compname": "component", **dict(zip(VEHICLE_KEY, VEHICLE_KEY))}
    return columns.rename_columns(
        read_input(spark, data_dir, INVESTIGATIONS), column_mapping
    )


def catalog_with_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with make aliases mapped to their canonical names."""
    return columns.canonicalize_values(
        read_input(spark, data_dir, VEHICLE_CATALOG), "make", RUN.make_aliases
    )


def component_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complaint row's raw component entries as a JSON array, with the entry count."""
    entries = split_list("components")
    complaints = read_input(spark, data_dir, COMPLAINTS)
    entries_df = complaints.withColumns(
        {"entry_count": array_size(entries), "entries": to_json(entries)}
    )
    return entries_df.select("odi_number", "entry_count", "entries")


def component_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each complaint row's component list into one row per entry."""
    complaints = read_input(spark, data_dir, COMPLAINTS).select(
        "odi_number", "components"
    )
    return columns.explode_members(complaints, "components", "component").drop(
        "components"
    )


def fetched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nested products of each fetched complaint as a JSON string."""
    responses_df = _read_responses(
        working_store(spark, data_dir), "complaints", "records"
    )
    records_df = responses.explode_envelope(responses_df, ["response_id"])
    return records_df.select(
        "response_id",
        "record_index",
        json_text(col("record"), "products").alias("products"),
    )


def catalog_year_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog entry with its model year as an integer, or null if malformed."""
    return read_input(spark, data_dir, VEHICLE_CATALOG).withColumn(
        "year_number", dates.year_as_int()
    )


def reset_model_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model tracker with every key marked as never fetched, and therefore stale."""
    tracker = read_input(spark, data_dir, MODEL_TRACKER)
    return format_tracker_timestamps(
        tracker.withColumn("last_updated", dates.never_refreshed_timestamp(RUN.as_of))
    )


def tracked_complaint_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the complaints request URL for each tracked vehicle."""
    vehicles = read_input(spark, data_dir, MODEL_TRACKER).filter(
        matches_values(feed="complaints")
    )
    requests = endpoints.build_requests("complaints", "records", vehicles)
    return endpoints.with_urls(requests, BASE_URL).select(*VEHICLE_KEY, "url")


# Joins and aggregates


def untracked_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog makes that are missing from the make tracker."""
    store = working_store(spark, data_dir)
    makes = store.read(VEHICLE_CATALOG).filter(
        matches_values(endpoint="makes") & all_not_null(*MAKE_TRACKER.key)
    )
    return joins.null_safe_anti_join(makes, store.read(MAKE_TRACKER), MAKE_TRACKER.key)


def unrated_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog variants that are not yet rated."""
    store = working_store(spark, data_dir)
    variants = store.read(VEHICLE_CATALOG).filter(matches_values(endpoint="variants"))
    return joins.exclude_completed(
        variants, store.read(RATING_TRACKER), "vehicle_id", col("rated")
    )


def recounted_model_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model tracker with record counts recomputed for vehicles that have stored complaints."""
    store = working_store(spark, data_dir)
    vehicle_complaints = (
        store.read(COMPLAINTS).select(*VEHICLE_KEY, "odi_number").distinct()
    )
    stored_counts = aggregates.count_by_key(
        vehicle_complaints, VEHICLE_KEY, "record_count"
    )
    updates = stored_counts.withColumn("feed", lit("complaints"))
    return format_tracker_timestamps(
        joins.update_by_key(
            store.read(MODEL_TRACKER), updates, trackers.MODELS.required
        )
    )


def complaint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated complaints per make and model year."""
    return sales.count_complaints(
        read_deduplicated_complaints(
            working_store(spark, data_dir), "make", "model_year"
        )
    )


def listed_make_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each make listed in a sales row with its complaint count for that model year."""
    return sales.count_complaints_by_listed_make(
        read_input(spark, data_dir, CAR_SALES), complaint_counts(spark, data_dir)
    )


def parent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales row with the total complaint count across its makes."""
    return sales.count_complaints_by_parent(
        read_input(spark, data_dir, CAR_SALES), complaint_counts(spark, data_dir)
    )


def parent_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales row with its complaints per vehicle sold. The rate is null for zero sales."""
    return parent_counts(spark, data_dir).withColumn(
        "rate", safe_divide("complaint_count", "sold_autos")
    )


# Deduplication


def distinct_investigations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return investigation rows with exact duplicates removed."""
    return dedup.distinct_rows(read_input(spark, data_dir, INVESTIGATIONS))


def first_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest stored record for each complaint."""
    return dedup.first_complaint(read_input(spark, data_dir, COMPLAINTS))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each variant."""
    return dedup.latest_rating(read_input(spark, data_dir, RATINGS))


def latest_ratings_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per model year, make, model and variant."""
    return dedup.latest_rating_by_model(read_input(spark, data_dir, RATINGS))


def recalls_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate recalls by campaign and vehicle."""
    return dedup.recall_per_campaign(read_input(spark, data_dir, RECALLS))


def recalls_per_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate recalls by campaign, report date, component and vehicle."""
    return dedup.recall_per_component(read_input(spark, data_dir, RECALLS))


# Sorting, limits and unions


def sampled_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 500 tracked vehicles."""
    vehicles = (
        read_input(spark, data_dir, MODEL_TRACKER)
        .filter(all_not_null(*VEHICLE_KEY))
        .select(*VEHICLE_KEY)
        .distinct()
    )
    return ordering.sample_n(vehicles, VEHICLE_KEY, 500, RUN.seed)


def first_unrated_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 unrated variants with the lowest IDs."""
    unrated = (
        read_input(spark, data_dir, RATING_TRACKER)
        .filter(matches_values(rated=False))
        .select("vehicle_id")
    )
    return ordering.limit_n(unrated.distinct(), ["vehicle_id"], RUN.recheck_cap)


def sorted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all ratings by the published dataset's sort keys."""
    return ordering.sort_by_keys(
        read_input(spark, data_dir, RATINGS), dedup.latest_rating_by_model.keys
    )


def variants_by_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label unrated variants by tier: `new` (never fetched) or `waiting` (fetched but unrated)."""
    tracker = read_input(spark, data_dir, RATING_TRACKER)
    is_new = matches_values(fetched_ratings=False)
    is_awaiting_rating = matches_values(fetched_ratings=True, rated=False)
    return sets.union_tiers(
        new=tracker.filter(is_new), waiting=tracker.filter(is_awaiting_rating)
    ).select("vehicle_id", "tier")


def catalog_with_listed_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated union of the catalog and fetched variant listings, flagging new entries."""
    return sets.merge_catalog(
        read_input(spark, data_dir, VEHICLE_CATALOG), listed_variants(spark, data_dir)
    )


# Trackers


def initial_rating_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial rating tracker from the catalog."""
    entries = trackers.init_tracker_entries(
        trackers.VARIANTS, read_input(spark, data_dir, VEHICLE_CATALOG), RUN.as_of
    )
    return format_tracker_timestamps(trackers.VARIANTS.as_rows(entries))


def registered_model_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model tracker with untracked catalog models added."""
    store = working_store(spark, data_dir)
    tracker = store.read(MODEL_TRACKER)
    new_entries = trackers.get_untracked_entries(
        trackers.MODELS, tracker, store.read(VEHICLE_CATALOG), RUN.as_of
    )
    return format_tracker_timestamps(
        tracker.unionByName(trackers.MODELS.as_rows(new_entries))
    )


def make_tracker_without_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the make tracker updated from the recorded model listings. Failed requests stay due for retry."""
    store = working_store(spark, data_dir)
    outcomes = responses.count_response_records(
        store.read(API_RESPONSES).filter(matches_values(endpoint="models"))
    )
    tracker = store.read(MAKE_TRACKER)
    updated = trackers.acknowledge_outcomes(
        tracker, outcomes, MAKE_TRACKER.key, RUN.as_of, acknowledge_failures=False
    )
    return format_tracker_timestamps(updated)


def acknowledged_rating_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating tracker updated from the recorded responses, without writing it to the store."""
    store = working_store(spark, data_dir)
    outcomes = responses.with_rated_flag(
        records.open_ratings(_read_responses(store, "ratings", "records"))
    )
    return format_tracker_timestamps(
        trackers.acknowledge_rating_outcomes(
            store.read(RATING_TRACKER), outcomes, RUN.as_of
        )
    )


def _read_responses(store: Store, feed: str, endpoint: str) -> DataFrame:
    return store.read(API_RESPONSES).filter(
        matches_values(feed=feed, endpoint=endpoint)
    )
