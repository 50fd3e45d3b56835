"""Queries for each crawl tracking step: catalog merge, key registration, due key selection and acknowledgement."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadledger.concurrency import run_concurrently
from roadledger.operators.trackers import MAKES, MODELS, VARIANTS
from roadledger.plans import due
from roadledger.plans.tracking import (
    acknowledge_responses,
    union_trackers,
    merge_all_listings,
    register_catalog,
)
from roadledger.queries.defaults import RUN, format_tracker_timestamps, working_store
from roadledger.schemas import API_RESPONSES, MODEL_TRACKER


def merge_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all recorded listings into the catalog and return it with new entries flagged."""
    store = working_store(spark, data_dir)
    return merge_all_listings(store, store.read(API_RESPONSES))


def register_tracker_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert untracked catalog keys into the three trackers and return the inserted rows."""
    return format_tracker_timestamps(
        register_catalog(working_store(spark, data_dir), RUN.as_of)
    )


def due_complaint_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the makes and years whose complaint model listings are due to be fetched, by tier."""
    return due.due_complaint_models(working_store(spark, data_dir), RUN)


def due_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles whose complaints are due to be fetched, by tier."""
    return due.due_complaints(working_store(spark, data_dir), RUN)


def due_model_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the makes and years whose rating or recall model listings are due to be fetched."""
    return due.due_model_listings(working_store(spark, data_dir), RUN)


def due_rating_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the makes and years whose rating model listings are due to be fetched."""
    return due.due_rating_models(working_store(spark, data_dir), RUN)


def due_recall_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the makes and years whose recall model listings are due to be fetched."""
    return due.due_recall_models(working_store(spark, data_dir), RUN)


def due_rating_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models whose listings of tested variants are due to be fetched."""
    return due.due_rating_variants(working_store(spark, data_dir), RUN)


def due_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variants whose crash ratings are due to be fetched, by tier."""
    return due.due_ratings(working_store(spark, data_dir), RUN)


def due_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles sampled for a recall refresh."""
    return due.due_recalls(working_store(spark, data_dir), RUN)


def acknowledge_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the make and model trackers from all recorded fetches and return their union."""
    store = working_store(spark, data_dir)
    responses_df = store.read(API_RESPONSES)
    run_concurrently(
        spark,
        *(
            partial(acknowledge_responses, store, tracker, responses_df, RUN)
            for tracker in (MAKES, MODELS)
        )
    )
    return format_tracker_timestamps(
        union_trackers(store, (MAKES, MODELS)), "tracker", *MODEL_TRACKER.columns
    )


def acknowledge_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the rating tracker from all recorded rating responses and return it."""
    store = working_store(spark, data_dir)
    return format_tracker_timestamps(
        acknowledge_responses(store, VARIANTS, store.read(API_RESPONSES), RUN)
    )
