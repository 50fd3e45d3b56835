"""Ingestion queries that build requests and parse raw responses and archives into typed rows."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.columns import add_run_timestamp
from roadledger.plans import investigations
from roadledger.plans.feeds import RATING_FEED, RECALL_FEED
from roadledger.queries.defaults import (
    BASE_URL,
    RUN,
    read_input,
    get_recorded_requests,
    working_store,
)
from roadledger.schemas import (
    API_RESPONSES,
    INVESTIGATION_DROPS,
    REJECTED_RESPONSES,
    REQUEST_KEY,
)
from roadledger.scratch import materialize
from roadledger.sources import dictionary, records
from roadledger.sources.endpoints import with_urls
from roadledger.sources.field_names import (
    COMPLAINT_FIELDS,
    RATING_FIELDS,
    RECALL_FIELDS,
)
from roadledger.sources.service import ReplayedService, land_responses
from roadledger.sources.store import Store


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL for each recorded request."""
    return with_urls(get_recorded_requests(working_store(spark, data_dir)), BASE_URL)


def fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each recorded request with up to three attempts and return the landed responses."""
    store = working_store(spark, data_dir)
    landed_df = land_responses(
        store, ReplayedService(store.read(API_RESPONSES)), get_recorded_requests(store)
    )
    return landed_df.select(
        *REQUEST_KEY, "attempts", "response_id", "http_status", "body_text"
    )


def parse_complaint_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse complaints from the recorded responses, taking the vehicle columns from the request."""
    store = working_store(spark, data_dir)
    parsed_df = records.open_complaints(
        records.filter_record_responses(store.read(API_RESPONSES), "complaints"),
        require_id=False,
    )
    return _quarantine_rejected(
        store,
        records.unnest_records(parsed_df),
        *COMPLAINT_FIELDS,
        "make",
        "model",
        "model_year"
    )


def parse_rating_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse complete rating records from the recorded responses and add the run timestamp."""
    store = working_store(spark, data_dir)
    ratings_df = _quarantine_rejected(
        store, RATING_FEED.unpack(store.read(API_RESPONSES)), *RATING_FIELDS
    )
    return add_run_timestamp(ratings_df, "rating_updated_on", RUN.as_of)


def parse_recall_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse recalls from the recorded responses, setting missing fields to null."""
    store = working_store(spark, data_dir)
    return _quarantine_rejected(
        store, RECALL_FEED.unpack(store.read(API_RESPONSES)), *RECALL_FIELDS
    )


def dictionary_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ordered field definitions from each file drop's data dictionary."""
    return dictionary.parse_dictionary_fields(
        read_input(spark, data_dir, INVESTIGATION_DROPS), "drop_id", "dictionary_text"
    )


def audit_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file drop can be loaded, with the reason for any failure."""
    return investigations.audit_archives(
        read_input(spark, data_dir, INVESTIGATION_DROPS)
    )


def load_investigations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored investigations with the records from the file drops and return them."""
    store = working_store(spark, data_dir)
    return investigations.load_investigations(store, store.read(INVESTIGATION_DROPS))


def _quarantine_rejected(
    store: Store, records_df: DataFrame, *columns: str
) -> DataFrame:
    """Quarantine rejected records and return the accepted ones with their response ID and record index."""
    parsed_df = materialize(records_df, "records")
    store.append(REJECTED_RESPONSES, records.rejected_records(parsed_df))
    return records.accepted_records(parsed_df).select(
        "response_id", "record_index", *columns
    )
