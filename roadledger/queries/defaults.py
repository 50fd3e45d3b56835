"""Fixed settings that make the built-in queries reproducible."""

from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from roadledger.config import RunConfig
from roadledger.functions.dates import format_utc_timestamp
from roadledger.schemas import API_RESPONSES, INVESTIGATION_DROPS, REQUEST_KEY, Table
from roadledger.scratch import new_scratch_path
from roadledger.sources.service import RecordedService
from roadledger.sources.store import Store

RUN = RunConfig(
    as_of=datetime(2024, 1, 31, 12, tzinfo=timezone.utc),
    seed=42,
    priority_make="ZEVARRO",
    make_aliases={"ORLUND VESKA": "ORLUND-VESKA"},
    require_usable_drop=False,
)
BASE_URL = "https://api.safety.example"
TRAIN_BEFORE = date(2023, 7, 1)
RISK_YEAR = 2023

# API responses and investigation file drops recorded one day after `RUN`.
NEXT_DAY_RESPONSES = replace(API_RESPONSES, name="next_day_responses")
NEXT_DAY_DROPS = replace(INVESTIGATION_DROPS, name="next_day_drops")


def working_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store initialized from the tables in `data_dir`, without copying them."""
    return Store(spark, new_scratch_path(spark, "store"), inputs=data_dir)


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table from `data_dir`."""
    return working_store(spark, data_dir).read(table)


def build_recorded_service(store: Store) -> RecordedService:
    """Build a service that replays the store's `api_responses`."""
    return RecordedService(store.read(API_RESPONSES))


def get_recorded_requests(store: Store) -> DataFrame:
    """Return the distinct requests in the store's `api_responses`."""
    return store.read(API_RESPONSES).select(*REQUEST_KEY).distinct()


def format_tracker_timestamps(df: DataFrame, *columns: str) -> DataFrame:
    """Format `last_updated` as a UTC string and select the given tracker columns (all by default)."""
    return df.withColumn("last_updated", format_utc_timestamp("last_updated")).select(
        *(columns or df.columns)
    )
