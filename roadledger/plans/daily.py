"""The daily pipeline: six sequential sections, each building on the stored output of earlier ones."""

import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from roadledger.config import RunConfig
from roadledger.functions.dates import timestamp_literal
from roadledger.functions.text import null_if_empty
from roadledger.operators.sets import union_all
from roadledger.plans.crawl import refresh_feed
from roadledger.plans.feeds import COMPLAINT_FEED, RATING_FEED, RECALL_FEED
from roadledger.plans.investigations import load_investigations
from roadledger.plans.publish import publish_release, read_release
from roadledger.plans.sales import refresh_complaint_rate
from roadledger.schemas import (
    COMPLAINT_RATE,
    INVESTIGATION_DROPS,
    MAKE_TRACKER,
    MODEL_TRACKER,
    RATING_TRACKER,
    VEHICLE_CATALOG,
)
from roadledger.sources.service import Service
from roadledger.sources.store import Store

logger = logging.getLogger(__name__)

# Tables that each run maintains in addition to the published datasets.
WORKING_TABLES = (
    COMPLAINT_RATE,
    VEHICLE_CATALOG,
    MAKE_TRACKER,
    MODEL_TRACKER,
    RATING_TRACKER,
)

SECTIONS: dict[str, Callable[[Store, Service, RunConfig], object]] = {
    "complaints": lambda store, service, run: refresh_feed(
        store, service, run, COMPLAINT_FEED
    ),
    "complaint_rate": lambda store, service, run: refresh_complaint_rate(
        store, run.make_aliases
    ),
    "ratings": lambda store, service, run: refresh_feed(
        store, service, run, RATING_FEED
    ),
    "recalls": lambda store, service, run: refresh_feed(
        store, service, run, RECALL_FEED
    ),
    "investigations": lambda store, service, run: load_investigations(
        store, store.read(INVESTIGATION_DROPS), run.field_names, run.require_usable_drop
    ),
    "publish": lambda store, service, run: publish_release(store),
}


def run_daily(
    store: Store,
    service: Service | None,
    run: RunConfig,
    sections: Collection[str] = tuple(SECTIONS),
) -> None:
    """Run the selected sections in pipeline order. Only the three crawl sections require `service`.

    If a section fails, later sections do not run and all tables remain readable.
    """
    unknown = sorted(set(sections) - set(SECTIONS))
    if unknown:
        raise ValueError(f"unknown sections: {', '.join(unknown)}")
    for name, run_section in SECTIONS.items():
        if name in sections:
            logger.info("run %s: %s", run.name, name)
            run_section(store, service, run)


def summarize_run(store: Store, run: RunConfig) -> DataFrame:
    """Count rows and distinct makes per published dataset and working table, plus tracker rows refreshed by `run`."""

    def compute_metrics(name: str, df: DataFrame) -> DataFrame:
        is_tracker = "last_updated" in df.columns
        refreshed_count = (
            count_if(col("last_updated") == timestamp_literal(run.as_of))
            if is_tracker
            else lit(None).cast("long")
        )
        return df.agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            count_distinct(null_if_empty("make")).alias("make_count"),
            refreshed_count.alias("refreshed_count"),
        )

    outputs = read_release(store) | {
        table.name: store.read(table) for table in WORKING_TABLES
    }
    return union_all(*(compute_metrics(name, df) for name, df in outputs.items()))
