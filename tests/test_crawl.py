"""Tests for incremental crawls and crash recovery."""

from dataclasses import dataclass, field
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from roadledger import Store, schemas
from roadledger.plans import backlog
from roadledger.plans.crawl import refresh_feed
from roadledger.plans.daily import run_daily
from roadledger.plans.feeds import COMPLAINT_FEED, compact_feed
from roadledger.queries import crawling, crawling_sql
from roadledger.queries.defaults import RUN, build_recorded_service, working_store
from roadledger.sources.field_names import RATING_FIELDS
from roadledger.sources.service import RecordedService
from tests.builders import (
    NOW,
    VEHICLE_A,
    VEHICLE_B,
    ago,
    complaint,
    make_df,
    rating,
    response,
    tracker_row,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.drops_by_hand import loaded_rows
from tests.stops import SimulatedCrash, crash_on_write

COMPLAINT_RECORDING = [
    response(
        "complaints",
        "years",
        [{"modelYear": year} for year in ("2015", "2024", "2024", "UNKN")],
    ),
    response(
        "complaints", "makes", [{"modelYear": "2015", "make": "OLD"}], model_year="2015"
    ),
    response(
        "complaints",
        "makes",
        [{"modelYear": "2024", "make": "ACME"}],
        model_year="2024",
    ),
    response(
        "complaints",
        "models",
        [{"modelYear": "2024", "make": "ACME", "model": model} for model in "ABC"],
        model_year="2024",
        make="ACME",
    ),
    response(
        "complaints", "records", [{"odiNumber": 1}, {"odiNumber": 2}, {}], **VEHICLE_A
    ),
    response("complaints", "records", [{"odiNumber": 2}], **VEHICLE_B),
]


@dataclass
class FailingService:
    """Replays recorded responses for `fetches` calls, then raises SimulatedCrash."""

    recording: DataFrame
    fetches: int
    used: list = field(default_factory=list)

    def fetch(self, requests):
        if len(self.used) == self.fetches:
            raise SimulatedCrash
        self.used.append(requests)
        return RecordedService(self.recording).fetch(requests)


def list_store_files(store: Store) -> set[Path]:
    return set(Path(store.root).rglob("*"))


def assert_crawled_once(store: Store) -> None:
    def read_columns(table, *columns):
        return store.read(table).select(*columns)

    assert_same_rows(
        read_columns(schemas.COMPLAINTS, "odi_number", "model", "ingested_at"),
        [(1, "A", NOW), (2, "A", NOW)],
    )
    assert_same_rows(
        read_columns(schemas.MODEL_YEARS, "model_year"),
        [("2015",), ("2024",), ("UNKN",)],
    )
    assert_same_rows(
        read_columns(schemas.VEHICLE_CATALOG, "model"),
        [(None,), ("A",), ("B",), ("C",)],
    )
    assert_same_rows(
        read_columns(schemas.MAKE_TRACKER, "make", "last_updated", "record_count"),
        [("ACME", NOW, 3)],
    )
    tracker_df = read_columns(
        schemas.MODEL_TRACKER, "model", "last_updated", "record_count"
    )
    assert_same_rows(tracker_df, [("A", NOW, 3), ("B", NOW, 1), ("C", NOW, 0)])
    assert_same_rows(
        read_columns(schemas.REJECTED_RESPONSES, "reason"), [("no odi_number",)]
    )
    assert (
        store.read(schemas.LANDED_RESPONSES).count(),
        store.read(schemas.ISSUED_REQUESTS).count(),
    ) == (5, 4)


@pytest.mark.parametrize(
    ("table", "write"),
    [
        (schemas.VEHICLE_CATALOG, "add_new"),
        (schemas.COMPLAINTS, "append"),
        (schemas.COMPLAINTS, "compact"),
        (schemas.MODEL_TRACKER, "upsert"),
    ],
    ids=lambda value: getattr(value, "name", value),
)
def test_refresh_resumed_after_crash_matches_uninterrupted_run(
    store_with, table, write
):
    store = store_with(api_responses=COMPLAINT_RECORDING)
    with pytest.raises(SimulatedCrash):
        refresh_feed(
            crash_on_write(store, table, write),
            build_recorded_service(store),
            RUN,
            COMPLAINT_FEED,
        )
    if store.read(schemas.COMPLAINTS).isEmpty():
        assert store.read(schemas.MODEL_TRACKER).filter("record_count > 0").isEmpty()
    refresh_feed(store, build_recorded_service(store), RUN, COMPLAINT_FEED)
    assert_crawled_once(store)


def test_incremental_refresh_fetches_only_stale_entries_without_duplicates(
    spark, store
):
    service = RecordedService(
        make_df(spark, schemas.API_RESPONSES, COMPLAINT_RECORDING)
    )
    refresh_feed(store, service, RUN, COMPLAINT_FEED)
    assert_crawled_once(store)
    files_after_first_run = list_store_files(store)
    refresh_feed(store, service, RUN, COMPLAINT_FEED)
    assert list_store_files(store) == files_after_first_run

    unavailable_service = RecordedService(make_df(spark, schemas.API_RESPONSES, []))
    refresh_feed(store, unavailable_service, RUN.days_later(1), COMPLAINT_FEED)
    assert (
        store.read(schemas.ISSUED_REQUESTS).count(),
        store.read(schemas.MODEL_YEARS).count(),
    ) == (4, 3)

    complaints_df = refresh_feed(store, service, RUN.days_later(4), COMPLAINT_FEED)
    assert (
        store.read(schemas.ISSUED_REQUESTS).count(),
        store.read(schemas.VEHICLE_CATALOG).count(),
    ) == (7, 4)
    assert_same_rows(
        complaints_df.select("odi_number", "ingested_at"), [(1, NOW), (2, NOW)]
    )
    assert not store.is_rewritten(schemas.COMPLAINTS)


def test_appending_only_new_complaints_matches_full_rewrite(spark, sample_dir):
    store = working_store(spark, sample_dir)
    compact_feed(store, COMPLAINT_FEED)
    complaints_df = refresh_feed(
        store, build_recorded_service(store), RUN, COMPLAINT_FEED
    )
    assert_matches_sql(complaints_df, crawling_sql.REFRESH_COMPLAINTS, sample_dir)
    assert store.superseded(schemas.COMPLAINTS) == []


def test_catch_up_resumes_after_last_completed_day(store_with):
    tracker_rows = [
        tracker_row("complaints", ago(days=9)),
        tracker_row("complaints", ago(days=3), **VEHICLE_B),
    ]
    store = store_with(
        api_responses=COMPLAINT_RECORDING,
        model_tracker=tracker_rows,
        complaints=[complaint(1)] * 2,
    )
    with pytest.raises(SimulatedCrash):
        backlog.catch_up_complaints(
            store,
            FailingService(store.read(schemas.API_RESPONSES), fetches=1),
            RUN,
            days=2,
        )
    history_df = backlog.catch_up_complaints(
        store, build_recorded_service(store), RUN, days=2
    )
    tomorrow = ago(days=-1)
    assert_same_rows(
        history_df.drop("model_year", "make"),
        [("A", 1, NOW, NOW, 3), ("B", 1, tomorrow, tomorrow, 1)],
    )
    assert_same_rows(
        store.read(schemas.COMPLAINTS).select("odi_number", "ingested_at"),
        [(1, ago(days=30)), (2, NOW)],
    )
    assert store.read(schemas.LANDED_RESPONSES).count() == 2


def test_backfill_adds_each_missing_rating_once(store_with):
    older_vehicle = VEHICLE_A | {"model_year": "2020"}
    record = dict.fromkeys(RATING_FIELDS.values()) | {"OverallRating": "5"}
    recording = [
        response(
            "ratings", "variants", [{"VehicleId": 1}, {"VehicleId": 2}], **older_vehicle
        ),
        response(
            "ratings",
            "records",
            [record | {"VehicleId": vehicle_id} for vehicle_id in (1, 2, 2)],
            vehicle_id=2,
        ),
    ]
    tracker_rows = [tracker_row("ratings", ago(days=1), **older_vehicle)]
    store = store_with(
        api_responses=recording, model_tracker=tracker_rows, ratings=[rating(1)]
    )
    assert_same_rows(
        backlog.backfill_ratings(store, build_recorded_service(store), RUN).select(
            "vehicle_id"
        ),
        [(2,)],
    )
    assert_same_rows(
        store.read(schemas.VEHICLE_CATALOG).select("vehicle_id"), [(1,), (2,)]
    )
    assert_same_rows(
        store.read(schemas.RATING_TRACKER).select("vehicle_id", "rated"),
        [(1, False), (2, True)],
    )
    assert_same_rows(
        store.read(schemas.MODEL_TRACKER).select("last_updated", "record_count"),
        [(NOW, 2)],
    )
    assert backlog.backfill_ratings(
        store, build_recorded_service(store), RUN.days_later(1)
    ).isEmpty()
    assert_same_rows(
        store.read(schemas.RATINGS).select("vehicle_id", "overall_rating"),
        [(1, None), (2, "5")],
    )


def test_section_failure_skips_downstream_sections(store_with):
    store = store_with(
        complaints=[complaint(1)], investigations=[{"action_number": "PE1"}]
    )
    failing_store = crash_on_write(store, schemas.INVESTIGATIONS, "replace")
    with pytest.raises(SimulatedCrash):
        run_daily(
            failing_store,
            build_recorded_service(store),
            RUN,
            ["publish", "investigations", "complaint_rate"],
        )
    assert store.is_rewritten(schemas.COMPLAINT_RATE)
    assert store.read(schemas.INVESTIGATIONS).count() == 1
    assert not store.versions("releases").complete()


def test_unknown_section_raises(store):
    with pytest.raises(ValueError, match="unknown sections: sales"):
        run_daily(store, build_recorded_service(store), RUN, ["sales"])


def test_daily_run(spark, sample_dir):
    summary_df = crawling.daily_run(spark, sample_dir)
    is_investigations = summary_df.output_name == "investigations"
    assert_matches_sql(
        summary_df.filter(~is_investigations),
        crawling_sql.DAILY_RUN_WITHOUT_INVESTIGATIONS,
        sample_dir,
    )
    makes = [row[2] for row in loaded_rows(sample_dir)]
    assert_same_rows(
        summary_df.filter(is_investigations),
        [("investigations", len(makes), len(set(makes) - {None}), None)],
    )
