"""Tests for streaming jobs across restarts, covering late data, duplicates and crash recovery."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from roadledger import schemas
from roadledger.plans.feeds import COMPLAINT_FEED, RATING_FEED, RECALL_FEED
from roadledger.plans.sales import refresh_complaint_rate
from roadledger.streaming.complaints import (
    stream_complaint_rate,
    stream_urgent_recall_alerts,
)
from roadledger.streaming.landing import LandingZone
from roadledger.streaming.records import stream_dedup, stream_upsert
from roadledger.streaming.responses import stream_fetch_health, stream_response_ingest
from tests.builders import (
    NOW,
    VEHICLE_A,
    VEHICLE_B,
    ago,
    complaint,
    make_df,
    read_rows,
    response,
    write_rows,
)
from tests.comparison import assert_same_rows
from tests.stops import crash_on_write


@pytest.fixture
def landing(tmp_path) -> LandingZone:
    return LandingZone(str(tmp_path / "landing"))


@pytest.fixture
def land(tmp_path):
    file_ids = count()
    return lambda table, rows: write_rows(
        tmp_path / "landing" / f"{next(file_ids)}.parquet", table, rows
    )


def test_dedup_drops_duplicate_arriving_years_later(store, landing, land):
    old_ts = ago(days=2000)
    land(
        schemas.COMPLAINTS,
        [
            complaint(1, vin="b", ingested_at=old_ts),
            complaint(1, vin="a", ingested_at=old_ts),
        ],
    )
    stream_dedup(store, landing, COMPLAINT_FEED)
    land(
        schemas.COMPLAINTS,
        [
            complaint(1, vin="0", ingested_at=NOW),
            complaint(2, vin="c", ingested_at=NOW),
        ],
    )
    for _ in range(2):
        assert_same_rows(
            stream_dedup(store, landing, COMPLAINT_FEED).select("odi_number", "vin"),
            [(1, "a"), (2, "c")],
        )


@pytest.mark.parametrize("feed", [RATING_FEED, RECALL_FEED], ids=lambda feed: feed.name)
def test_out_of_order_upserts_match_batch_compaction(
    spark, awkward_dir, store_with, landing, land, feed
):
    rows = read_rows(awkward_dir, feed.table)
    store = store_with(**{feed.name: rows[:1]})
    for batch in (rows[1::2], rows[2::2], rows[5:20]):
        land(feed.table, batch)
    upserted_df = stream_upsert(
        store, LandingZone(landing.path, files_per_batch=1), feed
    )
    assert len(store.versions(feed.name).complete()) == 3
    assert_same_rows(upserted_df, feed.survivor(make_df(spark, feed.table, rows)))


def test_rate_updates_per_batch_without_double_counting_on_replay(
    store_with, landing, land
):
    sales = [
        {"automaker": "ACME", "umbrella": "Group", "sales_year": 2024, "sold_autos": 10}
    ]
    store = store_with(car_sales=sales, complaints=[complaint(1), complaint(1)])
    land(schemas.COMPLAINTS, [complaint(2), complaint(3, make="OTHER")])
    assert_same_rows(
        stream_complaint_rate(store, landing, {}),
        [("Group", "ACME", 2024, 10, None, 2, 0.2)],
    )
    land(
        schemas.COMPLAINTS,
        [complaint(odi_number, ingested_at=NOW) for odi_number in (1, 3, 4)],
    )
    with pytest.raises(StreamingQueryException):
        stream_complaint_rate(
            crash_on_write(store, schemas.COMPLAINT_RATE, "replace"), landing, {}
        )
    assert_same_rows(
        stream_complaint_rate(store, landing, {}),
        [("Group", "ACME", 2024, 10, None, 3, 0.3)],
    )


@pytest.mark.parametrize("write", ["extend", "append"])
def test_rate_includes_rows_written_by_another_job_between_batches(
    spark, store_with, landing, land, write
):
    store = store_with(
        car_sales=[
            {
                "automaker": "ACME",
                "umbrella": "Group",
                "sales_year": 2024,
                "sold_autos": 10,
            }
        ]
    )
    land(schemas.COMPLAINTS, [complaint(1)])
    stream_complaint_rate(store, landing, {})
    getattr(store, write)(
        schemas.COMPLAINTS,
        make_df(spark, schemas.COMPLAINTS, [complaint(n) for n in (1, 2, 3)]),
    )
    land(schemas.COMPLAINTS, [complaint(3), complaint(4)])
    streamed_df = stream_complaint_rate(store, landing, {})
    assert_same_rows(streamed_df, [("Group", "ACME", 2024, 10, None, 4, 0.4)])
    assert_same_rows(streamed_df, refresh_complaint_rate(store, {}))


def test_urgent_recall_alert_is_emitted_once(store_with, landing, land):
    recall = VEHICLE_A | {"report_received_date": "02/01/2024"}
    recalls = [recall | {"campaign_number": "V1", "park_outside": True}] * 2 + [
        recall | {"campaign_number": "V2"}
    ]
    store = store_with(recalls=recalls)
    land(
        schemas.COMPLAINTS,
        [
            complaint(1, date_of_incident="01/02/2024"),
            complaint(2, date_of_incident="01/01/2024"),
        ],
    )
    assert_same_rows(stream_urgent_recall_alerts(store, landing), [(1, "V1")])
    land(
        schemas.COMPLAINTS,
        [complaint(odi_number, date_of_incident="01/03/2024") for odi_number in (1, 2)],
    )
    assert_same_rows(
        stream_urgent_recall_alerts(store, landing), [(1, "V1"), (2, "V1")]
    )


def test_late_fetch_attempt_is_counted_in_its_event_time_window(store, landing, land):
    old_ts = ago(days=30)
    land(
        schemas.API_RESPONSES,
        [response("recalls", "years", fetched_at=ts) for ts in (old_ts, NOW)],
    )
    stream_fetch_health(store, landing)
    failures = [{"http_status": None}, {"http_status": 429}, {"body_text": "<html>"}]
    land(
        schemas.API_RESPONSES,
        [
            response("recalls", "years", fetched_at=old_ts, **failure)
            for failure in failures
        ],
    )
    with pytest.raises(StreamingQueryException):
        stream_fetch_health(
            crash_on_write(store, schemas.FETCH_HEALTH, "upsert"), landing
        )
    health_df = stream_fetch_health(store, landing).drop("feed", "endpoint")
    assert_same_rows(health_df, [(old_ts, 4, 1, 1, 1, 1), (NOW, 1, 1, 0, 0, 0)])


def test_responses_are_ingested_exactly_once_after_crash(store_with, landing, land):
    store = store_with(complaints=[complaint(1)])
    records = [{"odiNumber": 1}, {"odiNumber": 2}, {"odiNumber": 2}, {}]
    other_feed_response = response("recalls", "records")
    land(
        schemas.API_RESPONSES,
        [response("complaints", "records", records, **VEHICLE_A), other_feed_response],
    )
    with pytest.raises(StreamingQueryException):
        stream_response_ingest(
            crash_on_write(store, schemas.VEHICLE_TALLY, "upsert"), landing
        )
    assert store.read(schemas.COMPLAINTS).count() == 2

    late_fields = {"records": [{"odiNumber": 2}], "fetched_at": ago(hours=3)}
    land(
        schemas.API_RESPONSES,
        [
            response("complaints", "records", **late_fields, **key)
            for key in (VEHICLE_A, VEHICLE_B)
        ],
    )
    counts_df = stream_response_ingest(store, landing).drop("model_year", "make")
    assert_same_rows(counts_df, [("A", 2, NOW, 4, 1), ("B", 1, ago(hours=3), 1, 1)])
    assert_same_rows(
        store.read(schemas.COMPLAINTS).select("odi_number", "ingested_at"),
        [(1, ago(days=30)), (2, NOW)],
    )
    assert_same_rows(
        store.read(schemas.REJECTED_RESPONSES).select("reason"), [("no odi_number",)]
    )


def test_response_batch_is_cached_before_concurrent_scans(
    store, landing, land, monkeypatch
):
    original_extend = store.extend
    quarantine_revisions = []

    def spy_extend(table, df, step):
        quarantine_revisions.append(store.revision(schemas.REJECTED_RESPONSES))
        return original_extend(table, df, step)

    monkeypatch.setattr(store, "extend", spy_extend)
    # Synthetic responses: one valid, one malformed and one with no records.
    bodies = [{"records": [{"odiNumber": 1}]}, {"body_text": "<html>"}, {}]
    land(
        schemas.API_RESPONSES,
        [response("complaints", "records", **body, **VEHICLE_A) for body in bodies],
    )
    assert_same_rows(
        stream_response_ingest(store, landing).drop(*schemas.VEHICLE_KEY),
        [(3, NOW, 0, 1)],
    )
    assert quarantine_revisions == [1]


def test_complaint_sightings_are_deduplicated_with_bounded_scan_count(
    store_with, landing, land, monkeypatch
):
    store = store_with(complaints=[complaint(1)] * 2)
    null_key = dict.fromkeys(schemas.VEHICLE_KEY)
    store.add_new(
        schemas.COMPLAINTS, make_df(store.spark, schemas.COMPLAINTS, [complaint(2)])
    )
    sightings_df = make_df(
        store.spark, schemas.COMPLAINT_SIGHTINGS, [null_key | {"odi_number": 2}]
    )
    store.add_new(schemas.COMPLAINT_SIGHTINGS, sightings_df)
    original_add_new, scan_counts = store.add_new, {}

    def spy_add_new(table, df, step):
        scan_counts[table.name] = (
            df._jdf.queryExecution().optimizedPlan().collectLeaves().size()
        )
        return original_add_new(table, df, step)

    monkeypatch.setattr(store, "add_new", spy_add_new)
    records = [{"odiNumber": odi_number} for odi_number in (1, 2, 2, 3, None)]
    land(
        schemas.API_RESPONSES,
        [
            response("complaints", "records", records, **key)
            for key in (null_key, VEHICLE_A)
        ]
        * 2,
    )
    counts_df = stream_response_ingest(store, landing).select("model", "new_complaints")
    assert_same_rows(counts_df, [(None, 1), ("A", 2)])
    assert scan_counts[schemas.COMPLAINT_SIGHTINGS.name] <= 6
