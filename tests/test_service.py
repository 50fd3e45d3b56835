"""Tests for API fetching, using fake transports and clocks to avoid network calls and real delays."""

import io
import urllib.error
from itertools import pairwise

import pytest

from roadledger import FetchPolicy
from roadledger.plans.feeds import COMPLAINT_FEED, RATING_FEED
from roadledger.schemas import API_RESPONSES, ISSUED_REQUESTS, REQUEST_KEY
from roadledger.sources.fetching import http_get
from roadledger.sources.field_names import RATING_FIELDS
from roadledger.sources.records import accepted_records, open_ratings, rejected_records
from roadledger.sources.responses import with_rated_flag
from roadledger.sources.service import LiveService, ReplayedService, land_responses
from tests.builders import VEHICLE_A, ago, collect_dicts, make_df, response
from tests.comparison import assert_same_rows


def rating_requests(spark, vehicle_ids):
    rows = [
        {"feed": "ratings", "endpoint": "records", "vehicle_id": vehicle_id}
        for vehicle_id in vehicle_ids
    ]
    return make_df(spark, ISSUED_REQUESTS, rows).select(*REQUEST_KEY)


def make_logging_service(log_dir, policy: FetchPolicy) -> LiveService:
    """Build a service that logs each attempt.

    Vehicle IDs ending in 1 to 3 time out that many times; IDs ending in 5 return HTTP 500.
    """
    log_path = str(log_dir / "tries.log")

    class FakeNetwork:
        def __init__(self):
            self.now, self.tries = 1_700_000_000.0, {}

        def time(self):
            return self.now

        def sleep(self, seconds):
            self.now += seconds

        def __call__(self, url, timeout):
            vehicle_id = int(url.rpartition("/")[2])
            with open(log_path, "a") as log_file:
                log_file.write(f"{self.now} {vehicle_id}\n")
            self.tries[vehicle_id] = self.tries.get(vehicle_id, 0) + 1
            if self.tries[vehicle_id] <= vehicle_id % 10 <= 3:
                self.now += timeout
                raise TimeoutError("timed out")
            return (500, "") if vehicle_id % 10 == 5 else (200, url)

    network = FakeNetwork()
    return LiveService("https://service.example/", policy, network, network)


def read_logged_attempts(log_dir) -> list[tuple[float, int]]:
    entries = (
        line.split() for line in (log_dir / "tries.log").read_text().splitlines()
    )
    return sorted((float(ts), int(vehicle_id)) for ts, vehicle_id in entries)


def test_only_transport_errors_are_retried_and_landed_responses_are_not_refetched(
    spark, store, tmp_path
):
    large_id = 2**60 + 4
    requests_df = rating_requests(spark, [2, 3, 5, large_id, None])
    landed_df = land_responses(
        store, make_logging_service(tmp_path, FetchPolicy()), requests_df
    )
    expected = [
        (2, 3, 200, None, "https://service.example/SafetyRatings/VehicleId/2"),
        (3, 3, None, "timed out", None),
        (5, 1, 500, None, ""),
        (
            large_id,
            1,
            200,
            None,
            f"https://service.example/SafetyRatings/VehicleId/{large_id}",
        ),
        (None, 0, None, "the request has no address", None),
    ]
    for _ in range(2):
        assert_same_rows(
            landed_df.select(
                "vehicle_id", "attempts", "http_status", "error_text", "body_text"
            ),
            expected,
        )
    assert len(read_logged_attempts(tmp_path)) == 8


def test_workers_respect_global_rate_limit_and_retry_delay(spark, store, tmp_path):
    policy = FetchPolicy(
        timeout_seconds=2, pause_seconds=7, requests_per_second=4, workers=5
    )
    land_responses(
        store,
        make_logging_service(tmp_path, policy),
        rating_requests(spark, range(400)),
    )
    attempts = read_logged_attempts(tmp_path)
    assert {vehicle_id for _, vehicle_id in attempts} == set(range(400))
    assert (
        min(later - earlier for (earlier, _), (later, _) in pairwise(attempts)) == 0.25
    )
    assert all(
        later - earlier >= 9
        for earlier, later in pairwise(
            ts for ts, vehicle_id in attempts if vehicle_id == 3
        )
    )


def test_http_get_returns_error_status_without_raising(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "slow down", {}, io.BytesIO(f"wait {timeout} s".encode())
        )

    monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
    assert http_get("https://service.example", 30) == (429, "wait 30 s")


def test_default_transport_and_clock_work_on_executors(spark, tmp_path):
    policy = FetchPolicy(tries=2, pause_seconds=0, requests_per_second=1000, workers=2)
    [row] = collect_dicts(
        LiveService(tmp_path.as_uri(), policy).fetch(rating_requests(spark, [1]))
    )
    assert (row["attempts"], row["http_status"]) == (2, None)
    assert "No such file" in row["error_text"]


def test_fetch_policy_rejects_zero_request_rate():
    with pytest.raises(ValueError):
        FetchPolicy(requests_per_second=0)


@pytest.mark.parametrize(("tries", "late"), [(3, (3, None)), (4, (4, 200))])
def test_replay_stops_retrying_at_first_http_status(spark, tries, late):
    statuses = {1: [None, 503, 200], 2: [None, None, None, 200], 3: [None]}
    recorded_responses = [
        response(
            "ratings",
            "records",
            vehicle_id=vehicle_id,
            http_status=status,
            fetched_at=ago(minutes=age),
        )
        for vehicle_id, history in statuses.items()
        for age, status in enumerate(reversed(history))
    ]
    service = ReplayedService(
        make_df(spark, API_RESPONSES, recorded_responses), FetchPolicy(tries=tries)
    )
    fetched_df = service.fetch(rating_requests(spark, [1, 2, 3, 4])).select(
        "vehicle_id", "attempts", "http_status"
    )
    assert_same_rows(
        fetched_df, [(1, 2, 503), (2, *late), (3, tries, None), (4, tries, None)]
    )


def test_rated_flag_is_derived_from_first_record(spark):
    record_lists = [
        [{"OverallRating": "Not Rated"}, {"OverallRating": "5"}],
        [{"OverallRating": "5"}],
        [{}],
        [],
    ]
    responses = [response("ratings", "records", records) for records in record_lists]
    responses += [response("ratings", "records", http_status=400)]
    flags = [
        row["rated"]
        for row in collect_dicts(
            with_rated_flag(open_ratings(make_df(spark, API_RESPONSES, responses)))
        )
    ]
    assert flags == [False, True, True, False, None]


def test_complaint_takes_vehicle_key_from_request(spark):
    records = [
        {"odiNumber": 1, "make": "OTHER", "numberOfInjuries": "2", "crash": True},
        {"summary": "no id"},
    ]
    responses = [response("complaints", "records", records, **VEHICLE_A)]
    responses += [response("complaints", "records", body_text="<html>")]
    unpacked_df = COMPLAINT_FEED.unpack(make_df(spark, API_RESPONSES, responses))
    accepted_df = accepted_records(unpacked_df).select(
        "odi_number", "make", "number_of_injuries", "crash", "products"
    )
    assert_same_rows(accepted_df, [(1, "ACME", None, True, "{}")])
    expected_rejected = [
        (1, "no odi_number", '{"summary":"no id"}'),
        (None, "no readable list", "<html>"),
    ]
    assert_same_rows(
        rejected_records(unpacked_df).select("record_index", "reason", "payload"),
        expected_rejected,
    )


def test_rating_rejection_reason_names_missing_or_invalid_fields(spark):
    complete = dict.fromkeys(RATING_FIELDS.values()) | {"VehicleId": 7}
    partial = {
        name: value
        for name, value in complete.items()
        if name not in ("Make", "dynamicTipResult")
    }
    records = [
        complete | {"Extra": 1},
        partial | {"make": "ACME"},
        complete | {"VehicleId": "7"},
    ]
    responses = [response("ratings", "records", records, vehicle_id=1)]
    unpacked_df = RATING_FEED.unpack(make_df(spark, API_RESPONSES, responses))
    assert_same_rows(
        accepted_records(unpacked_df).select("record_index", "vehicle_id"), [(0, 7)]
    )
    expected_reasons = [
        (1, "missing fields: dynamicTipResult, Make"),
        (2, "VehicleId is not an integer"),
    ]
    assert_same_rows(
        rejected_records(unpacked_df).select("record_index", "reason"), expected_reasons
    )
