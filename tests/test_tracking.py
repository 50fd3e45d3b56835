"""Tests for edge cases in key registration, refresh scheduling and response acknowledgement."""

from dataclasses import replace
from datetime import datetime

import pytest

from roadledger import RunConfig
from roadledger.operators.trackers import MAKES, MODELS, TRACKERS
from roadledger.plans import due
from roadledger.plans.tracking import acknowledge_responses, register_keys
from roadledger.queries.defaults import RUN
from roadledger.schemas import (
    API_RESPONSES,
    MAKE_TRACKER,
    RATING_TRACKER,
    VEHICLE_CATALOG,
)
from tests.builders import NOW, VEHICLE_A, ago, response, tracker_row
from tests.comparison import assert_same_rows


def test_run_config_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        RunConfig(datetime(2024, 1, 31), seed=1)


def test_new_key_is_registered_once_and_immediately_due(store_with):
    make_entry = {"feed": "recalls", "endpoint": "makes", "model_year": "2024"}
    variant_entry = {
        "feed": "ratings",
        "endpoint": "variants",
        "model_year": "UNKN",
        "vehicle_id": 7,
    }
    catalog = [make_entry | {"make": make} for make in ("ACME", "NEW", "NEW", None)]
    catalog += [
        variant_entry | {"vehicle_description": description}
        for description in ("b", None, "a")
    ]
    store = store_with(
        vehicle_catalog=catalog, make_tracker=[tracker_row("recalls", NOW)]
    )
    for tracker in TRACKERS * 2:
        register_keys(store, tracker, store.read(VEHICLE_CATALOG), NOW)
    sentinel_ts = NOW.replace(year=1024)
    assert_same_rows(
        store.read(MAKE_TRACKER).select("make", "last_updated"),
        [("ACME", NOW), ("NEW", sentinel_ts)],
    )
    assert_same_rows(
        store.read(RATING_TRACKER),
        [(7, "a", None, None, None, sentinel_ts, False, False)],
    )
    expected_requests = [
        ("recalls", "models", "2024", "NEW", None, None),
        ("ratings", "records", None, None, None, 7),
    ]
    assert_same_rows(due.get_due_requests(store, RUN), expected_requests)


def test_caps_lookback_and_priority_make_are_configurable(store_with):
    rows = [
        tracker_row("complaints", ago(days=9), make=make, model=str(n))
        for make in "XY"
        for n in range(5)
    ]
    store = store_with(
        model_tracker=[
            *rows,
            tracker_row("complaints", ago(days=9), make="X", model_year="2018"),
        ]
    )

    def count_by_tier(**overrides):
        return (
            due.due_complaints(store, replace(RUN, complaint_cap=2, **overrides))
            .groupBy("tier")
            .count()
        )

    assert_same_rows(
        count_by_tier(priority_make="X"), [("priority", 6), ("sampled", 2)]
    )
    assert_same_rows(
        count_by_tier(priority_make="X", lookback_years=5),
        [("priority", 5), ("sampled", 2)],
    )
    assert_same_rows(count_by_tier(priority_make=None), [("sampled", 2)])


def test_variant_gets_highest_priority_tier_across_its_rows(store_with):
    def make_variant(vehicle_id, year, age_days, fetched=True):
        state = {
            "last_updated": ago(days=age_days),
            "fetched_ratings": fetched,
            "rated": False,
        }
        return {"vehicle_id": vehicle_id, "model_year": year, **state}

    rows = [
        make_variant(1, 2023, 99),
        make_variant(2, 2024, 1),
        make_variant(3, 2025, 1),
        make_variant(4, 2024, 99),
    ]
    rows += [
        make_variant(4, None, 1, fetched=False),
        make_variant(5, 2024, 99),
        make_variant(6, 2024, 99),
    ]
    due_df = due.due_ratings(
        store_with(rating_tracker=rows), replace(RUN, recheck_cap=1)
    )
    assert_same_rows(due_df, [(3, "future"), (4, "new"), (5, "recheck")])


@pytest.mark.parametrize(
    ("acknowledge_failures", "failed"), [(True, (NOW, 0)), (False, (ago(days=9), 5))]
)
def test_failed_requests_are_acknowledged_only_when_configured(
    store_with, acknowledge_failures, failed
):
    def make_response(model, records=(), **overrides):
        return response(
            "recalls",
            "records",
            list(records),
            **VEHICLE_A | {"model": model},
            **overrides
        )

    responses = [
        make_response("two", [{}, {}]),
        make_response("two", [{}], fetched_at=ago(hours=1)),
        make_response("none"),
    ]
    responses += [
        make_response("no match", http_status=400),
        make_response("refused", [{}]),
        make_response("refused", http_status=500),
    ]
    models = ("two", "none", "no match", "refused", "not asked")
    tracker_rows = [
        tracker_row("recalls", ago(days=9), model=model, record_count=5)
        for model in models
    ]
    store = store_with(
        model_tracker=tracker_rows,
        make_tracker=tracker_rows[:1],
        api_responses=responses,
    )
    run_config = replace(RUN, acknowledge_failures=acknowledge_failures)

    model_tracker_df = acknowledge_responses(
        store, MODELS, store.read(API_RESPONSES), run_config
    ).select("model", "last_updated", "record_count")
    expected_states = [(NOW, 2), (NOW, 0), (NOW, 0), failed, (ago(days=9), 5)]
    assert_same_rows(
        model_tracker_df,
        [(model, *state) for model, state in zip(models, expected_states)],
    )
    make_tracker_df = acknowledge_responses(
        store, MAKES, store.read(API_RESPONSES), run_config
    )
    assert_same_rows(make_tracker_df.select("record_count"), [(5,)])
