"""Tests for reports, using small synthetic inputs and hand-calculated expected results."""

from datetime import date
from itertools import count

from roadledger.reports.complaints import (
    complaint_spikes,
    priority_make_trend,
    top_components,
)
from roadledger.reports.defects import investigation_outcomes
from roadledger.reports.parents import parent_scorecard
from roadledger.reports.vehicles import harm_by_rating
from tests.builders import VEHICLE_A, VEHICLE_B, ago, complaint, rating
from tests.comparison import assert_same_rows

_odi_numbers = count(1)


def make_complaints(num_rows: int, **overrides) -> list[dict]:
    return [complaint(next(_odi_numbers), **overrides) for _ in range(num_rows)]


def test_spike_requires_five_complaints_and_three_times_twelve_month_mean(store_with):
    counts_by_day = {
        "01/15/2022": 24,
        "06/01/2022": 4,
        "01/31/2023": 6,
        "02/01/2023": 5,
        "02/30/2023": 9,
    }
    rows = [
        row
        for day, num_rows in counts_by_day.items()
        for row in make_complaints(num_rows, date_complaint_filed=day)
    ]
    expected = [
        ("ACME", "A", date(2022, 1, 1), 24, 0),
        ("ACME", "A", date(2023, 2, 1), 5, 10),
    ]
    assert_same_rows(complaint_spikes(store_with(complaints=rows * 2)), expected)


def test_priority_make_share_uses_trailing_twelve_calendar_months(store_with):
    rows = make_complaints(
        1, components="BRAKES, BRAKES", date_complaint_filed="01/10/2022"
    )
    rows += make_complaints(
        3, components="BRAKES", date_complaint_filed="12/10/2022", make="OTHER"
    )
    rows += make_complaints(
        1, components="BRAKES,SEATS,", date_complaint_filed="01/10/2023", make="acme"
    )
    expected = [
        ("BRAKES", date(2022, 1, 1), 1, 0, 1.0, 1),
        ("BRAKES", date(2022, 12, 1), 0, 3, 0.25, 1),
        ("BRAKES", date(2023, 1, 1), 0, 1, 0.0, 1),
        ("SEATS", date(2023, 1, 1), 0, 1, 0.0, 0),
    ]
    assert_same_rows(priority_make_trend(store_with(complaints=rows), "ACME"), expected)


def test_top_components_break_ties_by_name_and_compute_share_of_all_complaints(
    store_with,
):
    rows = [
        *make_complaints(2, components="UNKNOWN, D ,D"),
        *make_complaints(1, components="C,B"),
        *make_complaints(1),
    ]
    expected = [
        ("ACME", "A", 1, "D", 2, 0.5),
        ("ACME", "A", 2, "UNKNOWN", 2, 0.5),
        ("ACME", "A", 3, "B", 1, 0.25),
    ]
    assert_same_rows(top_components(store_with(complaints=rows)), expected)


def test_scorecard_counts_distinct_records_and_ranks_ties_equally(store_with):
    sales = [
        ("One", "ACME,ACME,", 100),
        ("One", "ACME", 200),
        ("Two", "BOLT", 100),
        ("Three", " ACME", 5),
        ("Nil", "X", 0),
    ]
    store = store_with(
        car_sales=[
            dict(umbrella=parent, automaker=makes, sold_autos=units, sales_year=2024)
            for parent, makes, units in sales
        ],
        complaints=[
            *make_complaints(2),
            *make_complaints(1, make="BOLT"),
            *make_complaints(1, model_year="2023"),
        ],
        recalls=[
            vehicle | {"campaign_number": campaign}
            for vehicle in (VEHICLE_A, VEHICLE_B)
            for campaign in ("V1", None)
        ],
        investigations=[
            VEHICLE_A | {"make": "BOLT", "action_number": action_number}
            for action_number in ("PE1", "PE2")
        ],
    )
    expected = [
        ("One", 2024, 200, 2, 1, 0, 1000.0, 1),
        ("Two", 2024, 100, 1, 0, 2, 1000.0, 1),
    ]
    assert_same_rows(
        parent_scorecard(store), [*expected, ("Three", 2024, 5, 0, 0, 0, 0.0, 3)]
    )


def test_harm_by_rating_uses_minimum_of_latest_ratings_per_vehicle(store_with):
    common_fields = {
        "model_year": 2024,
        "make": "ACME",
        "model": "A",
        "forward_collision_warning": "Standard",
    }
    ratings = [
        rating(1, **common_fields, overall_rating="1", rating_updated_on=ago(days=99)),
        rating(1, **common_fields, overall_rating="5"),
        rating(2, **common_fields, overall_rating="4"),
        rating(3, model_year=2024, make="ACME", model="B", overall_rating="Not Rated"),
    ]
    rows = [
        *make_complaints(1, crash=True, number_of_injuries=3),
        *make_complaints(1, crash=True),
        *make_complaints(1, number_of_injuries=9),
    ]
    rows += [*make_complaints(1, model="B"), *make_complaints(2, model="C")]
    expected = [
        (4, True, 3, 2, 3, 1.5),
        (None, False, 1, 0, 0, None),
        (None, None, 2, 0, 0, None),
    ]
    assert_same_rows(
        harm_by_rating(store_with(complaints=rows, ratings=ratings)), expected
    )


def test_investigation_outcomes_aggregate_across_rows_and_campaigns(store_with):
    investigations = [
        ("PE1", "20230110", "20230120", "V1"),
        ("PE1", "20230101", None, "V2"),
        ("PE1", "20220230", None, "V9"),
    ]
    investigations += [
        ("PE1", None, None, ""),
        ("PE2", "20240130", None, None),
        (None, "20240101", None, "V1"),
    ]
    recalls = [
        ("V1", VEHICLE_A, "01/03/2023"),
        ("V2", VEHICLE_A, "02/01/2023"),
        ("V2", {}, None),
        ("V3", VEHICLE_B, None),
    ]
    store = store_with(
        investigations=[
            dict(zip(["action_number", "odate", "cdate", "campno"], row))
            for row in investigations
        ],
        recalls=[
            vehicle | {"campaign_number": campaign, "report_received_date": day}
            for campaign, vehicle, day in recalls
        ],
    )
    expected = [
        ("PE1", date(2023, 1, 1), date(2023, 1, 20), 19, 3, 2, 2, date(2023, 1, 2)),
        ("PE2", date(2024, 1, 30), None, 1, 0, 0, 0, None),
    ]
    assert_same_rows(investigation_outcomes(store, date(2024, 1, 31)), expected)
