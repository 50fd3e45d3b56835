"""Tests that models are accurate on held-out rows and free of data leakage."""

from datetime import date
from itertools import product

import pandas as pd
import pytest

from roadledger.learning.accounts import learn_complaint_component, learn_crash_reports
from roadledger.learning.recall_risk import learn_recall_risk
from tests.builders import VEHICLE_A, complaint, collect_dicts
from tests.comparison import assert_same_rows

CUT_OFF = date(2023, 7, 1)
EARLY = {"date_complaint_filed": "06/30/2023"}
LATE = {"date_complaint_filed": "07/01/2023"}


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    is_positive = labels.astype(bool)
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


# The complaint narratives below are synthetic test data.


def test_future_records_do_not_leak_into_risk_scores(store_with):
    complaints = [
        complaint(n, model=str(n % 7 % 4), date_complaint_filed=f"01/01/{2020 + n % 3}")
        for n in range(40)
    ]
    recalls = [VEHICLE_A | {"model": "0", "report_received_date": "31/12/2022"}]
    future_recalls = [VEHICLE_A | {"model": "3", "report_received_date": "01/01/2023"}]
    baseline_store = store_with(complaints=complaints, recalls=recalls)
    future_store = store_with(
        complaints=[*complaints, complaint(99, model="3", **LATE)],
        recalls=recalls + future_recalls,
    )
    assert_same_rows(
        *(
            learn_recall_risk(store, 2023).drop("recalled_2023")
            for store in (baseline_store, future_store)
        )
    )


def test_models_handle_single_class_training_data(store_with):
    row = complaint(
        1,
        summary="It squeaks",
        crash=False,
        components="BRAKES",
        date_complaint_filed="01/01/2021",
    )
    store = store_with(complaints=[row])
    assert_same_rows(
        learn_crash_reports(store, CUT_OFF).select("crash_score"), [(0.0,)]
    )
    assert_same_rows(
        learn_complaint_component(store, CUT_OFF).select("predicted_component"),
        [("BRAKES",)],
    )
    assert_same_rows(learn_recall_risk(store, 2023).select("risk_score"), [(0.0,)])


def test_component_classifier_handles_hundreds_of_classes(store_with):
    components = [
        "".join(letters) for letters in product("abcdefghijklmnopqrst", repeat=2)
    ]
    examples = list(product([EARLY] * 14 + [LATE], components))
    rows = [
        complaint(
            odi_number,
            components=component.upper(),
            summary=f"The {component} failed on the road",
            **date_field,
        )
        for odi_number, (date_field, component) in enumerate(examples)
    ]
    held_out = collect_dicts(
        learn_complaint_component(store_with(complaints=rows), CUT_OFF).where(
            "held_out"
        )
    )
    assert len(held_out) == 400
    assert all(
        row["predicted_component"] == row["stated_component"] for row in held_out
    )


def test_predicts_rare_component_with_under_one_percent_share_of_each_term(store_with):
    filler_text = " ".join(map("".join, product("abcdefghij", repeat=3)))
    train_examples = (
        [("ENGINE", "It squeaks")] * 101
        + [("ENGINE", filler_text)] * 2000
        + [("HORN", "It squeaks")]
    )
    rows = [
        complaint(n, components=component, summary=text, **EARLY)
        for n, (component, text) in enumerate(train_examples)
    ]
    store = store_with(
        complaints=[*rows, complaint(9999, summary="It squeaks", **LATE)]
    )
    assert_same_rows(
        learn_complaint_component(store, CUT_OFF).where("held_out"),
        [(9999, True, None, "HORN")],
    )
