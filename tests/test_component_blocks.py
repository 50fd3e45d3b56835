"""Tests for block-wise scoring of complaint summaries with the component model. The summaries are synthetic."""

import random
from datetime import date

import pytest

from roadledger.learning import accounts
from roadledger.schemas import COMPONENT_MODEL
from roadledger.scratch import materialize
from tests.builders import complaint

CUT_OFF = date(2023, 7, 1)
EARLY = {"date_complaint_filed": "06/30/2023"}


@pytest.mark.parametrize("words_per_block", [3, 10_000])
def test_predictions_match_stored_model_for_any_block_size(
    store_with, monkeypatch, words_per_block
):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("abcdefghé", k=rng.randrange(6))) for _ in range(120)
    ] + ["unheard of"]
    labels = ["ENGINE"] * 40 + ["HORN", "BRAKES", "AXLE"] * 10
    train_rows = [
        complaint(n, summary=texts[n], components=label, **EARLY)
        for n, label in enumerate(labels)
    ]
    store = store_with(
        complaints=train_rows
        + [complaint(n, summary=texts[n]) for n in range(len(train_rows), len(texts))]
    )
    monkeypatch.setattr(accounts, "WORDS_PER_BLOCK", words_per_block)
    predictions = (
        accounts.learn_complaint_component(store, CUT_OFF)
        .orderBy("odi_number")
        .collect()
    )
    model = store.read(COMPONENT_MODEL).collect()

    def predict_component(text: str) -> str:
        words = text.split()
        known_terms = {*words, *map(" ".join, zip(words, words[1:]))} & {
            row.term for row in model
        }
        scores = {row.component: -len(known_terms) * row.cost for row in model}
        for row in model:
            scores[row.component] += row.votes * (row.term in known_terms)
        return max(sorted(scores), key=scores.get) if known_terms else "ENGINE"

    assert [row.predicted_component for row in predictions] == list(
        map(predict_component, texts)
    )


def test_does_not_materialize_one_row_per_complaint_term(store_with, monkeypatch):
    text = "The brake pedal sank to the floor on a wet road"
    store = store_with(
        complaints=[
            complaint(n, summary=text, components="BRAKES", **EARLY) for n in range(200)
        ]
    )
    row_counts = []

    def spy_materialize(df, purpose):
        materialized_df = materialize(df, purpose)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(accounts, "materialize", spy_materialize)
    assert (
        accounts.learn_complaint_component(store, CUT_OFF)
        .filter("predicted_component = 'BRAKES'")
        .count()
        == 200
    )
    assert max(row_counts) == 200
