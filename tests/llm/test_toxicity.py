"""The toxicity classifier trains only on labelled texts, and its n-gram models are valid probability distributions."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import rpad, when

from roadledger.llm import queries, toxicity
from roadledger.llm.toxicity import fit_toxicity, score_toxicity
from roadledger.llm.toxicity.kneser_ney import (
    DISCOUNT,
    ClassModels,
    NgramCounts,
    ngram_hashes,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, random_text


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_accuracy_on_held_out_documents(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir)
    scored_pdf = scored_df.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id", "left"
    ).toPandas()
    assert len(scored_pdf) == queries.read_table(spark, large_dir, "documents").count()
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.score >= 0.3)).all()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out & scored_pdf.toxic.notna()]
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() >= 0.9
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() <= 0.01


def test_learns_toxic_phrase_of_benign_words_and_scores_edge_cases(spark):
    toxic = [f"{random_text(n, 9)} get lost {random_text(-n, 9)}" for n in range(1, 81)]
    non_toxic = [
        f"get {random_text(n, 9)} lost {random_text(-n, 9)}" for n in range(81, 161)
    ]
    non_toxic += [random_text(n, 20) for n in range(161, 321)]
    toxic[0] += " one" * 3000
    labels = [(doc_id, int(doc_id < 80)) for doc_id in range(320)] + [
        (None, 1),
        (3, None),
        (0, 1),
        (999, 1),
    ]
    model = fit_toxicity(
        documents(spark, enumerate(toxic + non_toxic)), make_labels(spark, labels)
    )

    test_rows = [
        *edge_case_rows(),
        (90, f"{random_text(900, 18)} GET, LOST!"),
        (91, "Lost, get up"),
    ]
    scored = score_toxicity(documents(spark, test_rows), model).collect()
    assert_same_rows(
        [(row.doc_id, row.predicted) for row in scored],
        [(doc_id, int(doc_id == 90)) for doc_id, _ in test_rows],
    )
    assert [row.score for row in scored if row.doc_id in (0, 1, 2, 5)] == [0.0] * 4


def test_trains_on_all_labelled_texts_in_large_corpus(spark):
    # Each synthetic insult appears in only three texts. The texts are padded with digits to 36 million characters in total.
    insults = [f"zq{first}{second}" for first in "bcdfg" for second in "jklm"]
    toxic = [
        " ".join(f"{random_text(9 * n + k, 2)} {insults[n // 3]}" for k in range(4))
        for n in range(60)
    ]
    docs_df = documents(
        spark, enumerate(toxic + [random_text(-n) for n in range(1, 300)])
    )
    padded_df = docs_df.withColumn(
        "text",
        when(docs_df.doc_id < 60, rpad("text", 600_000, " 0")).otherwise(docs_df.text),
    )
    model = fit_toxicity(
        padded_df,
        make_labels(spark, [(doc_id, int(doc_id < 60)) for doc_id in range(359)]),
    )
    test_df = documents(
        spark,
        enumerate(f"{random_text(5000, 3)} {word}" for word in [*insults, "hello"]),
    )
    expected = [
        (doc_id, int(doc_id < len(insults))) for doc_id in range(len(insults) + 1)
    ]
    assert_same_rows(
        score_toxicity(test_df, model).select("doc_id", "predicted"), expected
    )


def test_scores_unchanged_by_saturated_prefilter_and_omitted_neutral_tokens(
    spark, monkeypatch
):
    docs_df = documents(
        spark,
        [
            (n, f"{random_text(n, 9)} {'get lost' if n < 40 else 'lost, get'}")
            for n in range(160)
        ],
    )
    labels_df = make_labels(
        spark, [(doc_id, int(doc_id < 45)) for doc_id in range(160)]
    )

    def fit_and_score() -> list[float]:
        return [
            row.score
            for row in sorted(
                score_toxicity(docs_df, fit_toxicity(docs_df, labels_df)).collect()
            )
        ]

    baseline = fit_and_score()
    assert min(baseline[:40]) > 0.5 > max(baseline[40:])
    monkeypatch.setattr(
        toxicity, "_sieve", lambda toxic, order: np.array([2**64 - 1], np.uint64)
    )
    monkeypatch.setattr(toxicity, "UNSEEN_TOKEN_PROBABILITY", 1.0)
    assert fit_and_score() == pytest.approx(baseline)


@pytest.mark.parametrize(("taught", "predicted"), [(0, 0), (1, 0), (40, 1)])
def test_prediction_is_constant_when_a_class_is_missing(spark, taught, predicted):
    docs_df = documents(spark, [(doc_id, random_text(doc_id)) for doc_id in range(50)])
    model = fit_toxicity(
        docs_df, make_labels(spark, [(doc_id, 1) for doc_id in range(taught)])
    )
    assert_same_rows(
        score_toxicity(docs_df, model).select("predicted"), [(predicted,)] * 50
    )
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


def make_counts(n: int, counts_by_ngram: dict[str, tuple[int, int]]) -> NgramCounts:
    hashes = [ngram_hashes([ngram or "any"], 2)[1] for ngram in counts_by_ngram]
    columns = [
        [by_order[n][0][-1], by_order[n][1][-1], by_order[max(n - 1, 0)][0][-1]]
        for by_order in hashes
    ]
    sort_indices = np.argsort(np.array(columns, np.uint64)[:, 0])
    counts = np.array(list(counts_by_ngram.values()))[sort_indices]
    return NgramCounts(*np.array(columns, np.uint64)[sort_indices].T, counts, counts)


def test_probabilities_follow_the_kneser_ney_formula():
    unigrams = make_counts(1, {"get": (400, 400), "lost": (300, 300), "up": (300, 300)})
    counts = [
        make_counts(0, {"": (1000, 1000)}),
        unigrams,
        make_counts(2, {"get lost": (0, 300)}),
    ]
    _, probabilities = ClassModels(counts).token_probabilities(
        ["get lost", "get get", "get up"]
    )

    # All 300 toxic occurrences of "lost" follow the same context, so they count once in the shared distribution.
    shared_prob = (300 + 1 - DISCOUNT) / (2000 - 299)
    discounted_prob = (300 - DISCOUNT) / 400
    assert probabilities[1] == pytest.approx(
        [shared_prob, discounted_prob + (1 - discounted_prob) * shared_prob]
    )
    assert probabilities[1::2].sum(axis=0) == pytest.approx([1, 1], abs=0.002)

    counts[2] = replace(counts[2], documents=np.array([[0, 1]]))
    _, (_, (non_toxic_prob, toxic_prob)) = ClassModels(counts).token_probabilities(
        ["get lost"]
    )
    assert non_toxic_prob == toxic_prob
