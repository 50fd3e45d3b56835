"""Tests for language identification from text alone and for error-correcting output code decoding."""

import random

import numpy as np
import pytest

from roadledger.llm import queries
from roadledger.llm.language_id import (
    decode_bits,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows


def synthetic_text(language: int, seed: int, words: int = 80) -> str:
    """Generate text in a synthetic language. Each language has its own syllables over a shared alphabet."""
    language_rng = random.Random(language)
    text_rng = random.Random(seed)
    syllables = ["".join(language_rng.choices("aeioklmnst", k=3)) for _ in range(12)]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 3)))
        for _ in range(words)
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    ground_truth_df = queries.read_table(spark, sample_dir, "documents")
    predictions_pdf = (
        queries.predicted_languages(spark, sample_dir)
        .join(ground_truth_df, "doc_id", "full")
        .toPandas()
    )
    assert predictions_pdf.score.between(0, 1).all()
    assert (predictions_pdf.lang_pred == predictions_pdf.lang)[
        predictions_pdf.held_out
    ].mean() >= 0.98


def test_identifies_many_languages_and_flags_mixed_text_as_ambiguous(spark):
    train_rows = [
        (None, synthetic_text(language, seed), f"l{language}")
        for language in range(20)
        for seed in range(20)
    ]
    model = fit_language_model(
        documents(
            spark, [*train_rows, (1, synthetic_text(0, 99), None), (2, None, "l0")]
        )
    )
    eval_rows = [
        (language, synthetic_text(language, 1000, words=12)) for language in range(20)
    ]
    eval_rows += [
        (-1, " ".join(synthetic_text(language, 1000) for language in range(20))),
        (-2, "漢字だけの文"),
    ]
    predictions = identify_languages(documents(spark, eval_rows), model).collect()
    assert {row.doc_id: row.lang_pred for row in predictions if not row.ambiguous} == {
        i: f"l{i}" for i in range(20)
    }


@pytest.mark.parametrize(
    ("taught", "answer"), [([], ("und", 0.0)), ([(1, "words", "en")], ("en", 1.0))]
)
def test_handles_edge_case_rows_with_zero_or_one_trained_language(
    spark, taught, answer
):
    model = fit_language_model(documents(spark, taught))
    predictions_df = identify_languages(documents(spark, edge_case_rows()), model).drop(
        "ambiguous"
    )
    non_alpha_texts = (None, "", " \t\n\r\x0b\x0c", "12 34 !?")
    assert_same_rows(
        predictions_df,
        [
            (doc_id, *(("und", 0.0) if text in non_alpha_texts else answer))
            for doc_id, text in edge_case_rows()
        ],
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("languages", "wrong_bits"), [(2, 0), (4, 1), (5, 3), (7, 1), (20, 7), (300, 7)]
)
def test_decoding_corrects_bit_errors(languages, wrong_bits):
    codewords = build_codewords(languages)
    margins = (
        3.0 * codewords * np.where(np.arange(codewords.shape[1]) < wrong_bits, -1, 1)
    )
    assert decode_bits(margins, codewords, np.ones(codewords.shape)).argmax(
        axis=1
    ).tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits_per_language():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -2.0]])
    assert decode_bits(margins, codewords, np.ones((2, 2))).tolist() == [[0.5, 0.5]]
    assert (
        decode_bits(margins, codewords, np.array([[1.0, 0.5], [1.0, 1.0]]))[0, 0] > 0.6
    )
