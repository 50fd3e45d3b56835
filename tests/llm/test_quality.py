"""Tests for exact quality counts, quantile sketch merging and per-group thresholds."""

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from roadledger.llm import queries
from roadledger.llm.quality import COUNT_COLUMNS, drop_low_quality, evaluate_quality
from roadledger.llm.quality.sketches import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, read_input_rows, edge_case_rows, random_text

BASE_COLUMNS = ["doc_id", *COUNT_COLUMNS[:5], "base_failed"]


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = (text or "").split("\n")
    trigram_starts = defaultdict(list)
    for start in range(len(words) - 2):
        trigram_starts[tuple(words[start : start + 3])].append(start)
    repeated = {
        start + i
        for starts in trigram_starts.values()
        if len(starts) > 1
        for start in starts
        for i in range(3)
    }
    duplicates = sum(
        bool(word_pattern.search(line)) and line in lines[:i]
        for i, line in enumerate(lines)
    )
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        duplicates,
        len(repeated),
    )
    return doc_id, *counts, len(words) < 50 or 2 * len(repeated) > len(words)


def test_quality_results_match_reference_on_sample_data(spark, sample_dir):
    quality_df = queries.quality_results(spark, sample_dir)
    expected = [
        reference_counts(*row)
        for row in read_input_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(quality_df.select(*BASE_COLUMNS), expected)
    labelled_pdf = quality_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()
    assert not labelled_pdf.kept[labelled_pdf.base_failed].any()
    assert (labelled_pdf.kept == (labelled_pdf.quality == 1))[
        ~labelled_pdf.base_failed
    ].mean() >= 0.98


def test_evaluate_quality_handles_edge_cases(spark):
    quality_df = evaluate_quality(documents(spark, edge_case_rows()))
    expected = [reference_counts(*row) for row in edge_case_rows()]
    assert_same_rows(
        quality_df.select(*BASE_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_thresholds_are_per_source_with_fallback_for_small_sources(spark):
    def text_with_symbols(seed: int) -> str:
        return random_text(seed).replace("e", "#")

    rows = [(doc_id, random_text(doc_id), "en", "news") for doc_id in range(300)]
    rows += [
        (doc_id, text_with_symbols(doc_id), "en", None) for doc_id in range(300, 360)
    ]
    rows += [
        (-1, text_with_symbols(-1), "en", "news"),
        (-2, text_with_symbols(-2), "en", "tiny"),
        (-3, random_text(-3), "xx", "tiny"),
    ]
    failed_df = evaluate_quality(documents(spark, rows)).where("NOT kept")
    assert_same_rows(
        failed_df.select("doc_id", "broken_rules"),
        [(-1, ["symbols"]), (-2, ["symbols"])],
    )


def test_drop_low_quality_returns_passing_rows_unchanged(spark):
    spam = random_text(-1).replace("e", "#")
    passing_rows = [
        (doc_id, random_text(doc_id), "en", None) for doc_id in range(100, 160)
    ]
    passing_rows += [
        (None, random_text(1), None, None),
        (7, random_text(2), "en", None),
        (7, random_text(2), "en", None),
    ]
    failing_rows = [
        (7, spam, "en", None),
        (None, None, None, None),
        (8, "", "en", "news"),
    ]
    assert_same_rows(
        drop_low_quality(documents(spark, passing_rows + failing_rows)),
        documents(spark, passing_rows),
    )
    assert drop_low_quality(documents(spark, [])).isEmpty()


def test_duplicates_from_one_source_do_not_skew_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    quality_df = evaluate_quality(
        documents(
            spark, [(doc_id, random_text(0), "en", "news") for doc_id in range(800)]
        )
    )
    partition_sizes = [
        count
        for _, count in quality_df.where("kept")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 800 and max(partition_sizes) < 400


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    values_df = spark.range(5000).select(
        (col("id") % 7).alias("part"), lit(0).alias("key"), F.pow("id", 2).alias("x")
    )
    merged_df = merge_sketches(build_sketches(values_df, ["key", "part"], "x"), ["key"])
    assert_same_rows(merged_df, build_sketches(values_df, ["key"], "x"))
    _, count, *estimates = estimate_quantiles(
        merged_df, ["key"], {"low": 0.1, "high": 0.99}
    ).first()
    exact = np.quantile(np.arange(5000) ** 2, [0.1, 0.99], method="inverted_cdf")
    assert count == 5000 and estimates == pytest.approx(exact, rel=RELATIVE_ERROR)
