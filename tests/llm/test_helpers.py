"""Tests for batch slicing, salted joins, training data sampling and score calibration."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, least, length, lit, spark_partition_id

from roadledger.llm.batches import map_texts, slice_batches
from roadledger.llm.calibration import fit_calibration, sigmoid
from roadledger.llm.sampling import ROW_OVERHEAD_CHARS, sample_training_texts
from roadledger.operators.hot_keys import salted_lookup
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents


def test_slice_batches_limits_size_and_preserves_rows_in_order():
    texts = ["x" * 5000, *map(str, range(1000)), None]
    batches = list(
        slice_batches(iter([pa.record_batch({"text": texts})]), max_bytes=200)
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(batch.nbytes <= 200 or batch.num_rows == 1 for batch in batches)


def test_map_texts_replaces_invalid_utf8(spark):
    # The input deliberately contains an invalid UTF-8 byte.
    df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert_same_rows(
        map_texts(df, lambda texts: (texts.to_pylist(),), "seen string", keep=[]),
        [("a�b",)],
    )


def test_salted_lookup_spreads_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(9000).withColumn("key", least(col("id"), lit(3)))
    lookup_df = spark.range(1, 4).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_pdf = (
        salted_lookup(skewed_df, lookup_df, ["key"], ["id"], "left")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert joined_pdf.value.fillna(0).value_counts().to_dict() == {
        0: 1,
        -1: 1,
        -2: 1,
        -3: 8997,
    }
    assert joined_pdf.task.value_counts().max() < 9000 / 2


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    common_rows = [(i, f"{i:0100}", "common") for i in range(2000)]
    other_rows = [(i, "copy", "rare") for i in range(2000, 3000)] + [
        (-1, None, "rare"),
        (-2, "unlabelled"),
    ]
    docs_df = documents(spark, common_rows + other_rows)
    labels_df = docs_df.select("doc_id", col("lang").alias("label"))
    sample_df = sample_training_texts(
        docs_df, labels_df, max_chars=2 * 50 * (100 + ROW_OVERHEAD_CHARS)
    )
    assert_same_rows(
        sample_df.groupBy("label", "weight").count(),
        [("common", 40.0, 50), ("rare", 1.0, 2)],
    )
    assert_same_rows(
        sample_df,
        sample_training_texts(
            docs_df.repartition(5),
            labels_df,
            max_chars=2 * 50 * (100 + ROW_OVERHEAD_CHARS),
        ),
    )


def test_samples_oversized_text_only_when_label_has_no_shorter_text(spark):
    oversized_rows = [(i, f"{i:05000}", ("mixed", "long")[i % 2]) for i in range(200)]
    short_rows = [(i, f"{i:010}", "mixed") for i in range(200, 205)]
    sample_df = sample_training_texts(
        documents(spark, oversized_rows + short_rows), col("lang"), max_chars=4000
    )
    assert_same_rows(
        sample_df.groupBy("label", length("text")).count(),
        [("mixed", 10, 5), ("long", 5000, 1)],
    )


def test_calibration_recovers_true_parameters_and_handles_single_class():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000) / 100
    calibration = fit_calibration(
        scores, rng.random(len(scores)) < sigmoid(300 * scores - 1)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (300, -1), rel=0.1
    )
    assert fit_calibration(scores, scores < 9)(scores).min() > 0.99
    assert fit_calibration(scores[:0], scores[:0] < 9)(scores).max() < 0.01
