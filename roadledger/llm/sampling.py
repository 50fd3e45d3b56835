"""Deterministic, size-bounded sampling of training data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    length,
    lit,
    log2,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from roadledger.operators.aggregates import count_by_key
from roadledger.operators.joins import null_safe_join
from roadledger.scratch import materialize

# Fixed cost added to each text's length, so that a character budget also bounds the row count.
ROW_OVERHEAD_CHARS = 100

# A hash band spans at most 1/8 on a log2 scale, and at most this fraction of the hash space.
_MAX_BAND_WIDTH = 2**-7


def sample_training_texts(
    documents: DataFrame, labels: Column | DataFrame, max_chars: int
) -> DataFrame:
    """Sample distinct, untruncated texts by hash, stratified by label.

    Returns `label`, `text`, its `digest`, and a `weight` giving the number of texts that each sampled row represents.

    `labels` is a column of `documents` or a DataFrame of `doc_id` and `label`; unlabelled rows are excluded. Each
    label gets an equal share of `max_chars` and exceeds it by at most its last text. A text longer than that budget
    would displace the others, so it is sampled only if its label has no shorter text. Selection uses only digests and
    lengths, so only the sampled texts are shuffled.
    """
    text = coalesce("text", lit(""))
    digest = xxhash64(text).alias("digest")
    cost = (length(text) + ROW_OVERHEAD_CHARS).alias("cost")
    if isinstance(labels, Column):
        labelled = documents.select(labels.alias("label"), digest, cost)
    else:
        distinct_labels = labels.select("doc_id", "label").distinct()
        labelled = (
            documents.select("doc_id", digest, cost)
            .distinct()
            .join(distinct_labels, "doc_id")
            .drop("doc_id")
        )
    candidates = materialize(
        labelled.dropna(subset="label").distinct(), "sample-candidates"
    )
    population = count_by_key(candidates, ["label"], "population")
    sample = materialize(
        _sample_by_hash(candidates, max_chars / max(1, population.count())), "sample"
    )
    label_counts = population.join(count_by_key(sample, ["label"], "drawn"), "label")
    weighted_sample = sample.join(label_counts, "label").withColumn(
        "weight", col("population") / col("drawn")
    )
    # Safe to broadcast: the sample has at most max_chars / ROW_OVERHEAD_CHARS rows, plus one per label.
    sampled_texts = documents.select(digest, "text").join(
        broadcast(weighted_sample), "digest"
    )
    return sampled_texts.select(
        "label", make_valid_utf8(text).alias("text"), "digest", "weight"
    ).distinct()


def _sample_by_hash(candidates: DataFrame, label_budget: float) -> DataFrame:
    """Select each label's texts in hash order, oversized texts last, until `label_budget` is exhausted.

    Running totals over narrow hash bands give each band's starting cost, so no task sorts more than one band.
    """
    hash_key = shiftrightunsigned("digest", 1)
    is_oversized = col("cost") > label_budget
    band_index = floor(log2(hash_key + 1.0) * 8) + floor(
        hash_key / (2**63 * _MAX_BAND_WIDTH)
    )
    banded = candidates.withColumn(
        "band", struct(is_oversized.alias("oversized"), band_index.alias("stretch"))
    )
    band_costs = banded.groupBy("label", "band").agg(F.sum("cost").alias("cost"))
    band_offset = F.sum("cost").over(Window.partitionBy("label").orderBy("band")) - col(
        "cost"
    )
    eligible_bands = band_costs.select(
        "label", "band", band_offset.alias("spent")
    ).filter(col("spent") < label_budget)
    offset_in_band = F.sum("cost").over(
        Window.partitionBy("label", "band").orderBy(hash_key, "digest")
    ) - col("cost")
    with_offsets = null_safe_join(banded, eligible_bands, ["label", "band"]).withColumn(
        "spent", col("spent") + offset_in_band
    )
    within_budget = when(is_oversized, col("spent") == 0).otherwise(
        col("spent") < label_budget
    )
    return with_offsets.filter(within_budget).select("label", "digest")
