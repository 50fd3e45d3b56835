"""Toxicity scoring based on a text's likelihood ratio under toxic and non-toxic language models.

Spark counts n-grams across all labelled documents and selects those that discriminate between the classes. The fitted
models are shipped in the task closure, so scoring is a single pass over the corpus with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    bit_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    posexplode_outer,
    shiftrightunsigned,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from roadledger.functions.json_values import bind
from roadledger.llm.batches import map_columns, map_texts, slice_batches
from roadledger.llm.calibration import Calibration, fit_calibration
from roadledger.llm.letters import splitmix64
from roadledger.llm.toxicity.kneser_ney import (
    UNSEEN_TOKEN_PROBABILITY,
    ClassModels,
    NgramCounts,
    is_marker,
    ngram_hashes,
)
from roadledger.operators.aggregates import count_by_key
from roadledger.operators.dedup import distinct_on
from roadledger.operators.joins import null_safe_join, null_safe_semi_join
from roadledger.scratch import materialize, short_lived_shuffles

THRESHOLD = 0.3
NUM_FOLDS = 4

# N-grams below this count back off entirely to the next lower level. Unigrams are counted across both classes,
# higher-order n-grams in the toxic class only.
MIN_OCCURRENCES = 3

# Log-likelihood margins above roughly this many nats per token are scaled logarithmically.
_TYPICAL_MARGIN = 0.03

# Non-toxic pseudo-count for calibration, so that one or two toxic labels cannot cause a whole corpus to be flagged.
_NON_TOXIC_PRIOR_WEIGHT = 20.0

# Calibration groups texts by their evidence score, rounded to this many decimals.
_EVIDENCE_DECIMALS = 4

# Size of the candidate n-gram Bloom filter, in 64-bit words. False positives cost time but do not affect the counts.
_BLOOM_FILTER_WORDS = 2**19

# Hashing and sorting n-grams takes about 100 bytes of working memory per byte of text.
_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class ToxicityModel:
    classes: ClassModels
    calibration: Calibration


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, order: int = 2
) -> ToxicityModel:
    """Fit a model on the documents listed in `labels` (`doc_id`, `toxic` 0 or 1). Null labels are ignored.

    Duplicate texts and sentences are counted once. Probabilities are calibrated by cross-validation over all
    labelled texts. With too few labels, or none, the model classifies every text as non-toxic.
    """
    doc_labels = (
        labels.select("doc_id", col("toxic").cast("boolean").cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    text = coalesce("text", lit(""))
    texts = documents.select(
        "doc_id", xxhash64(text).alias("digest"), make_valid_utf8(text).alias("text")
    )
    with short_lived_shuffles(documents.sparkSession):
        sentence_positions = materialize(
            _deduplicate_sentences(texts, doc_labels), "sentence-owners"
        )
        bloom_filter = _sieve(
            _build_deduplicated_texts(
                texts, sentence_positions.filter(col("label") == 1)
            ),
            order,
        )
        all_counts = materialize(
            _count_ngrams(
                _build_deduplicated_texts(texts, sentence_positions),
                order,
                bloom_filter,
            ),
            "ngram-counts",
        )
    counts = _prune_ngram_counts(all_counts, order).toArrow()

    def fit_excluding_fold(fold: int | None) -> ClassModels:
        return ClassModels(
            [
                _get_counts_for_length(counts, length, fold)
                for length in range(order + 1)
            ]
        )

    calibration = _calibrate(
        texts, doc_labels, [fit_excluding_fold(fold) for fold in range(NUM_FOLDS)]
    )
    return ToxicityModel(fit_excluding_fold(None), calibration)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `score` (0 to 1), `predicted` (1 if score >= `threshold`) and both per-token log-likelihoods.

    The score depends only on the text. Texts that are null, empty or contain no letters score 0.
    """

    def score_batch(texts: pa.Array) -> tuple:
        non_toxic_ll, toxic_ll = model.classes.mean_log_likelihoods(texts.to_pylist())
        scores = np.where(
            non_toxic_ll < 0,
            model.calibration(_compute_evidence(model.classes, non_toxic_ll, toxic_ll)),
            0.0,
        )
        return scores, (scores >= threshold).astype(np.int32), toxic_ll, non_toxic_ll

    score_schema = "score double, predicted int, toxic_log_likelihood double, ordinary_log_likelihood double"
    return map_texts(documents, score_batch, score_schema, keep, _SLICE_BYTES)


def _compute_evidence(
    models: ClassModels, non_toxic_ll: np.ndarray, toxic_ll: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood ratio relative to a neutral text, so that scores are comparable across folds.

    Large margins, typical of very short texts, are damped so that they do not skew the calibration.
    """
    margin = np.where(
        non_toxic_ll < 0,
        np.round(toxic_ll - non_toxic_ll - models.neutral_lead, 9),
        0.0,
    )
    return np.arcsinh(margin / _TYPICAL_MARGIN)


def _split_sentences() -> Column:
    return split("text", r"[.!?\n]+")


def _assign_fold() -> Column:
    return pmod("digest", lit(NUM_FOLDS))


def _deduplicate_sentences(texts: DataFrame, doc_labels: DataFrame) -> DataFrame:
    """Deduplicate sentences within each class, so that near-duplicate texts do not inflate n-gram counts.

    Returns the positions (`places`) of the sentences retained in each text. Sentences are shuffled only as hashes.
    """
    hashed = texts.select(
        "doc_id",
        "digest",
        transform(_split_sentences(), lambda sentence: xxhash64(sentence)).alias(
            "hashes"
        ),
    )
    sentences = hashed.join(doc_labels, "doc_id").select(
        "label",
        "digest",
        "doc_id",
        posexplode_outer("hashes").alias("place", "sentence"),
    )
    deduplicated = distinct_on(sentences, ["sentence", "label"], [asc("digest")])
    return deduplicated.groupBy("doc_id", "digest", "label").agg(
        sort_array(collect_list("place")).alias("places")
    )


def _build_deduplicated_texts(
    texts: DataFrame, sentence_positions: DataFrame
) -> DataFrame:
    """Rebuild each `text` from its retained sentences, with a `part` index that encodes its fold and class."""
    joined = texts.join(
        sentence_positions.hint("merge"), ["doc_id", "digest"]
    ).dropDuplicates(["doc_id", "digest", "label"])
    retained = bind(
        _split_sentences(),
        lambda sentences: transform("places", lambda position: sentences[position]),
    )
    deduplicated = joined.select(
        array_join(sort_array(retained), " ").alias("text"),
        (_assign_fold() * 2 + joined.label).alias("part"),
    )
    # Every task emits partial counts for all common n-grams, so coalesce to one task per core instead of one per file.
    return deduplicated.coalesce(texts.sparkSession.sparkContext.defaultParallelism)


def _sieve(toxic_texts: DataFrame, order: int) -> np.ndarray:
    """Build a single-hash Bloom filter of the higher-order n-grams with at least `MIN_OCCURRENCES` toxic occurrences."""
    counts = (
        _extract_ngrams(toxic_texts, order)
        .filter(col("length") > 1)
        .groupBy("gram")
        .agg(F.sum("uses").alias("uses"))
    )
    word_index = shiftrightunsigned("gram", 6) % _BLOOM_FILTER_WORDS
    bits = bit_or(expr("shiftleft(1L, int(gram & 63))")).alias("bits")
    words = (
        counts.filter(col("uses") >= MIN_OCCURRENCES)
        .groupBy(word_index.cast("int").alias("word"))
        .agg(bits)
        .toArrow()
    )
    bloom_filter = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bloom_filter[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _might_contain(bloom_filter: np.ndarray, grams: np.ndarray) -> np.ndarray:
    return (bloom_filter[(grams >> 6) % len(bloom_filter)] >> (grams & 63) & 1).astype(
        bool
    )


def _count_ngrams(texts: DataFrame, order: int, bloom_filter: np.ndarray) -> DataFrame:
    """Count each n-gram's occurrences (`uses`) and document frequency (`documents`), as arrays by fold and class."""
    part_conditions = [col("part") == part for part in range(2 * NUM_FOLDS)]
    grouped = _extract_ngrams(texts, order, bloom_filter).groupBy(
        "length", "gram", "context", "suffix"
    )
    include_in_total = (col("length") <= 1) | (col("part") % 2 == 1)
    counts = grouped.agg(
        F.sum(when(include_in_total, col("uses"))).alias("total"),
        array(
            *(
                F.sum(when(condition, col("uses")).otherwise(0))
                for condition in part_conditions
            )
        )
        .cast("array<long>")
        .alias("uses"),
        array(*map(count_if, part_conditions)).cast("array<long>").alias("documents"),
    )
    return counts.filter(col("total") >= MIN_OCCURRENCES)


def _extract_ngrams(
    texts: DataFrame, order: int, bloom_filter: np.ndarray | None = None
) -> DataFrame:
    schema = "length long, gram long, context long, suffix long, part long, uses long"
    return texts.mapInArrow(
        partial(_count_ngrams_per_text, order, bloom_filter), schema
    )


def _count_ngrams_per_text(
    order: int, bloom_filter: np.ndarray | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count n-grams per text. Repeats that follow the same token are counted once, to down-weight repetitive text."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        text_indices, (*hashes, (windows, _)) = ngram_hashes(
            batch["text"].to_pylist(), order + 1
        )
        token_positions = np.arange(1, len(text_indices) + 1) - np.searchsorted(
            text_indices, text_indices
        )
        text_hashes = splitmix64(text_indices.astype(np.uint64))
        _, unique_window_ends = np.unique(
            splitmix64(windows) + text_hashes, return_index=True
        )
        for length, (grams, contexts) in enumerate(hashes):
            ends = unique_window_ends[token_positions[unique_window_ends] >= length]
            if length > 1 and bloom_filter is not None:
                ends = ends[_might_contain(bloom_filter, grams[ends])]
            _, first_indices, counts = np.unique(
                (splitmix64(grams) + text_hashes)[ends],
                return_index=True,
                return_counts=True,
            )
            first_indices = ends[first_indices]
            columns = {
                "gram": grams,
                "context": contexts,
                "suffix": hashes[max(length - 1, 0)][0],
            }
            yield pa.record_batch(
                {"length": np.full(len(first_indices), length)}
                | {
                    name: values[first_indices].view(np.int64)
                    for name, values in columns.items()
                }
                | {
                    "part": batch["part"].take(text_indices[first_indices]),
                    "uses": counts,
                }
            )


def _prune_ngram_counts(counts: DataFrame, order: int) -> DataFrame:
    """Keep only the counts of toxicity markers, the lower-order n-grams they contain, and the shared vocabulary.

    Other higher-order n-grams back off entirely. Other tokens cancel out in the likelihood ratio, so those rarer than
    the unseen-token probability floor can fall back to that floor without affecting scores.
    """
    join_keys = ["length", "gram"]
    contexts = counts.select(col("length") + 1, "gram", "uses").toDF(
        "length", "context", "chances"
    )
    with_contexts = null_safe_join(counts, contexts, ["length", "context"])
    flagged = map_columns(
        with_contexts,
        ["uses", "documents", "chances"],
        _marks,
        "marks boolean",
        [*join_keys, "context", "suffix"],
    )
    required = level = materialize(flagged.filter("marks").drop("marks"), "markers")
    for _ in range(order - 1):
        lower_order = level.select(
            col("length") - 1, explode(array("context", "suffix"))
        ).toDF(*join_keys)
        level = null_safe_semi_join(
            counts.select(*required.columns), lower_order, join_keys
        )
        required = required.union(level)
    total_tokens = counts.filter(col("length") == 0).agg(F.sum("total")).first()[0] or 0
    vocabulary = counts.filter(
        (col("length") <= 1) & (col("total") >= total_tokens * UNSEEN_TOKEN_PROBABILITY)
    )
    return null_safe_semi_join(
        counts,
        required.select(*join_keys).union(vocabulary.select(*join_keys)),
        join_keys,
    ).drop("total")


def _marks(*count_arrays: pa.ListArray) -> tuple[np.ndarray]:
    """Flag n-grams that are toxicity markers on the full dataset or with any single fold held out."""
    marker_flags = [
        is_marker(*(_sum_excluding_fold(fold, counts) for counts in count_arrays))
        for fold in (None, *range(NUM_FOLDS))
    ]
    return (np.any(marker_flags, axis=0),)


def _sum_excluding_fold(held_out_fold: int | None, counts: pa.ListArray) -> np.ndarray:
    """Sum each row's counts per class over all folds except `held_out_fold`."""
    training_folds = [fold for fold in range(NUM_FOLDS) if fold != held_out_fold]
    return (
        counts.flatten()
        .to_numpy()
        .reshape(-1, NUM_FOLDS, 2)[:, training_folds]
        .sum(axis=1)
    )


def _get_counts_for_length(
    counts: pa.Table, length: int, held_out_fold: int | None
) -> NgramCounts:
    table = counts.filter(counts["length"].to_numpy() == length)
    table = table.take(np.argsort(table["gram"].to_numpy().view(np.uint64)))
    hashes = (
        table[name].to_numpy().view(np.uint64) for name in ("gram", "context", "suffix")
    )
    return NgramCounts(
        *hashes,
        *(
            _sum_excluding_fold(held_out_fold, table[name].combine_chunks())
            for name in ("uses", "documents")
        )
    )


def _calibrate(
    texts: DataFrame, doc_labels: DataFrame, models: Sequence[ClassModels]
) -> Calibration:
    """Fit the calibration on the out-of-fold scores of all distinct labelled texts."""
    score_batch = partial(_score_out_of_fold, models)
    with_folds = texts.withColumn("fold", _assign_fold())
    scored = map_columns(
        with_folds,
        ["text", "fold"],
        score_batch,
        "ratio double",
        ["doc_id", "digest"],
        _SLICE_BYTES,
    )
    labelled = scored.join(doc_labels, "doc_id").withColumn(
        "ratio", F.round("ratio", _EVIDENCE_DECIMALS)
    )
    histogram = count_by_key(
        labelled.drop("doc_id").distinct(), ["ratio", "label"], "texts"
    ).toArrow()
    ratios, labels, counts = histogram.sort_by(
        [("ratio", "ascending"), ("label", "ascending")]
    ).columns
    weights = np.append(counts, _NON_TOXIC_PRIOR_WEIGHT)
    return fit_calibration(
        np.append(ratios, 0.0), np.append(labels, 0) == 1, weights, np.append(counts, 1)
    )


def _score_out_of_fold(
    models: Sequence[ClassModels], texts: pa.Array, folds: pa.Array
) -> tuple[np.ndarray]:
    ratios = np.zeros(len(texts))
    for fold, model in enumerate(models):
        in_fold = folds.to_numpy() == fold
        ratios[in_fold] = _compute_evidence(
            model, *model.mean_log_likelihoods(texts.filter(in_fold).to_pylist())
        )
    return (ratios,)
