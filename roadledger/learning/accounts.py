"""Classify complaint narratives to recover information that the structured fields may be missing.

Both classifiers use naive Bayes, which trains in a single pass from integer counts, so the model does not depend
on how the rows are partitioned.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    log1p,
    pmod,
    size,
    when,
    xxhash64,
)

from roadledger.functions.dates import parse_date_strict
from roadledger.learning.blocks import count_terms, elect_components
from roadledger.learning.models import (
    load_model,
    save_model,
    stated_component,
    word_splitter,
)
from roadledger.operators.aggregates import with_group_totals
from roadledger.operators.dedup import first_complaint
from roadledger.operators.joins import null_safe_join
from roadledger.operators.sets import union_all
from roadledger.plans.feeds import read_deduplicated
from roadledger.schemas import COMPLAINTS, COMPONENT_MODEL, STRING, build_schema
from roadledger.scratch import materialize
from roadledger.sources.store import Store

NUM_HASH_FEATURES = 2**16

# A task holds one block of complaints at a time, using roughly 200 bytes of working memory per word.
WORDS_PER_BLOCK = 2**19


def learn_crash_reports(store: Store, train_before: date) -> DataFrame:
    """Predict a `crash_score` from 0 to 1 for each complaint. A high score without the `crash` flag merits review."""
    complaints = _load_complaints(store, train_before, col("crash"))
    train_df = (
        complaints.filter(~col("held_out"))
        .select("summary", col("crash").cast("double").alias("label"))
        .dropna()
    )
    labels = [label for (label,) in train_df.select("label").distinct().collect()]
    score = lit(max(labels, default=0.0))
    if len(labels) == 2:
        hashing_tf = HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        )
        # Every task emits a full set of counts, so coalesce to one task per core instead of one per file.
        train_df = train_df.coalesce(store.spark.sparkContext.defaultParallelism)
        save_model(
            store,
            "crash_reports",
            Pipeline(
                stages=[_build_term_pipeline(), hashing_tf, NaiveBayes(smoothing=0.1)]
            ).fit(train_df),
        )
        complaints = load_model(store, "crash_reports").transform(complaints)
        score = vector_to_array("probability")[1]
    return complaints.select(
        "odi_number", "held_out", "crash", score.alias("crash_score")
    )


def learn_complaint_component(store: Store, train_before: date) -> DataFrame:
    """Train a classifier and return each complaint's `predicted_component` and `stated_component` (null if unknown).

    The model is stored as a table and scoring is a join, so it scales to any number of components and terms. It is
    joined to blocks of complaints, so a term's weights are shuffled once per block, not once per matching complaint.
    Complaints with no known terms fall back to the most frequent component.
    """
    complaints = _load_complaints(
        store, train_before, stated_component().alias("stated_component")
    )
    blocks = _tokenize_into_blocks(complaints)
    is_training_example = ~col("held_out") & isnotnull("stated_component")
    with_labels = blocks.select(
        "block",
        "words",
        when(is_training_example, col("stated_component")).alias("component"),
    )
    counts = with_labels.groupBy("block").applyInArrow(
        count_terms, "block long, term string, component string, n long"
    )
    block_term_counts = materialize(counts, "block-terms")
    model = store.replace(
        COMPONENT_MODEL,
        _compute_term_weights(block_term_counts.filter(isnotnull("component"))),
    )
    components_by_frequency = (
        complaints.filter(is_training_example)
        .groupBy("stated_component")
        .count()
        .orderBy(desc("count"), "stated_component")
    )
    fallback = lit(
        next((row.stated_component for row in components_by_frequency.take(1)), None)
    )

    predictions = _predict_component(blocks, block_term_counts, model)
    predicted_component = coalesce("component", fallback).alias("predicted_component")
    return predictions.select(
        "odi_number", "held_out", "stated_component", predicted_component
    )


def _load_complaints(store: Store, train_before: date, target: Column) -> DataFrame:
    """Load deduplicated complaints, marking each as `held_out` unless it is known to be filed before `train_before`."""
    is_training = (
        parse_date_strict("date_complaint_filed") < lit(train_before)
    ).eqNullSafe(True)
    complaints = read_deduplicated(store, COMPLAINTS, first_complaint).fillna(
        "", subset=["summary"]
    )
    return materialize(
        complaints.select(
            "odi_number", (~is_training).alias("held_out"), target, "summary"
        ),
        "accounts",
    )


def _build_term_pipeline() -> PipelineModel:
    """Build a pipeline that adds the unigrams and bigrams of `summary` as `terms`.

    Bigrams distinguish "brake line" from "help line".
    """
    bigrams = NGram(n=2, inputCol="words", outputCol="pairs")
    concat_terms = SQLTransformer(
        statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"
    )
    return PipelineModel([word_splitter(), bigrams, concat_terms])


def _tokenize_into_blocks(complaints: DataFrame) -> DataFrame:
    """Replace `summary` with its `words` and hash-partition the complaints into blocks sized by word count."""
    tokenized = materialize(
        word_splitter().transform(complaints).drop("summary"), "account-words"
    )
    n_blocks = (
        tokenized.agg(F.sum(size("words") + 1)).first()[0] or 0
    ) // WORDS_PER_BLOCK + 1
    return tokenized.withColumn("block", pmod(xxhash64("odi_number"), lit(n_blocks)))


def _compute_term_weights(block_term_counts: DataFrame) -> DataFrame:
    """Compute complement naive Bayes weights, which measure how much rarer a term is outside a component than overall.

    This variant avoids bias towards the components with the most complaints. Weights are integers scaled by 1e6,
    so their sums do not depend on the order of addition.

    A weight is the (term, component) pair's `votes` minus the component's `cost`. Unseen pairs have zero votes and
    are not stored.
    """
    counts = materialize(
        block_term_counts.groupBy(*COMPONENT_MODEL.key).agg(F.sum("n").alias("n")),
        "term-counts",
    )
    grand_total = counts.agg(F.sum("n")).first()[0] or 0
    totals = with_group_totals(counts, ["term"], F.sum("n").alias("of_term"))
    totals = null_safe_join(
        totals,
        counts.groupBy("component").agg(F.sum("n").alias("of_component")),
        ["component"],
    )
    votes = -log1p(-col("n") / (col("of_term") + 1))
    cost = -log1p(-col("of_component") / (grand_total + NUM_HASH_FEATURES))
    return totals.select(
        *COMPONENT_MODEL.key,
        (votes * 1e6).cast("long").alias("votes"),
        (cost * 1e6).cast("long").alias("cost")
    )


def _predict_component(
    blocks: DataFrame, block_term_counts: DataFrame, model: DataFrame
) -> DataFrame:
    """Add the highest-scoring `component` to each complaint, using the weights of the terms in its block.

    Components that share no terms with a block are scored on cost alone, so only the lowest-cost one is a candidate.
    """
    terms = block_term_counts.select("block", "term").distinct()
    min_cost_component = (
        model.select("component", "cost").orderBy("cost", "component").limit(1)
    )
    baseline_weights = (
        block_term_counts.select("block")
        .distinct()
        .crossJoin(min_cost_component)
        .withColumn("votes", lit(0))
    )
    weights = union_all(null_safe_join(terms, model, ["term"]), baseline_weights)
    cogrouped = blocks.groupBy("block").cogroup(weights.groupBy("block"))
    return cogrouped.applyInArrow(
        elect_components, build_schema(*blocks.drop("words").schema, component=STRING)
    )
