"""Build packed training sequences from raw documents: filter toxic text, deduplicate, redact PII, then pack.

Each stage takes a session, the previous stage's output and the table directory. All but the last preserve the input
columns, whatever their names, and keep `n_chars` in sync with the text. Null text stays null. Empty tables, null ids
and duplicate rows follow the rules in each stage's docstring.

Each stage sets a small Arrow batch size on the session and does not restore it, as its result is evaluated lazily.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from roadledger.llm.batches import configure_arrow_batch_size
from roadledger.llm.documents import apply_preserving_columns
from roadledger.llm.line_dedup import remove_duplicate_blocks
from roadledger.llm.pii import fit_detector_to_corpus, redact_pii
from roadledger.llm.queries import pack_documents, read_table, train_toxicity_model
from roadledger.llm.simhash import drop_near_duplicates
from roadledger.llm.toxicity import score_toxicity
from roadledger.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and drop rows predicted to be toxic. Text without letters is always kept."""
    configure_arrow_batch_size(spark)
    model = train_toxicity_model(docs, sf_dir)
    return apply_preserving_columns(
        docs,
        lambda df: score_toxicity(df, model, keep=["text", "details"]).filter(
            "predicted = 0"
        ),
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document. Rows are kept even if their text becomes empty."""
    configure_arrow_batch_size(spark)
    return _recompute_n_chars(
        apply_preserving_columns(
            docs, lambda df: remove_duplicate_blocks(df, keep=["details"])
        )
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per SimHash group. All texts without words form one group."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type. No rows are dropped."""
    configure_arrow_batch_size(spark)
    detector = fit_detector_to_corpus(docs)
    return _recompute_n_chars(
        apply_preserving_columns(
            docs, lambda df: redact_pii(df, detector, keep=["details"])
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the chunks into sequences of 2,048 tokens.

    Returns one row per chunk, with its position and its token `ids`, which `assemble_sequences` concatenates.
    """
    configure_arrow_batch_size(spark)
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("pii", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
