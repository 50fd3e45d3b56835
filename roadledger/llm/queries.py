"""Queries that run the operators with production settings, given a SparkSession and a directory of tables."""

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from roadledger.llm import bpe, warc
from roadledger.llm.language_id import fit_language_model, identify_languages
from roadledger.llm.line_dedup import remove_duplicate_blocks
from roadledger.llm.packing import tokenize_into_pieces, pack_pieces
from roadledger.llm.pii import detect_pii, fit_detector_to_corpus
from roadledger.llm.quality import evaluate_quality
from roadledger.llm.simhash import near_duplicate_groups
from roadledger.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from roadledger.llm.warc.writer import write_packages
from roadledger.scratch import materialize, new_scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def held_out() -> Column:
    """Return a predicate for the holdout set: a deterministic 25% of documents reserved for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents and their labels, excluding the holdout set."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_toxicity(documents.filter(~held_out()), labels.filter(~held_out()))


def pack_documents(documents: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return each piece's position in the training sequences and token checksum, plus its `ids` if `with_ids`."""
    pieces = tokenize_into_pieces(
        documents, tokenizer_path(PACKING_TOKENIZER)
    ).withColumn("ids_crc32", crc32("ids"))
    return pack_pieces(pieces if with_ids else pieces.drop("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(documents, train_toxicity_model(documents, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), *scored.columns[1:])


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, a digest of those spans, and all spans serialized as text."""
    documents = read_table(spark, data_dir, "documents")
    detections = detect_pii(documents, fit_detector_to_corpus(documents))
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        (size("spans") - size(base_spans)).cast("long").alias("n_added"),
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, its `kept` flag, and the rules it violates for its language and source."""
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per piece."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with payload deduplication, then list each page as read back from the packages."""
    packages = write_packages(
        read_table(spark, data_dir, "pages"),
        new_scratch_path(spark, "archives"),
        datetime.now(timezone.utc),
    )
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = (
        warc.read_records(warc.read_index(packages))
        .withColumns(payload_columns)
        .drop("payload")
    )
    resolved = warc.resolve_revisits(
        materialize(records, "records"), list(payload_columns)
    )
    return resolved.select(
        "page_id", *payload_columns, "record_type", "refers_to", "error"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line blocks already seen in earlier documents, and return each cleaned text with those documents' ids."""
    cleaned = remove_duplicate_blocks(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "text",
        "n_deleted_lines",
        size("deleted_blocks").cast("long").alias("n_deleted_blocks"),
        array_sort(array_distinct("deleted_blocks.source_id")).alias("source_ids"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    tokenized = bpe.round_trip(
        documents, bpe.build_codec(documents, tokenizer_path(WORD_TOKENIZER))
    )
    return tokenized.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), *predictions.columns[1:]
    )
