"""Pack tokenized documents into as few fixed-size training sequences as possible.

Only the histogram of piece lengths is collected to the driver. The plan built from it assigns the n-th piece of each
length to a sequence. Pieces join to the plan by length and rank, so packing is global without a global sort.
"""

import json
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from roadledger.llm.batches import slice_batches
from roadledger.llm.packing.patterns import (
    MAX_PIECES_PER_PATTERN,
    PlacementRun,
    plan_packing,
)
from roadledger.llm.packing.token_ids import (
    ByteLevelEncoder,
    validate_byte_level_tokenizer,
)
from roadledger.llm.vocabulary import read_tokenizer
from roadledger.operators.hot_keys import compute_salt
from roadledger.scratch import materialize

MAX_SEQUENCE_LENGTH = 2048


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append `eos_token_id`, and split the result into pieces of at most `capacity` tokens.

    Each piece has a `doc_id`, a `piece` index, a `start` offset in the document, a `length`, and `ids` encoded as
    little-endian unsigned 32-bit integers. Only documents over `capacity` are split, and only the first piece may be
    short. Null or empty text produces one piece containing just `eos_token_id`. Duplicate rows are not deduplicated.
    """
    tokenizer = read_tokenizer(documents.sparkSession, tokenizer_path)
    validate_byte_level_tokenizer(tokenizer)
    texts_df = documents.select(
        "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
    )
    schema = StructType(
        [
            texts_df.schema["doc_id"],
            *StructType.fromDDL("piece int, start long, length long, ids binary"),
        ]
    )
    return texts_df.mapInArrow(
        partial(_tokenize_batches, json.dumps(tokenizer), capacity, eos_token_id),
        schema,
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    max_pattern_pieces: int = MAX_PIECES_PER_PATTERN,
    id_columns: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add each piece's `sequence_id`, `offset` in that sequence, and `by_pattern` flag (false for residual pieces).

    `pieces_df` needs a `length` from 1 to `capacity` and the `id_columns`, which may contain nulls or duplicates.
    Other columns are materialized and joined back only at the end. Sequence ids and offsets start at 0, with no gaps.
    """
    spark = pieces_df.sparkSession
    pieces_df = pieces_df.drop("sequence_id", "offset", "by_pattern")
    sort_key = xxhash64(*id_columns).alias("order")
    row_id = monotonically_increasing_id().alias("row")
    materialized_df = materialize(
        pieces_df.select("length", sort_key, row_id, struct("*").alias("piece")),
        "pieces",
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )

    field_types = [
        pa.bool_() if name == "by_pattern" else pa.int64()
        for name in PlacementRun._fields
    ]
    plan = pa.array(
        plan_packing(histogram, capacity, max_pattern_pieces),
        pa.struct(zip(PlacementRun._fields, field_types)),
    )
    # Safe to broadcast: the number of runs is bounded by the capacity, regardless of the number of pieces.
    runs_df = broadcast(spark.createDataFrame(pa.Table.from_struct_array(plan)))
    run_offset = col("rank") - col("first_rank")
    matched_df = (
        _rank_by_length(materialized_df)
        .join(runs_df, "length")
        .filter((run_offset >= 0) & (run_offset < col("count")))
    )
    assigned_df = matched_df.withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("length"), "rank")
    )
    placements_df = assigned_df.select(
        "row", "sequence_id", (end_offset - col("length")).alias("offset"), "by_pattern"
    )
    return materialized_df.join(placements_df, "row").select(
        "piece.*", "sequence_id", "offset", "by_pattern"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids`, total `length`, and piece start `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    grouped_df = packed_df.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("length")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return grouped_df.select(
        "sequence_id", ids.alias("ids"), "length", col("pieces.offset").alias("offsets")
    )


def _rank_by_length(pieces_df: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, salting the window so that frequent lengths are ranked in parallel."""
    salted_df = pieces_df.withColumn(
        "salt", compute_salt(pieces_df.sparkSession, "order")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    offsets_df = (
        salted_df.groupBy("length", "salt")
        .count()
        .select("length", "salt", rank_offset.alias("earlier"))
    )
    # Use a total ordering so that ranks are deterministic across task retries.
    local_rank = row_number().over(
        Window.partitionBy("length", "salt").orderBy("order", "row")
    )
    return salted_df.join(offsets_df, ["length", "salt"]).select(
        "length", "row", (col("earlier") + local_rank - 1).alias("rank")
    )


def _tokenize_batches(
    tokenizer_json: str,
    capacity: int,
    eos_token_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = ByteLevelEncoder(tokenizer_json)
    for batch in slice_batches(batches):
        pieces = []
        for row_index, text in enumerate(batch["text"].to_pylist()):
            ids = np.append(encoder.encode(text), eos_token_id).astype("<u4")
            for piece_index, end in enumerate(
                range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            ):
                start = max(end - capacity, 0)
                pieces.append(
                    (
                        row_index,
                        piece_index,
                        start,
                        end - start,
                        ids[start:end].tobytes(),
                    )
                )
        row_indices, piece_indices, starts, lengths, ids = map(pa.array, zip(*pieces))
        columns = [
            batch["doc_id"].take(row_indices),
            piece_indices.cast(pa.int32()),
            starts,
            lengths,
            ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
