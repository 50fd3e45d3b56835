"""BPE encoding with a precomputed lexicon of frequent words. Token ids match those of the `tokenizers` library.

Spark counts words across the corpus. Frequent words are encoded once and compiled into a transducer, which each
executor fetches once and memory-maps. All other words are encoded on the fly, so the lexicon size affects
performance but never the result.
"""

import posixpath
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, make_valid_utf8

from roadledger.llm.batches import (
    concat_lists,
    map_columns,
    map_texts,
    lengths_to_offsets,
    slice_batches,
)
from roadledger.llm.bpe.merges import SHORT_WORD_BYTES, BpeMerger
from roadledger.llm.bpe.transducer import Lexicon, compile_lexicon
from roadledger.llm.bpe.words import WordSplitter
from roadledger.llm.vocabulary import read_tokenizer
from roadledger.scratch import materialize, new_scratch_path
from roadledger.sources.files import HadoopFiles

LEXICON_WORDS = 65_536

# Words are deduplicated within each slice, so slices larger than the default are more efficient.
_SLICE_BYTES = 5 * 2**20


@dataclass(frozen=True)
class Codec:
    """A tokenizer whose lexicon has been distributed to the executors of the running application."""

    splitter: WordSplitter
    merger: BpeMerger
    tokens: pa.StringArray
    lexicon_file: str

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        words, word_indices = self.splitter.split(texts)
        in_lexicon, lexicon_ids = Lexicon(SparkFiles.get(self.lexicon_file)).look_up(
            words.to_pylist()
        )
        merged_ids = self.merger.merge(words.filter(~in_lexicon).to_pylist())
        positions = (
            np.where(
                in_lexicon,
                np.cumsum(in_lexicon),
                len(lexicon_ids) + np.cumsum(~in_lexicon),
            )
            - 1
        )
        return concat_lists(
            pa.concat_arrays([lexicon_ids, merged_ids]).take(positions), word_indices
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(self.tokens))
        offsets = lengths_to_offsets(is_valid)[
            lengths_to_offsets(ids.value_lengths().fill_null(0))
        ]
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.tokens.take(flat_ids[is_valid])), " "
        )


def build_codec(
    documents: DataFrame, tokenizer_path: str, lexicon_words: int = LEXICON_WORDS
) -> Codec:
    """Build a codec that precomputes up to `lexicon_words` of the most frequent words in `documents`.

    The codec can encode any text. The tokenizer must be a byte-level BPE that drops whitespace and has no decoder.
    """
    spark = documents.sparkSession
    tokenizer = read_tokenizer(spark, tokenizer_path)
    model = tokenizer["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if (
        model["type"] != "BPE"
        or tokenizer["decoder"]
        or any(map(model.get, unsupported_options))
    ):
        raise ValueError("the tokenizer must be a plain BPE without a decoder")
    splitter = WordSplitter(tokenizer)
    merger = BpeMerger(model)

    counts_df = count_words(documents, splitter).filter(
        (col("count") > 1) & (length("word") <= SHORT_WORD_BYTES)
    )
    # Materializing merges the per-task top-k results on the cluster, so the driver collects only the final top-k.
    top_words_df = materialize(
        counts_df.orderBy(desc("count"), "word").limit(lexicon_words), "commonest-words"
    )
    top_words = [bytes(word) for word, _ in top_words_df.collect()]
    entries = dict(zip(top_words, merger.merge(top_words).to_pylist()))
    entries |= {
        token.encode(): [token_id] for token, token_id in splitter.special_ids.items()
    }
    files = HadoopFiles(spark)
    path = files.absolute(f"{new_scratch_path(spark, 'lexicon')}.bin")
    files.write_bytes(path, compile_lexicon(entries))
    spark.sparkContext.addFile(path)

    id_to_token = {
        token_id: token
        for token, token_id in (model["vocab"] | splitter.special_ids).items()
    }
    tokens = pa.array([id_to_token[token_id] for token_id in range(len(id_to_token))])
    return Codec(splitter, merger, tokens, posixpath.basename(path))


def count_words(documents: DataFrame, splitter: WordSplitter) -> DataFrame:
    """Return the corpus-wide `count` of each UTF-8 `word`. Tasks pre-aggregate their counts to avoid hot keys."""
    texts = documents.select(make_valid_utf8("text").alias("text")).dropna()
    partial_counts = texts.mapInArrow(
        partial(_count_words, splitter), "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def encode(
    documents: DataFrame, codec: Codec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each text as token `ids`. Special tokens are recognized but never added, and null text yields no ids."""
    return map_texts(
        documents,
        lambda texts: (codec.encode(texts),),
        "ids array<int>",
        keep,
        _SLICE_BYTES,
    )


def decode(df: DataFrame, codec: Codec, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Decode each row's `ids` into a `decoded` string of space-separated tokens. Null and unknown ids are skipped."""
    return map_columns(
        df, ["ids"], lambda ids: (codec.decode(ids),), "decoded string", keep
    )


def round_trip(
    documents: DataFrame, codec: Codec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Run `encode` and `decode` in one pass to show each text as a model will see it."""

    def encode_and_decode(texts: pa.StringArray) -> tuple[pa.Array, pa.Array]:
        ids = codec.encode(texts)
        return ids, codec.decode(ids)

    return map_texts(
        documents,
        encode_and_decode,
        "ids array<int>, decoded string",
        keep,
        _SLICE_BYTES,
    )


def _count_words(
    splitter: WordSplitter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        words, word_indices = splitter.split(batch["text"])
        yield pa.record_batch(
            {
                "word": words,
                "count": np.bincount(
                    word_indices.flatten().to_numpy(), minlength=len(words)
                ),
            }
        )
