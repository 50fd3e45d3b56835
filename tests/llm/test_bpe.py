"""Tests that token IDs and decoded texts match the `tokenizers` library, regardless of lexicon contents."""

import hashlib
import json
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadledger.llm import bpe, queries
from roadledger.llm.bpe.merges import BpeMerger
from roadledger.llm.bpe.transducer import Lexicon, compile_lexicon
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, read_input_rows, edge_case_rows


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER))


@pytest.fixture(scope="module")
def codec(spark) -> bpe.Codec:
    return bpe.build_codec(
        documents(spark, edge_case_rows()),
        queries.tokenizer_path(queries.WORD_TOKENIZER),
        lexicon_words=100,
    )


@pytest.fixture
def mapped(tmp_path):
    def make_lexicon(entries: dict) -> Lexicon:
        (tmp_path / "lexicon").write_bytes(compile_lexicon(entries))
        return Lexicon(str(tmp_path / "lexicon"))

    return make_lexicon


def reference_round_trip(tokenizer: Tokenizer, rows: list[tuple]) -> list[tuple]:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for _, text in rows], add_special_tokens=False
        )
    ]
    return list(
        zip(
            [doc_id for doc_id, _ in rows],
            ids,
            tokenizer.decode_batch(ids, skip_special_tokens=False),
        )
    )


def test_token_digests_match_reference_on_sample_data(spark, sample_dir, tokenizer):
    expected = [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(text.encode()).hexdigest()
                for text in (" ".join(map(str, ids)), decoded)
            ),
        )
        for doc_id, ids, decoded in reference_round_trip(
            tokenizer, read_input_rows(sample_dir, "documents", "doc_id", "text")
        )
    ]
    assert_same_rows(queries.token_digests(spark, sample_dir), expected)


def test_codec_handles_edge_case_rows_and_invalid_ids(spark, codec, tokenizer):
    rows = [*edge_case_rows(), (60, "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|≯")]
    docs_df = documents(spark, rows)
    assert_same_rows(
        bpe.decode(bpe.encode(docs_df, codec), codec, keep=["doc_id", "ids"]),
        reference_round_trip(tokenizer, rows),
    )
    invalid_ids_df = spark.createDataFrame(
        [(1, [0, None, -1, 10**6, 1]), (2, None)], "doc_id long, ids array<int>"
    )
    assert_same_rows(bpe.decode(invalid_ids_df, codec), [(1, '! "'), (2, "")])


def test_build_codec_accepts_empty_corpus_and_rejects_unsupported_tokenizer(spark):
    empty_df = documents(spark, [])
    assert bpe.round_trip(
        empty_df,
        bpe.build_codec(empty_df, queries.tokenizer_path(queries.WORD_TOKENIZER)),
    ).isEmpty()
    with pytest.raises(ValueError, match="the tokenizer must"):
        bpe.build_codec(empty_df, queries.tokenizer_path(queries.PACKING_TOKENIZER))


@settings(max_examples=200)
@given(st.lists(st.text() | st.text("aesT' \ń ßİ1."), min_size=1))
def test_encode_matches_reference_on_arbitrary_text(codec, tokenizer, texts):
    expected = [
        ids for _, ids, _ in reference_round_trip(tokenizer, list(enumerate(texts)))
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_encode_matches_reference_on_printable_characters(codec, tokenizer):
    texts = [
        f"a{chr(code_point)}1{chr(code_point)}!"
        for code_point in range(0x20000)
        if chr(code_point).isprintable()
    ]
    expected = [
        ids for _, ids, _ in reference_round_trip(tokenizer, list(enumerate(texts)))
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_merge_matches_reference_on_short_and_long_words(tokenizer):
    words = [
        "".join(letters) * repeats
        for letters in product("aln", repeat=3)
        for repeats in (1, 5, 16, 17, 200)
    ]
    merged = BpeMerger(json.loads(tokenizer.to_str())["model"]).merge(
        [word.encode() for word in words]
    )
    assert merged.to_pylist() == [tokenizer.encode(word).ids for word in words]


short_words = st.text("abé", max_size=4).map(str.encode)


@settings(max_examples=200)
@given(
    st.dictionaries(short_words, st.lists(st.integers(0, 3), max_size=3)),
    st.lists(short_words),
)
def test_lexicon_lookup_matches_compiled_entries(mapped, entries, other_words):
    words = [*other_words, *entries]
    found_mask, ids = mapped(entries).look_up(words)
    assert found_mask.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries[word] for word in words if word in entries]


def test_lexicon_shares_states_for_common_suffixes(mapped):
    stems = {b"walk": 1, b"jump": 2, b"play": 3}
    suffixes = {b"ing": 4, b"ed": 5}
    lexicon = mapped(
        {
            stem + suffix: [stems[stem], suffixes[suffix]]
            for stem in stems
            for suffix in suffixes
        }
    )
    assert lexicon.arcs == len(b"".join([*stems, *suffixes])) + 1
