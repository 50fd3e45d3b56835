"""Pre-tokenize texts into words for BPE, using the normalizer and split pattern from a tokenizer file."""

import json
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from roadledger.llm.batches import concat_lists, lengths_to_offsets


class WordSplitter:
    """Pre-tokenizer that splits each distinct whitespace-delimited chunk once. The tokenizer must drop whitespace."""

    def __init__(self, tokenizer: dict):
        steps = (tokenizer["pre_tokenizer"] or {}).get("pretokenizers", [])
        step_types = [step["type"] for step in steps]
        if (
            step_types != ["Split", "ByteLevel"]
            or not steps[0]["invert"]
            or steps[1]["use_regex"]
        ):
            raise ValueError(
                "the tokenizer must pick out words with one pattern and then map their bytes"
            )
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        overrides = {
            "pre_tokenizer": steps[0],
            "added_tokens": [],
            "model": empty_model,
        }
        split_tokenizer = Tokenizer.from_str(json.dumps(tokenizer | overrides))
        self._normalizer = split_tokenizer.normalizer
        self._splitter = split_tokenizer.pre_tokenizer
        if self._splitter.pre_tokenize_str(" \t\n"):
            raise ValueError("the tokenizer must drop white space")
        self._word_or_space = regex.compile(f" |{steps[0]['pattern']['Regex']}")
        self.special_ids = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }

    def split(self, texts: pa.StringArray) -> tuple[pa.BinaryArray, pa.ListArray]:
        """Return the distinct words, and each text as a list of word indices. Each special token is a separate word."""
        for special_token in self.special_ids:
            if pc.any(
                pc.match_substring_regex(texts, regex.escape(special_token))
            ).as_py():
                texts = pc.replace_substring(texts, special_token, f" {special_token} ")
        chunks_by_text = pc.ascii_split_whitespace(texts)
        # Prepend the special tokens so they get the lowest dictionary indices.
        chunks = pa.concat_arrays(
            [pa.array(list(self.special_ids), texts.type), chunks_by_text.values]
        ).dictionary_encode()
        regular_chunks = chunks.dictionary[len(self.special_ids) :].to_pylist()
        words_and_spaces = [
            part for special_token in self.special_ids for part in (special_token, " ")
        ]
        for batch in batched(regular_chunks, 256):
            words_and_spaces += self._words_and_spaces(batch)

        parts = pa.array(words_and_spaces, pa.string())
        is_word = pc.not_equal(parts, " ").to_numpy(zero_copy_only=False)
        words = parts.filter(is_word).dictionary_encode()
        words_by_chunk = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(is_word)[~is_word]), words.indices
        )
        chunk_indices = pa.ListArray.from_arrays(
            lengths_to_offsets(chunks_by_text.value_lengths()),
            chunks.indices[len(self.special_ids) :],
        )
        return words.dictionary.cast(pa.binary()), concat_lists(
            words_by_chunk, chunk_indices
        )

    def _words_and_spaces(self, chunks: tuple[str, ...]) -> list[str]:
        """Split chunks into a flat list of words, with a single space marking the end of each chunk."""
        joined = " ".join(chunks) + " "
        normalized = self._normalize(joined)
        # Regex engines may disagree on control characters, unusual spaces and new code points, all non-printable.
        if (
            joined.isprintable()
            and all(chunks)
            and normalized.count(" ") == len(chunks)
        ):
            return self._word_or_space.findall(normalized)
        pre_tokenized = (
            self._splitter.pre_tokenize_str(self._normalize(chunk)) for chunk in chunks
        )
        return [
            part
            for words in pre_tokenized
            for part in (*(word for word, _ in words), " ")
        ]

    def _normalize(self, text: str) -> str:
        return self._normalizer.normalize_str(text) if self._normalizer else text
