"""Byte-level BPE encoding that produces the same token ids as the `tokenizers` library.

`tiktoken` computes the same merges from the same vocabulary about five times as fast, but its runtime and stack usage
scale poorly on long unbroken runs of characters. Texts are therefore chunked at boundaries no token can cross, and
only oversized chunks that cannot be split fall back to `tokenizers`.
"""

import json
import re
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from roadledger.llm.vocabulary import byte_alphabet

# The pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNK_CHARS = 4096
_CHUNK_PATTERN = re.compile(rf".{{{_CHUNK_CHARS},}}?(?<=\S)(?=[ \n])|.+", re.DOTALL)


def validate_byte_level_tokenizer(tokenizer: dict) -> None:
    """Raise ValueError unless the tokenizer only splits on `SPLIT_PATTERN` and merges bytes in token id order."""
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    model = tokenizer["model"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if tokenizer["normalizer"] or not is_plain_byte_level or model["type"] != "BPE":
        raise ValueError(
            "packing needs a byte-level BPE tokenizer without a normalizer or a prefix space"
        )
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        raise ValueError(
            "packing needs a tokenizer whose ids follow the order of its merges"
        )


class ByteLevelEncoder:
    def __init__(self, tokenizer_json: str):
        self._json = tokenizer_json
        tokenizer = json.loads(tokenizer_json)
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(byte_alphabet())}
        self._special = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        regular_tokens = {
            token: rank
            for token, rank in tokenizer["model"]["vocab"].items()
            if token not in self._special
        }
        ranks = {
            bytes(map(symbol_to_byte.get, token)): rank
            for token, rank in regular_tokens.items()
        }
        self._fast = tiktoken.Encoding(
            "packing",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._special,
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids. Special tokens in the text map to their ids, but none are added."""
        return np.concatenate(
            [
                np.zeros(0, np.uint32),
                *map(self._encode_stretch, _CHUNK_PATTERN.findall(text)),
            ]
        )

    def _encode_stretch(self, chunk: str) -> np.ndarray:
        if len(chunk) > 2 * _CHUNK_CHARS:
            return np.array(
                self._general.encode(chunk, add_special_tokens=False).ids, np.uint32
            )
        return self._fast.encode_to_numpy(chunk, allowed_special="all")

    @cached_property
    def _general(self) -> Tokenizer:
        return Tokenizer.from_str(self._json)
