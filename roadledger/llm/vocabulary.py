"""Helpers for reading the JSON files of the `tokenizers` library."""

import json
import os

from pyspark.sql import SparkSession

from roadledger.sources.files import HadoopFiles


def read_tokenizer(spark: SparkSession, path: str) -> dict:
    """Load a tokenizer file with truncation and padding disabled.

    A path without a URI scheme is local to the driver. Executors do not need access to it.
    """
    content = HadoopFiles(spark).read_note(
        path if "://" in path else f"file://{os.path.abspath(path)}"
    )
    return json.loads(content) | {"truncation": None, "padding": None}


def byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte. Space and non-printable bytes are remapped to U+0100 onwards."""
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(0x100)
    ]
