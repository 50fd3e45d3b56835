"""Test documents. All texts, addresses and numbers in this directory are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

# Column names the operators use themselves, added to test inputs to expose name collisions.
CLASHING_COLUMNS = (
    "score predicted label digest fingerprint component_id document _document details lines section spans kept "
    "limits length piece offset sequence_id ids count rule value _salt _blocks place payload page a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two Words",
    "12 34 !?",
    "ÉCOLE Σίσυφος İstanbul é 漢字 🚗   \x85\x1c\x00 it's",
    "same line\nsame line\r\n\nsame line",
    "x" * 30_000,
    " " * 20_000 + "late",
]


def random_text(seed: int, num_words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshr", k=rng.randint(2, 7))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from `(doc_id, text[, lang[, source]])` rows, adding `n_chars` and dummy `CLASHING_COLUMNS`."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.withColumns(
        {"n_chars": length("text").cast("long")}
        | dict.fromkeys(CLASHING_COLUMNS, lit("extra"))
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering unusual and long texts, a duplicate row, a duplicate ID and null IDs."""
    long_text = "\n".join(random_text(seed, 20) for seed in range(1000, 2000))
    extra_rows = [
        (50, long_text),
        (51, random_text(1)),
        (51, random_text(1)),
        (51, random_text(2)),
        (None, random_text(3)),
        (None, None),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *extra_rows]


def read_input_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
