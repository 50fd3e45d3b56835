"""Ingest flat files that have no data dictionary."""

from pyspark.sql import DataFrame

from roadledger.schemas import Table
from roadledger.sources.delimited import read_tsv
from roadledger.sources.store import Store


def load_headerless_tsv(store: Store, path: str, name: str) -> DataFrame:
    """Load headerless TSV files into the table `imports/<name>`, with positional column names and inferred types."""
    df = read_tsv(store.spark, path)
    return store.replace(Table(f"imports/{name}", df.schema), df)
