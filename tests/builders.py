"""Builders for small synthetic test rows, files and archives. Columns omitted from a row default to null."""

import io
import json
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from roadledger.plans.investigations import ARCHIVE_MEMBER_NAME
from roadledger.queries.defaults import RUN
from roadledger.schemas import INPUT_TABLES, Table
from roadledger.sources.field_names import INVESTIGATION_FIELDS

NOW = RUN.as_of
VEHICLE_A = {"model_year": "2024", "make": "ACME", "model": "A"}
VEHICLE_B = {"model_year": "2024", "make": "ACME", "model": "B"}

_response_ids = count(1)


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def complaint(odi_number: int, **overrides) -> dict:
    return {
        "odi_number": odi_number,
        **VEHICLE_A,
        "ingested_at": ago(days=30),
        **overrides,
    }


def rating(vehicle_id: int, **overrides) -> dict:
    return {"vehicle_id": vehicle_id, "rating_updated_on": ago(days=30), **overrides}


def tracker_row(feed: str, last_updated: datetime, **overrides) -> dict:
    return {
        "feed": feed,
        **VEHICLE_A,
        "last_updated": last_updated,
        "record_count": 0,
        **overrides,
    }


def response(
    feed: str, endpoint: str, records: list | None = None, **overrides
) -> dict:
    """Build an API response row with an auto-incrementing ID. It is successful unless `overrides` changes that."""
    body = json.dumps({"Results" if feed == "ratings" else "results": records or []})
    request = {"response_id": next(_response_ids), "feed": feed, "endpoint": endpoint}
    return {
        **request,
        "fetched_at": NOW,
        "http_status": 200,
        "body_text": body,
        **overrides,
    }


def make_data_dictionary(
    field_names: Iterable[str] = INVESTIGATION_FIELDS.values(),
) -> str:
    header = "About the file\nField#  Name  Type/Size  Description\n" + "  ".join(
        "-" * n for n in (6, 10, 9, 31)
    )
    return "\n".join(
        [
            header,
            *(
                f"{i}  {name}  CHAR(9)  Some text"
                for i, name in enumerate(field_names, 1)
            ),
        ]
    )


def make_archive(
    text: str,
    member_name: str = ARCHIVE_MEMBER_NAME,
    compression: int = zipfile.ZIP_DEFLATED,
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        archive.writestr(member_name, text)
    return buffer.getvalue()


def drop(drop_id: int, text: str = "", **overrides) -> dict:
    content = {
        "zip_bytes": make_archive(text),
        "dictionary_text": make_data_dictionary(),
    }
    return {"drop_id": drop_id, "file_name": "x.zip", **content, **overrides}


def make_df(spark: SparkSession, table: Table, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow(table, rows), table.schema)


def write_rows(path: Path, table: Table, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(table, rows), path)


def write_inputs(folder: Path, **rows: Sequence[dict]) -> str:
    """Write every input table to `folder` as Parquet and return its path. Unspecified tables are empty."""
    assert set(rows) <= {table.name for table in INPUT_TABLES}
    for table in INPUT_TABLES:
        write_rows(folder / f"{table.name}.parquet", table, rows.get(table.name, []))
    return str(folder)


def read_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def collect_dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def _to_arrow(table: Table, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))
