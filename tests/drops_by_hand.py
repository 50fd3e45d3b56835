"""Simple, unoptimized reference parser for investigation drops, used to verify the Spark jobs."""

import io
import re
import zipfile
from dataclasses import dataclass

from roadledger.plans.investigations import ARCHIVE_MEMBER_NAME
from roadledger.queries.ingestion_sql import DICTIONARY_FIELDS
from roadledger.schemas import INVESTIGATION_DROPS
from roadledger.sources.delimited import NA_VALUES
from roadledger.sources.field_names import INVESTIGATION_FIELDS
from tests.builders import read_rows
from tests.comparison import run_sql

_CELL = re.compile(r'(?:"((?:[^"]|"")*)"|([^\t\n]*?))(\t|\r?\n|\Z)')


@dataclass
class Drop:
    drop_id: int
    names: list[str]
    member_count: int | None = None
    records: list[list[str]] | None = None

    @property
    def verdict(self) -> str:
        if self.records is None:
            return "bad_archive" if self.member_count is None else "no_member"
        return (
            "ok"
            if sorted(self.names) == sorted(INVESTIGATION_FIELDS.values())
            else "bad_dictionary"
        )


def parse_drops(data_dir: str) -> list[Drop]:
    fields = run_sql(
        f"{DICTIONARY_FIELDS} ORDER BY field_position", data_dir
    ).to_pylist()
    drops = []
    for row in read_rows(data_dir, INVESTIGATION_DROPS):
        drop = Drop(
            row["drop_id"],
            [
                field["field_name"]
                for field in fields
                if field["drop_id"] == row["drop_id"]
            ],
        )
        if zipfile.is_zipfile(io.BytesIO(row["zip_bytes"])):
            archive = zipfile.ZipFile(io.BytesIO(row["zip_bytes"]))
            drop.member_count = len(archive.namelist())
            drop.records = (
                _split_records(archive.read(ARCHIVE_MEMBER_NAME).decode())
                if ARCHIVE_MEMBER_NAME in archive.namelist()
                else None
            )
        drops.append(drop)
    return drops


def loaded_rows(data_dir: str) -> list[tuple]:
    """Return the drop ID and the eleven field values for each record the load should accept."""
    rows = []
    for drop in parse_drops(data_dir):
        for record in drop.records if drop.verdict == "ok" else ():
            values = {
                name: cell
                for name, cell in zip(drop.names, record)
                if cell not in NA_VALUES
            }
            if len(record) <= len(INVESTIGATION_FIELDS):
                rows.append(
                    (drop.drop_id, *map(values.get, INVESTIGATION_FIELDS.values()))
                )
    return rows


def _split_records(text: str) -> list[list[str]]:
    records, cells = [], []
    for match in _CELL.finditer(text):
        quoted, unquoted, delimiter = match.groups()
        cells.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if delimiter != "\t":
            if cells != [""] or quoted is not None:
                records.append(cells)
            cells = []
    return records
