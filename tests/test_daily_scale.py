"""Tests that daily runs parallelize across tasks and avoid sorting or comparing untouched rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from roadledger.functions.predicates import matches_values
from roadledger.operators.trackers import MAKES, get_untracked_entries
from roadledger.reports.changes import table_changes
from roadledger.schemas import (
    API_RESPONSES,
    LONG,
    MAKE_TRACKER,
    STRING,
    VEHICLE_CATALOG,
    Table,
    build_schema,
)
from roadledger.sources.service import RecordedService, land_responses
from tests.builders import NOW, make_df, response, tracker_row
from tests.comparison import assert_same_rows

STOCK = Table("stock", build_schema(key=LONG, make=STRING, amount=LONG), key=("key",))


@pytest.fixture
def stock(spark):
    return lambda *rows: make_df(
        spark, STOCK, [dict(zip(STOCK.columns, row)) for row in rows]
    ).coalesce(1)


def test_responses_from_single_file_are_parsed_by_multiple_tasks(
    spark, store, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    responses = [
        response("ratings", "records", vehicle_id=vehicle_id)
        for vehicle_id in range(200)
    ]
    recording_df = store.replace(
        API_RESPONSES, make_df(spark, API_RESPONSES, responses).coalesce(1)
    )

    def add_partition_id(df):
        return df.withColumn("task", spark_partition_id())

    landed_rows = land_responses(
        store, RecordedService(recording_df), recording_df, open_bodies=add_partition_id
    ).collect()
    assert sorted(row.vehicle_id for row in landed_rows) == list(range(200))
    assert len({row.task for row in landed_rows}) > 1


def test_untracked_entries_in_key_only_catalog_are_found_without_join(spark, capsys):
    entries = [
        {"feed": "recalls", "endpoint": "makes", "model_year": "2024", "make": make}
        for make in [*"AABBC", None]
    ]
    entries.append({**entries[0], "endpoint": "models", "make": "D"})
    catalog_df = make_df(spark, VEHICLE_CATALOG, entries).select(
        "endpoint", *MAKE_TRACKER.key
    )
    tracker_df = make_df(
        spark,
        MAKE_TRACKER,
        [tracker_row("recalls", NOW, make="A"), tracker_row("ratings", NOW, make="C")]
        * 2,
    )
    untracked_df = get_untracked_entries(MAKES, tracker_df, catalog_df, NOW)
    assert_same_rows(
        untracked_df.select("feed", "make"), [("recalls", "B"), ("recalls", "C")]
    )
    untracked_df.explain()
    assert "Join" not in capsys.readouterr().out


def test_key_filtered_read_is_consistent_with_full_table(store, stock):
    store.replace(STOCK, stock((1, "A", 0), (2, "A", 0), (3, "A", 0), (None, "A", 0)))
    store.upsert(STOCK, stock((1, "A", 1), (2, "A", 1)))
    store.upsert(STOCK, stock((2, "A", 2), (4, "A", 2)))
    assert_same_rows(
        store.read(STOCK, ~matches_values(key=1)),
        [(2, "A", 2), (3, "A", 0), (4, "A", 2)],
    )
    assert {key for (key,) in store.keys(STOCK).collect()} == {1, 2, 3, 4, None}


def test_changed_since_returns_only_superseded_and_written_rows(store, stock):
    store.replace(STOCK, stock((1, "A", 0), (2, "A", 0), (3, "A", 0)))
    store.upsert(STOCK, stock((2, "A", 1)))
    revision = store.revision(STOCK)
    store.add_new(STOCK, stock((4, "B", 0)))
    store.upsert(STOCK, stock((2, "A", 2), (4, "B", 2)))
    superseded_df, written_df = store.changed_since(STOCK, revision)
    assert_same_rows(superseded_df, [(2, "A", 1)])
    assert_same_rows(written_df, [(2, "A", 2), (4, "B", 2)])


@pytest.mark.parametrize(
    "writes",
    ["", "append", "upsert append", "replace upsert", "upsert append upsert upsert"],
)
def test_table_changes_matches_full_snapshot_diff(store, stock, monkeypatch, writes):
    monkeypatch.setattr("roadledger.sources.store.MAX_LIVE_FOLDERS", 5)
    store.replace(
        STOCK,
        stock((1, "A", 0), (1, "A", 0), (2, "B", 0), (3, "C", 0), (None, None, 0)),
    )
    store.upsert(STOCK, stock((3, "C", 1)))
    revision = store.revision(STOCK)
    old = Counter(store.read(STOCK).collect())
    for amount, write_method in enumerate(writes.split()):
        getattr(store, write_method)(
            STOCK, stock((1, "A", 0), (2, "D", amount), (None, None, None))
        )
    new = Counter(store.read(STOCK).collect())
    expected = []
    for make in {row.make for row in old + new}:
        totals = (
            sum(n for row, n in counts.items() if row.make == make)
            for counts in (new, new - old, old - new)
        )
        expected.append((STOCK.name, make, *totals))
    assert_same_rows(table_changes(store, [STOCK], {STOCK.name: revision}), expected)


def test_table_changes_scans_table_once(store, stock, capsys):
    store.replace(
        STOCK,
        stock((1, "A", 0), (1, "A", 0), (2, "A", 0), (2, "A", 0), (None, None, None)),
    )
    revision = store.revision(STOCK)
    store.upsert(STOCK, stock((1, "A", 0), (None, "", None)))
    changes_df = table_changes(store, [STOCK], {STOCK.name: revision})
    changes_df.explain("formatted")
    assert capsys.readouterr().out.count("00000001-replace") == 1
    assert_same_rows(
        changes_df,
        [("stock", "A", 3, 0, 1), ("stock", None, 0, 0, 1), ("stock", "", 1, 1, 0)],
    )
