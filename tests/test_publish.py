"""Tests for the complaint rate table and the published datasets."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest

from roadledger.plans import publish
from roadledger.plans.feeds import FEEDS, compact_feed
from roadledger.plans.sales import refresh_complaint_rate
from roadledger.queries.defaults import working_store
from roadledger.schemas import COMPLAINT_RATE, COMPLAINTS
from tests.builders import complaint, make_df, rating
from tests.comparison import assert_same_rows


def sales_row(automaker: str, sold_autos: int) -> dict:
    return {
        "automaker": automaker,
        "umbrella": "Group",
        "sales_year": 2024,
        "sold_autos": sold_autos,
    }


def test_rate_is_computed_per_parent_and_requires_complaints_and_sales(store_with):
    complaints = [
        complaint(odi_number, make=make) for odi_number, make in enumerate("AAAD")
    ]
    store = store_with(
        complaints=complaints * 2,
        car_sales=[sales_row("A,B,", 1000), sales_row("C", 1000), sales_row("D", 0)],
    )
    refresh_complaint_rate(store, {})
    assert_same_rows(
        store.read(COMPLAINT_RATE),
        [("Group", make, 2024, 1000, None, 3, 0.003) for make in "AB"],
    )


def test_both_make_spellings_are_counted_before_normalization(store_with):
    complaints = [
        complaint(odi_number, make=make)
        for odi_number, make in enumerate(["X-Y", "X-Y", "X Y"])
    ]
    rate_df = refresh_complaint_rate(
        store_with(complaints=complaints, car_sales=[sales_row("X-Y,X Y", 10)]),
        {"X Y": "X-Y"},
    )
    assert_same_rows(
        rate_df.select("make", "parent_model_year_complaints"), [("X-Y", 3), ("X-Y", 3)]
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_compaction_accounts_for_every_row_and_is_idempotent(spark, awkward_dir, feed):
    store = working_store(spark, awkward_dir)
    input_count = store.read(feed.table).count()
    compacted_df = compact_feed(store, feed)
    assert compacted_df.groupBy().sum("copies").first()[0] == input_count
    assert compact_feed(store, feed).filter("copies <> 1").isEmpty()
    assert_same_rows(store.read(feed.table), compacted_df.drop("copies"))


def test_export_is_sorted_by_key_across_part_files(store_with, configure, monkeypatch):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr("roadledger.sources.delimited.ROWS_PER_FILE", 4)
    keys = [
        (year, make)
        for year in (999, 2024, None)
        for make in ("B", "a", "ｚ", "🚗", None)
    ]
    store = store_with(
        ratings=[rating(7, model_year=year, make=make) for year, make in reversed(keys)]
    )
    publish.export_dataset(store, "ratings")
    part_files = sorted(Path(store.versions("exports/ratings").latest()).rglob("*.csv"))
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text(encoding="utf-8").splitlines())
    ]
    assert len(part_files) > 3
    assert [(row["model_year"], row["make"]) for row in rows] == [
        (str(year or ""), make or "") for year, make in keys
    ]


def test_release_is_published_atomically(spark, store_with, monkeypatch):
    store = store_with(complaints=[complaint(1, summary=" ", vin="")])
    release_stats_df = publish.describe_release(publish.publish_release(store))
    assert release_stats_df.count() == 68
    assert_same_rows(
        release_stats_df.filter("column_name IN ('summary', 'vin')").select(
            "dataset", "row_count", "filled_count"
        ),
        [
            ("complaints", 1, 1),
            ("complaints", 1, 0),
            ("recalls", 0, 0),
            ("investigations", 0, 0),
        ],
    )

    store.append(COMPLAINTS, make_df(spark, COMPLAINTS, [complaint(2)]))
    with monkeypatch.context() as patch, pytest.raises(
        ValueError, match="missing columns"
    ):
        invalid_dataset = replace(
            publish.DATASETS["recalls"], rows=lambda store: spark.range(1)
        )
        patch.setitem(publish.DATASETS, "recalls", invalid_dataset)
        publish.publish_release(store)
    assert publish.read_release(store)["complaints"].count() == 1
    publish.publish_release(store)
    assert publish.read_release(store)["complaints"].count() == 2
