"""A crawl merges its listings into the catalog in a single write, and catalog rows are clustered by listing."""

from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq

from roadledger.plans.crawl import refresh_feed
from roadledger.plans.feeds import RATING_FEED
from roadledger.plans.tracking import cluster_catalog
from roadledger.queries.defaults import RUN, build_recorded_service
from roadledger.schemas import MODEL_TRACKER, RATING_TRACKER, VEHICLE_CATALOG
from tests.builders import VEHICLE_A, VEHICLE_B, make_df, response
from tests.comparison import assert_same_rows


def catalog_entry(feed: str | None, endpoint: str | None, **values) -> dict:
    return {"feed": feed, "endpoint": endpoint, **values}


def test_cluster_catalog_deduplicates_and_stores_listings_contiguously(
    spark, store_with
):
    entries = [
        catalog_entry(feed, endpoint, make=make)
        for make in (None, "", *"ABCDEFGH")
        for endpoint in ("models", None, "makes")
        for feed in ("recalls", None, "complaints")
    ]
    store = store_with(vehicle_catalog=entries * 2)
    for _ in range(2):
        cluster_catalog(store)
    assert_same_rows(
        store.read(VEHICLE_CATALOG), make_df(spark, VEHICLE_CATALOG, entries)
    )
    assert store.revision(VEHICLE_CATALOG) == 1
    for part_file in Path(store.root).rglob("*.parquet"):
        listings = [
            (row["feed"], row["endpoint"])
            for row in pq.read_table(part_file).to_pylist()
        ]
        assert len(list(groupby(listings))) == len(set(listings))


def test_refresh_feed_merges_all_listings_in_one_write(spark, store_with):
    make = {"model_year": "2024", "make": "ACME"}
    models = [
        {"ModelYear": 2024, "Make": "ACME", "Model": model}
        for model in ("A", "A", None)
    ]
    responses = [
        response("ratings", "years", [{"ModelYear": 2024}]),
        response(
            "ratings",
            "makes",
            [{"ModelYear": 2024, "Make": "ACME"}, {}],
            model_year="2024",
        ),
        response("ratings", "models", models, **make),
        response(
            "ratings",
            "variants",
            [{"VehicleId": 1, "VehicleDescription": "listed"}],
            **VEHICLE_A
        ),
    ]
    existing_entries = [
        catalog_entry("ratings", "makes"),
        catalog_entry("ratings", "models", **VEHICLE_B),
        catalog_entry(
            "ratings",
            "variants",
            **VEHICLE_A,
            vehicle_id=1,
            vehicle_description="stored"
        ),
        catalog_entry("recalls", "models", **VEHICLE_A),
    ]
    new_entries = [
        catalog_entry("ratings", "makes", **make),
        catalog_entry("ratings", "models", **make),
        catalog_entry("ratings", "models", **VEHICLE_A),
        catalog_entry(
            "ratings",
            "variants",
            **VEHICLE_A,
            vehicle_id=1,
            vehicle_description="listed"
        ),
    ]
    store = store_with(api_responses=responses)
    store.replace(VEHICLE_CATALOG, make_df(spark, VEHICLE_CATALOG, existing_entries))
    refresh_feed(store, build_recorded_service(store), RUN, RATING_FEED)
    assert_same_rows(
        store.read(VEHICLE_CATALOG),
        make_df(spark, VEHICLE_CATALOG, existing_entries + new_entries),
    )
    assert_same_rows(store.read(MODEL_TRACKER).select("model"), [("A",), ("B",)])
    assert_same_rows(
        store.read(RATING_TRACKER).select("vehicle_description"), [("stored",)]
    )
    assert store.revision(VEHICLE_CATALOG) == 2
