"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, count, when

from roadledger.operators.aggregates import with_group_totals
from roadledger.plans.crawl import refresh_feed
from roadledger.plans.feeds import (
    COMPLAINT_FEED,
    FEEDS,
    RATING_FEED,
    compact_feed,
    read_deduplicated_complaints,
)
from roadledger.queries import (
    analysis,
    building_blocks,
    ingestion,
    monitoring,
    tracking,
)
from roadledger.queries.defaults import (
    RUN,
    read_input,
    build_recorded_service,
    working_store,
)
from roadledger.schemas import (
    API_RESPONSES,
    LANDED_RESPONSES,
    LONG,
    MAKE_TRACKER,
    Table,
    build_schema,
)
from roadledger.sources.endpoints import build_requests
from roadledger.sources.records import accepted_records
from roadledger.sources.service import ReplayedService

JVM_ONLY = [
    analysis.complaints_around_recalls,
    analysis.complaints_before_investigations,
    analysis.investigation_outcomes,
    analysis.parent_scorecard,
    analysis.rating_history,
    analysis.sales_coverage,
    analysis.vehicle_safety_profile,
    building_blocks.parent_rates,
    building_blocks.recounted_model_tracker,
    building_blocks.registered_model_tracker,
    ingestion.dictionary_fields,
    ingestion.request_urls,
    monitoring.vanished_models,
    tracking.due_rating_variants,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", JVM_ONLY, ids=lambda query: query.__name__)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, sample_dir, plan_of, query
):
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian|SinglePartition",
        plan_of(query(spark, sample_dir)),
    )


def test_duplicates_are_dropped_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"row_number\(\), 1, Partial",
        plan_of(building_blocks.first_complaints(spark, sample_dir)),
    )


def test_compacted_table_read_prunes_columns_without_shuffle(
    spark, awkward_dir, plan_of
):
    store = working_store(spark, awkward_dir)
    compact_feed(store, COMPLAINT_FEED)
    plan = plan_of(read_deduplicated_complaints(store, "make"))
    assert "ReadSchema: struct<make:string>" in plan
    assert "Exchange" not in plan


def test_sampling_avoids_global_sort_and_pushes_down_filters(
    spark, sample_dir, plan_of
):
    plan = plan_of(tracking.due_recalls(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan
    assert "EqualTo(feed,recalls)" in plan
    assert "LessThan(last_updated" in plan


def test_recorded_fetch_pushes_down_endpoint_filter(spark, sample_dir, plan_of):
    store = working_store(spark, sample_dir)
    plan = plan_of(
        build_recorded_service(store).fetch(
            build_requests("recalls", "models", store.read(MAKE_TRACKER))
        )
    )
    assert "EqualNullSafe(feed,recalls), EqualNullSafe(endpoint,models)" in plan


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_unpack_parses_response_body_once(spark, sample_dir, plan_of, feed):
    plan = plan_of(
        accepted_records(feed.unpack(read_input(spark, sample_dir, API_RESPONSES)))
    )
    assert plan.lower().count("structfield(results,") == 1


@pytest.mark.parametrize(
    "query", [ingestion.parse_complaint_responses, ingestion.parse_rating_responses]
)
def test_validated_records_are_not_reparsed(spark, awkward_dir, plan_of, query):
    assert "from_json" not in plan_of(query(spark, awkward_dir))


def test_crawl_parses_json_only_when_landing_responses(spark, awkward_dir, monkeypatch):
    store = working_store(spark, awkward_dir)
    tables_with_parsing = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        if "from_json" in writer._df._jdf.queryExecution().analyzed().toString():
            tables_with_parsing.append(path.split("/")[-2])
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    refresh_feed(store, build_recorded_service(store), RUN, RATING_FEED)
    assert tables_with_parsing == [LANDED_RESPONSES.name] * len(
        ["years", "makes", "models", "variants", "records"]
    )


def test_replay_resolves_requests_in_one_shuffle(spark, sample_dir, plan_of):
    store = working_store(spark, sample_dir)
    requests_df = build_requests("recalls", "models", store.read(MAKE_TRACKER))
    assert (
        plan_of(ReplayedService(store.read(API_RESPONSES)).fetch(requests_df)).count(
            ") Exchange"
        )
        == 1
    )


def test_skewed_key_is_split_across_tasks(spark, configure, plan_of):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    skewed_df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    configure(skew_join_conf)
    totals_df = with_group_totals(skewed_df, ["key"], count("*").alias("size"))
    assert totals_df.toArrow()["size"].to_pylist().count(20_000) == 20_000
    assert "skew=true" in plan_of(totals_df)


def test_repeatedly_upserted_keys_are_broadcast_once(spark, store, plan_of):
    table = Table("tally", build_schema(key=LONG, day=LONG), key=("key",))
    store.replace(table, spark.range(1000).selectExpr("id AS key", "0L AS day"))
    for day in range(1, 6):
        store.upsert(table, spark.range(100).selectExpr("id AS key", f"{day}L AS day"))
    df = store.read(table)
    assert sorted(df.collect()) == [(key, 5 if key < 100 else 0) for key in range(1000)]
    assert re.findall(r"BroadcastQueryStage .*rowCount=(\d+)", plan_of(df)) == ["100"]
