"""Tests for the table store, including crash recovery and idempotent named steps."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, md5, raise_error

from roadledger import Store
from roadledger.concurrency import run_concurrently
from roadledger.operators.dedup import distinct_rows
from roadledger.schemas import COMPLAINTS, LONG, RATINGS, STRING, Table, build_schema
from roadledger.scratch import new_scratch_path
from roadledger.sources.store import MAX_LIVE_FOLDERS
from tests.builders import complaint, make_df
from tests.comparison import assert_same_rows

NOTES = Table("notes", build_schema(key=STRING, n=LONG), key=("key",))


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(
        spark, NOTES, [dict(zip(NOTES.columns, row)) for row in rows]
    )


def test_missing_table_reads_as_empty_and_empty_batch_preserves_schema(store, notes):
    assert store.read(NOTES).schema == NOTES.schema
    store.append(NOTES, notes().select("n"))
    assert store.read(NOTES).schema == NOTES.schema
    assert store.read(NOTES).isEmpty()


def test_append_resolves_columns_by_name(store, notes):
    store.append(NOTES, notes(("a", 1)).select("n", "key", lit(0).alias("undeclared")))
    store.append(NOTES, notes(("b", 2)).select("key"))
    assert_same_rows(store.read(NOTES), [("a", 1), ("b", None)])


def test_append_rejects_column_type_mismatch(store, notes):
    with pytest.raises(TypeError, match="notes.n is bigint, not string"):
        store.append(NOTES, notes(("a", 1)).withColumn("n", lit("one")))


def test_compaction_rewrites_table_and_keeps_prior_snapshot_readable(store, notes):
    store.append(NOTES, notes(("a", 1), ("a", 1)))
    snapshot_df = store.read(NOTES)
    store.compact(NOTES, distinct_rows)
    assert store.is_compact(NOTES)
    assert (snapshot_df.count(), store.read(NOTES).count()) == (2, 1)
    assert store.superseded(NOTES) == [f"{store.root}/notes/00000001-append"]
    store.append(NOTES, notes(("a", 1)))
    assert not store.is_compact(NOTES)


def test_extend_inserts_only_new_keys_and_keeps_table_compact(store, notes):
    store.extend(NOTES, notes(("a", 1), (None, 1)))
    assert_same_rows(
        store.extend(NOTES, notes(("a", 2), (None, 2), ("b", 2))), [("b", 2)]
    )
    assert_same_rows(store.read(NOTES), [("a", 1), (None, 1), ("b", 2)])
    assert store.is_compact(NOTES)


def test_failed_write_is_not_committed_and_can_be_retried(store, notes):
    store.append(NOTES, notes(("a", 1)))
    with pytest.raises(SparkRuntimeException):
        store.replace(
            NOTES,
            store.read(NOTES).withColumn("n", raise_error("lost").cast("long")),
            "step",
        )
    assert_same_rows(store.read(NOTES), [("a", 1)])
    store.replace(NOTES, notes(("b", 2)), "step")
    assert_same_rows(store.read(NOTES), [("b", 2)])


def test_named_step_is_idempotent_and_returns_original_rows(spark, store, notes):
    store.append(NOTES, notes(("a", 1)), "monday")
    reopened_store = Store(spark, store.root)
    assert_same_rows(
        reopened_store.append(NOTES, notes(("b", 2)), "monday"), [("a", 1)]
    )
    assert_same_rows(reopened_store.read(NOTES), [("a", 1)])


def test_merging_versions_preserves_upsert_and_append_semantics(
    store, notes, monkeypatch
):
    monkeypatch.setattr("roadledger.sources.store.MAX_LIVE_FOLDERS", 3)
    store.append(NOTES, notes(("a", 0), ("a", 0), ("b", 0), (None, 0)))
    for n in (3, 2, 1):
        store.upsert(NOTES, notes(("a", n), (None, n)))
        assert_same_rows(store.read(NOTES), [("a", n), ("b", 0), (None, n)])
    store.append(NOTES, notes(("a", 9)))
    assert_same_rows(store.read(NOTES), [("a", 1), ("a", 9), ("b", 0), (None, 1)])


def count_active_versions(store: Store, table: Table) -> int:
    return len(store.versions(table.name).complete()) - len(store.superseded(table))


def test_small_batches_are_merged_without_rewriting_large_base_version(spark, store):
    def make_range_df(start: int, end: int):
        return spark.range(start, end, 1, 1).select(
            md5(col("id").cast("string")).alias("key"), col("id").alias("n")
        )

    store.replace(NOTES, make_range_df(100, 20_000))
    for batch_id in range(100):
        store.append(NOTES, make_range_df(batch_id, batch_id + 1), f"batch-{batch_id}")
    store.append(NOTES, make_range_df(0, 1), "batch-0")
    assert count_active_versions(store, NOTES) <= MAX_LIVE_FOLDERS
    assert not any(path.endswith("replace") for path in store.superseded(NOTES))
    assert_same_rows(store.read(NOTES), make_range_df(0, 20_000))


def test_merging_recent_versions_preserves_upserted_values(
    spark, store, notes, monkeypatch
):
    monkeypatch.setattr("roadledger.sources.store.MAX_LIVE_FOLDERS", 5)
    expected = {str(i): i for i in range(5000)}
    store.add_new(NOTES, notes(*expected.items()))
    for n, key in enumerate(["1", "x", "x", "1", "y", "2", "y", "x"]):
        (store.upsert if key in expected else store.extend)(NOTES, notes((key, n)))
        expected[key] = n
    assert count_active_versions(store, NOTES) <= 5 and not store.is_rewritten(NOTES)
    assert_same_rows(store.read(NOTES), expected.items())


def test_lookup_on_compacted_table_uses_data_skipping(spark, store, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    store.append(RATINGS, spark.range(8000).toDF("vehicle_id"))
    store.compact(RATINGS, distinct_rows)
    configure({"spark.sql.adaptive.enabled": "false"})
    matched_df = store.look_up(RATINGS, spark.range(7, 9).toDF("vehicle_id")).select(
        "vehicle_id"
    )
    assert sorted(row.vehicle_id for row in matched_df.collect()) == [7, 8]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 8000 / 3


def test_input_files_are_not_modified(spark, store_with):
    store = store_with(complaints=[complaint(1), complaint(1)])
    original_bytes = Path(store.inputs, "complaints.parquet").read_bytes()
    store.append(COMPLAINTS, make_df(spark, COMPLAINTS, [complaint(2)]))
    assert store.read(COMPLAINTS).count() == 3
    assert store.compact(COMPLAINTS, distinct_rows).count() == 2
    assert Path(store.inputs, "complaints.parquet").read_bytes() == original_bytes


def test_store_persists_input_path_and_rejects_mismatch(spark, store_with, tmp_path):
    input_dir = store_with(complaints=[complaint(1)]).inputs
    for input_arg in (input_dir, None, f"{input_dir}/", Path(input_dir)):
        assert Store.open(spark, tmp_path, input_arg).read(COMPLAINTS).count() == 1
    with pytest.raises(ValueError, match="was started from"):
        Store.open(spark, str(tmp_path), store_with().inputs)


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path), str(tmp_path / "absent"))


def test_parameter_binding_prevents_sql_injection(store_with):
    store = store_with(complaints=[complaint(1, make="D'AVRENNE"), complaint(2)])
    for make, expected in (("D'AVRENNE", 1), ("x' OR 'a' = 'a", 0)):
        assert (
            store.sql(
                "SELECT count(*) FROM complaints WHERE make = :make", {"make": make}
            ).first()[0]
            == expected
        )


def fake_cluster_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    assert new_scratch_path(
        fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}), "x"
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_cluster_session({}), "x")


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
