"""Tests for the reusable DataFrame transformations."""

from collections import Counter
from datetime import date, timedelta
from hashlib import md5
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, lit

from roadledger.operators import columns, dedup, joins, ordering, sets
from roadledger.operators.timeline import (
    day_range_window,
    with_event_window_totals,
    build_validity_periods,
)
from roadledger.schemas import COMPLAINTS, LONG, RECALLS, STRING, build_schema
from tests.builders import NOW, ago, complaint, collect_dicts, make_df
from tests.comparison import assert_same_rows

sample_strings = st.sampled_from([None, "", "a", "B", "ｚ", "🚗"])
small_tables = st.lists(
    st.tuples(sample_strings, st.integers(0, 1), sample_strings, sample_strings),
    min_size=30,
    max_size=80,
)
KEEP_EARLIEST = dedup.DedupRule(("key",), "time", asc)


def reference_earliest_rows(rows: list[tuple]) -> list[tuple]:
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    return [next(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


@given(small_tables, st.integers(1, 5))
def test_dedup_keeps_same_row_regardless_of_partitioning(spark, rows, num_partitions):
    df = spark.createDataFrame(
        rows, "key string, time int, wide string, wanted string"
    ).repartition(num_partitions)
    expected = reference_earliest_rows(rows)
    key_counts = Counter(row[0] for row in rows)
    assert_same_rows(KEEP_EARLIEST(KEEP_EARLIEST(df)), expected)
    assert_same_rows(
        KEEP_EARLIEST.with_copies(df), [(*row, key_counts[row[0]]) for row in expected]
    )


@given(rows=small_tables)
def test_unselected_columns_still_break_ties(spark, rows):
    rows += [
        ("settled", 0, "z", "kept"),
        ("settled", 1, "a", "lost"),
        ("tied", 0, "a", "z"),
        ("tied", 0, "b", "a"),
    ]
    df = spark.createDataFrame(rows, "key string, time int, wide string, wanted string")
    expected = [(key, wanted) for key, _, _, wanted in reference_earliest_rows(rows)]
    assert_same_rows(KEEP_EARLIEST(df).select("key", "wanted"), expected)


def test_complaint_dedup_keeps_earliest_ingested_row(spark):
    rows = [
        complaint(1, make="A", ingested_at=NOW),
        complaint(1, make="Z", ingested_at=ago(days=1)),
    ]
    assert [
        row["make"]
        for row in collect_dicts(
            dedup.first_complaint(make_df(spark, COMPLAINTS, rows))
        )
    ] == ["Z"]


@pytest.mark.parametrize(
    ("rule", "actions", "kept"),
    [
        (dedup.recall_per_campaign, ["EA1", None, "PE2"], None),
        (dedup.recall_per_campaign, ["EA1", "", "PE2"], "PE2"),
        (dedup.recall_per_component, ["PE2", None, "EA1"], "EA1"),
        (dedup.recall_per_component, [None, None], None),
    ],
)
def test_recall_dedup_rules_sort_action_numbers_in_opposite_order(
    spark, rule, actions, kept
):
    recalls_df = make_df(
        spark, RECALLS, [{"action_number": action} for action in actions]
    )
    assert [row["action_number"] for row in collect_dicts(rule(recalls_df))] == [kept]


def test_missing_columns_raise_in_select_strict_and_are_otherwise_null_filled(spark):
    df = spark.createDataFrame([(1, "x")], "a long, extra string")
    with pytest.raises(ValueError, match="missing columns: A, b"):
        columns.select_strict(df, ["A", "b"])
    padded_df = columns.add_missing_columns(df, build_schema(a=LONG, b=STRING))
    assert padded_df.dtypes == [("a", "bigint"), ("extra", "string"), ("b", "string")]
    assert collect_dicts(
        columns.conform_to_schema(df, build_schema(b=STRING, a=LONG))
    ) == [{"b": None, "a": 1}]


def test_canonicalize_values_replaces_only_exact_matches(spark):
    df = spark.createDataFrame(
        [("X Y", "X Y"), ("X YZ", None)], "make string, note string"
    )
    assert_same_rows(
        columns.canonicalize_values(df, "make", {"X Y": "X-Y"}),
        [("X-Y", "X Y"), ("X YZ", None)],
    )


def test_update_by_key_overwrites_matches_and_never_inserts(spark):
    target_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)], "key string, n int"
    )
    updates_df = spark.createDataFrame(
        [("a", 9), ("b", None), ("new", 7), (None, 8)], "key string, n int"
    )
    expected = [("a", 9), ("a", 9), ("b", None), ("c", 4), (None, 5)]
    assert_same_rows(joins.update_by_key(target_df, updates_df, ["key"]), expected)


def test_null_join_keys_match_only_in_null_safe_anti_join(spark):
    left_df = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    right_df = spark.createDataFrame([("a", 2), (None, 3)], "key string, n long")
    assert_same_rows(joins.null_safe_anti_join(left_df, right_df, ["key"]), [("b",)])
    assert_same_rows(
        joins.exclude_completed(left_df, right_df, "key", col("n") > 0),
        [("b",), (None,)],
    )
    assert_same_rows(
        joins.lookup_counts(left_df, right_df, ["key"]), [("a", 2), ("b", 0), (None, 0)]
    )


def test_sample_n_returns_exact_size_and_is_deterministic_per_seed(spark):
    def sample_ids(seed: int, n: int, num_partitions: int) -> list[int]:
        return [
            row.id
            for row in ordering.sample_n(
                spark.range(0, 300, 1, num_partitions), ["id"], n, seed
            ).collect()
        ]

    expected_ids = sorted(
        range(300), key=lambda key: md5(f"7|{key}".encode()).hexdigest()
    )
    assert (
        sample_ids(7, 5, 1)
        == sample_ids(7, 5, 6)
        == expected_ids[:5]
        != sample_ids(8, 5, 1)
    )
    assert sample_ids(7, 500, 3) == expected_ids


def test_merge_catalog_is_idempotent(spark):
    existing_df = spark.createDataFrame(
        [("a", None), ("a", None), ("gone", "x")], "make string, model string"
    )
    batch_df = spark.createDataFrame([("a",), ("A",), ("A",)], "make string")
    merged_df = sets.merge_catalog(existing_df, batch_df)
    assert_same_rows(
        merged_df, [("a", None, False), ("gone", "x", False), ("A", None, True)]
    )
    assert_same_rows(
        sets.merge_catalog(merged_df.drop("is_new"), batch_df),
        merged_df.withColumn("is_new", lit(False)),
    )


points = st.lists(
    st.tuples(st.sampled_from("ab"), st.dates(date(2024, 1, 1), date(2024, 1, 20))),
    min_size=10,
)


@given(points, points)
def test_event_window_totals_match_brute_force_range_join(spark, probes, events):
    def count_events_in_window(key: str, day: date) -> int | None:
        return (
            sum(
                key == event_key and -3 <= (event_day - day).days <= 1
                for event_key, event_day in events
            )
            or None
        )

    actual_df = with_event_window_totals(
        spark.createDataFrame(probes, "key string, day date"),
        spark.createDataFrame(events, "key string, day date").withColumn("n", lit(1)),
        ["key"],
        {"nearby": F.sum("n").over(day_range_window(["key"], -3, 1))},
    )
    assert_same_rows(
        actual_df, [(*probe, count_events_in_window(*probe)) for probe in probes]
    )


@given(st.lists(st.sampled_from([None, "a", "a", "a", "b"]), min_size=60, max_size=120))
@pytest.mark.parametrize("slices", [5, 40])
def test_validity_periods_are_merged_across_time_slices(spark, slices, values):
    observations = [
        (1, NOW + timedelta(seconds=second), value)
        for second, value in enumerate(values)
    ]
    runs = [list(run) for _, run in groupby(observations, key=lambda row: row[2])]
    end_times = [run[0][1] for run in runs[1:]] + [None]
    prev_values = [None] + [run[0][2] for run in runs]
    expected = [
        (1, run[0][1], end, run[0][2], prev, len(run))
        for run, end, prev in zip(runs, end_times, prev_values)
    ]
    df = spark.createDataFrame(observations, "key int, time timestamp, value string")
    assert_same_rows(
        build_validity_periods(df, "key", "time", "value", slices), expected
    )
