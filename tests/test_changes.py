"""Tests for incremental daily runs and change logs."""

from collections import Counter, defaultdict

from roadledger import Store, schemas
from roadledger.plans.daily import WORKING_TABLES, run_daily
from roadledger.plans.publish import DATASETS, RELEASES
from roadledger.queries import crawling
from roadledger.queries.defaults import (
    NEXT_DAY_DROPS,
    NEXT_DAY_RESPONSES,
    RUN,
    working_store,
)
from roadledger.reports.changes import complaint_revisions, release_changes
from roadledger.sources.delimited import write_csv
from roadledger.sources.service import RecordedService
from tests.builders import (
    NOW,
    VEHICLE_A,
    VEHICLE_B,
    ago,
    complaint,
    collect_dicts,
    make_df,
    response,
)
from tests.comparison import assert_same_rows

RECORD_TABLES = (schemas.COMPLAINTS, schemas.RATINGS, schemas.RECALLS)
COMPARED_TABLES = (*RECORD_TABLES, schemas.INVESTIGATIONS, *WORKING_TABLES)


def count_rows(store: Store, table: schemas.Table) -> Counter:
    return Counter(
        (row["make"], *row.values()) for row in collect_dicts(store.read(table))
    )


def test_incremental_run_writes_only_fetched_keys_and_matches_full_rewrite(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = working_store(spark, awkward_dir)

    def run_and_snapshot_first_day(store: Store, service, run) -> None:
        run_daily(store, service, run)
        for table in (*COMPARED_TABLES, schemas.CAR_SALES) if run == RUN else ():
            store.read(table).write.parquet(f"{tmp_path}/{table.name}.parquet")

    monkeypatch.setattr(crawling, "working_store", lambda spark, data_dir: store)
    monkeypatch.setattr(crawling, "run_daily", run_and_snapshot_first_day)
    counts_df = crawling.second_day(spark, awkward_dir)
    for tracker in (
        schemas.MAKE_TRACKER,
        schemas.MODEL_TRACKER,
        schemas.RATING_TRACKER,
    ):
        assert not store.is_rewritten(tracker)
    for table in RECORD_TABLES:
        assert [RUN.name in path for path in store.superseded(table)] == [True]

    reference_store = working_store(spark, str(tmp_path))
    before = {
        table.name: count_rows(reference_store, table) for table in COMPARED_TABLES
    }
    reference_store.replace(schemas.INVESTIGATION_DROPS, store.read(NEXT_DAY_DROPS))
    run_daily(
        reference_store,
        RecordedService(store.read(NEXT_DAY_RESPONSES)),
        RUN.days_later(1),
    )
    expected = []
    for table in COMPARED_TABLES:
        old, new = before[table.name], count_rows(reference_store, table)
        assert count_rows(store, table) == new
        for make in {row[0] for row in old + new}:
            totals = (
                sum(n for row, n in rows.items() if row[0] == make)
                for rows in (new, new - old, old - new)
            )
            expected.append((table.name, make, *totals))
    assert_same_rows(counts_df, expected)


def test_change_log_lists_added_removed_and_changed_keys(
    spark, awkward_dir, monkeypatch
):
    store = working_store(spark, awkward_dir)
    monkeypatch.setattr(crawling, "working_store", lambda spark, data_dir: store)
    changes_df = crawling.release_changes(spark, awkward_dir)
    release_dirs = [release.path for release in store.versions(RELEASES).complete()]

    expected = []
    for dataset in DATASETS.values():
        rows_by_key = defaultdict(lambda: ([], []))
        for release_index, release_dir in enumerate(release_dirs):
            for row in collect_dicts(dataset.read(spark, release_dir)):
                rows_by_key[tuple(row[name] for name in dataset.key)][
                    release_index
                ].append(tuple(row.values()))
        for key, (old, new) in rows_by_key.items():
            if Counter(old) == Counter(new):
                continue
            entry = dict(
                zip(dataset.key, key),
                dataset=dataset.name,
                old_rows=len(old),
                new_rows=len(new),
            )
            entry = {
                "component": entry.get("compname"),
                "campaign_number": entry.get("campno"),
            } | entry
            entry["model_year"] = (
                None if entry.get("model_year") is None else str(entry["model_year"])
            )
            entry["change_kind"] = (
                "changed" if old and new else "added" if new else "removed"
            )
            changed_columns = (
                name
                for name, a, b in zip(dataset.schema.names, zip(*old), zip(*new))
                if set(a) != set(b)
            )
            entry["changed_columns"] = (
                ",".join(changed_columns) if old and new else None
            )
            expected.append(tuple(map(entry.get, schemas.RELEASE_CHANGES.columns)))
    assert {row[-4] for row in expected} == {"added", "removed", "changed"}
    assert_same_rows(changes_df, expected)
    assert release_changes(store, release_dirs[1], release_dirs[1]).isEmpty()


def test_dataset_without_changed_keys_is_read_once(spark, store, tmp_path, monkeypatch):
    def write_release(name: str, **rows_by_dataset: list[dict]) -> str:
        for dataset in DATASETS.values():
            df = make_df(
                spark,
                schemas.Table(dataset.name, dataset.schema),
                rows_by_dataset.get(dataset.name, []),
            )
            write_csv(df.coalesce(1), f"{tmp_path}/{name}/{dataset.name}")
        return f"{tmp_path}/{name}"

    original_replace = store.replace
    reread_datasets = set()

    def spy_replace(table: schemas.Table, df):
        reread_datasets.update(
            path.split("/")[-2] for path in df.inputFiles() if path.endswith(".csv")
        )
        return original_replace(table, df)

    monkeypatch.setattr(store, "replace", spy_replace)
    old = write_release(
        "old", complaints=[complaint(1), complaint(2)], recalls=[{"remedy": "a"}]
    )
    new = write_release(
        "new",
        complaints=[complaint(1), complaint(None), complaint(None)],
        recalls=[{}, {}],
    )
    changes_df = release_changes(store, old, new).select(
        "dataset", "odi_number", *schemas.RELEASE_CHANGES.columns[-4:]
    )
    expected = [
        ("complaints", 2, "removed", 1, 0, None),
        ("complaints", None, "added", 0, 2, None),
        ("recalls", None, "changed", 1, 2, "remedy"),
    ]
    assert_same_rows(changes_df, expected)
    assert reread_datasets == {"recalls"}


def test_complaint_revisions_use_latest_successful_response_per_vehicle(
    spark, store_with
):
    stored = [
        complaint(1, number_of_injuries=1),
        complaint(2),
        complaint(3, summary="same"),
        complaint(4, **VEHICLE_B),
    ]
    api_records = [
        {"odiNumber": 1, "numberOfInjuries": 3, "fire": True},
        {"odiNumber": 1},
        {"odiNumber": 3, "summary": "same"},
    ]
    first_day = [
        response(
            "complaints",
            "records",
            [{"odiNumber": 2}],
            fetched_at=ago(hours=-5),
            **VEHICLE_A,
        )
    ]
    next_day = [response("complaints", "records", api_records, **VEHICLE_A)]
    next_day += [
        response("complaints", "records", http_status=500, **vehicle)
        for vehicle in (VEHICLE_A, VEHICLE_B)
    ]
    response_dfs = [
        make_df(spark, schemas.API_RESPONSES, day) for day in (first_day, next_day)
    ]
    actual_df = complaint_revisions(store_with(complaints=stored), response_dfs).drop(
        *schemas.VEHICLE_KEY
    )
    assert_same_rows(
        actual_df,
        [
            (1, "revised", NOW, "fire,number_of_injuries", 2, None),
            (2, "unlisted", NOW, None, None, None),
        ],
    )
