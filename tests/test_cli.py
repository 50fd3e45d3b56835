"""Tests for the command-line interface."""

from functools import partial

import pytest

from roadledger import cli, schemas
from roadledger.plans.publish import read_release
from roadledger.sources.field_names import DEFAULT_FIELD_NAMES
from tests.builders import (
    VEHICLE_A,
    ago,
    make_archive,
    complaint,
    drop,
    make_data_dictionary,
    response,
    tracker_row,
    write_rows,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def invoke_cli(store, *args) -> None:
        cli.main(
            [
                *map(str, args),
                "--store",
                store.root,
                "--inputs",
                store.inputs,
                "--as-of",
                "2024-01-31T12:00",
            ]
        )

    return invoke_cli


def test_imports_downloaded_files_and_publishes_release(
    run, store_with, tmp_path, capsys
):
    store = store_with(complaints=[complaint(1)])
    run_cli = partial(run, store)
    (tmp_path / "sales.csv").write_text(
        "Automaker,Umbrella,Year,Sold Autos,Status,World Rank\nACME,Group,2024,4,,1\n"
    )
    (tmp_path / "cases.zip").write_bytes(make_archive("PE1\tACME\n"))
    (tmp_path / "INV.txt").write_text(make_data_dictionary())

    run_cli("import-sales", tmp_path / "sales.csv")
    run_cli("import-drops", tmp_path)
    sections = [
        f"--section={name}" for name in ("complaint_rate", "investigations", "publish")
    ]
    run_cli("daily", *sections, "--alias=ACME=Acme")
    assert_same_rows(
        store.read(schemas.COMPLAINT_RATE), [("Group", "Acme", 2024, 4, 1, 1, 0.25)]
    )
    assert_same_rows(
        read_release(store)["investigations"].select("action_number", "make"),
        [("PE1", "ACME")],
    )
    assert "rating_tracker" in capsys.readouterr().out


def test_truncated_download_preserves_previous_release(run, store_with):
    # The archive is intentionally truncated.
    truncated_drop = drop(1, zip_bytes=make_archive("PE2\tACME\n")[:-9])
    store = store_with(
        investigations=[{"action_number": "PE1"}], investigation_drops=[truncated_drop]
    )
    run(store, "daily", "--section=publish")
    with pytest.raises(SystemExit, match="nothing was published"):
        run(store, "daily", "--section=investigations", "--section=publish")
    assert_same_rows(
        read_release(store)["investigations"].select("action_number"), [("PE1",)]
    )
    assert_same_rows(
        store.read(schemas.INVESTIGATIONS).select("action_number"), [("PE1",)]
    )
    assert_same_rows(
        store.read(schemas.REJECTED_INVESTIGATIONS), [(1, "bad_archive", None)]
    )


def test_field_name_overrides_apply_to_crawl_and_load(run, store_with):
    overrides = {
        "recalls.campaign_number": "Id",
        "ratings.overall_rating": "Stars",
        "investigations.action_number": "CASE",
    }
    field_names = DEFAULT_FIELD_NAMES.renamed(overrides)
    campaigns = [
        {"Id": number, "ModelYear": "2024", "Make": "ACME", "Model": "A"}
        for number in ("V1", "V2", "V3")
    ]
    unrated = dict.fromkeys(field_names.ratings.values()) | {
        "Stars": "Not Rated",
        "VehicleId": 7,
    }
    store = store_with(
        model_tracker=[tracker_row("recalls", ago(days=99))],
        rating_tracker=[
            {
                "vehicle_id": 7,
                "last_updated": ago(days=99),
                "fetched_ratings": False,
                "rated": False,
            }
        ],
        api_responses=[
            response("recalls", "records", campaigns, **VEHICLE_A),
            response("ratings", "records", [unrated], vehicle_id=7),
        ],
        investigation_drops=[
            drop(
                1,
                "PE1",
                dictionary_text=make_data_dictionary(
                    field_names.investigations.values()
                ),
            )
        ],
    )
    sections = [
        f"--section={name}" for name in ("ratings", "recalls", "investigations")
    ]
    run(
        store,
        "daily",
        *sections,
        *(f"--field-name={column}={name}" for column, name in overrides.items()),
    )
    assert_same_rows(
        store.read(schemas.RECALLS).select("campaign_number"),
        [("V1",), ("V2",), ("V3",)],
    )
    assert_same_rows(
        store.read(schemas.RATINGS).select("vehicle_id", "overall_rating"),
        [(7, "Not Rated")],
    )
    assert_same_rows(
        store.read(schemas.RATING_TRACKER).select("fetched_ratings", "rated"),
        [(True, False)],
    )
    assert_same_rows(
        store.read(schemas.INVESTIGATIONS).select("action_number"), [("PE1",)]
    )
    with pytest.raises(ValueError, match="recalls.campaign is not a column"):
        run(store, "daily", "--field-name=recalls.campaign=Id")


def test_cap_option_limits_crawl_requests(run, store_with):
    tracker = [tracker_row("complaints", ago(days=9), model=model) for model in "ABC"]
    store = store_with(
        model_tracker=tracker,
        api_responses=[response("complaints", "records", **VEHICLE_A)],
    )
    run(store, "catch-up", "--days=1", "--complaint-cap=2")
    assert store.read(schemas.ISSUED_REQUESTS).count() == 2


def test_crawl_without_service_exits_with_error(run, store_with):
    with pytest.raises(SystemExit, match="nothing to crawl"):
        run(store_with(), "daily")


def test_streams_reports_and_sql_share_the_store(spark, run, store_with, tmp_path):
    run_cli = partial(run, store_with())
    write_rows(
        tmp_path / "landing" / "1.parquet",
        schemas.COMPLAINTS,
        [complaint(1, components="BRAKES")] * 2,
    )
    run_cli("stream", "new_complaints", "--landing", tmp_path / "landing")
    run_cli("report", "top_components", "--output", tmp_path / "top")
    statement = "SELECT odi_number FROM complaints WHERE make = :make"
    run_cli("sql", statement, "--parameter=make=ACME", "--output", tmp_path / "sql")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "top")), [("ACME", "A", 1, "BRAKES", 1, 1.0)]
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "sql")), [(1,)])


@pytest.mark.parametrize("name", cli.REPORTS)
def test_every_report_runs_on_empty_tables(run, store_with, name):
    run(store_with(), "report", name)
