"""Command-line interface for running jobs, reports and streams against a store."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timezone
from typing import TypeVar

from pyspark.sql import DataFrame

from roadledger.config import FetchPolicy, RunConfig
from roadledger.learning import accounts, recall_risk, themes
from roadledger.plans import (
    backlog,
    daily,
    feeds,
    flat_files,
    investigations,
    publish,
    sales,
)
from roadledger.reports import (
    changes,
    complaints,
    crawl_health,
    defects,
    estimates,
    parents,
    quality,
    vehicles,
)
from roadledger.schemas import (
    API_RESPONSES,
    CAR_SALES,
    INVESTIGATION_DROPS,
    LANDED_RESPONSES,
    REJECTED_RESPONSES,
    TABLES,
)
from roadledger.session import build_session
from roadledger.sources.field_names import DEFAULT_FIELD_NAMES
from roadledger.sources.service import LiveService, RecordedService, Service
from roadledger.sources.store import Store
from roadledger.streaming.complaints import (
    stream_complaint_rate,
    stream_urgent_recall_alerts,
)
from roadledger.streaming.landing import LandingZone
from roadledger.streaming.records import stream_dedup, stream_upsert
from roadledger.streaming.responses import stream_fetch_health, stream_response_ingest

Settings = TypeVar("Settings", RunConfig, FetchPolicy)

REPORTS: dict[str, Callable[[Store, RunConfig], DataFrame]] = {
    "tracker_freshness": lambda store, run: crawl_health.tracker_freshness(
        store, run.as_of
    ),
    "tracker_reconciliation": lambda store, run: crawl_health.tracker_reconciliation(
        store
    ),
    "crawl_backlog": lambda store, run: crawl_health.crawl_backlog(store, run),
    "quarantine_summary": lambda store, run: crawl_health.quarantine_summary(
        store.read(REJECTED_RESPONSES)
    ),
    "response_schema_drift": lambda store, run: crawl_health.response_schema_drift(
        store.read(LANDED_RESPONSES)
    ),
    "vanished_models": lambda store, run: crawl_health.vanished_models(
        store, store.read(LANDED_RESPONSES), run.field_names
    ),
    "audit_archives": lambda store, run: investigations.audit_archives(
        store.read(INVESTIGATION_DROPS), run.field_names
    ),
    "investigation_changes": lambda store, run: quality.investigation_changes(
        store, store.read(INVESTIGATION_DROPS), run.field_names
    ),
    "complaint_revisions": lambda store, run: changes.complaint_revisions(
        store, [store.read(LANDED_RESPONSES)], run.field_names
    ),
    "validate_declared_types": lambda store, run: quality.validate_declared_types(
        store
    ),
    "complaint_conflicts": lambda store, run: quality.complaint_conflicts(store),
    "recall_conflicts": lambda store, run: quality.recall_conflicts(store),
    "make_spellings": lambda store, run: quality.make_spellings(store),
    "complaint_products": lambda store, run: complaints.complaint_products(store),
    "complaint_harm_totals": lambda store, run: complaints.complaint_harm_totals(store),
    "top_components": lambda store, run: complaints.top_components(store),
    "priority_make_trend": lambda store, run: complaints.priority_make_trend(
        store, run.priority_make
    ),
    "complaint_spikes": lambda store, run: complaints.complaint_spikes(store),
    "recalls_with_investigations": lambda store, run: defects.recalls_with_investigations(
        store
    ),
    "investigation_outcomes": lambda store, run: defects.investigation_outcomes(
        store, run.as_of.date()
    ),
    "complaints_around_recalls": lambda store, run: defects.complaints_around_recalls(
        store
    ),
    "complaints_before_investigations": lambda store, run: defects.complaints_before_investigations(
        store
    ),
    "defect_families": lambda store, run: defects.defect_families(store),
    "vehicle_safety_profile": lambda store, run: vehicles.vehicle_safety_profile(store),
    "harm_by_rating": lambda store, run: vehicles.harm_by_rating(store),
    "rating_history": lambda store, run: vehicles.rating_history(store),
    "linked_vehicles": lambda store, run: vehicles.linked_vehicles(store),
    "sales_coverage": lambda store, run: parents.sales_coverage(store),
    "parent_scorecard": lambda store, run: parents.parent_scorecard(store),
    "approx_distinct_complaints": lambda store, run: estimates.approx_distinct_complaints(
        store
    ),
    "approx_filing_delay": lambda store, run: estimates.approx_filing_delay(store),
    "approx_frequent_defects": lambda store, run: estimates.approx_frequent_defects(
        store
    ),
    "learn_crash_reports": lambda store, run: accounts.learn_crash_reports(
        store, run.as_of.date()
    ),
    "learn_complaint_component": lambda store, run: accounts.learn_complaint_component(
        store, run.as_of.date()
    ),
    "learn_recall_risk": lambda store, run: recall_risk.learn_recall_risk(
        store, run.as_of.year
    ),
    "complaint_themes": lambda store, run: themes.complaint_themes(store, run.seed),
}

STREAMS: dict[str, Callable[[Store, LandingZone, RunConfig], DataFrame]] = {
    "new_complaints": lambda store, landing, run: stream_dedup(
        store, landing, feeds.COMPLAINT_FEED
    ),
    "latest_ratings": lambda store, landing, run: stream_upsert(
        store, landing, feeds.RATING_FEED
    ),
    "recall_upsert": lambda store, landing, run: stream_upsert(
        store, landing, feeds.RECALL_FEED
    ),
    "response_ingest": lambda store, landing, run: stream_response_ingest(
        store, landing
    ),
    "fetch_health": lambda store, landing, run: stream_fetch_health(store, landing),
    "complaint_rate": lambda store, landing, run: stream_complaint_rate(
        store, landing, run.make_aliases
    ),
    "urgent_recall_alerts": lambda store, landing, run: stream_urgent_recall_alerts(
        store, landing
    ),
}

_FEEDS = {feed.name: feed for feed in feeds.FEEDS}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("roadledger").setLevel(logging.INFO)
    if options.seed is None:
        options.seed = options.as_of.toordinal()
    options.make_aliases = dict(options.alias)
    options.field_names = DEFAULT_FIELD_NAMES.renamed(dict(options.field_name))

    store = Store.open(build_session(options.master), options.store, options.inputs)
    result = options.command(store, _build_settings(RunConfig, options), options)
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(truncate=60)


def _run_daily(
    store: Store, run: RunConfig, options: argparse.Namespace
) -> DataFrame | None:
    """Refresh complaints, the complaint rate, ratings, recalls and investigations, then publish."""
    sections = options.section or list(daily.SECTIONS)
    needs_service = any(name in _FEEDS for name in sections)
    try:
        daily.run_daily(
            store,
            _build_service(store, options) if needs_service else None,
            run,
            sections,
        )
    except investigations.NoUsableDropError as error:
        raise SystemExit(f"nothing was published: {error}") from error
    return daily.summarize_run(store, run) if "publish" in sections else None


def _backfill_ratings(
    store: Store, run: RunConfig, options: argparse.Namespace
) -> DataFrame:
    """Backfill missing ratings for past model years."""
    return backlog.backfill_ratings(store, _build_service(store, options), run)


def _catch_up(store: Store, run: RunConfig, options: argparse.Namespace) -> DataFrame:
    """Fetch the complaints due for refresh on several consecutive days, starting at the run time."""
    return backlog.catch_up_complaints(
        store, _build_service(store, options), run, options.days
    )


def _import_sales(
    store: Store, run: RunConfig, options: argparse.Namespace
) -> DataFrame:
    """Overwrite the sales table from a CSV file."""
    return store.replace(CAR_SALES, sales.read_sales_sheet(store.spark, options.sheet))


def _import_drops(
    store: Store, run: RunConfig, options: argparse.Namespace
) -> DataFrame:
    """Stage downloaded investigation archives for the next run to load, and audit them."""
    drops = store.replace(
        INVESTIGATION_DROPS, investigations.read_drops(store.spark, options.folder)
    )
    return drops.select("drop_id", "file_name").join(
        investigations.audit_archives(drops, run.field_names), "drop_id"
    )


def _import_tsv(store: Store, run: RunConfig, options: argparse.Namespace) -> DataFrame:
    """Load headerless TSV files into a table, inferring the column types."""
    return flat_files.load_headerless_tsv(store, options.path, options.name)


def _log_release_changes(
    store: Store, run: RunConfig, options: argparse.Namespace
) -> DataFrame:
    """Log the keys that were added, removed or changed between two release directories."""
    return changes.release_changes(store, options.old, options.new)


def _compact(store: Store, run: RunConfig, options: argparse.Namespace) -> DataFrame:
    """Compact a feed's table to one row per key."""
    return feeds.compact_feed(store, _FEEDS[options.feed])


def _export(store: Store, run: RunConfig, options: argparse.Namespace) -> DataFrame:
    """Publish a single dataset as CSV."""
    return publish.export_dataset(store, options.dataset)


def _run_report(store: Store, run: RunConfig, options: argparse.Namespace) -> DataFrame:
    """Compute a report, an estimate or a model's scores."""
    return REPORTS[options.name](store, run)


def _run_stream(store: Store, run: RunConfig, options: argparse.Namespace) -> DataFrame:
    """Process the files that have landed since this stream last ran."""
    return STREAMS[options.name](
        store, LandingZone(options.landing, options.files_per_batch), run
    )


def _run_sql(store: Store, run: RunConfig, options: argparse.Namespace) -> DataFrame:
    """Run a SQL statement over the stored tables."""
    return store.sql(options.statement, dict(options.parameter))


def _list_superseded(store: Store, run: RunConfig, options: argparse.Namespace) -> None:
    """List the superseded table directories that can be expired, without deleting them."""
    for table in TABLES:
        for path in store.superseded(table):
            print(path)


def _build_service(store: Store, options: argparse.Namespace) -> Service:
    if options.service_url:
        return LiveService(options.service_url, _build_settings(FetchPolicy, options))
    recorded_responses = store.read(API_RESPONSES)
    # With no responses to replay, every due key would be marked as fetched without getting any data.
    if recorded_responses.isEmpty():
        raise SystemExit(
            "nothing to crawl: give --service-url, or --inputs with recorded api_responses"
        )
    return RecordedService(recorded_responses)


def _build_settings(kind: type[Settings], options: argparse.Namespace) -> Settings:
    return kind(
        **{
            field.name: getattr(options, field.name)
            for field in fields(kind)
            if field.name in options
        }
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roadledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    common_parser = _build_common_parser()
    crawl_parser = _build_crawl_parser()

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            parents=[common_parser, *parents],
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("daily", _run_daily, crawl_parser).add_argument(
        "--section", action="append", choices=daily.SECTIONS
    )
    add_command("backfill-ratings", _backfill_ratings, crawl_parser)
    add_command("catch-up", _catch_up, crawl_parser).add_argument(
        "--days", type=int, default=7
    )
    add_command("import-sales", _import_sales).add_argument("sheet")
    add_command("import-drops", _import_drops).add_argument("folder")
    tsv_parser = add_command("import-tsv", _import_tsv)
    tsv_parser.add_argument("path")
    tsv_parser.add_argument("name")
    release_parser = add_command("release-changes", _log_release_changes)
    release_parser.add_argument("old")
    release_parser.add_argument("new")
    add_command("compact", _compact).add_argument("feed", choices=_FEEDS)
    add_command("export", _export).add_argument("dataset", choices=publish.DATASETS)
    add_command("report", _run_report).add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="the folder in which Parquet files arrive"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--parameter",
        action="append",
        type=_parse_key_value,
        default=[],
        metavar="NAME=VALUE",
    )
    add_command("superseded", _list_superseded)
    return parser


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    now = datetime.now(timezone.utc).replace(microsecond=0)
    parser.add_argument(
        "--store", required=True, help="the folder that holds all tables and releases"
    )
    parser.add_argument(
        "--inputs", help="a folder of NAME.parquet tables that a new store starts from"
    )
    parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet, in place of a preview",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not choose it"
    )
    parser.add_argument(
        "--as-of",
        type=_parse_run_time,
        default=now,
        help="the run time (default: now); repeat to resume",
    )
    parser.add_argument(
        "--seed", type=int, help="decides which keys are drawn (default: one per day)"
    )
    parser.add_argument(
        "--priority-make", help="a make whose complaints are fetched every day"
    )
    parser.add_argument(
        "--alias",
        action="append",
        type=_parse_key_value,
        default=[],
        metavar="SPELLING=MAKE",
    )
    parser.add_argument(
        "--field-name",
        action="append",
        type=_parse_key_value,
        default=[],
        metavar="KIND.COLUMN=NAME",
    )
    return parser


def _build_crawl_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--service-url", help="the live service (default: the recorded api_responses)"
    )
    parser.add_argument(
        "--keep-failures-due", dest="acknowledge_failures", action="store_false"
    )
    for field in (*fields(RunConfig), *fields(FetchPolicy)):
        if type(field.default) in (int, float):
            flag = f"--{field.name.replace('_', '-')}"
            parser.add_argument(
                flag,
                type=type(field.default),
                default=field.default,
                help="default: %(default)s",
            )
    return parser


def _parse_run_time(text: str) -> datetime:
    run_time = datetime.fromisoformat(text)
    return run_time if run_time.tzinfo else run_time.replace(tzinfo=timezone.utc)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value
