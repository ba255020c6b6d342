"""Run the jobs from the command line: ``lakegauge JOB RUN_DATE [PROJECT] --results FOLDER``."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lakegauge.operators.identity import get_latest_snapshot
from lakegauge.operators.quality import STABILITY_DAYS
from lakegauge.plans import assets, backfill, identity, resolution
from lakegauge.plans.chain import StageFailed
from lakegauge.plans.daily import run_daily
from lakegauge.plans.projects import run_projects
from lakegauge.queries import discover_queries
from lakegauge.schemas import CATALOG_LINES_SCHEMA, TABLE_COUNTS_SCHEMA
from lakegauge.session import build_session
from lakegauge.sources.database import Database
from lakegauge.sources.lake import DEFAULT_PROJECT, CatalogLake, FolderLake, Lake
from lakegauge.sources.parquet import read_parquet_table
from lakegauge.sources.scratch import scratch_scope
from lakegauge.sources.store import Store
from lakegauge.streaming.assets import (
    track_catalog,
    track_profile,
    track_scores,
    track_stability,
)
from lakegauge.streaming.identity import track_intake, track_master
from lakegauge.streaming.runner import Pace

log = logging.getLogger(__name__)

Job = Callable[[Store, Namespace], None]

ARGUMENTS = {
    "run_date": {
        "type": date.fromisoformat,
        "help": "the date to run for, as yyyy-MM-dd",
    },
    "run_dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "dates, as yyyy-MM-dd",
    },
    "listings": {"help": "Parquet table of raw listing lines"},
    "first": {"type": date.fromisoformat, "help": "the first date, as yyyy-MM-dd"},
    "last": {"type": date.fromisoformat, "help": "the last date, as yyyy-MM-dd"},
    "project": {
        "nargs": "?",
        "default": DEFAULT_PROJECT,
        "help": "default: %(default)s",
    },
    "table": {"help": "name of a table of the project"},
    "counts": {"help": "folder in which the daily counts arrive"},
    "metadata": {"help": "folder in which the daily metadata arrives"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "tables": {"help": "folder of the Parquet tables that the report reads"},
    "--every": {
        "help": "keep running, with a batch every so often, such as '1 minute'"
    },
    "--max-files": {
        "type": int,
        "default": Pace.max_files,
        "help": "most files in one batch",
    },
    "--history": {"help": "Parquet table of earlier counts; default: the stored ones"},
    "--only": {
        "action": "append",
        "help": "a project to run; default: all that are listed",
    },
    "--all-projects": {"action": "store_true", "help": "take all projects together"},
    "--listings": {
        "help": "Parquet table of raw listing lines; default: ask the lake itself"
    },
    "--exclude": {
        "action": "append",
        "default": [],
        "help": "pattern of tables to skip",
    },
    "--count-nan": {"action": "store_true", "help": "count NaN as a blank cell"},
    "--approximate": {
        "action": "store_true",
        "help": "estimate the number of different rows",
    },
    "--compat": {"action": "store_true", "help": "use the rules of older reports"},
    "--again": {
        "action": "store_true",
        "help": "redo what an earlier run has finished",
    },
    "--drop-unmatched": {
        "action": "store_true",
        "help": "leave out people who are not staged",
    },
    "--export-to": {
        "type": Path,
        "help": "JSON file with the reporting database's settings",
    },
    "export_to": {
        "type": Path,
        "help": "JSON file with the reporting database's settings",
    },
    "--results": {"required": True, "help": "folder of the result tables"},
    "--register-in": {
        "help": "catalog database in which to register the result tables"
    },
    "--pooled": {
        "action": "store_true",
        "help": "keep a date's projects in common files",
    },
    "--lake": {
        "help": "folder with one subfolder per project; default: the session's catalog"
    },
    "--hive": {"action": "store_true", "help": "connect to the Hive metastore"},
}
COMMON_ARGUMENTS = ("--results", "--register-in", "--pooled", "--lake", "--hive")
SINGLE_RUN_ARGUMENTS = ("run_date", "project")
STREAMING_ARGUMENTS = ("--every", "--max-files")


def daily(store: Store, args: Namespace) -> None:
    """Harvest, profile, score, value and export, resuming an interrupted run."""
    run_daily(
        store,
        _build_lake(store, args),
        args.run_date,
        args.project,
        lines=_read_optional_table(store, args.listings, CATALOG_LINES_SCHEMA),
        history=_read_optional_table(store, args.history, TABLE_COUNTS_SCHEMA),
        database=_load_database_config(args),
        exclude=args.exclude,
        again=args.again,
    )


def projects(store: Store, args: Namespace) -> None:
    """Harvest, score, value and export multiple projects independently in a single run."""
    listings_df = read_parquet_table(store.spark, args.listings, CATALOG_LINES_SCHEMA)
    history_df = _read_optional_table(store, args.history, TABLE_COUNTS_SCHEMA)
    counts_df = store.counts.read() if history_df is None else history_df
    run_projects(
        store,
        listings_df,
        counts_df,
        args.run_dates,
        args.only,
        args.again,
        _load_database_config(args),
    )


def harvest(store: Store, args: Namespace) -> None:
    """Store each table's owner, column and file counts, size, timestamps and declared frequency."""
    listings_df = _read_optional_table(store, args.listings, CATALOG_LINES_SCHEMA)
    if listings_df is None:
        lake = _build_lake(store, args)
        assets.describe_project(
            store, lake, args.run_date, args.project, args.exclude, args.compat
        )
    else:
        assets.harvest_metadata(
            store, listings_df, args.run_date, args.project, args.compat
        )


def profile(store: Store, args: Namespace) -> None:
    """Store each table's row count, distinct row count and blank cell count."""
    lake = _build_lake(store, args)
    options = (args.exclude, args.count_nan, args.approximate)
    assets.profile_project(store, lake, args.run_date, args.project, *options)


def score(store: Store, args: Namespace) -> None:
    """Compute and store four quality scores per table from the stored counts and metadata."""
    lookback_days = None if args.compat else STABILITY_DAYS
    assets.score_quality(
        store, args.run_date, _get_project_filter(args), days=lookback_days
    )


def value(store: Store, args: Namespace) -> None:
    """Compute and store three value indices per table from the stored scores."""
    assets.value_assets(
        store, args.run_date, _get_project_filter(args), compat=args.compat
    )


def export(store: Store, args: Namespace) -> None:
    """Export a date's scores and values to the reporting database, for all or selected projects."""
    for project in args.only or [None]:
        assets.export_results(
            store, _load_database_config(args), args.run_date, project
        )


def catch_up(store: Store, args: Namespace) -> None:
    """Backfill scores and values for a date range from the stored counts and metadata."""
    backfill_args = (args.first, args.last, args.again)
    scores = backfill.backfill_scores(
        store, store.counts.read(), store.metadata.read(), *backfill_args
    )
    backfill.backfill_values(store, scores, *backfill_args)


def merge_identities(store: Store, args: Namespace) -> None:
    """Merge the staged person records into a new snapshot of the identity master."""
    lake = _build_lake(store, args)
    identity.merge_identities(
        store, lake, args.run_date, args.project, not args.drop_unmatched
    )


def replay_identities(store: Store, args: Namespace) -> None:
    """Merge a backlog of daily loads, writing one snapshot per load date."""
    identity.replay_identities(
        store, _build_lake(store, args), args.project, args.first, args.last
    )


def repair_identities(store: Store, args: Namespace) -> None:
    """Write a snapshot with one row per person and one person per id."""
    identity.repair_identities(
        store, _build_lake(store, args), args.run_date, args.project
    )


def resolve_identities(store: Store, args: Namespace) -> None:
    """Repair, validate, merge and recover records, then store the record-to-person mapping."""
    lake = _build_lake(store, args)
    resolution.resolve_identities(store, lake, args.run_date, args.project, args.again)


def stamp_records(store: Store, args: Namespace) -> None:
    """Store every staged record, enriched from the master and assigned a unified id."""
    identity.stamp_records(store, _build_lake(store, args), args.project)


def report(store: Store, args: Namespace) -> None:
    """Run a built-in report and store it as the table report_NAME."""
    store.replace(
        f"report_{args.name}", discover_queries()[args.name](store.spark, args.tables)
    )


def follow_people(store: Store, args: Namespace) -> None:
    """Maintain a live identity master from the project's stream of person records."""
    staging_path, snapshots_df = _get_person_sources(store, args)
    track_master(
        store, staging_path, snapshots_df, _build_stream_options(args), args.project
    ).finish()


def follow_intake(store: Store, args: Namespace) -> None:
    """Maintain hourly counts of keyless, known, new and late records as they arrive."""
    staging_path, snapshots_df = _get_person_sources(store, args)
    track_intake(
        store,
        staging_path,
        get_latest_snapshot(snapshots_df),
        _build_stream_options(args),
        args.project,
    ).finish()


def follow_profile(store: Store, args: Namespace) -> None:
    """Maintain a table's profile per load date as its rows arrive."""
    lake = _build_lake(store, args)
    table_ref = (args.project, args.table)
    schema = lake.table(*table_ref).schema
    track_profile(
        store,
        "_".join(table_ref),
        lake.location(*table_ref),
        schema,
        _build_stream_options(args),
    ).finish()


def follow_scores(store: Store, args: Namespace) -> None:
    """Compute each table's daily scores as soon as both its counts and metadata have arrived."""
    track_scores(
        store, args.counts, args.metadata, _build_stream_options(args)
    ).finish()


def follow_stability(store: Store, args: Namespace) -> None:
    """Update each table's stability score as its counts arrive."""
    track_stability(store, args.counts, _build_stream_options(args)).finish()


def follow_catalog(store: Store, args: Namespace) -> None:
    """Maintain the latest metadata row per table as snapshots arrive."""
    track_catalog(store, args.metadata, _build_stream_options(args)).finish()


JOBS: dict[Job, Sequence[str]] = {
    daily: (
        *SINGLE_RUN_ARGUMENTS,
        "--listings",
        "--history",
        "--exclude",
        "--export-to",
        "--again",
    ),
    projects: (
        "listings",
        "run_dates",
        "--only",
        "--history",
        "--export-to",
        "--again",
    ),
    harvest: (*SINGLE_RUN_ARGUMENTS, "--listings", "--exclude", "--compat"),
    profile: (*SINGLE_RUN_ARGUMENTS, "--exclude", "--count-nan", "--approximate"),
    score: (*SINGLE_RUN_ARGUMENTS, "--all-projects", "--compat"),
    value: (*SINGLE_RUN_ARGUMENTS, "--all-projects", "--compat"),
    export: ("run_date", "export_to", "--only"),
    catch_up: ("first", "last", "--again"),
    merge_identities: (*SINGLE_RUN_ARGUMENTS, "--drop-unmatched"),
    replay_identities: ("first", "last", "project"),
    repair_identities: SINGLE_RUN_ARGUMENTS,
    resolve_identities: (*SINGLE_RUN_ARGUMENTS, "--again"),
    stamp_records: ("project",),
    report: ("name", "tables"),
    follow_people: ("project", *STREAMING_ARGUMENTS),
    follow_intake: ("project", *STREAMING_ARGUMENTS),
    follow_profile: ("table", "project", *STREAMING_ARGUMENTS),
    follow_scores: ("counts", "metadata", *STREAMING_ARGUMENTS),
    follow_stability: ("counts", *STREAMING_ARGUMENTS),
    follow_catalog: ("metadata", *STREAMING_ARGUMENTS),
}


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job, using the function's name and docstring."""
    parser = ArgumentParser(
        prog="lakegauge", description="Measure the tables of a data lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, arguments in JOBS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in (*arguments, *COMMON_ARGUMENTS):
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code. Exits before starting Spark on invalid arguments."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakegauge").setLevel(logging.INFO)
    store = Store(
        build_session(hive=args.hive), args.results, args.register_in, args.pooled
    )
    try:
        with scratch_scope(store.spark):
            args.job(store, args)
    except StageFailed:
        log.exception("the chain stopped; run the same command again to finish it")
        return 1
    return 0


def _build_lake(store: Store, args: Namespace) -> Lake:
    if args.lake is None:
        return CatalogLake(store.spark)
    return FolderLake(store.spark, {args.project: f"{args.lake}/{args.project}"})


def _read_optional_table(
    store: Store, path: str | None, schema: StructType
) -> DataFrame | None:
    return read_parquet_table(store.spark, path, schema) if path else None


def _get_person_sources(store: Store, args: Namespace) -> tuple[str, DataFrame]:
    """Return the project's staging path for person records and its master snapshots."""
    lake = _build_lake(store, args)
    snapshots_df = identity.read_all_snapshots(store, lake, args.project)
    return lake.location(args.project, identity.STAGING_TABLE), snapshots_df


def _build_stream_options(args: Namespace) -> Pace:
    return Pace(args.max_files, args.every)


def _load_database_config(args: Namespace) -> Database | None:
    """Load database settings from a file, which keeps passwords out of the process list."""
    return (
        Database(**json.loads(args.export_to.read_text())) if args.export_to else None
    )


def _get_project_filter(args: Namespace) -> str | None:
    return None if args.all_projects else args.project
