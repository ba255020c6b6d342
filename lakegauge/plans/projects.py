"""Harvest, score and value projects in one batch, with the same results as running each separately."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.dates import parse_run_date
from lakegauge.operators import listing, quality, value
from lakegauge.operators.days import collect_distinct_dates, collect_run_keys
from lakegauge.schemas import DATE, PROJECT, SCORE_COLUMNS, TABLE_DAY, VALUE_COLUMNS
from lakegauge.session import run_concurrently
from lakegauge.sources import files
from lakegauge.sources.database import Database
from lakegauge.sources.scratch import materialize, scratch_scope
from lakegauge.sources.store import Store
from lakegauge.sources.tables import (
    RUNS_SCHEMA,
    SharedFileTable,
    has_many_projects,
    filter_by_keys,
    project_key,
)


def run_projects(
    store: Store,
    lines: DataFrame,
    counts: DataFrame,
    run_dates: Sequence[date | str],
    projects: Sequence[str] | None = None,
    again: bool = False,
    database: Database | None = None,
) -> None:
    """Assess the given projects, or all listed projects, for each run date.

    Valuation weights are computed per project. Completed runs are skipped unless ``again`` is set.
    Each run overwrites only its own date and project, both in the store and in the ``database``.
    All runs share one query plan per stage, and when there are many projects they also share
    output files.
    """
    if not run_dates:
        raise ValueError("a run date is required")
    days = [parse_run_date(day) for day in run_dates]
    lines = lines.filter(F.col(DATE).isin(days))
    if projects is not None:
        is_requested_project = F.col(PROJECT).isin(list(projects))
        lines = lines.filter(is_requested_project)
        counts = counts.filter(is_requested_project)
    listed_runs = lines.select(RUNS_SCHEMA.names).dropna().distinct()
    with scratch_scope(store.spark):
        runs = materialize(
            listed_runs if again else _find_pending_runs(store, listed_runs, days)
        )
        if not runs.isEmpty():
            _assess_runs(store, lines, counts, runs, database)
            _mark_finished(store, runs)


def read_stored_results(store: Store, run_dates: Sequence[date | str]) -> DataFrame:
    """Read each listed table's column count and frequency, with scores and values (null if no counts)."""
    days = [parse_run_date(day) for day in run_dates]
    results = store.metadata.read_dates(days)
    for table in (store.scores, store.values):
        results = results.join(table.read_dates(days), list(TABLE_DAY), "left")
    return results.select(
        *TABLE_DAY, "cols_cnt", "freq", *SCORE_COLUMNS, *VALUE_COLUMNS
    )


def _assess_runs(
    store: Store,
    lines: DataFrame,
    counts: DataFrame,
    runs: DataFrame,
    database: Database | None,
) -> None:
    days = collect_distinct_dates(runs)
    meta = materialize(listing.harvest(lines.join(runs, [DATE, PROJECT], "left_semi")))
    counts = counts.join(runs.select(PROJECT), PROJECT, "left_semi")
    scores = materialize(quality.score_days(counts, meta, min(days), max(days)))
    values = materialize(value.compute_value_indices(scores, per_project=True))
    results = [(store.metadata, meta), (store.scores, scores), (store.values, values)]
    writes = [partial(table.replace_runs, df, runs) for table, df in results]
    run_concurrently(store.spark, writes)
    if database is not None:
        run_keys = collect_run_keys(runs)
        database.replace_runs(scores, "table_scores", run_keys)
        database.replace_runs(values, "table_values", run_keys)


def _find_pending_runs(
    store: Store, runs: DataFrame, days: Sequence[date]
) -> DataFrame:
    run_log = _get_completion_markers(store)
    completed_keys = [
        (day, key)
        for day in days
        for key in files.children(run_log.spark, f"{run_log.path}/{day}")
    ]
    return filter_by_keys(runs, completed_keys, "left_anti").join(
        run_log.read_dates(days), RUNS_SCHEMA.names, "left_anti"
    )


def _mark_finished(store: Store, runs: DataFrame) -> None:
    """Mark each run complete with a marker file, or with a table row when there are many projects."""
    run_log = _get_completion_markers(store)
    if has_many_projects(runs):
        run_log.add(runs, runs)
        return
    marker_paths = [
        f"{run_log.path}/{day}/{project_key(project)}"
        for day, project in collect_run_keys(runs)
    ]
    run_concurrently(
        store.spark, [partial(files.touch, store.spark, path) for path in marker_paths]
    )


def _get_completion_markers(store: Store) -> SharedFileTable:
    return SharedFileTable(store.spark, f"{store.root}/_runs/projects", RUNS_SCHEMA)
