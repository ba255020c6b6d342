"""The stages of the daily asset assessment, each of which can also run independently.

A stage reads the previous stage's stored output unless its input is passed explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.dates import parse_run_date
from lakegauge.operators import listing, quality, value
from lakegauge.operators.profile import profile_each_table, profile
from lakegauge.operators.sketches import estimate_profile
from lakegauge.schemas import DATE, PROJECT
from lakegauge.session import run_concurrently
from lakegauge.sources.database import Database
from lakegauge.sources.inventory import file_inventory, list_catalog
from lakegauge.sources.lake import DEFAULT_PROJECT, CatalogLake, Lake
from lakegauge.sources.scratch import map_table_batches, scratch_scope
from lakegauge.sources.store import Store
from lakegauge.sources.tables import DatedTable


def harvest_metadata(
    store: Store,
    lines: DataFrame,
    run_date: date | str | None,
    project: str | None = None,
    compat: bool = False,
) -> DataFrame:
    """Parse and store metadata from the listings for ``run_date``, or all dates if it is None."""
    lines = _filter_project(lines, project)
    with scratch_scope(store.spark):
        if run_date is None:
            store.metadata.replace_groups(listing.harvest(lines, compat))
            return _filter_project(store.metadata.read(), project)
        day = parse_run_date(run_date)
        meta = listing.harvest(lines.filter(F.col(DATE) == day), compat)
        return _publish(store.metadata, meta, day, project)


def describe_project(
    store: Store,
    lake: Lake,
    run_date: date | str,
    project: str = DEFAULT_PROJECT,
    exclude: Sequence[str] = (),
    compat: bool = False,
) -> DataFrame:
    """Store a project's current metadata from its catalog, or from storage if it has no catalog.

    ``compat`` enables legacy parsing of the catalog listing and is ignored for storage.
    """
    day = parse_run_date(run_date)
    with scratch_scope(store.spark):
        if isinstance(lake, CatalogLake):
            lines = list_catalog(lake, project, day, exclude=exclude)
            return harvest_metadata(store, lines, day, project, compat)
        inventory = file_inventory(lake, project, exclude).withColumnsRenamed(
            {"num_files": "toal_num_files", "total_bytes": "total_fize_size"}
        )
        null_cols = dict.fromkeys(
            ("owner", "partitioned", "last_access_time"), F.lit(None)
        )
        meta = inventory.withColumns({**null_cols, DATE: F.lit(day)})
        return _publish(store.metadata, meta, day, project)


def profile_project(
    store: Store,
    lake: Lake,
    run_date: date | str,
    project: str = DEFAULT_PROJECT,
    exclude: Sequence[str] = (),
    count_nan: bool = False,
    approximate: bool = False,
    progress: str | None = None,
) -> DataFrame:
    """Store the row, distinct row and blank cell counts of every table currently in a project.

    ``exclude`` holds glob patterns of tables to skip. With ``approximate``, distinct rows are
    estimated and no table is shuffled. ``progress`` is a directory for checkpointing the counts of
    a large project, so that an interrupted run can resume without profiling those tables again.
    """
    day = parse_run_date(run_date)
    profiler = partial(
        estimate_profile if approximate else profile, count_nan=count_nan
    )

    def profile_batch(table_names: Sequence[str]) -> DataFrame:
        if not table_names:
            return store.counts.read_dates([])
        counts = profile_each_table(lake.tables(project, table_names), profiler)
        counts = counts.withColumnRenamed("distinct_est", "distinct_cnt")
        return counts.withColumns({PROJECT: F.lit(project), DATE: F.lit(day)})

    with scratch_scope(store.spark):
        table_names = lake.table_names(project, exclude=exclude)
        project_counts = map_table_batches(
            store.spark, table_names, profile_batch, progress
        )
        return _publish(store.counts, project_counts, day, project)


def score_quality(
    store: Store,
    run_date: date | str,
    project: str | None = None,
    counts: DataFrame | None = None,
    meta: DataFrame | None = None,
    days: int | None = quality.STABILITY_DAYS,
) -> DataFrame:
    """Store the four quality scores of every table that has counts and metadata on ``run_date``.

    Stability looks back ``days`` days, or over all stored counts if that is None. Intermediate
    metrics are written to the auxiliary tables ``score_ratios`` and ``count_variation``, which are
    prefixed with the project name if one is given.
    """
    day = parse_run_date(run_date)
    if counts is None:
        dates = store.counts.dates() if days is None else _lookback_dates(day, days)
        counts = store.counts.read_project(dates, project)
    if meta is None:
        meta = store.metadata.read_project([day], project)
    counts = _filter_project(counts, project)
    meta = _filter_project(meta, project)
    metrics = {
        "score_ratios": quality.compute_daily_ratios(counts, meta, day),
        "count_variation": quality.count_variation(counts, day, days),
    }
    prefix = "" if project is None else f"{project}_"
    writes = [partial(store.replace, prefix + name, df) for name, df in metrics.items()]
    ratios, variations = run_concurrently(store.spark, writes)
    return _publish(
        store.scores, quality.combine_scores(ratios, variations), day, project
    )


def value_assets(
    store: Store,
    run_date: date | str,
    project: str | None = None,
    scores: DataFrame | None = None,
    compat: bool = False,
) -> DataFrame:
    """Store the value indices of the tables scored on ``run_date``, with weights fitted on them."""
    day = parse_run_date(run_date)
    if scores is None:
        scores = store.scores.read_project([day], project)
    scores = _filter_project(scores, project).filter(F.col(DATE) == day)
    value_indices = value.compute_value_indices(scores, compat=compat)
    return _publish(store.values, value_indices, day, project)


def export_results(
    store: Store, database: Database, run_date: date | str, project: str | None = None
) -> None:
    """Export the stored scores and values for ``run_date`` to the reporting database.

    Overwrites all rows for that date, or only those of ``project`` if one is given.
    """
    day = parse_run_date(run_date)
    for name, table in (("table_scores", store.scores), ("table_values", store.values)):
        if project is None:
            database.replace_dates(table.read(day), name)
        else:
            database.replace_runs(
                table.read_project([day], project), name, [(day, project)]
            )


def _lookback_dates(day: date, days: int) -> list[date]:
    return [day - timedelta(offset) for offset in range(days + 1)]


def _filter_project(rows: DataFrame, project: str | None) -> DataFrame:
    return rows if project is None else rows.filter(F.col(PROJECT) == project)


def _publish(
    table: DatedTable, rows: DataFrame, day: date, project: str | None
) -> DataFrame:
    table.replace_run(rows, day, project)
    return table.read_project([day], project)
