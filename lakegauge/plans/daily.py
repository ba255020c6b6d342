"""The daily pipeline for one project: harvest, profile, score, value and export."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.dates import parse_run_date
from lakegauge.plans import assets
from lakegauge.plans.chain import StagedJob
from lakegauge.schemas import (
    COUNT_COLUMNS,
    DATE,
    SCORE_COLUMNS,
    TABLE_DAY,
    TABLE_KEY,
    VALUE_COLUMNS,
)
from lakegauge.sources.database import Database
from lakegauge.sources.lake import DEFAULT_PROJECT, Lake
from lakegauge.sources.store import Store


def run_daily(
    store: Store,
    lake: Lake,
    run_date: date | str,
    project: str = DEFAULT_PROJECT,
    lines: DataFrame | None = None,
    history: DataFrame | None = None,
    database: Database | None = None,
    exclude: Sequence[str] = (),
    again: bool = False,
) -> DataFrame:
    """Assess a project's tables for one date and return the combined results for each table.

    Metadata comes from the listing ``lines`` if given, otherwise from the lake. Historical counts
    come from ``history`` if given, otherwise from the store. Each stage is marked complete once it
    has stored its result, so a rerun skips completed stages; ``again`` starts a new attempt that
    reruns every stage.
    """
    day = parse_run_date(run_date)
    job = StagedJob(store, "daily", day, project, again)

    def harvest() -> None:
        if lines is None:
            assets.describe_project(store, lake, day, project, exclude)
        else:
            assets.harvest_metadata(store, lines, day, project)

    def profile() -> None:
        checkpoint_dir = f"{job.folder}/counted"
        assets.profile_project(
            store, lake, day, project, exclude, progress=checkpoint_dir
        )

    def score() -> None:
        if history is None:
            assets.score_quality(store, day, project)
        else:
            current_counts = store.counts.read_project([day], project)
            counts = history.filter(F.col(DATE) < day).unionByName(current_counts)
            assets.score_quality(store, day, project, counts)

    job.run("harvest", harvest)
    job.run("profile", profile)
    job.run("score", score)
    job.run("value", partial(assets.value_assets, store, day, project))
    if database is not None:
        job.run("export", partial(assets.export_results, store, database, day, project))
    return read_assessment(store, day, project)


def read_assessment(store: Store, day: date, project: str) -> DataFrame:
    """Read each table's column count, update frequency, counts, scores and values for one date."""
    assessment = store.metadata.read_project([day], project)
    for table in (store.counts, store.scores, store.values):
        assessment = assessment.join(
            table.read_project([day], project), list(TABLE_DAY)
        )
    metric_cols = (*COUNT_COLUMNS, *SCORE_COLUMNS, *VALUE_COLUMNS)
    return assessment.select(*TABLE_KEY, "cols_cnt", "freq", *metric_cols, DATE)
