"""Backfill scores or value indices over a date range, resuming where an earlier run stopped.

Progress is tracked by date and project. Projects missing from the input are left unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.operators.days import (
    filter_date_range,
    collect_distinct_dates,
    collect_run_keys,
)
from lakegauge.operators.quality import STABILITY_DAYS, score_days
from lakegauge.operators.value import compute_value_indices
from lakegauge.schemas import DATE, PROJECT
from lakegauge.sources.store import Store
from lakegauge.sources.tables import DatedTable, create_runs_df

DAYS_PER_BATCH = 62


def backfill_scores(
    store: Store,
    counts: DataFrame,
    meta: DataFrame,
    first: date | str | None = None,
    last: date | str | None = None,
    again: bool = False,
    days: int = STABILITY_DAYS,
) -> DataFrame:
    """Backfill each project's missing scores in a date range, or recompute all with ``again``."""

    def compute_batch(batch_dates: Sequence[date]) -> DataFrame:
        return score_days(counts, meta, batch_dates[0], batch_dates[-1], days)

    _backfill_in_batches(
        store.scores, filter_date_range(meta, first, last), compute_batch, again
    )
    return filter_date_range(store.scores.read(), first, last)


def backfill_values(
    store: Store,
    scores: DataFrame,
    first: date | str | None = None,
    last: date | str | None = None,
    again: bool = False,
    per_project: bool = True,
) -> DataFrame:
    """Backfill each project's missing value indices, using per-project weights by default."""

    def compute_batch(batch_dates: Sequence[date]) -> DataFrame:
        return compute_value_indices(
            scores.filter(F.col(DATE).isin(*batch_dates)), per_project
        )

    _backfill_in_batches(
        store.values, filter_date_range(scores, first, last), compute_batch, again
    )
    return filter_date_range(store.values.read(), first, last)


def _backfill_in_batches(
    table: DatedTable,
    inputs: DataFrame,
    compute_batch: Callable[[Sequence[date]], DataFrame],
    again: bool,
) -> None:
    """Write missing results in date batches, so that an interruption loses at most one batch."""
    table.create()
    for batch_dates in batched(collect_distinct_dates(inputs), DAYS_PER_BATCH):
        in_batch = F.col(DATE).isin(*batch_dates)
        if set(batch_dates).isdisjoint(table.dates()):
            table.replace_groups(compute_batch(batch_dates).filter(in_batch))
            continue
        pending_keys = collect_run_keys(inputs.filter(in_batch))
        if not again:
            pending_keys -= collect_run_keys(table.read_dates(batch_dates))
        if pending_keys:
            results = compute_batch(sorted({day for day, _ in pending_keys}))
            pending_runs = create_runs_df(table.spark, pending_keys)
            table.replace_groups(
                results.join(pending_runs, [DATE, PROJECT], "left_semi"),
                also=pending_keys,
            )
