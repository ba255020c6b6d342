"""Asset valuation queries: entropy-weighted value indices and derived reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegauge.models import tiers
from lakegauge.models.value_model import ValueModel
from lakegauge.operators import listing, quality, value
from lakegauge.operators.days import filter_date_range
from lakegauge.plans.assets import value_assets
from lakegauge.plans.backfill import backfill_values
from lakegauge.plans.daily import run_daily
from lakegauge.queries.warehouse import LOAD_DAY, VALUATION_DAY, open_lake
from lakegauge.schemas import DATE
from lakegauge.sources.lake import DEFAULT_PROJECT, read_input
from lakegauge.sources.scratch import materialize
from lakegauge.sources.store import Store

WEEK = timedelta(weeks=1)


def daily_asset_run(
    spark: SparkSession,
    data_dir: str,
    day: date = LOAD_DAY,
    project: str = DEFAULT_PROJECT,
) -> DataFrame:
    """Run a project's metadata harvest, profiling, scoring and valuation using its count history."""
    store = Store.scratch(spark, pooled=False)
    lake = open_lake(spark, data_dir)
    lines_df = read_input(spark, data_dir, "catalog_lines")
    history_df = read_input(spark, data_dir, "table_counts")
    return run_daily(store, lake, day, project, lines_df, history_df)


def asset_value(
    spark: SparkSession, data_dir: str, day: date = VALUATION_DAY
) -> DataFrame:
    """Compute and store three weighted value indices per table from one day's scores."""
    return value_assets(Store.scratch(spark), day, scores=_read_scores(spark, data_dir))


def asset_value_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill value indices for all dates using per-project weights."""
    return backfill_values(Store.scratch(spark), _read_scores(spark, data_dir))


def asset_value_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy report indices, which normalize all scores by the null score total."""
    return value.compute_value_indices(_read_scores(spark, data_dir), compat=True)


def asset_value_four_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a composite index from all four scores, penalizing blank cells."""
    return value.compute_four_score_index(_read_scores(spark, data_dir))


def entropy_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals, entropies and weights used to compute each day's indices."""
    return value.explain_weights(_read_scores(spark, data_dir))


def score_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's share of the daily score totals to show which ones drive the weights."""
    return value.compute_score_shares(_read_scores(spark, data_dir))


def top_assets(
    spark: SparkSession, data_dir: str, day: date = VALUATION_DAY
) -> DataFrame:
    """Return the ten most valuable tables in each project."""
    return value.top_assets(
        value.compute_value_indices(_read_scores(spark, data_dir, day))
    )


def value_rank_moves(
    spark: SparkSession, data_dir: str, day: date = VALUATION_DAY
) -> DataFrame:
    """Compute week-over-week warehouse rank changes, including added and removed tables."""
    values_df = value.compute_value_indices(
        _read_scores(spark, data_dir, day - WEEK, day)
    )
    return value.compute_rank_changes(values_df, day - WEEK, day)


def owner_value_report(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY
) -> DataFrame:
    """Aggregate one day's asset value by owner, starting from raw catalog listings and counts."""
    lines_df = filter_date_range(read_input(spark, data_dir, "catalog_lines"), day, day)
    meta_df = materialize(listing.harvest(lines_df))
    counts_df = read_input(spark, data_dir, "table_counts")
    ratios_df = quality.compute_daily_ratios(counts_df, meta_df, day)
    scores_df = quality.combine_scores(
        ratios_df, quality.count_variation(counts_df, day)
    )
    return value.aggregate_value_by_owner(scores_df, meta_df)


def value_model_fit_apply(
    spark: SparkSession, data_dir: str, train_end_date: date = VALUATION_DAY - WEEK
) -> DataFrame:
    """Fit and save weights on a training period, then reload them and apply them to later dates."""
    store = Store.scratch(spark)
    scores_df = _read_scores(spark, data_dir)
    ValueModel.fit(scores_df, train_end_date).save(store, "value_model")
    return ValueModel.load(store, "value_model").transform(
        scores_df.filter(F.col(DATE) > train_end_date)
    )


def asset_tiers(
    spark: SparkSession, data_dir: str, day: date = VALUATION_DAY
) -> DataFrame:
    """Cluster tables into four quality tiers without manual thresholds."""
    return tiers.assign_asset_tiers(_read_scores(spark, data_dir, day))


def _read_scores(spark: SparkSession, data_dir: str, *days: date) -> DataFrame:
    """Read archived scores for the given days, or for all days if none are given."""
    scores_df = read_input(spark, data_dir, "table_scores")
    return scores_df.filter(F.col(DATE).isin(*days)) if days else scores_df
