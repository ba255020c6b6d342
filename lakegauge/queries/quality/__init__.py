"""Data quality queries: scoring, validation and trend monitoring."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lakegauge.operators import monitoring, quality
from lakegauge.operators.days import filter_date_range
from lakegauge.operators.sketches import compute_score_quantiles
from lakegauge.plans import learning, upkeep
from lakegauge.plans.assets import score_quality
from lakegauge.plans.backfill import backfill_scores
from lakegauge.queries.warehouse import LOAD_DAY, SCORING_DAY, VALUATION_DAY
from lakegauge.sources.lake import read_input
from lakegauge.sources.store import Store


def quality_scores(
    spark: SparkSession, data_dir: str, day: date = SCORING_DAY
) -> DataFrame:
    """Compute and store each table's null, uniqueness, stability and timeliness scores for a day."""
    return score_quality(Store.scratch(spark), day, **_read_indicators(spark, data_dir))


def quality_ratios(
    spark: SparkSession, data_dir: str, day: date = SCORING_DAY
) -> DataFrame:
    """Return a day's raw quality ratios and update age, with nulls where a score defaults to 0."""
    return quality.compute_daily_ratios(day=day, **_read_indicators(spark, data_dir))


def quality_scores_legacy(
    spark: SparkSession, data_dir: str, day: date = SCORING_DAY
) -> DataFrame:
    """Score a day with stability over the full count history, to reconcile legacy reports."""
    return score_quality(
        Store.scratch(spark), day, days=None, **_read_indicators(spark, data_dir)
    )


def quality_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill scores for every historical date that has both counts and metadata."""
    return backfill_scores(Store.scratch(spark), **_read_indicators(spark, data_dir))


def source_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and quality scores for person records by feed and load date."""
    return quality.score_feeds(read_input(spark, data_dir, "person_staging"))


def stability_by_period(
    spark: SparkSession, data_dir: str, day: date = SCORING_DAY
) -> DataFrame:
    """Compute each table's stability over a week, a month and its full history."""
    return quality.stability_by_period(read_input(spark, data_dir, "table_counts"), day)


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each table's latest counts with its metadata as of that date."""
    return upkeep.refresh_latest_indicators(
        Store.scratch(spark), **_read_indicators(spark, data_dir)
    )


def indicator_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid counts, quarantine invalid ones and return the quarantined records."""
    return upkeep.validate_counts(
        Store.scratch(spark), **_read_indicators(spark, data_dir)
    )


def timeliness_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and declared update frequencies for each day."""
    return monitoring.build_timeliness_matrix(read_input(spark, data_dir, "table_meta"))


def overdue_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a table stayed overdue relative to its declared update frequency."""
    return monitoring.find_overdue_streaks(read_input(spark, data_dir, "table_meta"))


def row_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sharp drops or spikes in daily row counts, such as after a failed or duplicate load."""
    return monitoring.detect_row_count_anomalies(
        read_input(spark, data_dir, "table_counts")
    )


def scoring_gaps(
    spark: SparkSession, data_dir: str, day: date = SCORING_DAY
) -> DataFrame:
    """Find month-to-date (table, date) pairs that cannot be scored, with their missing inputs."""
    month_start = day.replace(day=1)
    return monitoring.find_scoring_gaps(
        first=month_start, last=day, **_read_indicators(spark, data_dir)
    )


def project_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily scorecard per project with unweighted and size-weighted averages."""
    return monitoring.build_project_scorecards(**_read_indicators(spark, data_dir))


def score_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect scores that dropped substantially since the table was last scored."""
    return monitoring.detect_score_drops(read_input(spark, data_dir, "table_scores"))


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of each score as a baseline for individual tables."""
    return compute_score_quantiles(read_input(spark, data_dir, "table_scores"))


def row_count_forecast(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY
) -> DataFrame:
    """Compute each table's growth over the last 30 days and forecast its row count a week ahead."""
    counts_df = read_input(spark, data_dir, "table_counts")
    start_date = day - timedelta(days=quality.STABILITY_DAYS)
    return monitoring.forecast_row_counts(
        counts_df, start_date, day, day + timedelta(weeks=1)
    )


def update_frequency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on observed table behaviour and predict each table's update frequency."""
    return learning.predict_update_frequencies(
        Store.scratch(spark), **_read_indicators(spark, data_dir)
    )


def _read_indicators(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "counts": read_input(spark, data_dir, "table_counts"),
        "meta": read_input(spark, data_dir, "table_meta"),
    }
