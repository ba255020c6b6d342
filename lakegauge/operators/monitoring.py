"""Checks, alerts and trends over the daily counts, metadata and scores.

Duplicate rows are counted once. After deduplication a table has at most one row per day, so the
data collected per table is bounded by the number of days, regardless of warehouse size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegauge.functions.cells import collect_matching_names
from lakegauge.functions.entropy import EPSILON
from lakegauge.functions.scores import (
    blank_ratio,
    distinct_ratio,
    observed_frequency,
    timeliness_score,
    update_age_days,
)
from lakegauge.operators.days import (
    filter_date_range,
    deduplicate_by_table_day,
    distinct_table_series,
)
from lakegauge.operators.features import unpivot_finite_values
from lakegauge.operators.ordering import cumulative_window
from lakegauge.operators.quality import STABILITY_DAYS, trailing_window
from lakegauge.schemas import (
    COUNT_COLUMNS,
    DATE,
    PROJECT,
    SCORE_COLUMNS,
    TABLE_DAY,
    TABLE_KEY,
)


def check_counts(counts: DataFrame, meta: DataFrame) -> DataFrame:
    """Validate each counts row, adding its column count and any failed checks as ``reasons``."""
    row_count = F.col("row_cnt")
    distinct_count = F.col("distinct_cnt")
    violations = {
        "negative": F.least(*COUNT_COLUMNS) < 0,
        "distinct_over_rows": distinct_count > row_count,
        "no_distinct": (row_count > 0) & (distinct_count == 0),
        "blanks_over_cells": F.col("null_cnt")
        > row_count.cast("decimal(19,0)") * F.col("cols_cnt"),
    }
    return _with_column_count(counts, meta, "left").withColumn(
        "reasons", collect_matching_names(violations)
    )


def build_project_scorecards(counts: DataFrame, meta: DataFrame) -> DataFrame:
    """Compute daily blank and distinct ratios per project, as table averages and pooled ratios."""
    row_count, distinct_count, blank_count, column_count = map(
        F.col, (*COUNT_COLUMNS, "cols_cnt")
    )
    is_usable = (
        (row_count > 0)
        & (column_count > 0)
        & (distinct_count >= 0)
        & (blank_count >= 0)
    )

    def sum_usable(metric: Column) -> Column:
        return F.sum(F.when(is_usable, metric.cast("double")))

    return (
        _with_column_count(counts, meta, "inner")
        .groupBy(PROJECT, DATE)
        .agg(
            F.count("*").alias("table_cnt"),
            F.count_if(is_usable).alias("usable_cnt"),
            F.avg(
                F.when(is_usable, blank_ratio(blank_count, row_count, column_count))
            ).alias("mean_null_score"),
            F.avg(F.when(is_usable, distinct_ratio(distinct_count, row_count))).alias(
                "mean_uniq_score"
            ),
            (
                sum_usable(blank_count)
                / sum_usable(row_count.cast("double") * column_count)
            ).alias("pooled_null_score"),
            (sum_usable(distinct_count) / sum_usable(row_count)).alias(
                "pooled_uniq_score"
            ),
        )
    )


def build_timeliness_matrix(meta: DataFrame) -> DataFrame:
    """Count each day's tables by declared and by observed update frequency."""
    freq_window = Window.partitionBy(DATE, "freq")
    return (
        _with_update_age(deduplicate_by_table_day(meta, "freq", "last_update_time"))
        .groupBy(DATE, "freq", observed_frequency(F.col("age")).alias("observed_freq"))
        .agg(
            F.count("*").alias("table_cnt"),
            F.count_if(F.isnull("age")).alias("unknown_cnt"),
        )
        .withColumn(
            "freq_share", F.col("table_cnt") / F.sum("table_cnt").over(freq_window)
        )
        .withColumn(
            "time_score", timeliness_score(F.col("observed_freq"), F.col("freq"))
        )
    )


def find_overdue_streaks(meta: DataFrame) -> DataFrame:
    """Find consecutive snapshots in which a table was overdue for its declared update frequency.

    Uses gaps and islands: each streak is keyed by the number of later on-time snapshots, which is
    zero for an ongoing streak.
    """
    timestamped_df = meta.filter(F.isnotnull("last_update_time"))
    is_overdue = observed_frequency(F.col("age")) > F.col("freq")
    reverse_window = cumulative_window(
        Window.partitionBy(*TABLE_KEY).orderBy(F.desc(DATE))
    )
    return (
        _with_update_age(
            distinct_table_series(timestamped_df, "freq", "last_update_time")
        )
        .withColumn("punctual_later", F.count_if(~is_overdue).over(reverse_window))
        .filter(is_overdue)
        .groupBy(*TABLE_KEY, "punctual_later")
        .agg(
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            F.count("*").alias("snapshot_cnt"),
            F.max("age").alias("max_age"),
        )
        .withColumn("ongoing", F.col("punctual_later") == 0)
        .drop("punctual_later")
    )


def detect_row_count_anomalies(
    counts: DataFrame,
    lookback_days: int = STABILITY_DAYS,
    min_history: int = 7,
    tolerance: float = 0.5,
) -> DataFrame:
    """Find row counts whose relative deviation from the trailing median exceeds ``tolerance``."""
    history = F.sort_array(
        F.collect_list("row_cnt").over(trailing_window(TABLE_KEY, -lookback_days, -1))
    )
    history_size = F.size("history")
    median_low, median_high = (
        F.get("history", F.shiftright(history_size - n, 1)).cast("double")
        for n in (1, 0)
    )
    row_count = F.col("row_cnt")
    baseline = F.col("baseline")
    direction = F.when(row_count < (1 - tolerance) * baseline, "drop").when(
        row_count > (1 + tolerance) * baseline, "surge"
    )
    return (
        distinct_table_series(counts, "row_cnt")
        .withColumn("history", history)
        .withColumns(
            {
                "history_cnt": history_size.cast("bigint"),
                "baseline": (median_low + median_high) / 2,
            }
        )
        .drop("history")
        .filter((F.col("history_cnt") >= min_history) & (baseline > 0))
        .withColumn("direction", direction)
        .filter(F.col("direction").isNotNull())
    )


def find_scoring_gaps(
    counts: DataFrame, meta: DataFrame, first: date, last: date
) -> DataFrame:
    """Find dates that cannot be scored because counts, metadata or both are missing.

    Only dates between a table's first and last appearance in the given range are checked.
    """
    observations_df = (
        counts.select(*TABLE_DAY, F.lit(True).alias("is_count"))
        .union(meta.select(*TABLE_DAY, F.lit(False)))
        .filter(F.col(DATE).between(first, last))
    )
    expected_dates = F.sequence(F.min(DATE), F.max(DATE))

    def find_missing_dates(condition: Column) -> Column:
        return F.array_except(
            expected_dates, F.collect_set(F.when(condition, F.col(DATE)))
        )

    missing_input = (
        F.when(~F.array_contains("undescribed", F.col(DATE)), "counts")
        .when(~F.array_contains("uncounted", F.col(DATE)), "metadata")
        .otherwise("both")
    )
    return (
        observations_df.groupBy(*TABLE_KEY)
        .agg(
            find_missing_dates(F.col("is_count")).alias("uncounted"),
            find_missing_dates(~F.col("is_count")).alias("undescribed"),
        )
        .withColumn(DATE, F.explode(F.array_union("uncounted", "undescribed")))
        .select(*TABLE_DAY, missing_input.alias("lacking"))
    )


def detect_score_drops(scores_df: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Find scores that degraded by over ``threshold`` from the table's previous finite score."""
    score_window = Window.partitionBy(*TABLE_KEY, "score_name").orderBy(DATE)
    delta = F.col("new_score") - F.col("old_score")
    return (
        unpivot_finite_values(
            distinct_table_series(scores_df, *SCORE_COLUMNS),
            SCORE_COLUMNS,
            "score_name",
            TABLE_DAY,
        )
        .select(
            *TABLE_KEY,
            "score_name",
            DATE,
            F.lag(DATE).over(score_window).alias("old_date"),
            F.lag("value").over(score_window).alias("old_score"),
            F.col("value").alias("new_score"),
        )
        .withColumn(
            "worsening",
            F.when(F.col("score_name") == "null_score", delta).otherwise(-delta),
        )
        .filter(F.col("worsening") > threshold)
    )


def forecast_row_counts(
    counts: DataFrame, first: date, last: date, forecast_date: date
) -> DataFrame:
    """Fit a linear regression to each table's row counts and extrapolate to ``forecast_date``."""
    row_count = F.col("row_cnt")
    day_offset = F.datediff(DATE, F.lit(forecast_date))
    has_variance = F.min(row_count) < F.max(row_count)
    forecast = F.when(has_variance, F.regr_intercept(row_count, day_offset)).otherwise(
        F.min(row_count)
    )
    r_squared = F.when(
        F.regr_r2(row_count, day_offset) >= EPSILON, F.regr_r2(row_count, day_offset)
    ).otherwise(0.0)
    return (
        distinct_table_series(
            filter_date_range(counts, first, last).filter(row_count >= 0), "row_cnt"
        )
        .groupBy(*TABLE_KEY)
        .agg(
            F.count("*").alias("day_cnt"),
            F.when(has_variance, F.regr_slope(row_count, day_offset))
            .otherwise(0.0)
            .alias("rows_per_day"),
            forecast.alias("forecast_rows"),
            F.when(has_variance, r_squared).alias("r_squared"),
        )
        .filter(F.col("day_cnt") >= 2)
    )


def _with_column_count(counts: DataFrame, meta: DataFrame, how: str) -> DataFrame:
    column_counts_df = deduplicate_by_table_day(meta, "cols_cnt")
    return deduplicate_by_table_day(counts, *COUNT_COLUMNS).join(
        column_counts_df, list(TABLE_DAY), how
    )


def _with_update_age(snapshots_df: DataFrame) -> DataFrame:
    return snapshots_df.withColumn(
        "age", update_age_days(F.col("last_update_time"), F.col(DATE))
    )
