"""Score tables for completeness, uniqueness, stability and timeliness.

The inputs are the daily counts and the daily metadata, both of which are deduplicated. Values are
used as stored, and scores are not clipped.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakegauge.functions.cells import collect_matching_names
from lakegauge.functions.scores import (
    blank_ratio,
    distinct_ratio,
    observed_frequency,
    coalesce_zero,
    stability_score,
    timeliness_score,
    update_age_days,
    row_count_stats,
)
from lakegauge.operators.days import (
    filter_date_range,
    deduplicate_by_table_day,
    distinct_table_series,
)
from lakegauge.operators.profile import profile
from lakegauge.schemas import COUNT_COLUMNS, DATE, PERSON_COLUMNS, TABLE_DAY, TABLE_KEY

STABILITY_DAYS = 30
STABILITY_PERIODS = {"week": 7, "month": STABILITY_DAYS, "all": None}
SCORED_METADATA = ("cols_cnt", "last_update_time", "freq")
SCORED_FIGURES = (*COUNT_COLUMNS, *SCORED_METADATA)


def in_period(day: date, days: int | None) -> Column:
    """Match dates from ``day - days`` to ``day``, or all (even later ones) if ``days`` is None."""
    return (
        F.lit(True) if days is None else F.col(DATE).between(day - timedelta(days), day)
    )


def trailing_window(
    partition_cols: tuple[str, ...], start_offset: int, end_offset: int
) -> WindowSpec:
    """Build a range window bounded by inclusive day offsets from the current row's date."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(F.unix_date(DATE))
        .rangeBetween(start_offset, end_offset)
    )


def stab_score() -> Column:
    """Compute the stability score from ``stddev_rows`` and ``mean_rows``."""
    return stability_score(F.col("stddev_rows"), F.col("mean_rows")).alias("stab_score")


def ratio_columns() -> list[Column]:
    """Derive blank ratio, distinct ratio and update age from counts and metadata, keeping nulls."""
    return [
        blank_ratio(F.col("null_cnt"), F.col("row_cnt"), F.col("cols_cnt")).alias(
            "null_score"
        ),
        distinct_ratio(F.col("distinct_cnt"), F.col("row_cnt")).alias("uniq_score"),
        update_age_days(F.col("last_update_time"), F.col(DATE)).alias("act_freq"),
    ]


def time_score() -> Column:
    """Compute the timeliness score from the update age ``act_freq`` and the declared ``freq``."""
    return timeliness_score(observed_frequency(F.col("act_freq")), F.col("freq")).alias(
        "time_score"
    )


def merge_counts_and_metadata(counts_and_meta: DataFrame) -> DataFrame:
    """Merge unioned counts and metadata into one row per table and day; missing metrics are null."""
    agg_exprs = [F.max(name).alias(name) for name in SCORED_FIGURES]
    return counts_and_meta.groupBy(*TABLE_DAY).agg(*agg_exprs)


def compute_daily_ratios(counts: DataFrame, meta: DataFrame, day: date) -> DataFrame:
    """Compute the ratios and update age of each table with both counts and metadata on ``day``."""
    daily_counts = deduplicate_by_table_day(
        filter_date_range(counts, day, day), *COUNT_COLUMNS
    )
    daily_meta = deduplicate_by_table_day(
        filter_date_range(meta, day, day), *SCORED_METADATA
    )
    return daily_counts.join(daily_meta, list(TABLE_DAY)).select(
        *TABLE_DAY, "freq", *ratio_columns()
    )


def count_variation(
    counts: DataFrame, day: date, days: int | None = STABILITY_DAYS
) -> DataFrame:
    """Compute each table's row count mean and population stddev over the lookback period."""
    history = distinct_table_series(counts.filter(in_period(day, days)), "row_cnt")
    return history.groupBy(*TABLE_KEY).agg(*row_count_stats(F.col("row_cnt")))


def combine_scores(ratios: DataFrame, variations: DataFrame) -> DataFrame:
    """Join the results of ``compute_daily_ratios`` and ``count_variation`` into the four scores."""
    return _select_scores(ratios.join(variations, list(TABLE_KEY)))


def score_days(
    counts: DataFrame,
    meta: DataFrame,
    start_date: date,
    end_date: date,
    days: int = STABILITY_DAYS,
) -> DataFrame:
    """Compute the four scores for every day in a date range, each over its own trailing window.

    A single shuffle co-locates each table's counts and metadata, regardless of the number of days.
    """
    history = filter_date_range(counts, start_date - timedelta(days), end_date)
    unioned = history.unionByName(
        filter_date_range(meta, start_date, end_date), allowMissingColumns=True
    )
    return _select_scores(
        merge_counts_and_metadata(distinct_table_series(unioned, *SCORED_FIGURES))
        .select(
            "*",
            *row_count_stats(F.col("row_cnt"), trailing_window(TABLE_KEY, -days, 0)),
        )
        .dropna(subset=["row_cnt", "freq"])
        .select("*", *ratio_columns())
    )


def stability_by_period(counts: DataFrame, day: date) -> DataFrame:
    """Compute each table's stability over a week, a month and its full history."""
    periods = collect_matching_names(
        {name: in_period(day, days) for name, days in STABILITY_PERIODS.items()}
    )
    return (
        distinct_table_series(counts, "row_cnt")
        .withColumn("period_name", F.explode(periods))
        .groupBy(*TABLE_KEY, "period_name")
        .agg(F.count("*").alias("day_cnt"), *row_count_stats(F.col("row_cnt")))
        .select("*", stab_score())
    )


def compute_current_stability(
    counts: DataFrame, days: int = STABILITY_DAYS
) -> DataFrame:
    """Compute each table's stability as of its latest count; ``recent`` lists the counts used."""
    latest_date = F.max(DATE).over(Window.partitionBy(*TABLE_KEY))
    return (
        distinct_table_series(counts, "row_cnt")
        .withColumn("latest_date", latest_date)
        .filter(F.datediff("latest_date", DATE) <= days)
        .groupBy(*TABLE_KEY, "latest_date")
        .agg(
            F.max_by("row_cnt", DATE).alias("latest_rows"),
            F.count("*").alias("day_cnt"),
            *row_count_stats(F.col("row_cnt")),
            F.collect_list(F.struct(DATE, "row_cnt")).alias("recent"),
        )
        .select("*", stab_score())
    )


def score_feeds(staging: DataFrame) -> DataFrame:
    """Profile and score the person columns of each feed on each load day."""
    group_cols = ("source_system", DATE)
    window = trailing_window(("source_system",), -STABILITY_DAYS, 0)
    row_count = F.col("row_cnt")
    column_count = F.lit(len(PERSON_COLUMNS))
    return (
        profile(staging.select(*group_cols, *PERSON_COLUMNS), by=group_cols)
        .select("*", *row_count_stats(row_count, window))
        .select(
            *group_cols,
            *COUNT_COLUMNS,
            blank_ratio(F.col("null_cnt"), row_count, column_count).alias("null_score"),
            distinct_ratio(F.col("distinct_cnt"), row_count).alias("uniq_score"),
            stab_score(),
        )
    )


def _select_scores(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        *TABLE_KEY,
        coalesce_zero(F.col("null_score")).alias("null_score"),
        coalesce_zero(F.col("uniq_score")).alias("uniq_score"),
        stab_score(),
        time_score(),
        DATE,
    )
