"""Formulas for the four data quality scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from lakegauge.functions.dates import SECONDS_PER_DAY, day_start_epoch

# Update frequency codes and the table name suffixes that declare them.
DAILY = 10
WEEKLY = 20
MONTHLY = 30
QUARTERLY = 50
UNSCHEDULED = 80
FREQUENCY_BY_SUFFIX = {"_d": DAILY, "_w": WEEKLY, "_m": MONTHLY, "_q": QUARTERLY}


def coalesce_zero(score: Column) -> Column:
    """Default a null score to 0."""
    return F.coalesce(score, F.lit(0.0))


def blank_ratio(null_cnt: Column, row_cnt: Column, cols_cnt: Column) -> Column:
    """Measure completeness as the fraction of blank cells (higher is worse); null if no cells."""
    return F.try_divide(null_cnt, row_cnt.cast("double") * cols_cnt)


def distinct_ratio(distinct_cnt: Column, row_cnt: Column) -> Column:
    """Measure uniqueness as the fraction of distinct rows; null for an empty table."""
    return F.try_divide(distinct_cnt, row_cnt)


def row_count_stats(row_cnt: Column, window: WindowSpec | None = None) -> list[Column]:
    """Aggregate row counts to ``mean_rows`` and the population standard deviation ``stddev_rows``.

    Floating-point error from merging partial aggregates can give a constant count a tiny variance,
    so that case is detected with min == max and returns exact values.
    """
    aggs = [agg_fn(row_cnt) for agg_fn in (F.min, F.max, F.avg, F.stddev_pop)]
    min_cnt, max_cnt, mean, stddev = (
        aggs if window is None else (agg.over(window) for agg in aggs)
    )
    is_constant = min_cnt == max_cnt
    return [
        F.when(is_constant, min_cnt.cast("double")).otherwise(mean).alias("mean_rows"),
        F.when(is_constant, 0.0).otherwise(stddev).alias("stddev_rows"),
    ]


def stability_score(stddev: Column, mean: Column) -> Column:
    """Return 1 for a constant count, decreasing with coefficient of variation; 0 if mean is 0."""
    return coalesce_zero(2 / (1 + F.exp(F.try_divide(stddev, mean))))


def declared_frequency(
    table_name: Column, suffixes: Mapping[str, int] = FREQUENCY_BY_SUFFIX
) -> Column:
    """Return the frequency code declared by the table name's suffix (exact match)."""
    matches = [
        F.when(table_name.endswith(suffix), code) for suffix, code in suffixes.items()
    ]
    return F.coalesce(*matches, F.lit(UNSCHEDULED))


def update_age_days(last_update_time: Column, run_date: Column) -> Column:
    """Return fractional days between an update (epoch seconds) and midnight UTC of ``run_date``."""
    return (
        F.abs(last_update_time.cast("double") - day_start_epoch(run_date))
        / SECONDS_PER_DAY
    )


def observed_frequency(age_days: Column) -> Column:
    """Map an update's age in days to a frequency code. A null age maps to ``UNSCHEDULED``."""
    return (
        F.when(age_days <= 1, DAILY)
        .when(age_days <= 7, WEEKLY)
        .when(age_days < 31, MONTHLY)
        .when(age_days < 91, QUARTERLY)
        .otherwise(UNSCHEDULED)
    )


def timeliness_score(observed: Column, declared: Column) -> Column:
    """Return 1 for a table updated as declared, less if it is staler and more if it is fresher."""
    return 1 - (observed.cast("double") - declared) / 100
