"""Filter tables by date and deduplicate the indicator tables.

In the indicator tables, rows for the same table and day are exact duplicates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.dates import parse_run_date
from lakegauge.schemas import DATE, PROJECT, TABLE_DAY, TABLE_KEY


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect the distinct dates, oldest first. The result is small: at most one value per day."""
    return sorted(day for (day,) in df.select(DATE).dropna().distinct().collect())


def collect_run_keys(df: DataFrame) -> set[tuple[date, str]]:
    """Collect the distinct (date, project) pairs, one for each run in the table."""
    return set(map(tuple, df.select(DATE, PROJECT).dropna().distinct().collect()))


def filter_date_range(
    df: DataFrame, start: date | str | None, end: date | str | None
) -> DataFrame:
    """Filter to dates from ``start`` to ``end`` inclusive; ``None`` leaves that side unbounded."""
    if start is not None:
        df = df.filter(F.col(DATE) >= parse_run_date(start))
    if end is not None:
        df = df.filter(F.col(DATE) <= parse_run_date(end))
    return df


def deduplicate_by_table_day(df: DataFrame, *columns: str) -> DataFrame:
    """Keep one row per table and day, partitioned so a join on both needs no further shuffle."""
    return df.select(*TABLE_DAY, *columns).dropDuplicates(list(TABLE_DAY))


def distinct_table_series(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct rows for each table and day, partitioned by table.

    Duplicates are removed map-side, and per-table windows and aggregates need no further shuffle.
    The set collected per table is bounded by the number of days, regardless of warehouse size.
    """
    days = F.collect_set(F.struct(DATE, *columns)).alias("days")
    return df.groupBy(*TABLE_KEY).agg(days).select(*TABLE_KEY, F.inline("days"))
