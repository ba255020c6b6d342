"""Date conversions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# yyyy-MM-dd in ASCII digits, starting at year 0001.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_run_date(run_date: date | str) -> date:
    """Parse a job's date argument. There is no default: a missing date raises ``ValueError``."""
    if not run_date:
        raise ValueError("a date is required, as yyyy-MM-dd")
    if isinstance(run_date, datetime):
        return run_date.date()
    return run_date if isinstance(run_date, date) else date.fromisoformat(run_date)


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null for other formats and invalid dates."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def format_date(date_col: Column) -> Column:
    """Format a date as yyyy-MM-dd."""
    return date_col.cast("string")


def day_start_epoch(date_col: Column) -> Column:
    """Return midnight UTC of the given date in epoch seconds."""
    return F.unix_date(date_col).cast("bigint") * SECONDS_PER_DAY


def hour_start(timestamp: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour, even within a DST gap of the session time zone."""
    parts = [extract(timestamp) for extract in (F.year, F.month, F.day, F.hour)]
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))
