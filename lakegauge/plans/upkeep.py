"""Maintenance jobs that load, refresh, validate and deduplicate indicator and business tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.operators.days import collect_distinct_dates
from lakegauge.operators.metadata import latest_indicators
from lakegauge.operators.monitoring import check_counts
from lakegauge.operators.profile import count_duplicates
from lakegauge.schemas import TABLE_COUNTS_SCHEMA
from lakegauge.session import run_concurrently
from lakegauge.sources.scratch import materialize, scratch_scope
from lakegauge.sources.store import Store


def publish_counts(store: Store, counts: DataFrame) -> DataFrame:
    """Write imported or corrected counts to the store, overwriting only their date partitions."""
    store.counts.replace_dates(counts.distinct())
    return store.counts.read()


def refresh_latest_indicators(
    store: Store, counts: DataFrame, meta: DataFrame
) -> DataFrame:
    """Overwrite the current-state table with the latest counts and the metadata as of their date."""
    return store.replace("latest_indicators", latest_indicators(counts, meta))


def validate_counts(store: Store, counts: DataFrame, meta: DataFrame) -> DataFrame:
    """Split counts into ``clean_counts`` and ``quarantined_counts``, and return the latter."""
    with scratch_scope(store.spark):
        validated = materialize(check_counts(counts, meta))
        is_invalid = F.size("reasons") > 0
        clean_table = store.dated("clean_counts", TABLE_COUNTS_SCHEMA)
        quarantine_table = store.dated("quarantined_counts", validated.schema)
        # On a rerun, a date may no longer have any valid or any invalid rows; clear that partition.
        days = (
            collect_distinct_dates(validated)
            if clean_table.dates() or quarantine_table.dates()
            else []
        )
        run_concurrently(
            store.spark,
            [
                partial(clean_table.replace_dates, validated.filter(~is_invalid), days),
                partial(
                    quarantine_table.replace_dates, validated.filter(is_invalid), days
                ),
            ],
        )
    return quarantine_table.read()


def remove_duplicates(
    store: Store, df: DataFrame, name: str, id_column: str
) -> DataFrame:
    """Deduplicate a table and overwrite ``<name>_clean`` with its distinct rows.

    Returns each distinct row with its occurrence count and the number of distinct rows sharing its
    id, as stored in ``<name>_copies``.
    """
    duplicate_counts = store.replace(
        f"{name}_copies", count_duplicates(df, id_column), tidy=False
    )
    store.replace(
        f"{name}_clean", duplicate_counts.drop("copies", "id_versions"), tidy=False
    )
    return duplicate_counts
