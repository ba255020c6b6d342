"""Incremental aggregates of dated tables, stored per load date so each date is scanned only once."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from lakegauge.operators.profile import profile_each_table, profile, with_running_totals
from lakegauge.operators.sketches import (
    build_daily_key_sketches,
    estimate_distinct_people,
)
from lakegauge.schemas import BIGINT, COUNTS_SCHEMA, DATE, DAY, TEXT, schema
from lakegauge.sources.frames import create_small_dataframe
from lakegauge.sources.store import Store

LOAD_KEY_SCHEMA = schema(table_name=TEXT, statis_date=DAY)
LOAD_COUNTS_SCHEMA = schema(LOAD_KEY_SCHEMA, COUNTS_SCHEMA)
FEED_SKETCHES_SCHEMA = schema(
    source_system=TEXT, statis_date=DAY, row_cnt=BIGINT, people=BinaryType()
)


def profile_loads(
    store: Store, tables: Mapping[str, DataFrame], rerun_days: Collection[date] = ()
) -> DataFrame:
    """Profile each table's new load dates and ``rerun_days``; return all dates with running totals."""
    counts_table = store.dated("load_counts", LOAD_COUNTS_SCHEMA)
    is_requested_table = F.col("table_name").isin(list(tables))
    processed_days: dict[str, list[date]] = {}
    if counts_table.dates():
        profiled = (
            counts_table.read()
            .filter(is_requested_table)
            .groupBy("table_name")
            .agg(F.collect_set(DATE))
        )
        processed_days = dict(profiled.collect())
    pending = {
        name: _exclude_processed_dates(df, processed_days.get(name, ()), rerun_days)
        for name, df in tables.items()
    }
    counts = profile_each_table(pending, partial(profile, by=[DATE]))
    if rerun_days:
        # Write zeros for a date whose rows were all deleted, to overwrite its stale counts.
        rerun_keys = [
            {"table_name": name, DATE: day}
            for name in tables
            for day in set(rerun_days)
        ]
        counts = counts.join(
            create_small_dataframe(store.spark, rerun_keys, LOAD_KEY_SCHEMA),
            LOAD_KEY_SCHEMA.names,
            "full",
        ).fillna(0)
    counts_table.replace_groups(counts, "table_name")
    return with_running_totals(
        counts_table.read().filter(is_requested_table & (F.col("row_cnt") > 0))
    )


def estimate_feed_cardinality(
    store: Store, staging: DataFrame, rerun_days: Collection[date] = ()
) -> DataFrame:
    """Build sketches for new load dates, then estimate distinct people per feed from all sketches."""
    sketch_table = store.dated("feed_sketches", FEED_SKETCHES_SCHEMA)
    sketch_table.replace_dates(
        build_daily_key_sketches(
            _exclude_processed_dates(staging, sketch_table.dates(), rerun_days)
        ),
        also=rerun_days,
    )
    return estimate_distinct_people(sketch_table.read())


def _exclude_processed_dates(
    df: DataFrame, processed_days: Collection[date], rerun_days: Collection[date]
) -> DataFrame:
    return df.filter(~F.col(DATE).isin(sorted(set(processed_days) - set(rerun_days))))
