"""Streaming queries that run until all available input files have been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakegauge.operators.identity import get_latest_snapshot
from lakegauge.schemas import CHECKUPS_SCHEMA
from lakegauge.sources.lake import read_input, resolve_table_path
from lakegauge.sources.scratch import scratch_scope
from lakegauge.sources.store import Store
from lakegauge.streaming import assets, identity


def stream_identity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all staged records into the identity master and return its final state."""
    staging_path = resolve_table_path(spark, data_dir, "person_staging")
    snapshots_df = read_input(spark, data_dir, "person_master")
    return identity.track_master(
        Store.scratch(spark), staging_path, snapshots_df
    ).finish()


def stream_identity_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing-key, known, new and late-arriving records per feed and hour."""
    staging_path = resolve_table_path(spark, data_dir, "person_staging")
    master_df = get_latest_snapshot(read_input(spark, data_dir, "person_master"))
    store = Store.scratch(spark)
    with scratch_scope(spark):
        return identity.track_intake(store, staging_path, master_df).finish()


def stream_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the checkups stream by load date."""
    checkups_path = resolve_table_path(spark, data_dir, "checkups_d")
    return assets.track_profile(
        Store.scratch(spark), "checkups_d", checkups_path, CHECKUPS_SCHEMA
    ).finish()


def stream_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute same-day scores per table and date once both counts and metadata have arrived."""
    counts_path, meta_path = (
        resolve_table_path(spark, data_dir, name)
        for name in ("table_counts", "table_meta")
    )
    return assets.track_scores(Store.scratch(spark), counts_path, meta_path).finish()


def stream_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's stability as of its latest row count."""
    counts_path = resolve_table_path(spark, data_dir, "table_counts")
    return assets.track_stability(Store.scratch(spark), counts_path).finish()


def stream_current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest metadata for every table seen, cast to the archived snapshot types."""
    meta_path = resolve_table_path(spark, data_dir, "table_meta")
    catalog_df = assets.track_catalog(Store.scratch(spark), meta_path).finish()
    return catalog_df.withColumn(
        "toal_num_files", catalog_df["toal_num_files"].cast("int")
    )
