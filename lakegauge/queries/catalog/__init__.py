"""Catalog queries for table inventory, ownership, size and freshness."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lakegauge.operators import listing, metadata
from lakegauge.plans.assets import harvest_metadata
from lakegauge.queries.warehouse import LOAD_DAY, SCORING_DAY, open_lake
from lakegauge.sources import inventory
from lakegauge.sources.lake import DEFAULT_PROJECT, read_input
from lakegauge.sources.store import Store


def metadata_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all raw catalog listings and write them to the daily metadata table."""
    lines = read_input(spark, data_dir, "catalog_lines")
    return harvest_metadata(Store.scratch(spark), lines, run_date=None)


def metadata_harvest_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest metadata in legacy compatibility mode, to reconcile archived rows with new ones."""
    return listing.harvest(read_input(spark, data_dir, "catalog_lines"), compat=True)


def file_inventory(
    spark: SparkSession, data_dir: str, project: str = DEFAULT_PROJECT
) -> DataFrame:
    """Read a project's metadata directly from storage, for lakes without a catalog."""
    return inventory.file_inventory(open_lake(spark, data_dir), project)


def catalog_property_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing line into a queryable row of table, key and value."""
    return listing.parse_properties(read_input(spark, data_dir, "catalog_lines"))


def catalog_listing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete or malformed blocks in the catalog listings."""
    return listing.audit_blocks(read_input(spark, data_dir, "catalog_lines"))


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a data dictionary with each listed column's type, position and partition flag."""
    return listing.parse_columns(read_input(spark, data_dir, "catalog_lines"))


def listed_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far counting commas overstates column counts and so understates blank ratios."""
    return listing.compare_column_counts(read_input(spark, data_dir, "catalog_lines"))


def schema_changes(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY
) -> DataFrame:
    """Detect columns added, dropped or changed in type since the previous day's listing."""
    lines = read_input(spark, data_dir, "catalog_lines")
    return listing.detect_schema_changes(lines, day - timedelta(days=1), day)


def table_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each table's free-form properties into one typed row."""
    return metadata.parse_typed_properties(read_input(spark, data_dir, "table_props"))


def metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change history of each table's owner, partitioning and column count."""
    return metadata.build_metadata_versions(read_input(spark, data_dir, "table_meta"))


def storage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily table, file and byte counts by owner, by project and for the whole warehouse."""
    return metadata.roll_up_storage(read_input(spark, data_dir, "table_meta"))


def idle_tables(
    spark: SparkSession, data_dir: str, day: date = SCORING_DAY
) -> DataFrame:
    """Find tables unused for a quarter, with their share of the project's storage."""
    return metadata.idle_tables(read_input(spark, data_dir, "table_meta"), day)


def stale_statistics(
    spark: SparkSession, data_dir: str, day: date = SCORING_DAY
) -> DataFrame:
    """Find tables whose row statistics differ from the profiled count and need refreshing."""
    props = read_input(spark, data_dir, "table_props")
    return metadata.find_stale_statistics(
        props, read_input(spark, data_dir, "table_counts"), day
    )
