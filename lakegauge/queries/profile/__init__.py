"""Data profiling queries: row, distinct row and blank counts computed from the source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakegauge.operators import column_links as links
from lakegauge.operators import information, sketches
from lakegauge.operators.profile import column_blanks, profile_each_table
from lakegauge.plans.assets import profile_project
from lakegauge.plans.incremental import estimate_feed_cardinality, profile_loads
from lakegauge.plans.upkeep import publish_counts, remove_duplicates
from lakegauge.queries.warehouse import (
    LOAD_DAY,
    SHARED_PROJECT,
    open_lake,
    read_project_tables,
)
from lakegauge.schemas import DATE, PERSON_COLUMNS, PERSON_DOCUMENTS, PERSON_KEY
from lakegauge.sources.lake import DEFAULT_PROJECT, read_input
from lakegauge.sources.scratch import map_table_batches
from lakegauge.sources.store import Store

IDENTIFIER_COLUMNS = (PERSON_KEY, "sjhm", "cysjhm", *PERSON_DOCUMENTS)


def table_profile(
    spark: SparkSession,
    data_dir: str,
    day: date = LOAD_DAY,
    project: str = DEFAULT_PROJECT,
) -> DataFrame:
    """Compute and store row, distinct row and blank cell counts for every table in a project."""
    return profile_project(
        Store.scratch(spark), open_lake(spark, data_dir), day, project
    )


def table_profile_nan(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY
) -> DataFrame:
    """Profile tables with NaN counted as blank, for feeds that encode missing numbers as NaN."""
    return profile_project(
        Store.scratch(spark), open_lake(spark, data_dir), day, count_nan=True
    )


def second_project_profile(
    spark: SparkSession,
    data_dir: str,
    day: date = LOAD_DAY,
    project: str = SHARED_PROJECT,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Add another project's profile to the indicator table and return all counts for that day."""
    store = Store.scratch(spark)
    publish_counts(store, read_input(spark, data_dir, "table_counts"))
    profile_project(store, open_lake(spark, data_dir), day, project, exclude)
    return store.counts.read(day)


def column_blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each table's blank cells by column."""
    return profile_each_table(read_project_tables(spark, data_dir), column_blanks)


def incremental_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily counts for tables with a load date column and return their running totals."""
    tables = read_project_tables(spark, data_dir)
    dated_tables = {name: df for name, df in tables.items() if DATE in df.columns}
    return profile_loads(Store.scratch(spark), dated_tables)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the deduplicated company register and report duplicate counts and conflicting IDs."""
    corps_df = open_lake(spark, data_dir).table(DEFAULT_PROJECT, "corps_m")
    duplicate_counts_df = remove_duplicates(
        Store.scratch(spark), corps_df, "corps_m", "corp_id"
    )
    return duplicate_counts_df.select(
        "corp_id", "corp_name", "founded", "copies", "id_versions"
    )


def column_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy and most frequent value of each person column."""
    return information.compute_column_entropy(
        read_input(spark, data_dir, "person_staging"), PERSON_COLUMNS
    )


def table_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile tables using approximate distinct row counts to avoid a shuffle."""
    return profile_each_table(
        read_project_tables(spark, data_dir), sketches.estimate_profile
    )


def column_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to identify key, categorical and constant columns."""
    return profile_each_table(
        read_project_tables(spark, data_dir), sketches.estimate_cardinalities
    )


def people_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct people in each feed."""
    return estimate_feed_cardinality(
        Store.scratch(spark), read_input(spark, data_dir, "person_staging")
    )


def frequent_identifiers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency identifiers, likely placeholders that would merge unrelated people."""
    staging_df = read_input(spark, data_dir, "person_staging")
    return sketches.find_frequent_values(staging_df, IDENTIFIER_COLUMNS)


def column_links(
    spark: SparkSession, data_dir: str, project: str = DEFAULT_PROJECT
) -> DataFrame:
    """Find a project's candidate join keys by value overlap and count their unmatched cells."""
    lake = open_lake(spark, data_dir)

    def count_batch_values(table_names: Sequence[str]) -> DataFrame:
        return profile_each_table(lake.tables(project, table_names), links.value_counts)

    return links.column_links(
        map_table_batches(spark, lake.table_names(project), count_batch_values)
    )
