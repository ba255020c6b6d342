"""Warehouse projects and reporting dates used by the built-in queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakegauge.sources.lake import DEFAULT_PROJECT, FolderLake

SHARED_PROJECT = "shared"
PROJECT_TABLES = {
    DEFAULT_PROJECT: (
        "person_staging",
        "person_master",
        "checkups_d",
        "corps_m",
        "clinics",
    ),
    SHARED_PROJECT: (
        "region",
        "nation",
        "customer",
        "supplier",
        "part",
        "orders",
        "lineitem",
        "events",
        "documents",
        "embeddings",
        "pages",
        "benchmark",
        "labels",
        "conversations",
    ),
}

# Each stage has its own run date: the last scored date, the next to score, and the current load.
VALUATION_DAY = date(2023, 12, 31)
SCORING_DAY = date(2024, 2, 29)
LOAD_DAY = date(2024, 3, 2)


def open_lake(spark: SparkSession, data_dir: str) -> FolderLake:
    """Return a lake whose projects all share one data directory."""
    return FolderLake(spark, dict.fromkeys(PROJECT_TABLES, data_dir), PROJECT_TABLES)


def read_project_tables(
    spark: SparkSession, data_dir: str, project: str = DEFAULT_PROJECT
) -> dict[str, DataFrame]:
    """Read a project's tables with their current schemas, keyed by table name."""
    lake = open_lake(spark, data_dir)
    return lake.tables(project, lake.table_names(project))
