"""Collect table metadata directly from storage and from a live catalog."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from lakegauge.functions.dates import parse_run_date
from lakegauge.functions.listing import NUMERIC_KEYS, TEXT_KEYS
from lakegauge.functions.scores import declared_frequency
from lakegauge.schemas import BIGINT, DATE, INT, PROJECT, TEXT, schema
from lakegauge.session import run_concurrently
from lakegauge.sources import files
from lakegauge.sources.frames import create_small_dataframe
from lakegauge.sources.lake import CatalogLake, Lake
from lakegauge.sources.scratch import map_table_batches

# Prevents a table property such as "owner" from colliding with the listing key of the same name.
PROPERTY_PREFIX = "property."

# Each table has its own range of line numbers, so that tables can be listed in any order.
LINES_PER_TABLE = 1 << 32

DATA_FILES_SCHEMA = schema(table_name=TEXT, length=BIGINT, modified_ms=BIGINT)
TABLE_DESCRIPTION_SCHEMA = schema(
    table_name=TEXT,
    first_line=BIGINT,
    location=TEXT,
    last_access=TEXT,
    opening=ArrayType(TEXT),
    closing=ArrayType(TEXT),
)


def file_inventory(lake: Lake, project: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Collect each table's column count, storage statistics and declared update frequency."""

    def build_batch_inventory(batch_names: Sequence[str]) -> DataFrame:
        column_counts = [
            {"table_name": name, "cols_cnt": len(df.columns)}
            for name, df in lake.tables(project, batch_names).items()
        ]
        file_stats_df = compute_file_statistics(
            lake.spark, {name: lake.location(project, name) for name in batch_names}
        )
        tables_df = create_small_dataframe(
            lake.spark, column_counts, schema(table_name=TEXT, cols_cnt=INT)
        )
        return tables_df.join(file_stats_df, "table_name", "left").select(
            F.lit(project).alias(PROJECT),
            "table_name",
            "cols_cnt",
            F.zeroifnull("num_files").alias("num_files"),
            F.zeroifnull("total_bytes").alias("total_bytes"),
            F.expr("modified_ms div 1000").alias("last_update_time"),
            declared_frequency(F.col("table_name")).alias("freq"),
        )

    return map_table_batches(
        lake.spark, lake.table_names(project, exclude=exclude), build_batch_inventory
    )


def compute_file_statistics(
    spark: SparkSession, locations: Mapping[str, str | None]
) -> DataFrame:
    """Compute file counts and sizes for each table that has data files, without opening them."""
    existing_locations = {
        name: path
        for name, path in locations.items()
        if path and files.exists(spark, path)
    }
    scans = [
        spark.read.load(files.literal(location), "binaryFile", recursiveFileLookup=True)
        .filter(~F.left("_metadata.file_name", F.lit(1)).isin(*files.HIDDEN_PREFIXES))
        .select(F.lit(name), "length", F.unix_millis("modificationTime"))
        for name, location in existing_locations.items()
    ]
    nonempty_stats_df = (
        reduce(
            DataFrame.union, scans, create_small_dataframe(spark, [], DATA_FILES_SCHEMA)
        )
        .filter("length > 0")
        .groupBy("table_name")
        .agg(
            F.count("*").alias("num_files"),
            F.sum("length").alias("total_bytes"),
            F.max("length").alias("max_bytes"),
            F.min("length").alias("min_bytes"),
            F.max("modified_ms").alias("modified_ms"),
        )
    )
    listing_actions = [
        partial(files.data_files, spark, location)
        for location in existing_locations.values()
    ]
    stats_rows, *file_listings = run_concurrently(
        spark, [nonempty_stats_df.collect, *listing_actions]
    )
    stats_by_table = {row.table_name: row.asDict() for row in stats_rows}
    for name, uris in zip(existing_locations, file_listings):
        stats = stats_by_table.get(
            name, {"table_name": name, "num_files": 0, "modified_ms": 0}
        )
        # Scans skip zero-byte files, so these appear only in the file listing.
        if len(uris) > stats["num_files"]:
            last_modified_ms = max(
                [stats["modified_ms"], *files.find_empty_files(spark, uris).values()]
            )
            stats_by_table[name] = stats | {
                "num_files": len(uris),
                "min_bytes": 0,
                "modified_ms": last_modified_ms,
            }
    return create_small_dataframe(
        spark, list(stats_by_table.values()), nonempty_stats_df.schema.toNullable()
    )


def list_catalog(
    lake: CatalogLake,
    project: str,
    run_date: date | str,
    patterns: Sequence[str] = ("*",),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """List a project's tables as the ``key:value`` lines that the metadata harvest reads.

    Each table gets the standard metadata block, one line per table property and an empty line.
    Spark's catalog has no file statistics, so these are read from storage; views have none.
    """
    table_names = lake.table_names(project, patterns, exclude)
    first_line_numbers = {
        name: 1 + index * LINES_PER_TABLE for index, name in enumerate(table_names)
    }

    def build_batch_listing(batch_names: Sequence[str]) -> DataFrame:
        descriptions = run_concurrently(
            lake.spark,
            [partial(_describe_table, lake, project, n) for n in batch_names],
        )
        for description in descriptions:
            description["first_line"] = first_line_numbers[description["table_name"]]
        file_stats_df = compute_file_statistics(
            lake.spark, {d["table_name"]: d["location"] for d in descriptions}
        )
        return _build_listing_lines(
            create_small_dataframe(
                lake.spark, descriptions, TABLE_DESCRIPTION_SCHEMA
            ).join(file_stats_df, "table_name", "left")
        )

    lines_df = map_table_batches(lake.spark, table_names, build_batch_listing)
    return lines_df.select(
        F.lit(project).alias(PROJECT), F.lit(parse_run_date(run_date)).alias(DATE), "*"
    )


def _describe_table(lake: CatalogLake, project: str, name: str) -> dict:
    """Return a table's catalog metadata as a row for ``TABLE_DESCRIPTION_SCHEMA``."""
    description = lake.description(project, name)
    details = description["Detailed Table Information"]
    fields = lake.table(project, name).schema.fields
    partition_fields = [
        field for field in fields if field.name in description["Partition Information"]
    ]
    metadata = {
        "tableName": name,
        "owner": details.get("Owner", ""),
        "location": details.get("Location", ""),
        "inputformat": details.get("InputFormat", details.get("Provider", "")),
        "outputformat": details.get("OutputFormat", details.get("Provider", "")),
        "columns": _format_column_list(
            "columns", [f for f in fields if f not in partition_fields]
        ),
        "partitioned": "true" if partition_fields else "false",
        "partitionColumns": (
            _format_column_list("partition_columns", partition_fields)
            if partition_fields
            else ""
        ),
    }
    properties = lake.properties(project, name)
    if row_count_match := re.search(r"(\d+) rows", details.get("Statistics", "")):
        properties.setdefault("numRows", row_count_match.group(1))
    return {
        "table_name": name,
        "location": details.get("Location"),
        "last_access": details.get("Last Access"),
        "opening": [f"{key}:{metadata[key]}" for key in TEXT_KEYS],
        "closing": [f"{PROPERTY_PREFIX}{k}:{v}" for k, v in sorted(properties.items())]
        + [""],
    }


def _format_column_list(label: str, fields: Sequence[StructField]) -> str:
    """Format fields in the listing's struct syntax, percent-encoding delimiters in column names."""
    encoded_names = [
        re.sub(r"[ ,()<>]", lambda match: quote(match.group()), f.name) for f in fields
    ]
    entries = [
        f"{field.dataType.simpleString()} {name}"
        for field, name in zip(fields, encoded_names)
    ]
    return f"struct {label} {{ {', '.join(entries)}}}"


def _build_listing_lines(tables_df: DataFrame) -> DataFrame:
    # The catalog formats timestamps as "Sat Mar 02 08:00:00 UTC 2024", or "UNKNOWN".
    without_weekday = F.substr("last_access", F.lit(5))
    last_access_ts = F.try_to_timestamp(
        without_weekday, F.lit("MMM dd HH:mm:ss z yyyy")
    )
    file_stats = {
        "totalNumberFiles": F.zeroifnull("num_files"),
        "totalFileSize": F.zeroifnull("total_bytes"),
        "maxFileSize": F.zeroifnull("max_bytes"),
        "minFileSize": F.zeroifnull("min_bytes"),
        "lastAccessTime": F.unix_millis(last_access_ts),
        "lastUpdateTime": F.col("modified_ms"),
    }
    numeric_lines = [
        F.concat(
            F.lit(f"{key}:"),
            F.coalesce(file_stats[key].cast("string"), F.lit("unknown")),
        )
        for key in NUMERIC_KEYS
    ]
    storage_lines = F.when(
        F.col("location").isNotNull(), F.array(*numeric_lines)
    ).otherwise(F.array())
    exploded_lines = F.posexplode(F.concat("opening", storage_lines, "closing")).alias(
        "position", "result"
    )
    line_no = F.col("first_line") + F.col("position")
    return tables_df.select("first_line", exploded_lines).select(
        line_no.alias("line_no"), "result"
    )
