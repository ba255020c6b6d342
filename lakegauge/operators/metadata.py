"""Reports over table properties and daily metadata snapshots.

Duplicate rows are counted once. After deduplication a table has at most one row per day, so a
per-table window is bounded by the number of days, regardless of warehouse size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegauge.functions.cells import parse_unsigned_int
from lakegauge.functions.dates import SECONDS_PER_DAY, day_start_epoch
from lakegauge.operators.days import distinct_table_series
from lakegauge.operators.joins import lookup_join
from lakegauge.operators.listing import property_value
from lakegauge.operators.ordering import cumulative_window
from lakegauge.schemas import COUNT_COLUMNS, DATE, PROJECT, TABLE_DAY, TABLE_KEY

NUMERIC_PROPERTIES = {
    "num_rows": "numRows",
    "num_files": "numFiles",
    "total_size": "totalSize",
    "last_ddl_time": "transient_lastDdlTime",
}
QUARTER_DAYS = 91


def parse_typed_properties(props_df: DataFrame) -> DataFrame:
    """Parse free-form properties into one typed row per table; unparseable numbers become null."""
    is_external = property_value("EXTERNAL").rlike(r"(?i)\Atrue\z")
    return (
        props_df.distinct()
        .groupBy(*TABLE_KEY)
        .agg(
            *(
                parse_unsigned_int(property_value(key)).alias(name)
                for name, key in NUMERIC_PROPERTIES.items()
            ),
            property_value("comment").alias("table_comment"),
            F.coalesce(is_external, F.lit(False)).alias("is_external"),
            F.count("*").alias("prop_cnt"),
        )
    )


def build_metadata_versions(meta: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each table's owner, partitioned flag and column count."""
    tracked_cols = ("owner", "partitioned", "cols_cnt")
    date_window = Window.partitionBy(*TABLE_KEY).orderBy(DATE)
    has_changed = ~F.struct(*tracked_cols).eqNullSafe(
        F.lag(F.struct(*tracked_cols)).over(date_window)
    )
    next_start = F.lead("valid_from").over(
        Window.partitionBy(*TABLE_KEY).orderBy("version_no")
    )
    return (
        distinct_table_series(meta, *tracked_cols)
        .withColumn(
            "version_no",
            F.count_if(has_changed).over(cumulative_window(date_window)).cast("int"),
        )
        .groupBy(*TABLE_KEY, "version_no", *tracked_cols)
        .agg(F.min(DATE).alias("valid_from"), F.count("*").alias("snapshot_cnt"))
        .withColumn("valid_to", next_start)
        .select(
            *TABLE_KEY,
            "version_no",
            *tracked_cols,
            "valid_from",
            "valid_to",
            "snapshot_cnt",
        )
    )


def roll_up_storage(meta: DataFrame) -> DataFrame:
    """Roll up daily table, file and byte totals by project and owner, by project, and overall."""
    grain = (
        F.when(F.grouping(PROJECT) == 1, "all")
        .when(F.grouping("owner") == 1, "project")
        .otherwise("owner")
    )
    metrics = {
        "table_cnt": F.count("*"),
        "unsized_cnt": F.count_if(F.col("total_fize_size").isNull()),
        "file_cnt": F.zeroifnull(F.sum("toal_num_files")),
        "total_bytes": F.zeroifnull(F.sum("total_fize_size")),
    }
    return (
        meta.select(*TABLE_DAY, "owner", "toal_num_files", "total_fize_size")
        .distinct()
        .fillna({"owner": ""})
        .groupingSets(
            [(DATE, PROJECT, "owner"), (DATE, PROJECT), (DATE,)], DATE, PROJECT, "owner"
        )
        .agg(
            grain.alias("grain"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .fillna({PROJECT: "", "owner": ""})
        .select(DATE, "grain", PROJECT, "owner", *metrics)
    )


def idle_tables(meta: DataFrame, day: date, min_days: int = QUARTER_DAYS) -> DataFrame:
    """Return tables not read or updated for ``min_days``, with their share of project storage."""
    daily_meta_df = meta.filter(F.col(DATE) == day)
    snapshot_df = daily_meta_df.select(
        *TABLE_KEY,
        "owner",
        F.greatest("last_access_time", "last_update_time").alias("last_used"),
        F.col("total_fize_size").alias("total_bytes"),
    ).distinct()
    project_sizes_df = snapshot_df.groupBy(PROJECT).agg(
        F.sum(F.col("total_bytes").cast("double")).alias("project_bytes")
    )
    idle_seconds = day_start_epoch(F.lit(day)) - F.when(
        F.col("last_used") > 0, F.col("last_used")
    )
    idle_df = snapshot_df.withColumn(
        "idle_days", F.floor(idle_seconds / SECONDS_PER_DAY)
    )
    idle_df = idle_df.filter(F.col("idle_days") >= min_days)
    return lookup_join(
        idle_df, project_sizes_df, [PROJECT], source=daily_meta_df
    ).select(
        *TABLE_KEY,
        "owner",
        "last_used",
        "idle_days",
        "total_bytes",
        F.try_divide("total_bytes", "project_bytes").alias("project_share"),
    )


def latest_indicators(counts: DataFrame, meta: DataFrame) -> DataFrame:
    """Return each table's latest counts, joined to its metadata as of that date."""
    counts_struct = F.struct(F.col(DATE).alias("counted_on"), *COUNT_COLUMNS)
    meta_struct = F.struct(
        F.col(DATE).alias("described_on"),
        "owner",
        "cols_cnt",
        F.col("total_fize_size").alias("total_bytes"),
        "freq",
    )
    latest_counts_df = counts.groupBy(*TABLE_KEY).agg(
        F.max(counts_struct).alias("counted")
    )
    snapshots_df = distinct_table_series(
        meta, "owner", "cols_cnt", "total_fize_size", "freq"
    )
    as_of_meta = F.when(F.col(DATE) <= F.col("counted.counted_on"), meta_struct)
    return (
        latest_counts_df.join(snapshots_df, list(TABLE_KEY), "left")
        .groupBy(*TABLE_KEY)
        .agg(F.max("counted").alias("counted"), F.max(as_of_meta).alias("described"))
        .select(*TABLE_KEY, "counted.*", "described.*")
    )


def find_stale_statistics(
    props_df: DataFrame, counts: DataFrame, day: date
) -> DataFrame:
    """Compare each table's ``numRows`` statistic with the row count profiled on ``day``."""
    num_rows = F.when(
        F.col("prop_key") == "numRows", parse_unsigned_int(F.col("prop_value"))
    )
    stats_df = props_df.select(*TABLE_KEY, num_rows.alias("claim"))
    profiled_df = counts.filter(F.col(DATE) == day).select(*TABLE_KEY, "row_cnt")
    profiled_count = F.max("row_cnt")
    catalog_count = F.max("claim")
    status = (
        F.when(profiled_count.isNull(), "not_counted")
        .when(catalog_count.isNull(), "no_statistics")
        .when(profiled_count == catalog_count, "fresh")
        .otherwise("stale")
    )
    return (
        stats_df.unionByName(profiled_df, allowMissingColumns=True)
        .groupBy(*TABLE_KEY)
        .agg(
            profiled_count.alias("counted_rows"),
            catalog_count.alias("claimed_rows"),
            F.try_subtract(catalog_count, profiled_count).alias("row_gap"),
            status.alias("status"),
        )
    )
