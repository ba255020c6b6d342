"""Parse raw catalog listings into table metadata.

A listing is one project's ``key:value`` lines for one date, ordered by ``line_no``. Each table's
block starts at a ``tableName:`` header and ends at the next one. Lines are assigned to tables by
header rather than by fixed offset, so a missing or unexpected line affects only its own block.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegauge.functions.cells import (
    sum_columns,
    is_non_empty,
    collect_matching_names,
    parse_unsigned_int,
)
from lakegauge.functions.listing import (
    BLOCK_KEYS,
    NUMERIC_KEYS,
    BLOCK_START_KEY,
    split_column_entries,
    naive_column_count,
    parse_column_name,
    parse_column_type,
    parse_line_key,
    parse_line_value,
)
from lakegauge.functions.scores import (
    FREQUENCY_BY_SUFFIX,
    QUARTERLY,
    declared_frequency,
)
from lakegauge.operators.ordering import before, lag_ignore_nulls, cumulative_window
from lakegauge.schemas import DATE, PROJECT, TABLE_DAY, TABLE_KEY
from lakegauge.sizing import is_broadcastable

LISTING_KEY = (PROJECT, DATE)
CHUNK_KEY = (*LISTING_KEY, "chunk")
LINES_PER_CHUNK = 1024
HARVESTED_KEYS = (
    "owner",
    "partitioned",
    "columns",
    "partitionColumns",
    "totalNumberFiles",
    "totalFileSize",
    "lastAccessTime",
    "lastUpdateTime",
)


def assign_lines_to_blocks(lines: DataFrame) -> DataFrame:
    """Return each block's distinct non-empty lines with its ``table_name`` and ``first_line``.

    A single listing can dominate the input, so lines are grouped into chunks of ``LINES_PER_CHUNK``
    line numbers to avoid skew. This takes one shuffle, with duplicates removed map-side.
    """
    chunked_df = lines.filter(is_non_empty(F.col("result"))).withColumn(
        "chunk", F.expr(f"line_no div {LINES_PER_CHUNK}")
    )
    chunk_window = cumulative_window(Window.partitionBy(*CHUNK_KEY).orderBy("line_no"))
    header = F.coalesce(
        F.last(_block_header(), ignorenulls=True).over(chunk_window), "carried"
    )
    return (
        chunked_df.groupBy(*CHUNK_KEY)
        .agg(F.collect_set(F.struct("line_no", "result")).alias("lines"))
        .join(_forward_fill_headers(chunked_df), list(CHUNK_KEY))
        .select(*CHUNK_KEY, "carried", F.inline("lines"))
        .withColumn("block", header)
        .filter(F.col("block").isNotNull())
        .select(
            *LISTING_KEY,
            "line_no",
            F.col("block.line_no").alias("first_line"),
            parse_line_value(F.col("block.result")).alias("table_name"),
            "result",
        )
    )


def parse_properties(lines: DataFrame, compat: bool = False) -> DataFrame:
    """Parse each line with a colon into a (table, key, value) row so any key can be queried."""
    line = F.col("result")
    return assign_lines_to_blocks(lines.filter(line.contains(":"))).select(
        *LISTING_KEY,
        "line_no",
        "table_name",
        parse_line_key(line).alias("prop_key"),
        parse_line_value(line, compat).alias("prop_value"),
    )


def property_value(key: str) -> Column:
    """Return an aggregate for the lexicographically largest value of ``key``, or null if absent."""
    return F.max(F.when(F.col("prop_key") == key, F.col("prop_value")))


def pivot_properties(
    lines: DataFrame, keys: Sequence[str], compat: bool = False
) -> DataFrame:
    """Pivot ``keys`` into columns, one row per table and date, merging blocks of the same table."""
    filtered_df = lines.filter(
        parse_line_key(F.col("result")).isin(BLOCK_START_KEY, *keys)
    )
    agg_exprs = [property_value(key).alias(key) for key in keys]
    return parse_properties(filtered_df, compat).groupBy(*TABLE_DAY).agg(*agg_exprs)


def harvest(lines: DataFrame, compat: bool = False) -> DataFrame:
    """Extract each table's owner, column count, file count, size, timestamps and update frequency.

    ``compat`` reproduces legacy behavior for reconciliation: values containing a colon are emptied,
    column counts are comma-based and exclude partition columns, timestamps stay in milliseconds,
    and the ``_q`` table name suffix does not declare a frequency.
    """
    if compat:
        cols_cnt = naive_column_count(F.col("columns"))
        suffixes = {
            suffix: code
            for suffix, code in FREQUENCY_BY_SUFFIX.items()
            if code != QUARTERLY
        }
    else:
        cols_cnt = _entry_count("columns") + F.zeroifnull(
            _entry_count("partitionColumns")
        )
        suffixes = FREQUENCY_BY_SUFFIX

    def parse_epoch(key: str) -> Column:
        return F.call_function(
            "div", parse_unsigned_int(F.col(key)), F.lit(1 if compat else 1000)
        )

    return pivot_properties(lines, HARVESTED_KEYS, compat).select(
        *TABLE_KEY,
        "owner",
        "partitioned",
        cols_cnt.alias("cols_cnt"),
        parse_unsigned_int(F.col("totalNumberFiles")).alias("toal_num_files"),
        parse_unsigned_int(F.col("totalFileSize")).alias("total_fize_size"),
        parse_epoch("lastAccessTime").alias("last_access_time"),
        parse_epoch("lastUpdateTime").alias("last_update_time"),
        declared_frequency(F.col("table_name"), suffixes).alias("freq"),
        DATE,
    )


def audit_blocks(lines: DataFrame) -> DataFrame:
    """Return blocks with missing or duplicate keys, unexpected lines or unparseable numbers."""
    key = F.col("prop_key")
    is_bad_number = (
        key.isin(*NUMERIC_KEYS)
        & parse_unsigned_int(parse_line_value(F.col("result"))).isNull()
    )
    block_counts_df = (
        assign_lines_to_blocks(lines)
        .withColumn("prop_key", parse_line_key(F.col("result")))
        .groupBy(*LISTING_KEY, "first_line", "table_name")
        .agg(
            *(F.count_if(key == expected).alias(expected) for expected in BLOCK_KEYS),
            F.count_if(key.isNull() | ~key.isin(*BLOCK_KEYS)).alias("stray_lines"),
            F.count_if(is_bad_number).alias("bad_numbers"),
        )
    )
    audit_df = block_counts_df.select(
        *LISTING_KEY,
        "first_line",
        "table_name",
        collect_matching_names({name: F.col(name) == 0 for name in BLOCK_KEYS}).alias(
            "missing_keys"
        ),
        sum_columns([(F.col(name) > 1).cast("bigint") for name in BLOCK_KEYS]).alias(
            "repeated_keys"
        ),
        "stray_lines",
        "bad_numbers",
    )
    return audit_df.filter(
        "size(missing_keys) + repeated_keys + stray_lines + bad_numbers > 0"
    )


def parse_columns(lines: DataFrame) -> DataFrame:
    """Build a data dictionary of column names, types and ordinals, with partition columns last."""
    column_lists_df = pivot_properties(lines, ["columns", "partitionColumns"]).select(
        *TABLE_DAY,
        F.coalesce(split_column_entries(F.col("columns")), F.array()).alias("plain"),
        F.coalesce(split_column_entries(F.col("partitionColumns")), F.array()).alias(
            "partitioning"
        ),
    )
    # Compute the size before exploding to avoid copying the full array into every output row.
    entries_df = column_lists_df.withColumn("plain_cnt", F.size("plain")).select(
        *TABLE_DAY,
        "plain_cnt",
        F.posexplode(F.concat("plain", "partitioning")).alias("position", "entry"),
    )
    return entries_df.select(
        *TABLE_DAY,
        (F.col("position") + 1).alias("ordinal"),
        parse_column_name(F.col("entry")).alias("column_name"),
        parse_column_type(F.col("entry")).alias("column_type"),
        (F.col("position") >= F.col("plain_cnt")).alias("is_partition"),
    )


def compare_column_counts(lines: DataFrame) -> DataFrame:
    """Compare each table's comma-based and actual column counts, excluding partition columns."""
    return (
        pivot_properties(lines, ["columns"])
        .filter(F.col("columns").isNotNull())
        .select(
            *TABLE_DAY,
            naive_column_count(F.col("columns")).alias("comma_cnt"),
            _entry_count("columns").alias("entry_cnt"),
        )
        .withColumn("overcount", F.col("comma_cnt") - F.col("entry_cnt"))
    )


def detect_schema_changes(lines: DataFrame, old_day: date, new_day: date) -> DataFrame:
    """Find added, dropped or retyped columns in tables with a complete column list on both days."""
    days = {"old": old_day, "new": new_day}
    column_list = F.col("columns")
    is_complete = column_list.contains("{") & column_list.contains("}")
    changed_df = (
        pivot_properties(lines.filter(F.col(DATE).isin(old_day, new_day)), ["columns"])
        .groupBy(*TABLE_KEY)
        .agg(
            *(
                F.max(F.when(is_complete & (F.col(DATE) == day), column_list)).alias(
                    side
                )
                for side, day in days.items()
            )
        )
        .filter(F.col("old") != F.col("new"))
    )
    entries_df = changed_df.unpivot(TABLE_KEY, list(days), "side", "columns").select(
        *TABLE_KEY,
        "side",
        F.posexplode(split_column_entries(column_list)).alias("position", "entry"),
    )

    def get_first_type(side: str) -> Column:
        position = F.when(F.col("side") == side, F.col("position"))
        return F.min_by(parse_column_type(F.col("entry")), position).alias(
            f"{side}_type"
        )

    old_type = F.col("old_type")
    new_type = F.col("new_type")
    change_kind = (
        F.when(old_type.isNull(), "added")
        .when(new_type.isNull(), "dropped")
        .otherwise("retyped")
    )
    return (
        entries_df.filter(F.col("entry").contains(" "))
        .groupBy(*TABLE_KEY, parse_column_name(F.col("entry")).alias("column_name"))
        .agg(get_first_type("old"), get_first_type("new"))
        .filter(~old_type.eqNullSafe(new_type))
        .select(
            *TABLE_KEY,
            "column_name",
            change_kind.alias("change_kind"),
            old_type,
            new_type,
        )
    )


def _block_header() -> Column:
    """Return a struct of the line number and text for a block header, otherwise null."""
    return F.when(
        F.col("result").startswith(f"{BLOCK_START_KEY}:"), F.struct("line_no", "result")
    )


def _forward_fill_headers(chunked_df: DataFrame) -> DataFrame:
    """Return the last block header before each chunk, using one summary row per chunk."""
    last_headers_df = (
        chunked_df.select(*CHUNK_KEY, _block_header().alias("opening"))
        .groupBy(*CHUNK_KEY)
        .agg(F.max("opening").alias("carried"))
    )
    if not is_broadcastable(chunked_df):
        # With sparse line numbers, even a single listing's summary can be large.
        return lag_ignore_nulls(last_headers_df, LISTING_KEY, "chunk", "carried")
    preceding_window = before(Window.partitionBy(*LISTING_KEY).orderBy("chunk"))
    return last_headers_df.withColumn(
        "carried", F.last("carried", ignorenulls=True).over(preceding_window)
    )


def _entry_count(key: str) -> Column:
    return F.array_size(split_column_entries(F.col(key)))
