"""Profile tables of any schema with exact counts of rows, distinct rows and blank cells."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from lakegauge.functions.cells import (
    column,
    is_floating_type,
    is_string_type,
    quoted,
    sql_string_literal,
)
from lakegauge.functions.rows import blank_cells, row_key
from lakegauge.functions.scores import coalesce_zero
from lakegauge.operators.joins import lookup_join
from lakegauge.operators.ordering import cumulative_window
from lakegauge.schemas import COUNT_COLUMNS, DATE

RUNNING_COLUMNS = ("total_rows", "total_distinct", "total_nulls")


def profile_each_table(
    tables: Mapping[str, DataFrame], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Profile one or more tables in a single query plan so their scans run in parallel."""
    profile_dfs = (
        profile_fn(table).select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, profile_dfs)


def profile_each_column(
    table: DataFrame, metrics_fn: Callable[[StructField], Mapping[str, str]]
) -> DataFrame:
    """Aggregate all top-level columns in one pass and return one row per ``column_name``.

    ``metrics_fn`` takes a field and returns a mapping of metric names to SQL aggregate expressions.
    """

    def build_struct_sql(field: StructField) -> str:
        exprs = {"column_name": sql_string_literal(field.name), **metrics_fn(field)}
        return "struct({})".format(
            ", ".join(f"{sql} AS {name}" for name, sql in exprs.items())
        )

    if not table.columns:
        # Profile a placeholder column so the empty result has the correct schema.
        return profile_each_column(
            table.selectExpr("0L AS stand_in"), metrics_fn
        ).limit(0)
    structs_sql = ", ".join(map(build_struct_sql, table.schema))
    return table.selectExpr(f"array({structs_sql}) AS figures").select(
        F.inline("figures")
    )


def profile(
    table: DataFrame, by: Sequence[str] = (), count_nan: bool = False
) -> DataFrame:
    """Compute ``row_cnt``, ``distinct_cnt`` and ``null_cnt``, optionally grouped by ``by``.

    Grouping columns are not profiled. All three counts come from one scan and one shuffle.
    Duplicate rows are combined map-side, and wide rows and long values are hashed before the
    shuffle. With ``count_nan``, NaN values also count as blank.
    """
    group_cols = [quoted(name) for name in by]
    fields = [field for field in table.schema if field.name not in by]
    key_sql = row_key(fields)
    blank_count_sql = blank_cells(fields, count_nan)
    return (
        table.selectExpr(
            *group_cols, f"{key_sql} AS _row", f"{blank_count_sql} AS _blanks"
        )
        .groupBy(*group_cols, "_row")
        .agg(F.count("*").alias("_copies"), F.sum("_blanks").alias("_blanks"))
        .groupBy(*group_cols)
        .agg(
            F.zeroifnull(F.sum("_copies")).alias("row_cnt"),
            F.count("*").alias("distinct_cnt"),
            F.zeroifnull(F.sum("_blanks")).alias("null_cnt"),
        )
    )


def column_blanks(table: DataFrame) -> DataFrame:
    """Count each column's null, empty and NaN values, and compute its ``blank_ratio``."""

    def build_metrics(field: StructField) -> dict[str, str]:
        col_sql = quoted(field.name)
        data_type = field.dataType
        return {
            "row_cnt": "count(*)",
            "null_cells": f"count(*) - count({col_sql})",
            "empty_cells": (
                f"count_if(octet_length({col_sql}) = 0)"
                if is_string_type(data_type)
                else "0L"
            ),
            "nan_cells": (
                f"count_if(isnan({col_sql}))" if is_floating_type(data_type) else "0L"
            ),
        }

    blank_count = F.col("null_cells") + F.col("empty_cells") + F.col("nan_cells")
    ratio = coalesce_zero(F.try_divide(blank_count, "row_cnt"))
    return profile_each_column(table, build_metrics).withColumn("blank_ratio", ratio)


def with_running_totals(daily_df: DataFrame) -> DataFrame:
    """Add running totals of each table's daily counts.

    Distinct counts are additive too: each row includes its date, so duplicates cannot span dates.
    """
    date_window = cumulative_window(Window.partitionBy("table_name").orderBy(DATE))
    column_pairs = zip(RUNNING_COLUMNS, COUNT_COLUMNS)
    return daily_df.withColumns(
        {
            total_col: F.sum(count_col).over(date_window)
            for total_col, count_col in column_pairs
        }
    )


def count_duplicates(table: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate rows, adding ``copies`` (occurrences) and ``id_versions`` (versions per ID)."""
    distinct_df = table.groupBy(*map(column, table.columns)).agg(
        F.count("*").alias("copies")
    )
    versions_df = distinct_df.groupBy(id_column).agg(
        F.count("copies").alias("id_versions")
    )
    joined_df = lookup_join(distinct_df, versions_df, [id_column], source=table)
    return joined_df.select(*map(column, table.columns), "copies", "id_versions")
