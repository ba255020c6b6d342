"""Discover candidate join keys from the value overlap between columns.

Each table is scanned once and source tables are never joined. Values are mapped to the columns that
contain them, then aggregated by column set before being expanded into column pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField

from lakegauge.functions.cells import column, is_string_type
from lakegauge.functions.rows import LONG_TEXT_BYTES
from lakegauge.sources.scratch import materialize


def value_counts(table: DataFrame) -> DataFrame:
    """Count ``cells`` per ``value`` in each string or integer column, skipping null or empty ones."""
    fields = [
        field
        for field in table.schema
        if is_string_type(field.dataType)
        or isinstance(field.dataType, (IntegerType, LongType))
    ]
    cells = F.array(
        *(F.struct(F.lit(field.name), _to_comparison_key(field)) for field in fields)
    )
    return (
        table.select(
            F.inline(cells.cast("array<struct<column_name: string, value: string>>"))
        )
        .dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("cells"))
    )


def column_links(counts: DataFrame) -> DataFrame:
    """Compute overlap metrics for each ordered cross-table pair of columns that share a value.

    ``counts`` holds the ``value_counts`` of all tables with their ``table_name``. ``containment``
    is the fraction of the source column's distinct values found in the target column, and
    ``orphan_cnt`` is the number of non-empty source cells that a join would leave unmatched.
    """
    occurrences = F.sort_array(
        F.collect_list(F.struct("table_name", "column_name", "cells"))
    )
    column_set = F.transform(
        "holders", lambda occurrence: occurrence.dropFields("cells")
    )
    column_set_counts = materialize(
        counts.groupBy("value")
        .agg(occurrences.alias("holders"))
        .select(column_set.alias("places"), F.inline("holders"))
        .groupBy("places", "table_name", "column_name")
        .agg(F.count("*").alias("values"), F.sum("cells").alias("cells"))
        .withColumnsRenamed({"table_name": "from_table", "column_name": "from_column"})
    )
    source_key = ["from_table", "from_column"]
    target_key = ["to_table", "to_column"]
    totals = column_set_counts.groupBy(source_key).agg(
        F.sum("values").alias("value_cnt"), F.sum("cells").alias("filled_cnt")
    )
    return (
        column_set_counts.select("*", F.inline("places").alias(*target_key))
        .filter("from_table != to_table")
        .groupBy(*source_key, *target_key)
        .agg(F.sum("values").alias("shared_cnt"), F.sum("cells").alias("partnered"))
        .join(totals, source_key)
        .select(
            *source_key,
            *target_key,
            "value_cnt",
            "shared_cnt",
            (F.col("shared_cnt") / F.col("value_cnt")).alias("containment"),
            "filled_cnt",
            (F.col("filled_cnt") - F.col("partnered")).alias("orphan_cnt"),
        )
    )


def _to_comparison_key(field: StructField) -> Column:
    """Encode a value with a type prefix: ``n`` (number), ``t`` (text) or ``d`` (long text digest)."""
    text = column(field.name).cast("string")
    if not is_string_type(field.dataType):
        return F.concat(F.lit("n"), text)
    n_bytes = F.octet_length(text)
    return F.when(
        n_bytes > LONG_TEXT_BYTES, F.concat(F.lit("d"), F.sha2(text, 256))
    ).when(n_bytes > 0, F.concat(F.lit("t"), text))
