"""Ordered computations over groups that are too large for one task.

A window function sends each group to a single task. These operators instead split the rows into
evenly sized range partitions and process each one independently. A summary with one row per group
and partition propagates state across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakegauge.sources.scratch import materialize

PARTITION_ID_COLUMN = "_slice"


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add consecutive zero-based row numbers, ordered by ``order_by``."""
    return number_and_count(df, order_by, output_col)[0]


def number_and_count(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Return the numbered rows and the row count. An empty ``order_by`` avoids shuffling rows."""
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = _materialize_partition_ids(
        df.withColumn("_position", F.monotonically_increasing_id())
    )
    partition_stats = (
        partitioned_df.groupBy(PARTITION_ID_COLUMN)
        .agg(F.min("_position"), F.count("*"))
        .collect()
    )
    offsets, row_count = {}, 0
    for partition_id, first_position, partition_size in sorted(partition_stats):
        offsets[partition_id] = row_count - first_position
        row_count += partition_size
    offsets_sql = ", ".join(
        f"{offsets.get(n, 0)}L" for n in range(max(offsets, default=0) + 1)
    )
    row_number = (
        F.col("_position") + F.expr(f"array({offsets_sql})")[F.col(PARTITION_ID_COLUMN)]
    )
    return (
        partitioned_df.withColumn(output_col, row_number).drop(
            PARTITION_ID_COLUMN, "_position"
        ),
        row_count,
    )


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum ``<col>_so_far`` and the total ``<col>_total`` per group.

    The group columns must be non-null, and ``order_by`` must be unique within each group.
    """
    partitioned_df = _materialize_partition_ids(
        df.repartitionByRange(*group_by, *order_by)
    )
    partition_keys = [*group_by, PARTITION_ID_COLUMN]
    group_window = Window.partitionBy(*group_by)
    offsets_df = (
        partitioned_df.groupBy(partition_keys)
        .agg(*(F.sum(c).alias(c) for c in sum_cols))
        .select(
            *partition_keys,
            *(
                F.sum(c)
                .over(before(group_window.orderBy(PARTITION_ID_COLUMN)))
                .alias(f"{c}_so_far")
                for c in sum_cols
            ),
            *(F.sum(c).over(group_window).alias(f"{c}_total") for c in sum_cols),
        )
    )
    partition_window = cumulative_window(
        Window.partitionBy(*partition_keys).orderBy(*order_by)
    )
    return partitioned_df.join(offsets_df, partition_keys).withColumns(
        {
            f"{c}_so_far": F.zeroifnull(f"{c}_so_far") + F.sum(c).over(partition_window)
            for c in sum_cols
        }
    )


def lag_ignore_nulls(
    df: DataFrame, group_by: Sequence[str], order_by: str, value_col: str
) -> DataFrame:
    """Replace ``value_col`` with the last non-null value from preceding rows in the same group."""
    partitioned_df = _materialize_partition_ids(
        df.repartitionByRange(*group_by, order_by)
    )
    partition_keys = [*group_by, PARTITION_ID_COLUMN]
    last_non_null = F.last(value_col, ignorenulls=True)
    preceding_partitions = before(
        Window.partitionBy(*group_by).orderBy(PARTITION_ID_COLUMN)
    )
    preceding_rows = before(Window.partitionBy(*partition_keys).orderBy(order_by))
    boundary_values_df = (
        partitioned_df.groupBy(partition_keys)
        .agg(
            F.max_by(value_col, F.when(F.isnotnull(value_col), F.col(order_by))).alias(
                value_col
            )
        )
        .select(
            *partition_keys, last_non_null.over(preceding_partitions).alias("_carried")
        )
    )
    lagged_value = F.coalesce(last_non_null.over(preceding_rows), "_carried")
    return (
        partitioned_df.join(boundary_values_df, partition_keys)
        .withColumn(value_col, lagged_value)
        .select(df.columns)
    )


def compute_exact_medians(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's exact ``median``: the mean of its middle one or two non-null values."""
    value_counts_df = (
        df.dropna(subset=[value_col])
        .groupBy(*group_by, value_col)
        .agg(F.count("*").alias("cnt"))
    )
    ranked_df = add_running_totals(value_counts_df, group_by, [value_col], ["cnt"])
    running_count = F.col("cnt_so_far")
    total = F.col("cnt_total")
    middle_df = ranked_df.filter(
        (2 * running_count >= total) & (2 * (running_count - F.col("cnt")) <= total)
    )
    return middle_df.groupBy(*group_by).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median")
    )


def run_length_encode(
    df: DataFrame, group_col: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse each group's consecutive rows with the same non-null ``value_col`` into runs.

    Returns one row per run with the group, a one-based ``run_no``, the value, ``previous_value``
    and ``row_cnt``. ``starts`` and ``ends`` hold the first ``order_by`` column's value at the start
    of this run and of the next run, respectively.
    """
    partitioned_df = _materialize_partition_ids(
        df.select(group_col, *order_by, value_col).repartitionByRange(
            group_col, *order_by
        )
    )
    partition_window = Window.partitionBy(group_col, PARTITION_ID_COLUMN).orderBy(
        *order_by
    )
    has_changed = ~F.col(value_col).eqNullSafe(F.lag(value_col).over(partition_window))
    local_runs_df = (
        partitioned_df.withColumn(
            "part_no", F.count_if(has_changed).over(cumulative_window(partition_window))
        )
        .groupBy(group_col, PARTITION_ID_COLUMN, "part_no", value_col)
        .agg(F.min(order_by[0]).alias("starts"), F.count("*").alias("row_cnt"))
    )
    run_window = Window.partitionBy(group_col, PARTITION_ID_COLUMN).orderBy("part_no")
    is_last = F.lead("part_no").over(run_window).isNull()
    return (
        local_runs_df.join(
            _link_runs_across_partitions(local_runs_df, group_col, value_col),
            [group_col, PARTITION_ID_COLUMN],
            "left",
        )
        .withColumns(
            {
                "run_no": F.col("part_no") + F.zeroifnull("runs_before"),
                "previous_value": F.coalesce(
                    F.lag(value_col).over(run_window), "value_before"
                ),
                "ends": F.when(is_last, F.col("next_start")).otherwise(
                    F.lead("starts").over(run_window)
                ),
                "row_cnt": F.col("row_cnt")
                + F.zeroifnull(F.when(is_last, F.col("rows_after"))),
            }
        )
        .filter(~F.col(value_col).eqNullSafe(F.col("previous_value")))
        .select(
            group_col,
            "run_no",
            value_col,
            "previous_value",
            "starts",
            "ends",
            "row_cnt",
        )
    )


def _link_runs_across_partitions(
    local_runs_df: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Compute the boundary state needed to merge runs for groups that span multiple partitions.

    Only a partition's first and last groups can cross a boundary, so the result has at most two
    rows per partition.
    """

    def get_run_field(run_no: int, name: str) -> Column:
        return F.max(F.when(F.col("part_no") == run_no, F.col(name)))

    summary_df = local_runs_df.groupBy(group_col, PARTITION_ID_COLUMN).agg(
        F.count("*").alias("part_cnt"),
        F.sum("row_cnt").alias("piece_rows"),
        F.max_by(value_col, "part_no").alias("last_value"),
        get_run_field(1, value_col).alias("first_value"),
        get_run_field(1, "starts").alias("first_start"),
        get_run_field(1, "row_cnt").alias("first_rows"),
        get_run_field(2, "starts").alias("second_start"),
    )
    group_window = Window.partitionBy(group_col)
    asc_window = group_window.orderBy(PARTITION_ID_COLUMN)
    desc_window = group_window.orderBy(F.desc(PARTITION_ID_COLUMN))
    continues_run = F.col("first_value").eqNullSafe(F.col("value_before"))
    rows_before = F.col("rows_through") - F.col("piece_rows")

    def build_run_start(start_col: str, row_offset: Column) -> Column:
        return F.struct(
            F.col(start_col).alias("starts"), row_offset.alias("after_rows")
        )

    first_run_start = F.when(
        ~continues_run, build_run_start("first_start", rows_before)
    ).when(
        F.col("part_cnt") > 1,
        build_run_start("second_start", rows_before + F.col("first_rows")),
    )
    next_run_start = F.last(first_run_start, ignorenulls=True).over(before(desc_window))
    cumulative_runs = F.sum(F.col("part_cnt") - continues_run.cast("int")).over(
        cumulative_window(asc_window)
    )
    boundary_exprs: Mapping[str, Column] = {
        "runs_before": cumulative_runs - F.col("part_cnt"),
        "next_start": next_run_start["starts"],
        "rows_after": F.coalesce(next_run_start["after_rows"], "group_rows")
        - F.col("rows_through"),
    }
    return (
        summary_df.withColumn("group_rows", F.sum("piece_rows").over(group_window))
        .filter(F.col("piece_rows") < F.col("group_rows"))
        .withColumn("value_before", F.lag("last_value").over(asc_window))
        .withColumn(
            "rows_through", F.sum("piece_rows").over(cumulative_window(asc_window))
        )
        .withColumns(boundary_exprs)
        .select(group_col, PARTITION_ID_COLUMN, "value_before", *boundary_exprs)
    )


def _materialize_partition_ids(df: DataFrame) -> DataFrame:
    """Add partition IDs and materialize, since sampled range bounds can change on recomputation."""
    return materialize(df.withColumn(PARTITION_ID_COLUMN, F.spark_partition_id()))
