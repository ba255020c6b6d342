"""Column entropy and information gain with respect to a class label, measured in bits."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.cells import column, is_non_empty
from lakegauge.functions.entropy import EPSILON, entropy_bits, x_log_x
from lakegauge.functions.features import bin_number
from lakegauge.operators.features import BinEdges, unpivot_finite_values
from lakegauge.operators.joins import lookup_join
from lakegauge.operators.ordering import add_running_totals
from lakegauge.sources.scratch import leaves_only_its_result, materialize

MIN_GAIN = 1e-6
GAIN_TIE_TOLERANCE = 1e-12

# Running sums of ``n ln n`` use fixed-point arithmetic so that rounding error does not accumulate.
FIXED_POINT_SCALE = 2.0**52

RANGE_KEY = ["feature_name", "low"]


def compute_class_entropy(rows: DataFrame, by: Sequence[str], label: str) -> DataFrame:
    """Compute the label entropy within each group, excluding unlabelled rows."""
    class_counts = (
        _filter_labelled(rows, label)
        .groupBy(*by, label)
        .agg(F.count("*").alias("size"))
    )
    return class_counts.groupBy(*by).agg(
        F.sum("size").alias("row_cnt"),
        F.count("*").alias("class_cnt"),
        entropy_bits(F.col("size")).alias("entropy_bits"),
    )


def compute_column_entropy(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the non-empty count, distinct count, entropy and mode of each string column."""
    value = F.col("value")
    # An all-null row affects no metric, but ensures every column is reported for an empty table.
    null_row = rows.sparkSession.range(1).select(*(F.lit(None) for _ in columns))
    value_counts = (
        rows.select(*map(column, columns))
        .union(null_row)
        .unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count_if(is_non_empty(value)).alias("size"))
    )
    frequency = F.col("size")
    most_frequent = F.min(F.when(frequency > 0, F.struct(-frequency, value)))
    return value_counts.groupBy("column_name").agg(
        F.sum(frequency).alias("value_cnt"),
        F.count_if(frequency > 0).alias("distinct_cnt"),
        entropy_bits(frequency).alias("entropy_bits"),
        most_frequent["value"].alias("top_value"),
        F.max(frequency).alias("top_cnt"),
    )


def compute_information_gain(
    rows: DataFrame, bin_edges: Mapping[str, BinEdges], label: str
) -> DataFrame:
    """Compute the information gain of each binned feature; missing values get their own bin."""
    bins = [
        bin_number(column(feature), edges).alias(feature)
        for feature, edges in bin_edges.items()
    ]
    binned = (
        _filter_labelled(rows, label)
        .select(label, *bins)
        .unpivot(label, None, "feature_name", "bin")
    )
    grouping_sets = [("feature_name", "bin", label), ("feature_name", label)]
    entropies = (
        binned.groupingSets(grouping_sets, *grouping_sets[0])
        .agg((F.grouping("bin") == 0).alias("is_bin"), F.count("*").alias("size"))
        .groupBy("feature_name", "bin", "is_bin")
        .agg(F.sum("size").alias("row_cnt"), entropy_bits(F.col("size")).alias("bits"))
    )
    bin_row_count = F.when(F.col("is_bin"), F.col("row_cnt"))
    gain = F.col("label_entropy") - F.col("binned_entropy")
    return (
        entropies.groupBy("feature_name")
        .agg(
            F.count(bin_row_count).cast("int").alias("bin_cnt"),
            F.max(F.when(~F.col("is_bin"), F.col("bits"))).alias("label_entropy"),
            (F.sum(bin_row_count * F.col("bits")) / F.sum(bin_row_count)).alias(
                "binned_entropy"
            ),
        )
        .withColumn("gain", F.when(gain >= EPSILON, gain).otherwise(0.0))
    )


@leaves_only_its_result
def entropy_cut_points(
    rows: DataFrame, features: Sequence[str], label: str, max_depth: int = 3
) -> DataFrame:
    """Recursively split each feature at the point of highest information gain, up to ``max_depth``.

    Every distinct value is a candidate, and any number of classes is supported. The input is
    scanned once to build cumulative counts per class. Ties go to the smallest cut point, and a
    range is not split if no cut point reduces its entropy.
    """
    labelled = _filter_labelled(rows, label).withColumn("_class", column(label))
    values = unpivot_finite_values(labelled, features, "feature_name", keep=["_class"])
    class_counts = values.groupBy("feature_name", "_class", "value").agg(
        F.count("*").alias("n")
    )
    class_counts = materialize(
        add_running_totals(class_counts, ["feature_name", "_class"], ["value"], ["n"])
    )
    ranges = rows.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(features))).alias("feature_name"),
        F.lit(-math.inf).alias("low"),
        F.lit(math.inf).alias("high"),
    )
    splits_by_depth = []
    for depth in range(1, max_depth + 1):
        splits = materialize(_find_best_splits(class_counts, ranges))
        splits_by_depth.append(splits.withColumn("depth", F.lit(depth)))
        lower_ranges = splits.select("feature_name", "low", "value")
        ranges = lower_ranges.union(
            splits.select("feature_name", "value", "high")
        ).toDF(*ranges.columns)
    return reduce(DataFrame.union, splits_by_depth).select(
        "feature_name", F.col("value").alias("cut_value"), "depth", "row_cnt", "gain"
    )


def _filter_labelled(rows: DataFrame, label: str) -> DataFrame:
    return rows.filter(is_non_empty(column(label).cast("string")))


def _find_best_splits(class_counts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the cut point with the highest information gain in each range.

    A subset's row count times its entropy is ``n ln n`` minus the sum of ``n ln n`` per class. When
    the cut moves past a value, only the classes with that value change the sum on either side.
    """
    deltas = add_running_totals(
        _compute_split_deltas(class_counts, ranges),
        RANGE_KEY,
        ["value"],
        ["n", "lower", "upper"],
    )
    n_rows = F.col("n_total")
    n_below = F.col("n_so_far") - F.col("n")
    lower_increase, upper_decrease = (
        F.col(f"{side}_so_far") - F.col(side) for side in ("lower", "upper")
    )
    split_term = x_log_x(n_rows) - (x_log_x(n_below) + x_log_x(n_rows - n_below))
    gain = (
        (
            split_term
            + (lower_increase - upper_decrease).cast("double") / FIXED_POINT_SCALE
        )
        / n_rows
        / math.log(2)
    )
    candidates = deltas.filter(n_below > 0).select(
        *RANGE_KEY, "high", "value", n_rows.alias("row_cnt"), gain.alias("gain")
    )
    max_gains = candidates.groupBy(RANGE_KEY).agg(F.max("gain").alias("best"))
    return (
        candidates.join(F.broadcast(max_gains), RANGE_KEY)
        .filter(
            (F.col("best") >= MIN_GAIN)
            & (F.col("gain") >= F.col("best") - GAIN_TIE_TOLERANCE)
        )
        .groupBy(*RANGE_KEY, "high", "row_cnt")
        .agg(F.min("value").alias("value"), F.min_by("gain", "value").alias("gain"))
    )


def _compute_split_deltas(class_counts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute the row count ``n`` and the changes in the ``n ln n`` sums for each range and value.

    As the cut moves past the value, ``lower`` is the increase below it and ``upper`` the decrease
    above it. A feature has at most 2^depth ranges, so they are broadcast.
    """

    def sum_x_log_x_deltas(larger: Column, smaller: Column) -> Column:
        larger_term, smaller_term = (
            (x_log_x(n) * FIXED_POINT_SCALE).cast("decimal(36,0)")
            for n in (larger, smaller)
        )
        return F.sum(larger_term - smaller_term)

    range_counts = class_counts.join(F.broadcast(ranges), "feature_name")
    range_counts = range_counts.filter("value >= low and value < high")
    n_inclusive = F.col("n_so_far")
    n_exclusive = F.col("n_so_far") - F.col("n")
    class_bounds = range_counts.groupBy(*RANGE_KEY, "_class").agg(
        F.min(n_exclusive).alias("start"), F.max(n_inclusive).alias("end")
    )
    start, end = F.col("start"), F.col("end")
    return (
        lookup_join(range_counts, class_bounds, [*RANGE_KEY, "_class"], "inner")
        .groupBy(*RANGE_KEY, "high", "value")
        .agg(
            F.sum("n").alias("n"),
            sum_x_log_x_deltas(n_inclusive - start, n_exclusive - start).alias("lower"),
            sum_x_log_x_deltas(end - n_exclusive, end - n_inclusive).alias("upper"),
        )
    )
