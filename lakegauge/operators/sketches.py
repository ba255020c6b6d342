"""Approximate statistics from fixed-size sketches, which merge cheaply regardless of data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from lakegauge.functions.cells import column, is_non_empty, quoted
from lakegauge.functions.rows import blank_cells, fingerprint, is_blank
from lakegauge.functions.scores import distinct_ratio, coalesce_zero
from lakegauge.operators.features import unpivot_finite_values
from lakegauge.operators.joins import broadcast_join_on_date
from lakegauge.operators.ordering import cumulative_window
from lakegauge.operators.profile import profile_each_column
from lakegauge.schemas import DATE, PERSON_KEY, SCORE_COLUMNS, TABLE_DAY
from lakegauge.sizing import coalesce_for_sketching

# A HyperLogLog sketch of 2^bits buckets has a standard error of 1.04 / sqrt(2^bits).
ROW_SKETCH_BITS = 16
VALUE_SKETCH_BITS = 14

MAX_TRACKED_VALUES = 4096
QUANTILE_ACCURACY = 10_000
PERCENTILES = (5, 25, 50, 75, 95)


def estimate_profile(table: DataFrame, count_nan: bool = False) -> DataFrame:
    """Count rows and blank cells exactly, and estimate distinct rows with about 0.4% error."""
    # Hash in a separate projection, since Spark does not use codegen for a sketch's arguments.
    hashed = table.selectExpr(
        f"{fingerprint(table.schema)} AS hash",
        f"{blank_cells(table.schema, count_nan)} AS blanks",
    )
    counts = coalesce_for_sketching(hashed).agg(
        F.count("*").alias("row_cnt"),
        F.zeroifnull(F.sum("blanks")).alias("null_cnt"),
        _capped_hll_estimate(
            F.hll_sketch_agg("hash", ROW_SKETCH_BITS), F.count("*")
        ).alias("distinct_est"),
    )
    uniqueness = distinct_ratio(F.col("distinct_est"), F.col("row_cnt"))
    return counts.withColumn("uniq_est", coalesce_zero(uniqueness))


def estimate_cardinalities(table: DataFrame) -> DataFrame:
    """Count each column's non-blank values and estimate their cardinality with about 0.8% error."""

    def build_hash_expr(field: StructField) -> str:
        return f"if({is_blank(field)}, NULL, {fingerprint([field])}) AS {quoted(field.name)}"

    def build_agg_exprs(field: StructField) -> dict[str, str]:
        col_name = quoted(field.name)
        sketch = f"hll_sketch_agg({col_name}, {VALUE_SKETCH_BITS})"
        return {"filled_cnt": f"count({col_name})", "sketch": sketch}

    sketches = profile_each_column(
        coalesce_for_sketching(table.selectExpr(*map(build_hash_expr, table.schema))),
        build_agg_exprs,
    )
    cardinality = _capped_hll_estimate(F.col("sketch"), F.col("filled_cnt"))
    return sketches.select(
        "column_name", "filled_cnt", cardinality.alias("distinct_est")
    )


def find_frequent_values(
    table: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find the values that make up at least ``min_support`` of a string column's non-null values.

    The sketch can only overcount, by a small fraction of ``min_support``, so there are no false
    negatives.
    """
    # Reserve one extra top-k slot, since null also occupies one.
    top_k = math.ceil(2 / min_support) + 1
    max_tracked = max(MAX_TRACKED_VALUES, 16 * top_k)

    def build_agg_exprs(field: StructField) -> dict[str, str]:
        col_name = quoted(field.name)
        return {
            "top": f"approx_top_k({col_name}, {top_k}, {max_tracked})",
            "cell_cnt": f"count({col_name})",
        }

    return (
        profile_each_column(
            coalesce_for_sketching(table.select(*map(column, columns))), build_agg_exprs
        )
        .select(
            "column_name",
            F.inline("top").alias("frequent_value", "count_est"),
            "cell_cnt",
        )
        .filter(F.col("frequent_value").isNotNull())
        .filter(F.try_divide("count_est", "cell_cnt") >= min_support)
    )


def build_daily_key_sketches(staging: DataFrame) -> DataFrame:
    """Build an HLL sketch of person keys (at most 16 KB) for each feed and day."""
    return (
        coalesce_for_sketching(staging.filter(is_non_empty(F.col(PERSON_KEY))))
        .groupBy("source_system", DATE)
        .agg(
            F.count("*").alias("row_cnt"),
            F.hll_sketch_agg(PERSON_KEY, VALUE_SKETCH_BITS).alias("people"),
        )
    )


def estimate_distinct_people(sketches: DataFrame) -> DataFrame:
    """Estimate distinct people from the daily sketches alone.

    Returns daily and cumulative estimates per feed, and a cumulative estimate across all feeds.
    """
    window = cumulative_window(Window.partitionBy("source_system").orderBy(DATE))
    estimates = (
        sketches.groupingSets([("source_system", DATE), (DATE,)], "source_system", DATE)
        .agg(
            F.sum("row_cnt").alias("row_cnt"), F.hll_union_agg("people").alias("people")
        )
        .select(
            "source_system",
            DATE,
            "row_cnt",
            _capped_hll_estimate(F.col("people"), F.col("row_cnt")).alias("day_est"),
            F.hll_sketch_estimate(F.hll_union_agg("people").over(window)).alias(
                "to_date_est"
            ),
        )
    )
    is_total = F.col("source_system").isNull()
    totals = estimates.filter(is_total).select(
        DATE, F.col("to_date_est").alias("all_sources_est")
    )
    return broadcast_join_on_date(estimates.filter(~is_total), totals).select(
        *estimates.columns, "all_sources_est"
    )


def compute_score_quantiles(
    scores: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate daily percentiles of each score's finite values, with a rank error of 0.01%."""
    fractions = [pct / 100 for pct in percentiles]
    distinct_scores = scores.select(*TABLE_DAY, *SCORE_COLUMNS).distinct()
    return (
        coalesce_for_sketching(
            unpivot_finite_values(
                distinct_scores, SCORE_COLUMNS, "score_name", keep=[DATE]
            )
        )
        .groupBy(DATE, "score_name")
        .agg(
            F.count("*").alias("value_cnt"),
            F.percentile_approx("value", fractions, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("position", "pct"))
        .withColumn("score_est", F.col("estimates")[F.col("position")])
        .select(DATE, "score_name", "pct", "value_cnt", "score_est")
    )


def _capped_hll_estimate(sketch: Column, upper_bound: Column) -> Column:
    return F.least(F.hll_sketch_estimate(sketch), upper_bound)
