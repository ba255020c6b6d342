"""Entropy weights for array columns in which each position is a separate feature."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.cells import column, finite_or_null
from lakegauge.functions.entropy import entropy_of_counts, entropy_weights
from lakegauge.functions.features import bin_number, weighted_terms, weighted_total
from lakegauge.operators.features import BinEdges


def compute_position_weights(
    df: DataFrame, array_column: str, bin_edges: BinEdges
) -> DataFrame:
    """Compute the bin ``counts``, ``entropy_bits`` and ``weight`` of each zero-based ``position``.

    The longest array determines the number of positions. Null and non-finite elements are not
    counted. Positions with a less uniform distribution across bins get a higher weight.
    """
    elements = df.select(F.posexplode(column(array_column)).alias("position", "value"))
    bin_index = bin_number(finite_or_null(F.col("value").cast("double")), bin_edges)
    bin_counts = F.array(
        *(F.count_if(bin_index == i) for i in range(len(bin_edges) + 1))
    )
    position_stats = elements.groupBy("position").agg(bin_counts.alias("counts"))
    position_stats = position_stats.withColumn(
        "entropy_bits", entropy_of_counts(F.col("counts"))
    )
    # Safe to collect into one row: the result is no longer than the longest input array.
    collected = position_stats.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("each")
    )
    normalised_entropy = F.transform(
        "each.entropy_bits", lambda bits: bits / math.log2(len(bin_edges) + 1)
    )
    with_weights = F.zip_with(
        "each",
        entropy_weights(normalised_entropy),
        lambda x, w: x.withField("weight", w),
    )
    return collected.select(F.inline(with_weights))


def apply_position_weights(
    df: DataFrame, array_column: str, position_weights: DataFrame
) -> DataFrame:
    """Add ``terms`` (each array element times its weight) and their sum, ``weighted_total``.

    A null or non-finite element yields a null term and a null total. An empty array totals 0, and
    a null array yields null in both columns. The weights are inlined as literals to avoid a shuffle.
    """
    sorted_weights = sorted(position_weights.select("position", "weight").collect())
    weight_literals = [f"{weight!r}D" for _, weight in sorted_weights]
    values = F.transform(
        column(array_column), lambda element: finite_or_null(element.cast("double"))
    )
    weight_array = F.expr(f"array({', '.join(weight_literals)})").cast("array<double>")
    row_weights = F.slice(weight_array, 1, F.array_size(column(array_column)))
    terms = weighted_terms(values, row_weights)
    total = weighted_total(values, row_weights)
    return df.withColumns({"terms": terms, "weighted_total": total})
