"""Binning, scaling and weighting of numeric features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakegauge.functions.cells import sum_columns, finite_or_null
from lakegauge.functions.entropy import array_sum


def validate_bin_edges(edges: Sequence[float]) -> None:
    """Raise ``ValueError`` if the edges are empty, contain NaN or are not strictly increasing."""
    if len(edges) == 0:
        raise ValueError("at least one cut point is needed")
    if any(map(math.isnan, edges)) or any(low >= high for low, high in pairwise(edges)):
        raise ValueError(f"cut points must be strictly increasing: {list(edges)}")


def count_edges_at_or_below(value: Column, edges: Sequence[float | Column]) -> Column:
    """Count the bin edges at or below the value. Returns null for null and NaN."""
    number = value.cast("double")
    return F.when(
        ~F.isnan(number), sum_columns([(number >= edge).cast("int") for edge in edges])
    )


def bin_number(value: Column, edges: Sequence[float]) -> Column:
    """Return the zero-based bin index. Bins include their lower edge; outer bins are unbounded."""
    validate_bin_edges(edges)
    return count_edges_at_or_below(value, [float(edge) for edge in edges])


def rescaled(value: Column, zero_at: Column, one_at: Column) -> Column:
    """Rescale a finite value so ``zero_at`` maps to 0 and ``one_at`` to 1; 0.5 if they are equal."""
    offset = finite_or_null(value) - zero_at
    scaled = F.coalesce(F.try_divide(offset, one_at - zero_at) + 0.0, F.lit(0.5))
    return F.when(offset.isNotNull(), scaled)


def weighted_terms(values: Column, weights: Column, compat: bool = False) -> Column:
    """Multiply two arrays element-wise, padding the shorter one with nulls.

    ``compat`` adds the weights instead and truncates to the shorter array, as legacy reports did.
    """
    if compat:
        sums = F.zip_with(values, weights, lambda value, weight: value + weight)
        return F.slice(sums, 1, F.least(F.array_size(values), F.array_size(weights)))
    return F.zip_with(values, weights, lambda value, weight: value * weight)


def weighted_total(values: Column, weights: Column) -> Column:
    """Return the weighted sum of the values, or null if the array lengths differ."""
    return array_sum(weighted_terms(values, weights))
