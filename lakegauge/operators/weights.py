"""The entropy weight method: weight indicators by how well they discriminate between rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.cells import sum_columns, column
from lakegauge.functions.entropy import (
    entropy_weights,
    normalised_entropy,
    signed_entropy_weights,
)


def compute_entropy_weights(
    df: DataFrame,
    indicators: Sequence[str],
    by: Sequence[str] = (),
    shares_of: str | None = None,
) -> DataFrame:
    """Compute each group's ``row_cnt`` and its ``totals``, ``entropies`` and ``weights`` arrays.

    Indicators must be finite and non-negative. Runs in a single aggregation. An all-zero indicator
    has entropy 0 and therefore still receives weight, and a single-row group gets equal weights.

    With ``shares_of``, every indicator is normalised by that column's total instead of its own.
    Entropies and weights can then be negative, and are null where they are undefined.
    """
    indicator_cols = [column(name) for name in indicators]
    if shares_of is None:
        entropies = [
            F.greatest(normalised_entropy(col, col), F.lit(0.0))
            for col in indicator_cols
        ]
        weights = entropy_weights(F.col("entropies"))
    else:
        entropies = [
            normalised_entropy(col, column(shares_of)) for col in indicator_cols
        ]
        weights = signed_entropy_weights(F.col("entropies"))
    return (
        df.groupBy(*by)
        .agg(
            F.count("*").alias("row_cnt"),
            F.array(*map(F.sum, indicator_cols)).alias("totals"),
            F.array(*entropies).alias("entropies"),
        )
        .withColumn("weights", weights)
    )


def fit_weights(df: DataFrame, indicators: Sequence[str]) -> list[float]:
    """Return the indicators' entropy weights over all rows, or equal weights if ``df`` is empty."""
    return compute_entropy_weights(df, indicators).first()["weights"]


def weighted_index(
    indicators: Sequence[str],
    weights: Column,
    multipliers: Sequence[float] | None = None,
) -> Column:
    """Return the weighted sum of the indicators, optionally scaling terms by ``multipliers``."""
    terms = [
        column(name) * weights[position] for position, name in enumerate(indicators)
    ]
    if multipliers is not None:
        terms = [term * factor for term, factor in zip(terms, multipliers, strict=True)]
    return sum_columns(terms)
