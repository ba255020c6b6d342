"""Shannon entropy and the entropy-weight method.

For proportions p = x / T, sum(p ln p) = sum(x ln x) / T - ln T. Entropy can therefore be computed
in a single aggregation, without a second pass to divide every row by the total.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences below this are floating-point noise.
EPSILON = 1e-9


def x_log_x(amount: Column) -> Column:
    """Compute x ln x, defined as 0 at x = 0."""
    return F.when(amount > 0, amount * F.ln(amount)).otherwise(0.0)


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def entropy_bits(class_size: Column) -> Column:
    """Aggregate class sizes, one row per class, into their entropy in bits."""
    entropy = _entropy_from_sums(F.sum(class_size), F.sum(x_log_x(class_size)))
    return F.when(F.count_if(class_size > 0) > 1, entropy).otherwise(0.0)


def entropy_of_counts(class_sizes: Column) -> Column:
    """Compute the entropy in bits of an array of class sizes."""
    total = array_sum(class_sizes)
    entropy = _entropy_from_sums(total, array_sum(F.transform(class_sizes, x_log_x)))
    return F.when(F.array_max(class_sizes) < total, entropy).when(
        total.isNotNull(), 0.0
    )


def normalised_entropy(amount: Column, base_amount: Column) -> Column:
    """Aggregate n amounts to -sum(p ln p) / ln n, where p = ``amount`` / sum(``base_amount``).

    Returns null for a single row or if ``base_amount`` sums to 0.
    """
    total = F.sum(base_amount)
    entropy_nats = F.try_divide(
        F.sum(amount) * F.ln(total) - F.sum(x_log_x(amount)), total
    )
    return F.try_divide(entropy_nats, F.ln(F.count("*")))


def entropy_weights(entropies: Column) -> Column:
    """Convert an array of normalised entropies into weights that sum to 1.

    Indicators with lower entropy discriminate better between rows and get higher weights. If no
    indicator discriminates, the weights are uniform.
    """
    divergences = F.transform(
        entropies, lambda e: F.when(1 - e >= EPSILON, 1 - e).otherwise(0.0)
    )
    # Pass the total through zip_with; inside the lambda it would be recomputed for every element.
    summary = F.struct(
        array_sum(divergences).alias("total"), F.array_size(entropies).alias("size")
    )
    return F.zip_with(
        divergences,
        F.array_repeat(summary, F.array_size(entropies)),
        lambda divergence, stats: F.coalesce(
            F.try_divide(divergence, stats["total"]), 1 / stats["size"]
        ),
    )


def signed_entropy_weights(entropies: Column) -> Column:
    """Compute weights (1 - e) / (k - sum e) for unbounded entropies; null if the divisor is ~0."""
    divisor = F.size(entropies) - array_sum(entropies)
    safe_divisor = F.when(F.abs(divisor) > EPSILON, divisor)
    return F.transform(entropies, lambda e: (1 - e) / safe_divisor)


def _entropy_from_sums(total: Column, total_x_log_x: Column) -> Column:
    return (F.ln(total) - F.try_divide(total_x_log_x, total)) / math.log(2)
