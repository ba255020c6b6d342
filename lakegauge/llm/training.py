"""Sample training rows deterministically, regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(n_folds: int, fold: int, key: str = "doc_id") -> Column:
    """Check if the stringified key's CRC-32 modulo ``n_folds`` is ``fold``; false for null keys."""
    return (F.crc32(F.col(key).cast("string")) % n_folds).eqNullSafe(fold)


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def with_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids by hash and join their labels to the documents.

    Null ids and null labels are dropped, and an id with several labels gets the maximum.
    The limit allows the labels to be broadcast, so the join does not shuffle any text.
    """
    valid_labels = (
        labels.dropna(subset=["doc_id", label_col])
        .groupBy("doc_id")
        .agg(F.max(label_col).alias(label_col))
    )
    sample_key = uniform("doc_id")
    candidates = valid_labels.filter(
        sample_key * valid_labels.count() < 2 * max_examples + 100
    )
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(max_examples)
    return docs.drop(label_col).join(F.broadcast(sampled_labels), "doc_id")
