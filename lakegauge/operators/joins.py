"""Skew-aware joins for tables in which one key accounts for a large share of the rows.

Unless one side can be broadcast, a top-k sketch detects the hot keys and each is salted in
proportion to its frequency. The detected keys affect only partition balance, never the join result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegauge.functions.cells import column
from lakegauge.schemas import DATE
from lakegauge.sizing import (
    coalesce_for_sketching,
    is_broadcastable,
    get_shuffle_partitions,
)

# Hot keys are salted so that about this many salt buckets fill an average shuffle partition.
SPLITS_PER_PARTITION = 4

# Keys below this fraction of the rows are not worth tracking, which bounds the sketch size.
MIN_HOT_KEY_SHARE = 0.0005

SALT_COLUMN = "_salt"
PART_COLUMN = "_part"
FOUND_COLUMN = "_found"
COPY_COLUMN = "_copy"


def broadcast_join_on_date(df: DataFrame, daily_metrics: DataFrame) -> DataFrame:
    """Join daily metrics on date. With one row per date, they are small enough to broadcast."""
    return df.join(F.broadcast(daily_metrics), DATE)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with few rows per key.

    Hot keys, including null, are salted, and only their lookup rows are replicated.
    If ``df`` is expensive to compute, pass the ``source`` table it is derived from: the sketch
    then scans only that table's join key columns.
    """
    return make_lookup_joiner(df if source is None else source, lookup, join_keys, how)(
        df
    )


def make_lookup_joiner(
    source: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable ``lookup_join`` for DataFrames with keys from ``source``, sketching it once."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    can_broadcast = is_broadcastable(source) or is_broadcastable(lookup)
    salt_count = (
        None if can_broadcast else estimate_salt_counts(source, F.xxhash64(*join_keys))
    )
    if salt_count is None:
        return lambda df: df.join(lookup, list(join_keys), how)
    replicated = _explode_salts(lookup, salt_count, SALT_COLUMN)
    return (
        lambda df: _add_salt(df, salt_count, SALT_COLUMN)
        .join(replicated, [*join_keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def distinct_lookup_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Deduplicate ``df`` and join it to a lookup with one row per key, shuffling each row once.

    Non-skewed keys are deduplicated within the join's own shuffle. Rows with hot keys are
    partitioned by all columns, and their lookup rows, bounded by the sketch size, are broadcast.
    """
    if is_broadcastable(df) or is_broadcastable(lookup):
        return df.distinct().join(lookup, list(join_keys), how)
    key_hash = F.xxhash64(*join_keys)
    hot_hashes = list(_find_frequent_keys(df, key_hash, _hot_key_threshold(df)))
    non_skewed = _deduplicate_by_sort(
        df.filter(~key_hash.isin(hot_hashes)).repartition(*join_keys), join_keys
    )
    hot_lookup = F.broadcast(lookup.filter(key_hash.isin(hot_hashes)))
    joined = non_skewed.join(lookup, list(join_keys), how)
    return joined.union(
        df.filter(key_hash.isin(hot_hashes))
        .distinct()
        .join(hot_lookup, list(join_keys), how)
    )


def many_to_many_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Left join two DataFrames whose join key may be skewed on either or both sides.

    Right rows with a hot key are salted, and left rows are replicated once per salt. Such a key is
    known to have matches, so a replica that hits an empty bucket is dropped, not kept as unmatched.
    """
    salt_count = (
        None
        if is_broadcastable(right)
        else estimate_salt_counts(right, F.col(join_key))
    )
    if salt_count is None:
        return lookup_join(left, right, [join_key])
    salted_right = _add_salt(right, salt_count, PART_COLUMN).withColumn(
        FOUND_COLUMN, F.lit(True)
    )
    joined = lookup_join(
        _explode_salts(left, salt_count, PART_COLUMN),
        salted_right,
        [join_key, PART_COLUMN],
    )
    return joined.filter(F.isnotnull(FOUND_COLUMN) | (salt_count == 1)).drop(
        FOUND_COLUMN, PART_COLUMN
    )


def estimate_salt_counts(df: DataFrame, key: Column) -> Column | None:
    """Return the number of salt buckets for each value of ``key``, or None if no value is hot."""
    total_buckets = SPLITS_PER_PARTITION * get_shuffle_partitions(df)
    keys_by_salt_count = defaultdict(list)
    for value, share in _find_frequent_keys(df, key, _hot_key_threshold(df)).items():
        # Round up to a power of two so that a few set lookups cover all the hot keys.
        keys_by_salt_count[
            2 ** math.ceil(math.log2(max(share * total_buckets, 2)))
        ].append(value)
    count_exprs = [
        F.when(key.isin(values), count) for count, values in keys_by_salt_count.items()
    ]
    return F.coalesce(*count_exprs, F.lit(1)) if count_exprs else None


def _deduplicate_by_sort(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Deduplicate using the sort that a join on ``join_keys`` already needs, avoiding a hash table."""
    columns = [column(name) for name in (*join_keys, *df.drop(*join_keys).columns)]
    row_number = F.row_number().over(Window.partitionBy(*columns).orderBy(F.lit(0)))
    return (
        df.withColumn(COPY_COLUMN, row_number)
        .filter(F.col(COPY_COLUMN) == 1)
        .drop(COPY_COLUMN)
    )


def _hot_key_threshold(df: DataFrame) -> float:
    return max(
        1 / (SPLITS_PER_PARTITION * get_shuffle_partitions(df)), MIN_HOT_KEY_SHARE
    )


def _find_frequent_keys(
    df: DataFrame, key: Column, min_share: float
) -> dict[object, float]:
    """Return the estimated share of rows for each non-null key that reaches ``min_share``."""
    k = math.ceil(1 / min_share)
    top_k, row_count = (
        coalesce_for_sketching(df.select(key.alias("value")))
        .agg(F.expr(f"approx_top_k(value, {k}, {8 * k})"), F.count("*"))
        .first()
    )
    shares = {value: count / row_count for value, count in top_k if value is not None}
    return {value: share for value, share in shares.items() if share >= min_share}


def _add_salt(df: DataFrame, salt_count: Column, salt_column: str) -> DataFrame:
    """Add a deterministic salt to each row. Unlike a random salt, it is stable across task retries.

    Hashing the column values spreads distinct rows, and hashing the partition id spreads duplicates.
    """
    hash_columns = [
        column(name)
        for name, dtype in df.dtypes
        if dtype in ("string", "int", "bigint")
    ]
    return df.withColumn(
        salt_column, F.pmod(F.hash(F.spark_partition_id(), *hash_columns), salt_count)
    )


def _explode_salts(df: DataFrame, salt_count: Column, salt_column: str) -> DataFrame:
    """Replicate each row once per salt value of its key."""
    return df.withColumn(salt_column, F.explode(F.sequence(F.lit(0), salt_count - 1)))
