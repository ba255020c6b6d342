"""Size estimation and partitioning helpers for operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_PARTIAL_SKETCHES = 8192


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the DataFrame's session."""
    conf = df.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce to at most ``MAX_PARTIAL_SKETCHES`` partitions without a shuffle.

    Each task builds a partial sketch and a single task merges them, so the partition count must
    stay bounded as the table grows. A DataFrame with fewer partitions is unchanged.
    """
    return df.coalesce(MAX_PARTIAL_SKETCHES)
