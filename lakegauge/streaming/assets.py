"""Streaming jobs that incrementally update table profiles, quality scores and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lakegauge import schemas
from lakegauge.functions.rows import blank_cells, row_digest
from lakegauge.functions.scores import blank_ratio, distinct_ratio, coalesce_zero
from lakegauge.operators import quality
from lakegauge.operators.days import collect_distinct_dates
from lakegauge.schemas import (
    BIGINT,
    COUNT_COLUMNS,
    DATE,
    DAY,
    DOUBLE,
    TABLE_DAY,
    TABLE_KEY,
    schema,
)
from lakegauge.sources.scratch import materialize
from lakegauge.sources.store import METADATA_SCHEMA, Store
from lakegauge.sources.tables import (
    BATCH_ID_COLUMN,
    PROJECT_KEY,
    TOMBSTONE_COLUMN,
    BatchLog,
    UpsertTable,
)
from lakegauge.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    read_parquet_stream,
    aggregate_with_new_flag,
    materialize_batch,
    start,
)

METADATA_FIELDS = schemas.metadata_fields(BIGINT)
CURRENT_CATALOG_SCHEMA = schema(
    schemas.TABLE_KEY_SCHEMA, schema(first_seen=DAY, last_seen=DAY), METADATA_FIELDS
)
LIVE_PROFILE_SCHEMA = schema(
    schema(statis_date=DAY), schemas.COUNTS_SCHEMA, null_score=DOUBLE, uniq_score=DOUBLE
)
LIVE_SCORES_SCHEMA = schema(
    schemas.TABLE_KEY_SCHEMA,
    statis_date=DAY,
    null_score=DOUBLE,
    uniq_score=DOUBLE,
    act_freq=DOUBLE,
    time_score=DOUBLE,
)
UNPAIRED_SCHEMA = schema(
    schemas.TABLE_KEY_SCHEMA,
    statis_date=DAY,
    **dict.fromkeys(quality.SCORED_FIGURES, BIGINT),
)
LIVE_STABILITY_SCHEMA = schema(
    schemas.TABLE_KEY_SCHEMA,
    latest_date=DAY,
    latest_rows=BIGINT,
    day_cnt=BIGINT,
    mean_rows=DOUBLE,
    stddev_rows=DOUBLE,
    stab_score=DOUBLE,
    recent=ArrayType(schema(statis_date=DAY, row_cnt=BIGINT)),
)


def track_profile(
    store: Store,
    table_name: str,
    path: str,
    input_schema: StructType,
    pace: Pace = AVAILABLE_NOW,
) -> StreamJob:
    """Maintain a table's exact counts and its blank and uniqueness scores for each date.

    The streaming state holds a hash of every distinct row and one running total per date.
    """
    table = UpsertTable(
        store.spark,
        store.path(f"{table_name}_live_profile"),
        LIVE_PROFILE_SCHEMA,
        [DATE],
    )
    # Emit each row twice: once under its own digest, and once under a null digest for the date total.
    hashed_df = read_parquet_stream(store.spark, path, input_schema, pace).select(
        DATE,
        F.expr(blank_cells(input_schema)).alias("blanks"),
        F.explode(F.array(F.expr(row_digest(input_schema)), F.lit(None))).alias(
            "digest"
        ),
    )
    digest_counts_df = aggregate_with_new_flag(
        hashed_df,
        [DATE, "digest"],
        F.count("*").alias("rows"),
        F.sum("blanks").alias("blanks"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_total = F.isnull("digest")
        updates_df = batch_df.groupBy(DATE).agg(
            F.max(F.when(is_total, F.col("rows"))).alias("row_cnt"),
            F.max(F.when(is_total, F.col("blanks"))).alias("null_cnt"),
            F.count_if(F.col("is_new") & ~is_total).alias("new_rows"),
        )
        counts_df = updates_df.join(
            table.read(batch_id).select(DATE, "distinct_cnt"), DATE, "left"
        )
        counts_df = counts_df.withColumn(
            "distinct_cnt", F.zeroifnull("distinct_cnt") + F.col("new_rows")
        )
        row_cnt, distinct_cnt, null_cnt = map(F.col, COUNT_COLUMNS)
        scores = {
            "null_score": blank_ratio(null_cnt, row_cnt, F.lit(len(input_schema))),
            "uniq_score": distinct_ratio(distinct_cnt, row_cnt),
        }
        table.upsert(counts_df.withColumns(scores), batch_id)

    return StreamJob(start(digest_counts_df, table, process_batch, pace), table.read)


def track_scores(
    store: Store, counts_path: str, metadata_path: str, pace: Pace = AVAILABLE_NOW
) -> StreamJob:
    """Score each table and date once, as soon as both its counts and its metadata have arrived.

    Only unmatched counts and metadata are buffered, in ``unpaired_indicators``. The query is
    stateless: late duplicates of a scored pair are dropped by an anti join with the stored scores.
    """
    spark, join_keys = store.spark, list(TABLE_DAY)
    table = BatchLog(spark, store.path("live_scores"), LIVE_SCORES_SCHEMA)
    unpaired_table = UpsertTable(
        spark, store.path("unpaired_indicators"), UNPAIRED_SCHEMA, join_keys
    )
    counts_df = _read_indicator_stream(
        spark, counts_path, schemas.TABLE_COUNTS_SCHEMA, pace
    )
    metadata_df = _read_indicator_stream(spark, metadata_path, METADATA_SCHEMA, pace)
    is_paired = F.isnotnull("row_cnt") & F.isnotnull("freq")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize_batch(
            spark, quality.merge_counts_and_metadata(batch_df)
        )
        if table.dates():
            scored_df = table.read_dates(collect_distinct_dates(incoming_df)).filter(
                F.col(BATCH_ID_COLUMN) < batch_id
            )
            incoming_df = incoming_df.join(
                scored_df.join(incoming_df, join_keys, "left_semi"),
                join_keys,
                "left_anti",
            )
            incoming_df = materialize(incoming_df)
        pending_df = materialize(unpaired_table.lookup(incoming_df, batch_id))
        merged_df = materialize(
            quality.merge_counts_and_metadata(incoming_df.unionByName(pending_df))
        )
        table.add(_compute_same_day_scores(merged_df.filter(is_paired)), batch_id)
        resolved_df = merged_df.filter(is_paired).join(
            pending_df, join_keys, "left_semi"
        )
        changes_df = merged_df.filter(~is_paired).unionByName(resolved_df)
        unpaired_table.upsert(
            changes_df.withColumn(TOMBSTONE_COLUMN, is_paired), batch_id
        )

    indicators_df = counts_df.unionByName(metadata_df, allowMissingColumns=True).select(
        UNPAIRED_SCHEMA.names
    )
    return StreamJob(
        start(indicators_df, table, process_batch, pace),
        lambda: table.read().drop(BATCH_ID_COLUMN),
    )


def track_stability(
    store: Store, counts_path: str, pace: Pace = AVAILABLE_NOW
) -> StreamJob:
    """Maintain each table's stability score as of its latest row count.

    Each stored row includes the counts in its lookback window, so later batches need no other history.
    """
    table = UpsertTable(
        store.spark, store.path("live_stability"), LIVE_STABILITY_SCHEMA, TABLE_KEY
    )
    counts_df = _read_indicator_stream(
        store.spark, counts_path, schemas.TABLE_COUNTS_SCHEMA, pace
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.lookup(
            materialize_batch(store.spark, batch_df.select(*TABLE_KEY).distinct()),
            batch_id,
        )
        history_df = existing_df.select(*TABLE_KEY, F.inline("recent")).unionByName(
            batch_df
        )
        table.upsert(quality.compute_current_stability(history_df), batch_id)

    query = start(counts_df.select(*TABLE_DAY, "row_cnt"), table, process_batch, pace)
    return StreamJob(query, lambda: table.read().drop("recent"))


def track_catalog(
    store: Store, metadata_path: str, pace: Pace = AVAILABLE_NOW
) -> StreamJob:
    """Maintain each table's latest metadata, with its first-seen and last-seen dates."""
    table = UpsertTable(
        store.spark, store.path("current_catalog"), CURRENT_CATALOG_SCHEMA, TABLE_KEY
    )
    catalog_df = (
        _read_indicator_stream(store.spark, metadata_path, METADATA_SCHEMA, pace)
        .groupBy(*TABLE_KEY)
        .agg(
            F.min(DATE).alias("first_seen"),
            F.max(DATE).alias("last_seen"),
            F.max_by(F.struct(*METADATA_FIELDS.names), DATE).alias("newest"),
        )
        .select("*", "newest.*")
    )
    return StreamJob(start(catalog_df, table, table.upsert, pace), table.read)


def _read_indicator_stream(
    spark: SparkSession, path: str, input_schema: StructType, pace: Pace
) -> DataFrame:
    """Read counts or metadata as a stream, whether or not the input is partitioned by project."""
    partitioned_schema = schema(input_schema, **{PROJECT_KEY: schemas.TEXT})
    return read_parquet_stream(spark, path, partitioned_schema, pace).drop(PROJECT_KEY)


def _compute_same_day_scores(paired_df: DataFrame) -> DataFrame:
    return (
        paired_df.select(*TABLE_DAY, "freq", *quality.ratio_columns())
        .withColumns(
            {name: coalesce_zero(F.col(name)) for name in ("null_score", "uniq_score")}
        )
        .select("*", quality.time_score())
    )
