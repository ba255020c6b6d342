"""Streaming jobs that update the identity master and monitor its source feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.dates import hour_start
from lakegauge.operators.identity import (
    first_free_id,
    has_key,
    allocate_ids,
    get_latest_snapshot,
    recency_sort_key,
    find_new_people,
)
from lakegauge.operators.joins import lookup_join
from lakegauge.schemas import (
    BIGINT,
    DATE,
    TIMESTAMP_NTZ,
    PERSON_SCHEMA,
    PERSON_ATTRIBUTES,
    PERSON_COLUMNS,
    PERSON_KEY,
    PERSON_STAGING_SCHEMA,
    TEXT,
    schema,
)
from lakegauge.session import run_concurrently
from lakegauge.sources.lake import DEFAULT_PROJECT
from lakegauge.sources.scratch import materialize, new_scratch_folder
from lakegauge.sources.store import Store
from lakegauge.sources.tables import BatchLog, UpsertTable
from lakegauge.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    read_parquet_stream,
    aggregate_with_new_flag,
    materialize_batch,
    start,
)

# ``row_no`` distinguishes initial snapshot rows that share a key. ``<attribute>_as_of`` identifies
# an attribute's source record, so that a late-arriving record cannot overwrite a newer value.
AS_OF_COLUMNS = {name: f"{name}_as_of" for name in PERSON_ATTRIBUTES}
LIVE_MASTER_SCHEMA = schema(
    PERSON_SCHEMA,
    oneid=TEXT,
    prior_oneid=TEXT,
    row_no=BIGINT,
    **dict.fromkeys(
        AS_OF_COLUMNS.values(), schema(updated_at=TIMESTAMP_NTZ, record_id=BIGINT)
    ),
)

SOURCE_HOUR_KEYS = ["source_system", "hour_start"]
INTAKE_COUNT_COLUMNS = ("record_cnt", "keyless_cnt", "known_cnt", "new_cnt", "late_cnt")
INTAKE_SCHEMA = schema(
    source_system=TEXT,
    hour_start=TIMESTAMP_NTZ,
    **dict.fromkeys(INTAKE_COUNT_COLUMNS, BIGINT),
)


def track_master(
    store: Store,
    staging_path: str,
    snapshots: DataFrame,
    pace: Pace = AVAILABLE_NOW,
    project: str = DEFAULT_PROJECT,
) -> StreamJob:
    """Maintain a project's live master table, initialized from the latest of ``snapshots``.

    Each attribute takes the person's latest non-null value, and each new person is assigned one
    stable ID. Records without a key are quarantined in ``PROJECT_live_rejected_records``.
    """
    spark = store.spark
    path = store.path(f"{project}_live_people")
    key_columns = [PERSON_KEY, "row_no"]
    table = UpsertTable(
        spark, path, LIVE_MASTER_SCHEMA, key_columns, found_by=[PERSON_KEY]
    )
    quarantine_table = BatchLog(
        spark, store.path(f"{project}_live_rejected_records"), PERSON_STAGING_SCHEMA
    )
    start_id, _ = run_concurrently(
        spark,
        [
            partial(first_free_id, snapshots),
            partial(table.start_from, _build_initial_master(snapshots)),
        ],
    )
    ledger = store.ledger(project, start_id)

    def upsert_master(batch_df: DataFrame, batch_id: int) -> None:
        # Skip committed batches on replay: they may have been read, so their IDs must not change.
        if table.has_batch(batch_id):
            return
        updates_df = materialize_batch(
            spark, _get_latest_attributes(batch_df.filter(has_key()))
        )
        existing_df = materialize(table.lookup(updates_df, batch_id))
        new_keys_df = find_new_people(updates_df.select(PERSON_KEY), existing_df)
        new_df = allocate_ids(new_keys_df, [PERSON_KEY], ledger.reserve).withColumn(
            "row_no", F.lit(0)
        )
        table.upsert(
            _apply_attribute_updates(
                existing_df.unionByName(new_df, allowMissingColumns=True), updates_df
            ),
            batch_id,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_quarantine = partial(
            quarantine_table.add, batch_df.filter(~has_key()), batch_id
        )
        run_concurrently(
            spark, [partial(upsert_master, batch_df, batch_id), write_quarantine]
        )

    query = start(
        read_parquet_stream(spark, staging_path, PERSON_STAGING_SCHEMA, pace),
        table,
        process_batch,
        pace,
    )
    return StreamJob(
        query, lambda: table.read().select(*PERSON_COLUMNS, "oneid", "prior_oneid")
    )


def track_intake(
    store: Store,
    staging_path: str,
    master: DataFrame,
    pace: Pace = AVAILABLE_NOW,
    project: str = DEFAULT_PROJECT,
) -> StreamJob:
    """Count total, keyless, known-person, new-person and late records by source and update hour.

    Records are deduplicated across all batches, with no watermark. The master's keys are stored
    once, before the stream starts, and each batch looks up only the keys it contains.
    """
    spark = store.spark
    table = UpsertTable(
        spark, store.path(f"{project}_hourly_intake"), INTAKE_SCHEMA, SOURCE_HOUR_KEYS
    )
    master_keys_df = master.filter(has_key()).select(PERSON_KEY).distinct()
    master_keys_table = UpsertTable(
        spark, new_scratch_folder(spark), master_keys_df.schema, [PERSON_KEY]
    )
    master_keys_table.start_from(master_keys_df)
    records_df = (
        read_parquet_stream(spark, staging_path, PERSON_STAGING_SCHEMA, pace)
        .filter(F.isnotnull("updated_at"))
        .select(
            "record_id",
            PERSON_KEY,
            "source_system",
            hour_start(F.col("updated_at")).alias("hour_start"),
            (F.col(DATE) > F.col("updated_at").cast("date")).alias("is_late"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize_batch(spark, batch_df.filter("is_new"))
        increments_df = _compute_intake_counts(
            new_df,
            master_keys_table.lookup(materialize(new_df.select(PERSON_KEY).distinct())),
        )
        previous_df = table.read(batch_id).select(
            *SOURCE_HOUR_KEYS, F.struct(*INTAKE_COUNT_COLUMNS).alias("before")
        )
        totals = {
            name: F.col(name) + F.zeroifnull(f"before.{name}")
            for name in INTAKE_COUNT_COLUMNS
        }
        table.upsert(
            increments_df.join(previous_df, SOURCE_HOUR_KEYS, "left").withColumns(
                totals
            ),
            batch_id,
        )

    query = start(
        aggregate_with_new_flag(records_df, records_df.columns),
        table,
        process_batch,
        pace,
    )
    return StreamJob(query, table.read)


def _build_initial_master(snapshots: DataFrame) -> DataFrame:
    latest_df = (
        get_latest_snapshot(snapshots).select(*PERSON_COLUMNS, "oneid").distinct()
    )
    id_columns = {
        "prior_oneid": F.col("oneid"),
        "row_no": F.monotonically_increasing_id(),
    }
    return latest_df.withColumns(id_columns).to(LIVE_MASTER_SCHEMA)


def _get_latest_attributes(records_df: DataFrame) -> DataFrame:
    """Return each attribute's latest non-null value and its ``as_of`` version for each person key."""
    agg_exprs = [
        F.max(
            F.when(F.isnotnull(name), F.struct(recency_sort_key().alias("as_of"), name))
        ).alias(f"offered_{name}")
        for name in PERSON_ATTRIBUTES
    ]
    return records_df.groupBy(PERSON_KEY).agg(*agg_exprs)


def _apply_attribute_updates(master_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Apply the attribute updates that are newer than the values in the master rows."""
    updated_columns = {}
    for name, as_of in AS_OF_COLUMNS.items():
        update = F.col(f"offered_{name}")
        is_newer = update.isNotNull() & (
            F.isnull(as_of) | (update["as_of"] > F.col(as_of))
        )
        updated_columns[name] = F.when(is_newer, update[name]).otherwise(F.col(name))
        updated_columns[as_of] = F.when(is_newer, update["as_of"]).otherwise(
            F.col(as_of)
        )
    return lookup_join(master_df, updates_df, [PERSON_KEY], "inner").withColumns(
        updated_columns
    )


def _compute_intake_counts(
    records_df: DataFrame, known_keys_df: DataFrame
) -> DataFrame:
    """Count deduplicated records by source and hour, pre-aggregating by key to limit join skew."""
    conditions = {
        "keyless_cnt": ~has_key(),
        "known_cnt": F.isnotnull("is_known"),
        "new_cnt": has_key() & F.isnull("is_known"),
    }
    return (
        records_df.groupBy(*SOURCE_HOUR_KEYS, PERSON_KEY)
        .agg(F.count("*").alias("records"), F.count_if("is_late").alias("late"))
        .join(known_keys_df.withColumn("is_known", F.lit(True)), PERSON_KEY, "left")
        .groupBy(SOURCE_HOUR_KEYS)
        .agg(
            F.sum("records").alias("record_cnt"),
            *(
                F.sum(F.col("records") * condition.cast("int")).alias(name)
                for name, condition in conditions.items()
            ),
            F.sum("late").alias("late_cnt"),
        )
    )
