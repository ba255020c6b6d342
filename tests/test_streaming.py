"""Test that streaming results are independent of arrival order, batching and restarts.

The recovery tests randomly split the edge-case warehouse's rows into files and process one file
per micro-batch. The first run fails after its second batch is written to the sink but before Spark
commits it to the checkpoint, so the second run replays that batch.
"""

from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from lakegauge.operators.identity import get_latest_snapshot
from lakegauge.queries import get_reference_sql, streams
from lakegauge.schemas import (
    CHECKUPS_SCHEMA,
    INPUT_SCHEMAS,
    PERSON_STAGING_SCHEMA,
    TABLE_COUNTS_SCHEMA,
    TABLE_META_SCHEMA,
)
from lakegauge.sources.lake import read_input
from lakegauge.sources.tables import BatchLog, UpsertTable
from lakegauge.streaming import assets, identity
from lakegauge.streaming.runner import Pace
from tests.by_hand import read_rows
from tests.compare import assert_matches_sql, assert_same_rows
from tests.event_log import measured
from tests.tables import march, record, settings, stop, write_table

ONE_FILE_PER_TRIGGER = Pace(max_files=1)
NUM_FILES = 3


@pytest.fixture
def dealt(odd_dir, tmp_path):
    """Provide a function that randomly splits a table into files and returns their directory."""

    def split_into_files(table):
        rows = read_rows(odd_dir, table)
        Random(7).shuffle(rows)
        for n in range(NUM_FILES):
            write_table(
                tmp_path / table / f"{n}.parquet",
                INPUT_SCHEMAS[table],
                rows[n::NUM_FILES],
            )
        return str(tmp_path / table)

    return split_into_files


@pytest.fixture
def stopped(monkeypatch):
    """Provide a function that fails a job after two batches are written and returns its output."""

    def run_until_failure(start_job, sink_class=UpsertTable, method_name="upsert"):
        original_write = getattr(sink_class, method_name)

        def write_then_fail(table, batch_df, batch_id):
            original_write(table, batch_df, batch_id)
            if batch_id == 1:
                stop()

        with monkeypatch.context() as patch:
            patch.setattr(sink_class, method_name, write_then_fail)
            job = start_job()
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job.finish()
        return job.read()

    return run_until_failure


def test_master_stream_recovers_after_failure(spark, store, odd_dir, dealt, stopped):
    source_dir = dealt("person_staging")
    snapshots_df = read_input(spark, odd_dir, "person_master")

    def start_job():
        return identity.track_master(
            store, source_dir, snapshots_df, ONE_FILE_PER_TRIGGER
        )

    ids_before_restart = set(stopped(start_job).select("jmsfzh", "oneid").collect())
    master_df = start_job().finish()
    sql_without_ids = f"SELECT * EXCLUDE (oneid) FROM ({get_reference_sql(streams.stream_identity_upsert)})"
    assert_matches_sql(master_df.drop("oneid"), sql_without_ids, odd_dir)
    master_rows = master_df.collect()
    assert ids_before_restart <= {(row.jmsfzh, row.oneid) for row in master_rows}
    new_ids = [row.oneid for row in master_rows if row.prior_oneid is None]
    reserved_ids = {
        None,
        *(row["oneid"] for row in read_rows(odd_dir, "person_master")),
    }
    assert len(set(new_ids) - reserved_ids) == len(new_ids) > 0
    staged = read_rows(odd_dir, "person_staging")
    expected_rejects = [(row["record_id"],) for row in staged if not row["jmsfzh"]]
    assert_same_rows(
        store.read("default_live_rejected_records").select("record_id"),
        expected_rejects,
    )


def test_hourly_intake_stream_recovers_after_failure(
    spark, store, odd_dir, dealt, stopped
):
    source_dir = dealt("person_staging")
    master_df = get_latest_snapshot(read_input(spark, odd_dir, "person_master"))

    def start_job():
        return identity.track_intake(store, source_dir, master_df, ONE_FILE_PER_TRIGGER)

    stopped(start_job)
    assert_matches_sql(
        start_job().finish(), get_reference_sql(streams.stream_identity_intake), odd_dir
    )


def test_profile_stream_recovers_after_failure(store, odd_dir, dealt, stopped):
    source_dir = dealt("checkups_d")

    def start_job():
        return assets.track_profile(
            store, "checkups", source_dir, CHECKUPS_SCHEMA, ONE_FILE_PER_TRIGGER
        )

    stopped(start_job)
    assert_matches_sql(
        start_job().finish(), get_reference_sql(streams.stream_profile), odd_dir
    )


def test_scores_stream_recovers_after_failure(store, odd_dir, dealt, stopped):
    counts_dir = dealt("table_counts")
    metadata_dir = dealt("table_meta")

    def start_job():
        return assets.track_scores(
            store, counts_dir, metadata_dir, ONE_FILE_PER_TRIGGER
        )

    stopped(start_job, BatchLog, "add")
    assert_matches_sql(
        start_job().finish(), get_reference_sql(streams.stream_quality_scores), odd_dir
    )


def test_stability_stream_recovers_after_failure(store, odd_dir, dealt, stopped):
    source_dir = dealt("table_counts")

    def start_job():
        return assets.track_stability(store, source_dir, ONE_FILE_PER_TRIGGER)

    stopped(start_job)
    assert_matches_sql(
        start_job().finish(), get_reference_sql(streams.stream_stability), odd_dir
    )


def test_catalog_stream_recovers_after_failure(store, odd_dir, dealt, stopped):
    source_dir = dealt("table_meta")

    def start_job():
        return assets.track_catalog(store, source_dir, ONE_FILE_PER_TRIGGER)

    stopped(start_job)
    assert_matches_sql(
        start_job().finish(), get_reference_sql(streams.stream_current_catalog), odd_dir
    )


def test_running_stream_processes_new_files(store, odd_dir, tmp_path):
    rows = read_rows(odd_dir, "table_meta")
    source_schema = INPUT_SCHEMAS["table_meta"]
    write_table(tmp_path / "meta" / "first.parquet", source_schema, rows[:1])
    job = assets.track_catalog(
        store, str(tmp_path / "meta"), Pace(interval="100 milliseconds")
    )
    try:
        job.query.processAllAvailable()
        assert job.read().count() == 1
        write_table(tmp_path / "rest.parquet", source_schema, rows[1:])
        (tmp_path / "meta" / "rest.parquet").hardlink_to(tmp_path / "rest.parquet")
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert_matches_sql(
        job.read(), get_reference_sql(streams.stream_current_catalog), odd_dir
    )


NUM_STORED_ROWS = 60_000


@pytest.mark.parametrize(
    "track", [identity.track_master, identity.track_intake, assets.track_stability]
)
def test_small_batch_scans_large_table_once_without_shuffling_it(
    spark, store, tmp_path, event_log_dir, track
):
    source_dir = tmp_path / "feed"
    trigger = Pace(interval="100 milliseconds")
    if track is assets.track_stability:
        source_schema = TABLE_COUNTS_SCHEMA
        new_rows = [("p", "7", 2, 2, 0, march(2))]
        initial_rows = [
            ("p", str(n), 1, 1, 0, march(1)) for n in range(NUM_STORED_ROWS)
        ]
        extra_args = ()
    else:
        source_schema = PERSON_STAGING_SCHEMA
        initial_rows = [record(1, "5")]
        new_rows = [record(2, "7"), record(3, "new")]
        master_df = spark.range(NUM_STORED_ROWS).selectExpr(
            "string(id) jmsfzh", "string(id) oneid"
        )
        master_df.to(INPUT_SCHEMAS["person_master"]).write.parquet(
            str(tmp_path / "person_master")
        )
        extra_args = (read_input(spark, tmp_path, "person_master"),)
    write_table(source_dir / "first.parquet", source_schema, initial_rows)
    write_table(tmp_path / "late.parquet", source_schema, new_rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        job = track(store, str(source_dir), *extra_args, trigger)
        try:
            job.query.processAllAvailable()
            with measured(spark, event_log_dir) as metrics:
                (source_dir / "late.parquet").hardlink_to(tmp_path / "late.parquet")
                job.query.processAllAvailable()
        finally:
            job.query.stop()
    assert 0 < metrics.scanned < NUM_STORED_ROWS + 100
    assert metrics.shuffled < 100


def test_scored_pair_is_evicted_from_state_and_late_duplicate_is_ignored(
    store, tmp_path
):
    def write_source_file(subdir, source_schema, rows):
        write_table(
            tmp_path / subdir / f"{len(list(tmp_path.glob('*/*.parquet')))}.parquet",
            source_schema,
            rows,
        )

    def run_and_get_unmatched():
        assets.track_scores(
            store, str(tmp_path / "counts"), str(tmp_path / "meta")
        ).finish()
        return store.read("unpaired_indicators").select("table_name")

    counts = [("p", name, 4, 2, 0, march(1)) for name in "tu"]
    write_source_file("counts", TABLE_COUNTS_SCHEMA, counts)
    write_source_file("meta", TABLE_META_SCHEMA, [])
    assert_same_rows(run_and_get_unmatched(), [("t",), ("u",)])
    write_source_file(
        "meta", TABLE_META_SCHEMA, [("p", "t", *[None] * 7, 10, march(1))]
    )
    assert_same_rows(run_and_get_unmatched(), [("u",)])
    write_source_file("counts", TABLE_COUNTS_SCHEMA, counts)
    assert_same_rows(run_and_get_unmatched(), [("u",)])
    assert_same_rows(
        store.read("live_scores").select("table_name", "uniq_score"), [("t", 0.5)]
    )
