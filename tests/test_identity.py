"""Test the identity resolution jobs. All people and identifiers are synthetic."""

from collections import defaultdict
from functools import partial

import pytest
from pyspark.sql import functions as F

from lakegauge.operators import master_care
from lakegauge.operators.identity import merge_master, find_new_people
from lakegauge.plans import identity as jobs
from lakegauge.plans import resolution
from lakegauge.plans.chain import StageFailed
from lakegauge.queries import identity as runs
from lakegauge.schemas import (
    PERSON_ATTRIBUTES,
    PERSON_COLUMNS,
    PERSON_MASTER_SCHEMA,
    PERSON_STAGING_SCHEMA,
)
from lakegauge.session import run_concurrently
from lakegauge.sources.lake import CatalogLake, FolderLake
from lakegauge.sources.store import Store
from tests.by_hand import (
    is_valid_identifier,
    find_connected_components,
    read_latest_master,
    read_rows,
)
from tests.compare import assert_same_rows, get_query_plan
from tests.event_log import measured
from tests.tables import (
    list_data_files,
    create_df,
    march,
    person,
    record,
    stop,
    write_table,
)

MASTER_ROWS = [
    person("11", "7", xm="Ann", sjhm="1"),
    person("22", "L-99"),
    person(None, "0041"),
]
STAGED_RECORDS = [
    record(1, "11", day=1, hour=9, sjhm="2"),
    record(2, "55", day=1, xm="Eve"),
    record(3, "", day=1),
    record(4, "11", day=2, hour=3, xm=""),
    record(5, "33", day=2),
    record(6, None, day=4),
    record(7, "55", day=4, hour=None, sjhm="5"),
    record(8, "44", day=4),
]


@pytest.fixture
def lake_with(spark, tmp_path):
    def create_lake(staging, master=None):
        write_table(
            tmp_path / "lake" / "person_staging.parquet", PERSON_STAGING_SCHEMA, staging
        )
        if master is not None:
            write_table(
                tmp_path / "lake" / "person_master.parquet",
                PERSON_MASTER_SCHEMA,
                master,
            )
        return FolderLake(spark, {"default": tmp_path / "lake"})

    return create_lake


def collect_oneids(snapshot_df):
    return dict(snapshot_df.select("jmsfzh", "oneid").collect())


def test_merge_upserts_keeps_unmatched_and_quarantines_keyless(store, lake_with):
    merged_df = jobs.merge_identities(
        store, lake_with(STAGED_RECORDS[:4], MASTER_ROWS), march(2)
    )
    assert_same_rows(
        merged_df.select("jmsfzh", "xm", "sjhm", "oneid", "status"),
        [
            ("11", "Ann", "2", "7", "matched"),
            ("22", None, None, "L-99", "kept"),
            (None, None, None, "0041", "kept"),
            ("55", "Eve", None, "42", "new"),
        ],
    )
    assert_same_rows(
        jobs.get_quarantine_table(store).read(march(2)).select("record_id"), [(3,)]
    )
    stored_schema = store.read("default_people").schema
    assert all(
        stored_schema[name].metadata["comment"] for name in (*PERSON_COLUMNS, "oneid")
    )


def test_merge_accepts_catalog_tables_without_dates_or_record_ids(
    spark, store, database
):
    staged = [("11", "Ann"), ("11", "Bea"), ("11", None), ("22", "Cy")]
    create_df(spark, "JMSFZH string, xm string", staged).write.saveAsTable(
        f"{database}.person_staging"
    )
    master_df = create_df(spark, "jmsfzh string, oneid bigint", [("22", 7), ("33", 8)])
    master_df.write.saveAsTable(f"{database}.person_master")
    merged_df = jobs.merge_identities(store, CatalogLake(spark), march(2), database)
    assert_same_rows(
        merged_df.select("xm", "oneid"), [("Bea", "9"), ("Cy", "7"), (None, "8")]
    )


def test_repeated_merge_inserts_no_new_people(store, lake_with):
    lake = lake_with(STAGED_RECORDS)
    first_df = jobs.merge_identities(store, lake, march(5))
    assert {row.status for row in first_df.collect()} == {"new"}
    earlier_files = list_data_files(store.master().path)
    second_df = jobs.merge_identities(store, lake, march(6))
    assert {row.status for row in second_df.collect()} == {"matched"}
    assert (
        collect_oneids(second_df)
        == collect_oneids(first_df)
        == {"11": "0", "33": "1", "44": "2", "55": "3"}
    )
    assert earlier_files < list_data_files(store.master().path)


def test_rerun_with_more_records_preserves_assigned_ids(store, lake_with):
    jobs.merge_identities(store, lake_with([record(1, "55")]), march(2))
    rerun_df = jobs.merge_identities(
        store, lake_with([record(1, "55"), record(2, "33")]), march(2)
    )
    assert collect_oneids(rerun_df) == {"55": "0", "33": "1"}


def test_id_of_deleted_person_is_not_reused(store, lake_with):
    jobs.merge_identities(
        store, lake_with([record(1, "11"), record(2, "22")]), march(1)
    )
    jobs.merge_identities(
        store, lake_with([record(1, "11")]), march(2), keep_unmatched=False
    )
    merged_df = jobs.merge_identities(store, lake_with([record(3, "33")]), march(3))
    assert collect_oneids(merged_df) == {"11": "0", "33": "2"}


def test_id_removed_by_rerun_is_not_reused(store, lake_with):
    jobs.merge_identities(
        store, lake_with([record(1, "11"), record(2, "22")]), march(1)
    )
    jobs.merge_identities(store, lake_with([record(1, "11")]), march(1))
    merged_df = jobs.merge_identities(store, lake_with([record(3, "33")]), march(2))
    assert collect_oneids(merged_df) == {"11": "0", "33": "2"}


def test_merge_reads_only_latest_snapshot(store, lake_with):
    jobs.merge_identities(store, lake_with([record(1, "11")]), march(1))
    first_snapshot_files = list_data_files(store.master().path)
    jobs.merge_identities(store, lake_with([record(2, "22")]), march(2))
    for path in first_snapshot_files:
        # Corrupt the file so that any attempt to read it fails.
        path.write_text("unreadable")
    merged_df = jobs.merge_identities(store, lake_with([record(3, "33")]), march(3))
    assert collect_oneids(merged_df) == {"11": "0", "22": "1", "33": "2"}


def test_failed_merge_leaves_master_unchanged_and_can_be_retried(
    store, lake_with, monkeypatch
):
    def merge_with_write_failure(*args):
        name = F.when(F.col("jmsfzh") == "44", F.raise_error("lost midway")).otherwise(
            F.col("xm")
        )
        return merge_master(*args).withColumn("xm", name)

    rows_before = jobs.merge_identities(
        store, lake_with(STAGED_RECORDS[:2]), march(1)
    ).collect()
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost midway"):
        patch.setattr(jobs.identity, "merge_master", merge_with_write_failure)
        jobs.merge_identities(store, lake_with(STAGED_RECORDS), march(4))
    assert_same_rows(store.master().read(), rows_before)
    assert (
        len(
            collect_oneids(
                jobs.merge_identities(store, lake_with(STAGED_RECORDS), march(4))
            )
        )
        == 4
    )


def test_replay_matches_daily_merges_with_and_without_restart(
    spark, store, lake_with, tmp_path
):
    for day in (march(1), march(2), march(4)):
        batch = [row for row in STAGED_RECORDS if row["statis_date"] == day]
        jobs.merge_identities(store, lake_with(batch, MASTER_ROWS), day)
    lake = lake_with(STAGED_RECORDS, MASTER_ROWS)
    single_run_store, restarted_store = (
        Store(spark, str(tmp_path / name)) for name in ("one", "two")
    )
    jobs.replay_identities(single_run_store, lake)
    jobs.replay_identities(restarted_store, lake, last=march(1))
    first_snapshot_files = list_data_files(restarted_store.master().path)
    jobs.replay_identities(restarted_store, lake)
    assert first_snapshot_files < list_data_files(restarted_store.master().path)
    for replay_store in (single_run_store, restarted_store):
        assert_same_rows(replay_store.master().read(), store.master().read())
        assert_same_rows(
            jobs.get_quarantine_table(replay_store).read(),
            jobs.get_quarantine_table(store).read(),
        )


@pytest.mark.parametrize("stopped", [False, True])
def test_late_arriving_batch_preserves_assigned_ids(
    store, lake_with, monkeypatch, stopped
):
    on_time_records = [row for row in STAGED_RECORDS if row["statis_date"] != march(2)]
    assigned_ids = collect_oneids(
        jobs.replay_identities(store, lake_with(on_time_records, MASTER_ROWS))
    )
    lake = lake_with(STAGED_RECORDS, MASTER_ROWS)
    original_replay = jobs.identity.replay_loads

    def interrupt_before_last_day(master, staging, days, *args):
        return (
            stop()
            if march(4) in days
            else original_replay(master, staging, days, *args)
        )

    if stopped:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(jobs.identity, "replay_loads", interrupt_before_last_day)
            jobs.replay_identities(store, lake, days_per_step=1)
    assert collect_oneids(jobs.replay_identities(store, lake)) == assigned_ids | {
        "33": "44"
    }


def test_stamp_and_merge_jobs_assign_disjoint_ids(store, lake_with):
    lake = lake_with([record(1, "55"), record(2, "33")], MASTER_ROWS)
    stamped_ids = collect_oneids(jobs.stamp_records(store, lake))
    merged_ids = collect_oneids(jobs.merge_identities(store, lake, march(2)))
    assert set(stamped_ids.values()).isdisjoint(merged_ids.values())


def test_concurrent_id_reservations_do_not_overlap(spark, store):
    ledgers = [store.ledger("p", lowest=5) for _ in range(24)]
    start_ids = run_concurrently(
        spark, [partial(ledger.reserve, 3) for ledger in ledgers]
    )
    assert (
        len({start_id + offset for start_id in start_ids for offset in range(3)}) == 72
    )
    assert min(start_ids) >= 5


def test_identity_pipeline_preserves_ids_across_restart_and_rerun(
    store, lake_with, monkeypatch
):
    ann, bo, cy, di = (digit * 18 for digit in "1243")
    master = [person(ann, "7"), person(bo, "7"), person("", "8")]
    staged = [record(1, bo), record(2, cy), record(3, "N/A")]
    with monkeypatch.context() as patch, pytest.raises(StageFailed, match="rescue"):
        patch.setattr(resolution, "resolve_records", stop)
        resolution.resolve_identities(store, lake_with(staged, master), march(2))
    snapshot_files = list_data_files(store.master().path)
    resolved_df = resolution.resolve_identities(
        store, lake_with(staged, master), march(2)
    )
    assert_same_rows(
        resolved_df.select("record_id", "oneid"), [(1, "9"), (2, "10"), (3, None)]
    )
    assert list_data_files(store.master().path) == snapshot_files
    assert collect_oneids(store.read("default_keyless_people")) == {"": "8"}
    unresolved_df = store.read("default_unresolved_records").select(
        "jmsfzh", "status", "loaded_on"
    )
    assert_same_rows(unresolved_df, [("N/A", "unmatched", march(1))])
    resolution.resolve_identities(
        store, lake_with([*staged, record(4, di)]), march(2), again=True
    )
    assert collect_oneids(store.master().read(march(2))) == {
        ann: "7",
        bo: "9",
        cy: "10",
        di: "11",
    }


@pytest.mark.usefixtures("large_plans")
def test_identity_pipeline_extracts_keyless_records_once(
    spark, store, lake_with, event_log_dir
):
    ann, n_records = "1" * 18, 2000
    staged = [record(n, ann if n % 200 else None, jkkh="C1") for n in range(n_records)]
    lake = lake_with(staged, [person(ann, "7")])
    with measured(spark, event_log_dir) as metrics:
        resolution.resolve_identities(store, lake, march(2))
    # One scan each to validate, merge, extract keyless records, detect hot keys and map IDs.
    assert metrics.scanned < 6 * n_records


def test_identity_pipeline_computes_max_id_once(store, lake_with, monkeypatch):
    original_first_free_id = jobs.first_free_id
    calls = []
    monkeypatch.setattr(
        jobs, "first_free_id", lambda df: calls.append(df) or original_first_free_id(df)
    )
    resolution.resolve_identities(
        store, lake_with(STAGED_RECORDS, MASTER_ROWS), march(2)
    )
    assert len(calls) == 1


def test_identity_pipeline_restarted_at_merge_does_not_reuse_reassigned_ids(
    store, lake_with, monkeypatch
):
    ann, bo, cy = (digit * 18 for digit in "123")
    lake = lake_with([record(1, cy)], [person(ann, "7"), person(bo, "7")])
    with monkeypatch.context() as patch, pytest.raises(StageFailed, match="merge"):
        patch.setattr(resolution.identity, "merge_master", stop)
        resolution.resolve_identities(store, lake, march(2))
    resolution.resolve_identities(store, lake, march(2))
    assert collect_oneids(store.master().read(march(2))) == {ann: "7", bo: "8", cy: "9"}


@pytest.mark.usefixtures("large_plans")
def test_identity_pipeline_handles_null_ids_duplicates_and_reused_record_ids(
    store, lake_with
):
    ann, bo = (digit * 18 for digit in "12")
    master = [person(ann, "7", jkkh="C1"), person(bo, None)]
    staged = [
        record(1, bo),
        record(2, None, jkkh="C1"),
        record(2, ann),
        record(3, ""),
        record(None, "N/A", jkkh="C1"),
    ]
    resolved_df = resolution.resolve_identities(
        store, lake_with(staged * 2, master * 2), march(2)
    )
    assert_same_rows(
        resolved_df.select("record_id", "status", "person_key", "oneid"),
        [
            (1, "known", bo, None),
            (2, "matched", ann, "7"),
            (2, "known", ann, "7"),
            (3, "unmatched", None, None),
        ],
    )
    unresolved_df = store.read("default_unresolved_records").select(
        "record_id", "jmsfzh"
    )
    assert_same_rows(unresolved_df, [(3, "")])


def test_rejects_replay_or_repair_that_would_undo_merge(store, lake_with):
    jobs.merge_identities(store, lake_with(STAGED_RECORDS[:1]), march(9))
    with pytest.raises(ValueError, match="later than 2024-03-01"):
        jobs.replay_identities(store, lake_with(STAGED_RECORDS))
    with pytest.raises(ValueError, match="merged on 2024-03-09"):
        jobs.repair_identities(store, lake_with(STAGED_RECORDS), march(9))


def test_repair_writes_id_mapping_and_is_idempotent(store, lake_with):
    invalid_master = [
        person("11", "5"),
        person("11", "6", xm="Ann"),
        person("22", "5"),
        person("", "9"),
    ]
    lake = lake_with([], invalid_master)
    jobs.repair_identities(store, lake, march(1))
    assert_same_rows(
        store.read("default_id_mapping").drop("statis_date"),
        [("11", "5", "5"), ("11", "6", "5"), ("22", "5", "10")],
    )
    assert collect_oneids(store.read("default_keyless_people")) == {"": "9"}
    repaired_df = store.master().read(march(1))
    assert master_care.audit_master(repaired_df).isEmpty()
    rerun_df = jobs.repair_identities(store, lake, march(2))
    assert_same_rows(
        *(df.select(*PERSON_COLUMNS, "oneid") for df in (rerun_df, repaired_df))
    )


def test_validation_splits_records_into_valid_and_invalid_tables(spark, store):
    staged = [record(1, " " + "1" * 17 + "x"), record(2, "0" * 18), record(2, "0" * 18)]
    jobs.validate_keys(store, create_df(spark, PERSON_STAGING_SCHEMA, staged))
    assert_same_rows(
        store.read("valid_records").select("clean_key"), [("1" * 17 + "X",)]
    )
    assert_same_rows(
        store.read("invalid_records").select("verdict"), [("placeholder",)]
    )


def test_tagging_preserves_all_rows_and_columns(spark, store):
    master_df = create_df(
        spark,
        PERSON_MASTER_SCHEMA,
        [*MASTER_ROWS, person("22", "8"), person("00", "9")],
    )
    join_keys = ["11", "11", "22", "33", "00", None]
    df = create_df(
        spark, "rep string, note string", [(key, "kept") for key in join_keys]
    )
    tagged_df = jobs.tag_table(store, "corps", df, master_df, "rep", "jmsfzh")
    expected_tags = [("7", "tagged")] * 2 + [(None, "ambiguous"), (None, "unknown")]
    expected_tags += [(None, "no_key")] * 2
    assert_same_rows(
        tagged_df, [(key, "kept", *tag) for key, tag in zip(join_keys, expected_tags)]
    )


def test_large_master_is_semi_joined_to_small_batch_keys(spark):
    master_df = spark.range(2_000_000).selectExpr("string(id) AS jmsfzh")
    new_people_df = find_new_people(
        create_df(spark, "jmsfzh string", [("7",), ("X",)]), master_df
    )
    assert "LeftSemi, BuildRight" in get_query_plan(new_people_df)
    assert_same_rows(new_people_df, [("X",)])


def test_merge_by_record_fills_nulls_from_each_matching_master_row(spark, data_dir):
    master_by_key = defaultdict(list)
    for row in read_latest_master(data_dir):
        if row["jmsfzh"]:
            master_by_key[row["jmsfzh"]].append(row)
    expected = [
        (
            staged["record_id"],
            staged["jmsfzh"],
            *(
                row.get(n) if staged[n] is None else staged[n]
                for n in PERSON_ATTRIBUTES
            ),
            row.get("oneid"),
        )
        for staged in read_rows(data_dir, "person_staging")
        for row in master_by_key.get(staged["jmsfzh"], [{}])
    ]
    merged_df = runs.identity_merge_by_record(spark, data_dir)
    assert_same_rows(merged_df.drop("oneid"), expected)
    ids = merged_df.select("oneid", "prior_oneid").collect()
    new_ids = [oneid for oneid, prior in ids if prior is None]
    existing_ids = {
        None,
        *(row["oneid"] for row in read_rows(data_dir, "person_master")),
    }
    assert all(oneid == prior for oneid, prior in ids if prior is not None)
    assert len(set(new_ids) - existing_ids) == len(new_ids) > 0


def test_clusters_match_connected_components_of_shared_identifiers(spark, data_dir):
    staged = read_rows(data_dir, "person_staging")
    edges = [
        (("record_id", row["record_id"]), (name, row[name]))
        for row in staged
        for name in ("record_id", "jmsfzh", "hzhm", "jkkh", "jkdabh")
        if name == "record_id" or is_valid_identifier(row[name])
    ]
    expected = []
    for component in find_connected_components(edges):
        record_ids = [value for name, value in component if name == "record_id"]
        cluster = (
            min(record_ids),
            len(record_ids),
            sum(name == "jmsfzh" for name, _ in component),
        )
        expected += [(record_id, *cluster) for record_id in record_ids]
    assert_same_rows(runs.identity_clusters(spark, data_dir), expected)
