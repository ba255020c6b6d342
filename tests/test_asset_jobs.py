"""Test the outputs, reruns and restarts of the daily pipeline and related jobs."""

import math
from functools import partial

import pytest

from lakegauge.plans import assets, backfill, incremental, upkeep
from lakegauge.plans.chain import StageFailed
from lakegauge.plans.daily import run_daily
from lakegauge.schemas import (
    BIGINT,
    CATALOG_LINES_SCHEMA,
    DAY,
    PERSON_STAGING_SCHEMA,
    TABLE_COUNTS_SCHEMA,
    TABLE_META_SCHEMA,
    TEXT,
    schema,
)
from lakegauge.sources import scratch
from lakegauge.sources.lake import FolderLake
from tests.compare import assert_same_rows
from tests.tables import list_data_files, create_df, march, record, stop, write_table

PAIR_SCHEMA = schema(n=BIGINT, text=TEXT)


@pytest.fixture
def lake(spark, tmp_path):
    lake_dir = tmp_path / "lake"
    write_table(
        lake_dir / "sales_d.parquet",
        PAIR_SCHEMA,
        [(1, "a"), (1, "a"), (2, ""), (None, None)],
    )
    write_table(lake_dir / "codes.parquet", PAIR_SCHEMA, [(1, "a")])
    return FolderLake(spark, {"default": lake_dir, "twin": lake_dir})


def create_counts_df(spark, counts_by_day):
    rows = [
        ("default", "sales_d", count, count, 0, march(day))
        for day, count in counts_by_day.items()
    ]
    return create_df(spark, TABLE_COUNTS_SCHEMA, rows)


def create_metadata_df(spark, days):
    rows = [
        ("default", "sales_d", "ann", "false", 2, 1, 9, 0, None, 10, march(d))
        for d in days
    ]
    return create_df(spark, TABLE_META_SCHEMA, rows)


def test_pipeline_stops_at_failed_stage_and_resumes_on_restart(
    store, lake, monkeypatch
):
    jobs = {
        "profile": "profile_project",
        "score": "score_quality",
        "value": "value_assets",
    }
    written_files = set()
    for stage, job in jobs.items():
        with monkeypatch.context() as patch, pytest.raises(StageFailed) as exc_info:
            patch.setattr(assets, job, stop)
            run_daily(store, lake, march(2))
        assert exc_info.value.stage == stage
        assert store.values.dates() == []
        assert written_files < list_data_files(store.root)
        written_files = list_data_files(store.root)
    resumed_rows = run_daily(store, lake, march(2)).collect()
    assert len(resumed_rows) == 2
    assert_same_rows(run_daily(store, lake, march(2), again=True), resumed_rows)


def test_failed_harvest_writes_no_counts(store, lake, monkeypatch):
    monkeypatch.setattr(assets, "describe_project", stop)
    with pytest.raises(StageFailed, match="harvest"):
        run_daily(store, lake, march(2))
    assert store.counts.dates() == []


def test_restart_skips_already_profiled_tables(store, lake, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "TABLES_PER_PLAN", 1)
    lines = [
        ("default", march(2), n, f"tableName:{name}")
        for n, name in enumerate(["codes", "z"])
    ]
    listings_df = create_df(store.spark, CATALOG_LINES_SCHEMA, lines)
    run_pipeline = partial(run_daily, store, lake, march(2), lines=listings_df)
    # Simulate corruption, first in the last table and then in one that was already profiled.
    (tmp_path / "lake" / "z.parquet").write_text("unreadable")
    with pytest.raises(StageFailed, match="profile"):
        run_pipeline()
    write_table(tmp_path / "lake" / "z.parquet", PAIR_SCHEMA, [])
    (tmp_path / "lake" / "codes.parquet").write_text("unreadable")
    assert_same_rows(
        run_pipeline().select("table_name", "row_cnt"), [("codes", 1), ("z", 0)]
    )


def test_excluded_table_is_never_read(store, lake, tmp_path):
    # Simulate corruption so that any attempt to read this table fails.
    (tmp_path / "lake" / "tmp_broken.parquet").write_text("unreadable")
    assert run_daily(store, lake, march(2), exclude=["tmp_*"]).count() == 2


def test_jobs_fail_without_a_date(store, lake):
    for job in (run_daily, assets.profile_project, assets.describe_project):
        with pytest.raises(ValueError, match="date is required"):
            job(store, lake, None)
    for job in (assets.score_quality, assets.value_assets):
        with pytest.raises(ValueError, match="date is required"):
            job(store, None)


def test_project_rerun_preserves_other_projects(store, lake, monkeypatch):
    monkeypatch.setattr(scratch, "TABLES_PER_PLAN", 1)
    assets.profile_project(store, lake, march(2))
    assets.profile_project(
        store, lake, march(2), "twin", exclude=["c*"], approximate=True
    )
    assert store.counts.read().count() == 3
    assets.profile_project(store, lake, march(2), exclude=["*"])
    assert_same_rows(store.counts.read(), [("twin", "sales_d", 4, 3, 3, march(2))])


def test_scoring_writes_intermediate_metrics(spark, store):
    counts_df = create_counts_df(spark, {1: 4, 2: 0})
    meta_df = create_metadata_df(spark, [2])
    scores_df = assets.score_quality(store, march(2), counts=counts_df, meta=meta_df)
    table_key = ("default", "sales_d")
    assert_same_rows(
        scores_df, [(*table_key, 0.0, 0.0, 2 / (1 + math.e), 0.3, march(2))]
    )
    assert_same_rows(
        store.read("score_ratios"), [(*table_key, march(2), 10, None, None, None)]
    )
    assert_same_rows(store.read("count_variation"), [(*table_key, 2.0, 2.0)])


def test_backfill_writes_only_missing_partitions(spark, store):
    counts_df = create_counts_df(spark, {1: 5, 2: 5, 3: 5, 4: 9})
    meta_df = create_metadata_df(spark, [1, 2, 3, 4])
    backfill.backfill_scores(store, counts_df, meta_df, march(2), march(2))
    existing_files = list_data_files(store.scores.path)
    scores_df = backfill.backfill_scores(store, counts_df, meta_df, last=march(3))
    expected = [(march(day), 1.0) for day in (1, 2, 3)]
    assert_same_rows(scores_df.select("statis_date", "stab_score"), expected)
    assert existing_files < list_data_files(store.scores.path)
    backfill.backfill_scores(store, counts_df, meta_df, march(2), march(2), again=True)
    assert existing_files.isdisjoint(list_data_files(store.scores.path))
    backfill.backfill_values(store, store.scores.read(), last=march(1))
    assert backfill.backfill_values(store, store.scores.read()).count() == 3


def test_existing_load_dates_are_reprofiled_only_on_request(spark, store):
    def run_profile(rows, rerun_dates=()):
        df = create_df(spark, schema(n=BIGINT, statis_date=DAY), rows)
        profile_df = incremental.profile_loads(store, {"t": df}, rerun_dates)
        return profile_df.select("statis_date", "row_cnt", "total_rows")

    assert_same_rows(run_profile([(1, march(1))]), [(march(1), 1, 1)])
    updated_rows = [(1, march(1)), (2, march(1)), (3, march(2))]
    assert_same_rows(run_profile(updated_rows), [(march(1), 1, 1), (march(2), 1, 2)])
    assert_same_rows(
        run_profile(updated_rows, [march(1)]), [(march(1), 2, 2), (march(2), 1, 3)]
    )
    assert_same_rows(run_profile(updated_rows[2:], [march(1)]), [(march(2), 1, 1)])


def test_feed_cardinality_is_estimated_incrementally(spark, store):
    batches = [
        [record(1, "1"), record(2, "2")],
        [record(3, "2", day=2), record(4, "3", day=2)],
    ]
    for batch in batches:
        cardinality_df = incremental.estimate_feed_cardinality(
            store, create_df(spark, PERSON_STAGING_SCHEMA, batch)
        )
    assert_same_rows(
        cardinality_df, [("desk", march(1), 2, 2, 2, 2), ("desk", march(2), 2, 2, 3, 3)]
    )


def test_corrected_counts_are_removed_from_quarantine(spark, store):
    meta_df = create_metadata_df(spark, [1, 2])
    quarantined_df = upkeep.validate_counts(
        store, create_counts_df(spark, {1: 5, 2: -5}), meta_df
    )
    assert_same_rows(
        quarantined_df.select("reasons"), [(["negative", "blanks_over_cells"],)]
    )
    assert_same_rows(store.read("clean_counts"), create_counts_df(spark, {1: 5}))
    corrected_df = create_counts_df(spark, {1: 5, 2: 6})
    assert upkeep.validate_counts(store, corrected_df, meta_df).isEmpty()
    assert_same_rows(store.read("clean_counts"), corrected_df)
