"""Test project isolation in a shared result store and reporting database."""

from functools import partial

import pytest

from lakegauge.plans import assets, backfill
from lakegauge.plans.daily import run_daily
from lakegauge.plans.projects import run_projects, read_stored_results
from lakegauge.schemas import (
    BIGINT,
    CATALOG_LINES_SCHEMA,
    PERSON_MASTER_SCHEMA,
    PERSON_STAGING_SCHEMA,
    TABLE_COUNTS_SCHEMA,
    schema,
)
from lakegauge.session import run_concurrently
from lakegauge.sources import tables
from lakegauge.sources.lake import FolderLake
from lakegauge.sources.store import Store
from lakegauge.sources.tables import project_key
from lakegauge.streaming.identity import track_intake, track_master
from tests.compare import assert_same_rows
from tests.tables import (
    list_data_files,
    create_df,
    march,
    record,
    settings,
    stop,
    write_table,
)


@pytest.fixture
def lake(spark, tmp_path):
    write_table(tmp_path / "lake" / "t.parquet", schema(n=BIGINT), [(1,), (1,)])
    return FolderLake(spark, dict.fromkeys("ab", tmp_path / "lake"))


@pytest.fixture
def lines(spark):
    listing = ["tableName:t", "columns:{ i8 n}", "tableName:u", "columns:{ i8 n}"]
    rows = [
        (p, march(day), *line)
        for p in "ab"
        for day in (1, 2)
        for line in enumerate(listing)
    ]
    return create_df(spark, CATALOG_LINES_SCHEMA, rows)


@pytest.fixture
def counts(spark):
    sizes = {"t": 4, "u": 2}
    rows = [
        (p, t, 4, n, 1, march(day))
        for p in "ab"
        for day in (1, 2)
        for t, n in sizes.items()
    ]
    return create_df(spark, TABLE_COUNTS_SCHEMA, rows)


def list_project_files(store, project):
    return {
        path
        for path in list_data_files(store.root)
        if project_key(project) in str(path)
    }


def collect_project_names(df):
    return sorted(project for (project,) in df.select("project_name").collect())


@pytest.mark.parametrize("pooled", [False, True])
def test_backfill_covers_all_projects_and_recomputes_only_its_input(
    spark, tmp_path, lake, pooled
):
    store = Store(spark, str(tmp_path / "results"), pooled=pooled)
    run_daily(store, lake, march(2), "a")
    for stage in (assets.describe_project, assets.profile_project):
        stage(store, lake, march(2), "b")
    counts_df = store.counts.read()
    metadata_df = store.metadata.read()
    scores_df = backfill.backfill_scores(store, counts_df, metadata_df)
    assert collect_project_names(backfill.backfill_values(store, scores_df)) == [
        "a",
        "b",
    ]
    b_files = list_project_files(store, "b")
    a_metadata_df = metadata_df.filter("project_name = 'a'")
    assert collect_project_names(
        backfill.backfill_scores(store, counts_df, a_metadata_df, again=True)
    ) == ["a", "b"]
    assert collect_project_names(
        backfill.backfill_scores(store, counts_df.limit(0), a_metadata_df, again=True)
    ) == ["b"]
    assert list_project_files(store, "b") == b_files


def test_projects_share_files_and_single_project_rerun_preserves_them(spark, store):
    projects = [f"p{n}" for n in range(60)]
    listing = ["tableName:t", "columns:{ i8 n}"]
    listing_rows = [
        (name, march(1), *line) for name in projects for line in enumerate(listing)
    ]
    counts_df = create_df(
        spark,
        TABLE_COUNTS_SCHEMA,
        [(name, "t", 4, 2, 1, march(1)) for name in projects],
    )
    run = partial(
        run_projects, store, create_df(spark, CATALOG_LINES_SCHEMA, listing_rows)
    )
    run(counts_df, [march(1)])
    shared_files = list_data_files(store.root)
    assert len(shared_files) < 10

    run(counts_df.limit(0), [march(1)], ["p7"], again=True)
    all_files = list_data_files(store.root)
    run(counts_df, [march(1)])
    assert shared_files < all_files == list_data_files(store.root)
    assert_same_rows(
        read_stored_results(store, [march(1)]).select("project_name", "uniq_score"),
        [(name, None if name == "p7" else 0.5) for name in projects],
    )


def test_last_write_wins_across_shared_and_per_project_files(
    spark, store, database, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_SEPARATE_PROJECTS", 1)

    def make_count_rows(row_counts):
        return [
            (name, "t", count, 1, 0, march(1)) for name, count in row_counts.items()
        ]

    def write(projects, **row_counts):
        runs_df = tables.create_runs_df(spark, [(march(1), name) for name in projects])
        store.counts.replace_runs(
            create_df(spark, TABLE_COUNTS_SCHEMA, make_count_rows(row_counts)), runs_df
        )

    run_concurrently(
        spark, [partial(write, "ab", a=1, b=1), partial(write, "cd", c=1, d=1)]
    )
    assert collect_project_names(store.read("table_counts")) == ["a", "b", "c", "d"]
    write("a", a=2)
    write("abc", a=3, b=3)
    no_success_marker = settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    )
    with no_success_marker, monkeypatch.context() as patch, pytest.raises(
        InterruptedError
    ):
        patch.setattr(tables.files, "mark_complete", stop)
        write("bd", b=4)
    assert_same_rows(store.counts.read(), make_count_rows({"a": 3, "b": 3, "d": 1}))
    assert_same_rows(
        store.counts.read_project([march(1)], "b"), make_count_rows({"b": 3})
    )
    store.counts.replace_dates(
        create_df(spark, TABLE_COUNTS_SCHEMA, make_count_rows({"c": 5}))
    )
    assert_same_rows(store.read("table_counts"), make_count_rows({"c": 5}))
    with pytest.raises(ValueError, match="shared files"):
        Store(spark, store.root, database).counts.create()


def test_run_projects_requires_a_date(store, lines, counts):
    with pytest.raises(ValueError, match="date is required"):
        run_projects(store, lines, counts, [])


def test_arbitrary_project_names_get_separate_partitions(spark, tmp_path, database):
    store = Store(spark, str(tmp_path), database)
    names = ["a", "A", "", " ", "a/b=c", "表😀", "x" * 5000]
    store.counts.replace_dates(
        create_df(
            spark, TABLE_COUNTS_SCHEMA, [(n, "t", 1, 1, 0, march(1)) for n in names]
        )
    )
    for name in names:
        assert collect_project_names(store.counts.read_project([march(1)], name)) == [
            name
        ]
    assert collect_project_names(
        spark.table(f"{database}.gauge_table_counts")
    ) == sorted(names)
    store.counts.replace_dates(
        create_df(spark, TABLE_COUNTS_SCHEMA, [("b", "t", 1, 1, 0, march(1))])
    )
    assert collect_project_names(store.counts.read()) == ["b"]


def test_rejects_mixed_partition_layouts(spark, store, counts):
    store.counts.replace_dates(counts)
    with pytest.raises(ValueError, match="not partitioned by"):
        Store(spark, store.root, pooled=True).counts.replace_dates(counts)


def test_two_projects_stream_into_one_store(spark, store, tmp_path):
    empty_master_df = create_df(spark, PERSON_MASTER_SCHEMA, [])
    for project, keys in (("a", ["11"]), ("b", ["22", "33"])):
        staged = [record(record_id, key) for record_id, key in enumerate(keys)]
        write_table(tmp_path / project / "part.parquet", PERSON_STAGING_SCHEMA, staged)
        stream_args = store, str(tmp_path / project), empty_master_df
        master_df = track_master(*stream_args, project=project).finish()
        assert_same_rows(master_df.select("jmsfzh"), [(key,) for key in keys])
        assert track_intake(
            *stream_args, project=project
        ).finish().first().new_cnt == len(keys)
