"""Test that result tables survive reruns and failed writes, and that scratch cleanup is scoped."""

import os

import pytest
from pyspark.sql import functions as F

from lakegauge.schemas import BIGINT, DAY, TEXT, schema
from lakegauge.sources import files, scratch
from lakegauge.sources.store import Store
from lakegauge.sources.tables import TOMBSTONE_COLUMN, BatchLog, UpsertTable, open_table
from tests.compare import assert_same_rows
from tests.tables import list_data_files, create_df, march, settings

TABLE_SCHEMA = schema(project_name=TEXT, n=BIGINT, statis_date=DAY)
STORED_ROWS = [("a", 1, march(1)), ("a", 2, march(2)), ("b", 3, march(2))]


@pytest.fixture
def dated(spark, store):
    table = store.dated("numbers", TABLE_SCHEMA)
    table.replace_dates(create_df(spark, TABLE_SCHEMA, STORED_ROWS))
    return table


def inject_task_failure(df):
    """Return a DataFrame that raises an error where `n` is 3 and adds 10 to `n` elsewhere."""
    failing_col = F.when(F.col("n") == 3, F.raise_error("executor lost")).otherwise(
        F.col("n") + 10
    )
    return df.repartition(2).withColumn("n", failing_col)


def test_table_is_empty_before_first_write(store):
    for table in (
        store.dated("absent", TABLE_SCHEMA),
        store.replaced("absent", TABLE_SCHEMA),
    ):
        assert table.read().columns == TABLE_SCHEMA.names
        assert table.read().isEmpty()


def test_date_overwrite_preserves_files_in_other_partitions(spark, dated):
    files_before = list_data_files(f"{dated.path}/statis_date=2024-03-01")
    dated.replace_dates(create_df(spark, TABLE_SCHEMA, [("c", 4, march(2))]))
    assert_same_rows(dated.read(), [STORED_ROWS[0], ("c", 4, march(2))])
    assert list_data_files(f"{dated.path}/statis_date=2024-03-01") == files_before
    assert len(files_before) == 1


def test_empty_write_clears_only_explicit_dates(spark, dated):
    dated.replace_dates(create_df(spark, TABLE_SCHEMA, []))
    assert_same_rows(dated.read(), STORED_ROWS)
    dated.replace_dates(create_df(spark, TABLE_SCHEMA, []), also=[march(2)])
    assert_same_rows(dated.read(), STORED_ROWS[:1])


@pytest.mark.parametrize("project", ["a", None])
def test_rerun_overwrites_only_its_own_project(spark, dated, project):
    dated.replace_run(
        create_df(spark, TABLE_SCHEMA, [("a", 9, march(2))]), march(2), project
    )
    assert_same_rows(dated.read(), [STORED_ROWS[0], ("a", 9, march(2)), STORED_ROWS[2]])


def test_failed_write_preserves_existing_rows(spark, store, dated):
    full_refresh_table = store.replaced("whole", TABLE_SCHEMA)
    full_refresh_table.replace(create_df(spark, TABLE_SCHEMA, STORED_ROWS))
    for table, write in [
        (dated, dated.replace_dates),
        (full_refresh_table, full_refresh_table.replace),
    ]:
        with pytest.raises(Exception, match="executor lost"):
            write(inject_task_failure(create_df(spark, TABLE_SCHEMA, STORED_ROWS)))
        assert_same_rows(table.read(), STORED_ROWS)
    full_refresh_table.replace(full_refresh_table.read().filter("n > 1"))
    assert_same_rows(full_refresh_table.read(), STORED_ROWS[1:])


def test_small_result_is_written_as_one_file(spark, store):
    df = spark.range(0, 1000, numPartitions=8)
    store.replace("whole", df)
    store.dated("daily", schema(id=BIGINT, statis_date=DAY)).replace_day(df, march(1))
    assert [len(store.read(name).inputFiles()) for name in ("whole", "daily")] == [1, 1]


def test_glob_characters_in_paths_are_treated_literally(spark, tmp_path):
    table = Store(spark, str(tmp_path / "a [b] {c} * 100%")).dated(
        "numbers", TABLE_SCHEMA
    )
    table.replace_dates(create_df(spark, TABLE_SCHEMA, STORED_ROWS))
    assert_same_rows(table.read(march(2)), STORED_ROWS[1:])


def test_tables_are_registered_with_partitions_and_comments(spark, tmp_path, database):
    store = Store(spark, os.path.relpath(tmp_path / "it's here"), database)
    for rows in (STORED_ROWS[:1], STORED_ROWS[1:]):
        store.dated("numbers", TABLE_SCHEMA).replace_dates(
            create_df(spark, TABLE_SCHEMA, rows)
        )
        store.replace("whole", create_df(spark, TABLE_SCHEMA, rows))
        assert_same_rows(spark.table(f"{database}.gauge_whole"), rows)
    assert_same_rows(spark.table(f"{database}.gauge_numbers"), STORED_ROWS)
    date_column = spark.catalog.listColumns(f"{database}.gauge_numbers")[-1]
    assert (date_column.isPartition, date_column.description) == (
        True,
        "snapshot or load day",
    )


def test_batch_log_writes_are_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), TABLE_SCHEMA)
    for batch_id, rows in [
        (0, STORED_ROWS[:2]),
        (1, STORED_ROWS[2:]),
        (1, STORED_ROWS[2:]),
    ]:
        log.add(create_df(spark, TABLE_SCHEMA, rows), batch_id)
    assert_same_rows(log.read().drop("batch_id"), STORED_ROWS)


def test_upserts_survive_compaction_replays_and_restarts(spark, tmp_path):
    table_schema = schema(key=BIGINT, value=BIGINT)

    def open_upsert_table():
        table = UpsertTable(
            spark, str(tmp_path / "table"), table_schema, ["key"], fold_every=2
        )
        table.start_from(create_df(spark, table_schema, [(-1, -1), (0, -1)]))
        return table

    table, expected = open_upsert_table(), {-1: -1, 0: -1}
    for batch_id in range(6):
        rows_before = list(expected.items())
        changes = [(batch_id % 2, batch_id), (10 + batch_id, None)]
        expected.update(changes)
        table.upsert(create_df(spark, table_schema, changes), batch_id)
        if batch_id in (1, 2):
            table = open_upsert_table()
            table.upsert(create_df(spark, table_schema, changes), batch_id)
        assert_same_rows(table.read(before_batch=batch_id), rows_before)
    assert_same_rows(table.read(), expected.items())


def test_small_upserts_and_deletes_do_not_rewrite_large_base(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), schema(key=BIGINT, value=BIGINT), ["key"], fold_every=2
    )
    table.start_from(spark.range(50_000).selectExpr("id as key", "0L as value"))
    base_files = list_data_files(tmp_path)
    keys_df = create_df(spark, "key long", [(key,) for key in range(8)])
    for batch_id in range(5):
        changes = [(0, batch_id, False), (batch_id + 1, None, True)]
        table.upsert(
            create_df(
                spark, f"key long, value long, {TOMBSTONE_COLUMN} boolean", changes
            ),
            batch_id,
        )
    assert [folder.name for folder in tmp_path.glob("base-*")] == ["base-00000000"]
    assert base_files < list_data_files(tmp_path)
    assert_same_rows(table.lookup(keys_df), [(0, 4), (6, 0), (7, 0)])
    assert_same_rows(
        table.lookup(keys_df, before_batch=4), [(0, 3), (5, 0), (6, 0), (7, 0)]
    )
    assert open_table(spark, str(tmp_path)).read().count() == 49_995


def test_scratch_uses_checkpoint_dir_and_is_removed_on_scope_exit(spark, tmp_path):
    (tmp_path / "not ours").mkdir()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(
            spark, {"spark.checkpoint.dir": str(tmp_path)}
        ), scratch.scratch_scope(spark):
            assert scratch.materialize(spark.range(3)).count() == 3
            assert len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["not ours"]


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(spark)


def test_preexisting_directory_is_not_deleted(spark, tmp_path):
    managed_folders = files.ManagedFolders(spark)
    managed_folders.claim(str(tmp_path))
    managed_folders.release(str(tmp_path))
    assert tmp_path.exists()
