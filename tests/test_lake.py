"""Test table discovery and metadata collection for folder and catalog lakes."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakegauge.operators import listing
from lakegauge.plans.assets import describe_project, profile_project
from lakegauge.queries import catalog
from lakegauge.queries.warehouse import PROJECT_TABLES
from lakegauge.schemas import BIGINT, CLINICS_SCHEMA, TEXT, schema
from lakegauge.sources import scratch
from lakegauge.sources.inventory import file_inventory, list_catalog
from lakegauge.sources.lake import CatalogLake, FolderLake, read_input
from lakegauge.sources.store import Store
from tests.compare import assert_same_rows
from tests.tables import march, write_table

NUMBER_SCHEMA = schema(n=BIGINT)


def test_inventory_matches_file_system(spark, data_dir):
    expected = []
    for name, freq in zip(PROJECT_TABLES["default"], [80, 80, 10, 30, 80], strict=True):
        path = Path(data_dir) / f"{name}.parquet"
        files = list(path.iterdir()) if path.is_dir() else [path]
        size = sum(file.stat().st_size for file in files)
        last_modified = max(int(file.stat().st_mtime) for file in files)
        n_columns = len(pq.read_schema(files[0]))
        expected.append(
            ("default", name, n_columns, len(files), size, last_modified, freq)
        )
    assert_same_rows(catalog.file_inventory(spark, data_dir), expected)


def test_inventory_is_recursive_and_skips_hidden_files(spark, tmp_path):
    files = [tmp_path / "sales_w" / f"day={day}" / "part.parquet" for day in (1, 2)]
    for mtime_offset, file in enumerate(files):
        write_table(file, NUMBER_SCHEMA, [(1,)])
        os.utime(file, (0, 1000.9 + mtime_offset))
    for hidden_file in ("_SUCCESS", ".note", "day=1/_started"):
        (tmp_path / "sales_w" / hidden_file).write_text("x")
    for folder in ("bare", "_staging", "tmp_copy"):
        (tmp_path / folder).mkdir()
    Store(spark, str(tmp_path)).counts.create()
    size = sum(file.stat().st_size for file in files)
    assert_same_rows(
        file_inventory(FolderLake(spark, {"p": tmp_path}), "p", exclude=["tmp_*"]),
        [("p", "sales_w", 2, 2, size, 1001, 20), ("p", "bare", 0, 0, 0, None, 80)],
    )


def test_missing_project_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FolderLake(spark, {"p": tmp_path / "absent"}).table_names("p")


@pytest.fixture
def project(spark, database):
    """A catalog database with a partitioned table, an empty table and a view."""
    spark.sql(
        f"CREATE TABLE {database}.fees_d "
        "(fee DECIMAL(10,2), tags MAP<STRING,STRING>, `a, b` INT, day INT) USING parquet "
        "PARTITIONED BY (day) TBLPROPERTIES ('steward' = 'team:a')"
    )
    spark.sql(
        f"INSERT INTO {database}.fees_d VALUES (1.5, map(), 1, 1), (2.5, NULL, 2, 2)"
    )
    spark.sql(f"CREATE TABLE {database}.bare_q (n INT) USING parquet")
    spark.sql(f"CREATE VIEW {database}.seen AS SELECT fee, day FROM {database}.fees_d")
    return database


@pytest.mark.parametrize("tables_per_plan", [2, 32])
def test_describe_project_collects_metadata_from_catalog_listing(
    store, project, monkeypatch, tables_per_plan
):
    monkeypatch.setattr(scratch, "TABLES_PER_PLAN", tables_per_plan)
    metadata_df = describe_project(store, CatalogLake(store.spark), march(2), project)
    assert_same_rows(
        metadata_df.select(
            "table_name", "partitioned", "cols_cnt", "toal_num_files", "freq"
        ),
        [
            ("fees_d", "true", 4, 2, 10),
            ("bare_q", "false", 1, 0, 50),
            ("seen", "false", 2, None, 80),
        ],
    )


def test_list_catalog_filters_by_pattern_and_includes_properties(spark, project):
    listing_df = list_catalog(CatalogLake(spark), project, march(2), patterns=["fee*"])
    rows = listing.parse_properties(listing_df).collect()
    properties = {row.prop_key: row.prop_value for row in rows}
    assert {row.table_name for row in rows} == {"fees_d"}
    assert properties["property.steward"] == "team:a"
    assert properties["location"].endswith("/fees_d")
    assert int(properties["totalFileSize"]) == int(properties["minFileSize"]) + int(
        properties["maxFileSize"]
    )


def test_list_catalog_is_empty_when_no_table_matches(spark, database):
    assert list_catalog(CatalogLake(spark), database, march(2), ["nothing*"]).isEmpty()


EVOLVED_SCHEMA = schema(n=BIGINT, note=TEXT)

# Per layout: rows by file, then expected counts of rows, distinct rows, blank cells and columns.
LAYOUTS = {
    "plain subfolders": ({"b1/p": [(1,)], "b2/p": [(2,), (3,)]}, (3, 3, 0, 1)),
    "a late subfolder": ({"p": [(1,)], "late/p": [(2,), (2,)]}, (3, 2, 0, 1)),
    "an added column": ({"d=1/p": [(1,)], "d=2/p": [(2, "a"), (2, "b")]}, (3, 3, 1, 3)),
    "folders in partitions": ({"d=1/p": [(1,)], "d=2/late/p": [(1,)]}, (2, 2, 0, 2)),
    "partitions in folders": (
        {"p": [(1,)], "a/d=1/p": [(1,)], "b/d=1/p": [(1,)]},
        (3, 2, 1, 2),
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_reads_full_table_in_any_directory_layout(store, tmp_path, layout):
    rows_by_file, (*counts, n_columns) = LAYOUTS[layout]
    folder = tmp_path / "d=above the table"
    for file, rows in rows_by_file.items():
        write_table(
            folder / "t" / f"{file}.parquet",
            EVOLVED_SCHEMA if len(rows[0]) > 1 else NUMBER_SCHEMA,
            rows,
        )
    lake = FolderLake(store.spark, {"p": folder})
    assert_same_rows(
        profile_project(store, lake, march(2), "p"), [("p", "t", *counts, march(2))]
    )
    assert_same_rows(
        file_inventory(lake, "p").select("cols_cnt", "num_files"),
        [(n_columns, len(rows_by_file))],
    )


def test_read_input_parses_partition_values_at_any_depth(spark, tmp_path):
    id_only_schema = schema(clinic_id=BIGINT)
    write_table(
        tmp_path / "clinics/grade=2/district=a%2Fb c+d/late/p.parquet",
        id_only_schema,
        [(1,)],
    )
    write_table(
        tmp_path / "clinics/grade=__HIVE_DEFAULT_PARTITION__/p.parquet",
        id_only_schema,
        [(2,)],
    )
    write_table(
        tmp_path / "clinics/p.parquet", CLINICS_SCHEMA, [(3, "Central", "north", 1)]
    )
    assert_same_rows(
        read_input(spark, tmp_path, "clinics").select("clinic_id", "district", "grade"),
        [(1, "a/b c+d", 2), (2, None, None), (3, "north", 1)],
    )


def test_zero_byte_file_is_counted_but_adds_no_rows(spark, tmp_path):
    write_table(tmp_path / "t" / "full.parquet", NUMBER_SCHEMA, [(1,)])
    (tmp_path / "u").mkdir()
    for table in ("t", "u"):
        (tmp_path / table / "no bytes.parquet").touch()
        os.utime(tmp_path / table / "no bytes.parquet", (0, 4_000_000_000))
    lake = FolderLake(spark, {"p": tmp_path})
    inventory_df = file_inventory(lake, "p").select(
        "table_name", "num_files", "last_update_time"
    )
    assert_same_rows(inventory_df, [("t", 2, 4_000_000_000), ("u", 1, 4_000_000_000)])
    assert [lake.table("p", table).count() for table in ("t", "u")] == [1, 0]


def test_table_names_excludes_only_result_store_tables(spark, tmp_path, database):
    store = Store(spark, str(tmp_path), database)
    store.counts.create()
    store.replace("whole", spark.range(1))
    spark.range(1).write.saveAsTable(
        f"{database}.gauge_readings", path=f"{tmp_path}/gauge_readings"
    )
    for lake in (FolderLake(spark, {database: tmp_path}), CatalogLake(spark)):
        assert lake.table_names(database) == ["gauge_readings"]
