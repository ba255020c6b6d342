"""Test running jobs through the CLI. All person records are synthetic."""

import json

import pytest

from lakegauge import cli
from lakegauge.plans import assets
from lakegauge.schemas import CATALOG_LINES_SCHEMA, PERSON_STAGING_SCHEMA
from tests.compare import assert_same_rows
from tests.tables import march, record, stop, write_table


@pytest.fixture
def run(store, tmp_path):
    """Return a CLI runner for a lake whose default project contains three staging records."""
    staging_rows = [record(1, "11"), record(2, "22", day=2), record(3, None, day=2)]
    write_table(
        tmp_path / "lake/default/person_staging/part.parquet",
        PERSON_STAGING_SCHEMA,
        staging_rows,
    )

    def run_command(*args):
        path_args = ["--results", store.root, "--lake", tmp_path / "lake"]
        return cli.main([str(arg) for arg in (*args, *path_args)])

    return run_command


@pytest.mark.parametrize(
    "words", [[], ["daily"], ["score", "2024-13-01"], ["report", "x", "y"]]
)
def test_invalid_arguments_exit_with_usage_message(run, capsys, words):
    with pytest.raises(SystemExit) as exc_info:
        run(*words)
    assert exc_info.value.code == 2
    assert "usage:" in capsys.readouterr().err


def test_harvest_supports_both_parsing_modes_and_all_projects(store, run, tmp_path):
    block = ["tableName:person_staging", "columns:{ decimal(10,2) fee}"]
    lines = [
        (project, march(2), *line)
        for project in ("default", "b")
        for line in enumerate(block)
    ]
    listings_path = tmp_path / "lines.parquet"
    write_table(listings_path, CATALOG_LINES_SCHEMA, lines)
    assert run("harvest", "2024-03-02", "--listings", listings_path, "--compat") == 0
    assert_same_rows(store.metadata.read().select("cols_cnt"), [(2,)])
    assert run("profile", "2024-03-02") == 0
    assert run("projects", listings_path, "2024-03-02") == 0
    assert_same_rows(store.metadata.read().select("cols_cnt"), [(1,), (1,)])
    assert_same_rows(store.values.read().select("project_name"), [("default",)])


def test_pipeline_failure_is_logged_and_returns_nonzero_exit_code(
    run, monkeypatch, caplog
):
    monkeypatch.setattr(assets, "profile_project", stop)
    assert run("daily", "2024-03-02") == 1
    assert "stage profile failed for project default on 2024-03-02" in caplog.text


def test_identity_commands_write_expected_tables(store, run):
    assert run("replay-identities", "2024-03-01", "2024-03-01") == 0
    assert run("merge-identities", "2024-03-02") == 0
    assert run("repair-identities", "2024-03-03") == 0
    assert run("stamp-records") == 0
    assert store.master().dates() == [march(1), march(2), march(3)]
    prior_ids_df = store.read("default_stamped_records").select(
        "record_id", "prior_oneid"
    )
    assert_same_rows(prior_ids_df, [(1, "0"), (2, "1"), (3, None)])
    assert run("resolve-identities", "2024-03-04") == 0
    assert store.read("default_record_people").count() == 3


def test_report_is_stored_under_its_name(store, run, odd_dir):
    assert run("report", "bin_index", odd_dir) == 0
    assert not store.read("report_bin_index").isEmpty()


def test_streaming_commands_process_project_tables(store, run):
    assert run("follow-people") == 0
    assert run("follow-intake") == 0
    assert run("follow-profile", "person_staging") == 0
    assert_same_rows(
        store.read("default_live_people").select("jmsfzh"), [("11",), ("22",)]
    )
    assert_same_rows(
        store.read("default_hourly_intake").select("keyless_cnt", "new_cnt"), [(1, 2)]
    )
    profile_df = store.read("default_person_staging_live_profile")
    assert_same_rows(
        profile_df.select("statis_date", "row_cnt"), [(march(1), 1), (march(2), 2)]
    )


def test_streaming_commands_process_daily_job_outputs(store, run):
    for stage in ("harvest", "profile"):
        assert run(stage, "2024-03-02") == 0
    assert run("follow-scores", store.counts.path, store.metadata.path) == 0
    assert run("follow-stability", store.counts.path) == 0
    assert run("follow-catalog", store.metadata.path) == 0
    assert_same_rows(store.read("live_scores").select("uniq_score"), [(1.0,)])
    assert_same_rows(store.read("live_stability").select("latest_rows"), [(3,)])
    catalog_df = store.read("current_catalog").select("last_seen", "toal_num_files")
    assert_same_rows(catalog_df, [(march(2), 1)])
