"""Test that hot keys are spread across tasks and that scans read only the required data."""

import pytest

from lakegauge.queries import discover_queries
from lakegauge.sources import files
from lakegauge.sources.scratch import get_scratch_root
from tests.compare import get_query_plan
from tests.event_log import measured
from tests.skewed_warehouse import NUM_ROWS, write_skewed_warehouse
from tests.tables import settings

QUERIES = discover_queries()

# Together, these queries cover each type of hot key in each type of skew-prone operation.
HOT_KEY_QUERIES = [
    "catalog_property_rows",
    "idle_tables",
    "table_profile",
    "duplicate_rows",
    "stability_by_period",
    "asset_value_by_project",
    "top_assets",
    "value_rank_moves",
    "identity_merge",
    "identity_merge_by_record",
    "identity_master_repair",
    "identity_phone_history",
    "identity_keyless_match",
    "identity_near_duplicates",
    "identity_clusters",
    "phone_chains",
    "oneid_tagging",
    "identity_resolution_run",
    "person_overview",
    "column_links",
    "bin_smooth_median",
    "stream_identity_upsert",
    "stream_identity_intake",
]

# With these settings, a few thousand rows are enough to make a partition oversized.
SHUFFLE_PARTITIONS = 16
SMALL_PARTITION_CONFIG = {
    "spark.sql.shuffle.partitions": str(SHUFFLE_PARTITIONS),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("skewed")
    write_skewed_warehouse(warehouse_dir)
    return str(warehouse_dir)


@pytest.mark.usefixtures("large_plans")
@pytest.mark.parametrize("name", HOT_KEY_QUERIES)
def test_no_task_reads_all_rows_of_a_hot_key(spark, skewed_dir, event_log_dir, name):
    with settings(spark, SMALL_PARTITION_CONFIG), measured(
        spark, event_log_dir
    ) as metrics:
        QUERIES[name](spark, skewed_dir).write.format("noop").mode("overwrite").save()
    assert any(map(sum, metrics.stages.values()))
    for rows_per_task in metrics.stages.values():
        # If a stage multiplies rows, even evenly sized partitions can exceed a hot key's row count.
        assert max(rows_per_task) < max(
            NUM_ROWS / 4, 1.25 * sum(rows_per_task) / SHUFFLE_PARTITIONS
        )


def test_scan_pushes_down_date_filters_and_prunes_columns(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_query_plan(QUERIES["quality_ratios"](spark, sample_dir))
    assert plan.count("GreaterThanOrEqual(statis_date,2024-02-29)") == 2
    assert plan.count("LessThanOrEqual(statis_date,2024-02-29)") == 2
    assert "owner" not in plan


@pytest.mark.parametrize("name", ["bin_index", "bin_smooth_mean", "min_max_scale"])
def test_feature_transforms_do_not_shuffle(spark, sample_dir, name):
    plan = get_query_plan(QUERIES[name](spark, sample_dir))
    assert "Exchange" not in plan
    assert "note" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "identity_clusters",
        "identity_near_duplicates",
        "identity_merge_by_record",
        "entropy_cut_points",
    ],
)
def test_query_leaves_only_its_result_in_scratch(spark, odd_dir, name):
    entries_before = files.children(spark, get_scratch_root(spark))
    QUERIES[name](spark, odd_dir)
    assert (
        len(files.children(spark, get_scratch_root(spark))) == len(entries_before) + 1
    )
