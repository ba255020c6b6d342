"""Test that approximate aggregates are within tolerance of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean

from pytest import approx

from lakegauge.queries import features, profile, quality
from lakegauge.queries.warehouse import PROJECT_TABLES
from lakegauge.schemas import SCORE_COLUMNS, TABLE_DAY
from tests.by_hand import is_finite, read_rows

TABLES = PROJECT_TABLES["default"]


def spelled(cell):
    """Return a canonical string for comparison, treating all NaNs as equal and -0.0 as 0.0."""
    return repr(cell + 0.0 if isinstance(cell, float) else cell)


def assert_near_rank(estimate, sorted_values, percentile):
    assert estimate in sorted_values
    assert 100 * bisect_left(sorted_values, estimate) <= (percentile + 1) * len(
        sorted_values
    )
    assert 100 * bisect_right(sorted_values, estimate) >= (percentile - 1) * len(
        sorted_values
    )


def test_approx_distinct_row_counts(spark, data_dir):
    estimates = profile.table_profile_approx(spark, data_dir).collect()
    assert sorted(result.table_name for result in estimates) == sorted(TABLES)
    for result in estimates:
        rows = [row.values() for row in read_rows(data_dir, result.table_name)]
        distinct_count = len({tuple(map(spelled, row)) for row in rows})
        assert result.row_cnt == len(rows) >= result.distinct_est
        assert result.null_cnt == sum(
            cell in (None, "") for row in rows for cell in row
        )
        assert result.distinct_est == approx(distinct_count, rel=0.03, abs=2)
        assert result.uniq_est == approx(result.distinct_est / len(rows))


def test_approx_column_cardinality(spark, data_dir):
    non_empty_values = {
        (table, column): [
            spelled(row[column]) for row in rows if row[column] not in (None, "")
        ]
        for table, rows in ((table, read_rows(data_dir, table)) for table in TABLES)
        for column in rows[0]
    }
    estimates = profile.column_cardinality_approx(spark, data_dir).collect()
    assert sorted(result[:2] for result in estimates) == sorted(non_empty_values)
    for table, column, filled_cnt, distinct_est in estimates:
        assert filled_cnt == len(non_empty_values[table, column]) >= distinct_est
        assert distinct_est == approx(
            len(set(non_empty_values[table, column])), rel=0.05, abs=2
        )
        assert (distinct_est == 0) == (filled_cnt == 0)


def test_approx_daily_and_cumulative_distinct_people(spark, data_dir):
    keys = defaultdict(list)
    for row in read_rows(data_dir, "person_staging"):
        if row["jmsfzh"]:
            keys[row["source_system"], row["statis_date"]].append(row["jmsfzh"])
    estimates = profile.people_reach_approx(spark, data_dir).collect()
    assert sorted(result[:2] for result in estimates) == sorted(keys)
    for source, day, row_cnt, *estimated_counts in estimates:
        cumulative_keys = [
            (feed, key)
            for feed, load_date in keys
            if load_date <= day
            for key in keys[feed, load_date]
        ]
        key_sets = [
            set(keys[source, day]),
            {key for feed, key in cumulative_keys if feed == source},
            {key for _, key in cumulative_keys},
        ]
        assert row_cnt == len(keys[source, day])
        assert estimated_counts == approx(
            [len(key_set) for key_set in key_sets], rel=0.05, abs=2
        )


def test_approx_frequent_identifiers(spark, data_dir):
    staging_rows = read_rows(data_dir, "person_staging")
    estimates = profile.frequent_identifiers_approx(spark, data_dir).collect()
    for column in profile.IDENTIFIER_COLUMNS:
        value_counts = Counter(
            row[column] for row in staging_rows if row[column] is not None
        )
        non_null_count = value_counts.total()
        frequent_items = {
            row.frequent_value: row for row in estimates if row.column_name == column
        }
        assert {
            value
            for value, count in value_counts.items()
            if 100 * count >= non_null_count
        } <= set(frequent_items)
        for value, row in frequent_items.items():
            assert 200 * value_counts[value] >= non_null_count == row.cell_cnt
            assert row.count_est == approx(
                value_counts[value], abs=non_null_count / 200
            )


def test_approx_score_quantiles(spark, data_dir):
    scores_by_key = {
        tuple(map(row.get, TABLE_DAY)): row
        for row in read_rows(data_dir, "table_scores")
    }
    values = defaultdict(list)
    for row in scores_by_key.values():
        for column in SCORE_COLUMNS:
            if is_finite(row[column]):
                values[row["statis_date"], column].append(row[column])
    estimates = quality.score_quantiles_approx(spark, data_dir).collect()
    assert Counter(result[:2] for result in estimates) == dict.fromkeys(values, 5)
    for day, column, percentile, value_cnt, estimate in estimates:
        assert value_cnt == len(values[day, column])
        assert_near_rank(estimate, sorted(values[day, column]), percentile)


def test_approx_quantile_bins(spark, data_dir):
    checkups = read_rows(data_dir, "checkups_d")
    estimates = (
        features.quantile_bins_approx(spark, data_dir).orderBy("bin_no").collect()
    )
    for column in features.MEASUREMENTS:
        values = sorted(row[column] for row in checkups if is_finite(row[column]))
        bins = [row for row in estimates if row.feature_name == column]
        cut_points = [row.lower_cut for row in bins[1:]]
        assert [row[1:4] for row in bins] == list(
            zip(range(10), [None, *cut_points], [*cut_points, None])
        )
        for decile, cut_point in enumerate(cut_points, 1):
            assert_near_rank(cut_point, values, 10 * decile)
        for row in bins:
            bin_values = [
                value
                for value in values
                if bisect_right(cut_points, value) == row.bin_no
            ]
            assert row.row_cnt == len(bin_values)
            assert row.bin_mean == (approx(fmean(bin_values)) if bin_values else None)
