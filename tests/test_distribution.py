"""Test salted joins, range-partitioned windows and graph algorithms against reference results."""

from itertools import accumulate, groupby, pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from lakegauge.operators.graphs import connected_components, follow_links
from lakegauge.operators.joins import (
    PART_COLUMN,
    SALT_COLUMN,
    lookup_join,
    many_to_many_join,
    estimate_salt_counts,
)
from lakegauge.operators.ordering import (
    compute_exact_medians,
    lag_ignore_nulls,
    number_rows,
    add_running_totals,
    run_length_encode,
)
from tests.by_hand import find_connected_components
from tests.compare import assert_same_rows, get_query_plan
from tests.tables import create_df, settings

pytestmark = pytest.mark.usefixtures("large_plans")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [1] * 300 + [None] * 200 + [-1] * 100 + list(range(400))
    df = create_df(spark, "key int", [(key,) for key in keys]).repartition(5)
    lookup_df = create_df(
        spark, "key int, found int", [(1, 7), (1, 8), (2, 9), (None, 0), (999, 0)]
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert SALT_COLUMN in get_query_plan(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_join_with_hot_keys_on_both_sides_matches_unsalted_join(spark):
    def create_keyed_df(id_column, keys):
        return create_df(
            spark, f"{id_column} int, key int", list(enumerate(keys))
        ).repartition(3)

    left_df = create_keyed_df(
        "row", [1] * 40 + [2] * 200 + [3] + [None] * 50 + list(range(10, 300))
    )
    right_df = create_keyed_df(
        "partner", [1] * 30 + [2] + [3, 4, None] * 100 + list(range(200, 500))
    )
    joined_df = many_to_many_join(left_df, right_df, "key")
    assert PART_COLUMN in get_query_plan(joined_df)
    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))


@pytest.mark.parametrize(
    ("reducers", "expected"), [(8, [16, 1, 1]), (5000, [8192, 128, 1])]
)
def test_salt_counts_scale_with_key_frequency_and_shuffle_partitions(
    spark, reducers, expected
):
    skew_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 300 = 1 THEN 1 ELSE id END AS id"
    with settings(spark, {"spark.sql.shuffle.partitions": str(reducers)}):
        salt_counts = estimate_salt_counts(
            spark.range(90_000).selectExpr(skew_expr), F.col("id")
        )
        assert estimate_salt_counts(spark.range(90_000), F.col("id")) is None
    assert [
        count for (count,) in spark.range(3).select(salt_counts).collect()
    ] == expected


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("size", [0, 3, 500])
def test_rows_are_numbered_in_order_without_gaps(spark, size):
    keys = [str(key) for key in Random(size).sample(range(10_000), size)]
    numbered_df = number_rows(
        create_df(spark, "key string", [(key,) for key in keys]), ["key"], "number"
    )
    assert_same_rows(
        numbered_df, [(key, number) for number, key in enumerate(sorted(keys))]
    )


def test_running_totals_accumulate_across_partitions(spark):
    amounts = {"hot": [n % 7 for n in range(300)], "a": [5], "z": [1, 0, 2]}
    rows = [
        (group, n, amount)
        for group in amounts
        for n, amount in enumerate(amounts[group])
    ]
    df = create_df(spark, "name string, n int, amount int", rows[::-1])
    totals_df = add_running_totals(df, ["name"], ["n"], ["amount"])
    expected = [
        (group, n, running_total, sum(amounts[group]))
        for group in amounts
        for n, running_total in enumerate(accumulate(amounts[group]))
    ]
    assert_same_rows(
        totals_df.select("name", "n", "amount_so_far", "amount_total"), expected
    )


def test_lag_propagates_last_value_across_all_null_partitions(spark):
    rows = [("hot", n, {3: "a", 290: "b"}.get(n)) for n in range(300)] + [
        ("next", 0, "c")
    ]
    df = create_df(spark, "name string, n int, value string", rows)
    expected = [
        ("hot", n, None if n <= 3 else "a" if n <= 290 else "b") for n in range(300)
    ]
    assert_same_rows(
        lag_ignore_nulls(df, ["name"], "n", "value"), [*expected, ("next", 0, None)]
    )


def test_medians_are_exact(spark):
    rng = Random(1)
    groups = {
        size: [float(rng.randrange(50)) for _ in range(size)] for size in (1, 2, 7, 400)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    medians_df = compute_exact_medians(
        create_df(spark, "size int, value double", rows), ["size"], "value"
    )
    assert_same_rows(
        medians_df, [(size, median(values)) for size, values in groups.items()]
    )


def reference_runs(name, values):
    runs = [
        (value, [n for n, _ in run])
        for value, run in groupby(enumerate(values), _second)
    ]
    previous_values = [None, *(value for value, _ in runs)]
    end_indices = [*(indices[0] for _, indices in runs[1:]), None]
    return [
        (
            name,
            n + 1,
            value,
            previous_values[n],
            indices[0],
            end_indices[n],
            len(indices),
        )
        for n, (value, indices) in enumerate(runs)
    ]


def _second(pair):
    return pair[1]


@pytest.mark.parametrize("longest", [1, 12, 150, 1000])
def test_run_length_encode_merges_runs_across_partitions(spark, longest):
    rng = Random(longest)

    def generate_values(size):
        runs = ([rng.choice("abc")] * rng.randint(1, longest) for _ in range(size))
        return [value for run in runs for value in run][:size]

    groups = {
        "a": generate_values(3),
        "hot": generate_values(400),
        "m": generate_values(1),
        "warm": generate_values(150),
    }
    rows = [(name, n, value) for name in groups for n, value in enumerate(groups[name])]
    df = create_df(
        spark, "name string, n int, value string", rng.sample(rows, len(rows))
    )
    expected = [run for name in groups for run in reference_runs(name, groups[name])]
    assert_same_rows(run_length_encode(df, "name", ["n"], "value"), expected)


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = list(pairwise(range(60)))
    star = [(100, leaf) for leaf in range(101, 200)]
    edges = [*chain, *star, (300, 301), (301, 302), (302, 300), (301, 300), (400, 400)]
    components = {}
    for node, component in connected_components(
        create_df(spark, "src int, dst int", edges)
    ).collect():
        components.setdefault(component, set()).add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )


def test_follow_links_resolves_terminal_nodes_and_detects_cycles(spark):
    chain = list(pairwise(range(38)))
    cycle = [(100, 101), (101, 102), (102, 100), (103, 100), (104, 103), (200, 200)]
    resolved_df = follow_links(
        create_df(spark, "node int, successor int", chain + cycle)
    )
    expected_chain = [(node, successor, 37, 37 - node) for node, successor in chain]
    assert_same_rows(
        resolved_df, expected_chain + [(*edge, None, None) for edge in cycle]
    )
