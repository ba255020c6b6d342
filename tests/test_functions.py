"""Test column expressions against hand-computed values. All identifiers are synthetic."""

import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from lakegauge.functions import (
    cells,
    dates,
    entropy,
    features,
    identifiers,
    listing,
    scores,
)
from tests.tables import evaluate_expression

NAN, INF = math.nan, math.inf


@pytest.fixture
def x(spark):
    return F.col("x")


def test_parse_unsigned_int_rejects_non_digits_and_overflow(spark, x):
    texts = [
        "007",
        "9" * 18,
        "9" * 19,
        "-1",
        "+1",
        "1.2E7",
        " 5",
        "5\n",
        "５",
        "",
        None,
    ]
    numbers = evaluate_expression(spark, cells.parse_unsigned_int(x), "string", texts)
    assert numbers == [7, 10**18 - 1, *[None] * 9]


def test_date_parsing_is_strict_and_round_trips(spark, x):
    valid = ["2020-07-02", "2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-3-1",
        "2024-03-01 ",
        "2024-03-01T00:00",
        "",
        None,
    ]
    round_trip = dates.format_date(dates.parse_date(x))
    assert evaluate_expression(
        spark, round_trip, "string", valid + invalid
    ) == valid + [None] * len(invalid)


def test_hour_start_preserves_hour_in_session_timezone_dst_gap(spark, x):
    timestamp = datetime(2023, 3, 12, 2, 30)
    hours = evaluate_expression(
        spark, dates.hour_start(x), "timestamp_ntz", [timestamp, None]
    )
    assert hours == [datetime(2023, 3, 12, 2), None]


@pytest.mark.parametrize("day", [None, "", "yesterday"])
def test_parse_run_date_rejects_missing_or_invalid_date(day):
    with pytest.raises(ValueError):
        dates.parse_run_date(day)


def test_observed_frequency_boundaries(spark, x):
    ages = [0.0, 1.0, 1.001, 7.0, 7.001, 30.999, 31.0, 90.999, 91.0, None]
    codes = evaluate_expression(spark, scores.observed_frequency(x), "double", ages)
    assert codes == [10, 10, 20, 20, 30, 30, 50, 50, 80, 80]


def test_declared_frequency_requires_exact_suffix(spark, x):
    names = ["a_d", "_w", "a_m", "a_q", "a_D", "a_d ", "ad", ""]
    codes = evaluate_expression(spark, scores.declared_frequency(x), "string", names)
    assert codes == [10, 20, 30, 50, 80, 80, 80, 80]


def test_blank_ratio_avoids_overflow_and_division_by_zero(spark, x):
    ratio = scores.blank_ratio(F.lit(2**62), x, F.lit(4))
    assert evaluate_expression(spark, ratio, "bigint", [2**62, 0, None]) == [
        0.25,
        None,
        None,
    ]


def test_stability_score_decreases_as_counts_vary(spark, x):
    stability = evaluate_expression(
        spark, scores.stability_score(x, F.lit(10.0)), "double", [0.0, 10.0, 1e9, None]
    )
    assert stability == approx([1, 2 / (1 + math.e), 0, 0])


def test_entropy_of_class_counts(spark, x):
    counts = [[5, 5], [1, 1, 2, 0], [7, 0], [0, 0], [], None]
    bits = evaluate_expression(
        spark, entropy.entropy_of_counts(x), "array<bigint>", counts
    )
    assert bits == approx([1, 1.5, 0, 0, 0, None])


def test_entropy_weights_are_equal_when_no_feature_is_informative(spark, x):
    entropies = [[0.5, 0.75, 1.0], [1.0, 1 - 1e-12]]
    unequal, equal = evaluate_expression(
        spark, entropy.entropy_weights(x), "array<double>", entropies
    )
    assert unequal == approx([2 / 3, 1 / 3, 0])
    assert equal == [0.5, 0.5]


def test_bin_number_assigns_cut_point_to_upper_bin(spark, x):
    values = [-INF, 0.9, 1.0, 1.9, 2.0, INF, NAN, None]
    bins = evaluate_expression(spark, features.bin_number(x, [1, 2]), "double", values)
    assert bins == [0, 0, 1, 1, 2, 2, None, None]


@pytest.mark.parametrize("cuts", [[], [1, 1], [2, 1], [NAN]])
def test_bin_number_rejects_invalid_cut_points(x, cuts):
    with pytest.raises(ValueError, match="cut point"):
        features.bin_number(x, cuts)


def test_weighted_total_and_terms(spark, x):
    weights = F.lit([0.5, 2.0])
    arrays = [[2.0, 3.0], [2.0, 3.0, 4.0]]
    totals = evaluate_expression(
        spark, features.weighted_total(x, weights), "array<double>", arrays
    )
    sums = evaluate_expression(
        spark, features.weighted_terms(x, weights, compat=True), "array<double>", arrays
    )
    assert totals == [7.0, None]
    assert sums == [[2.5, 5.0], [2.5, 5.0]]


def test_classify_national_id(spark, x):
    digits = "01234567890123456"
    expected = {
        f"{digits}X": "valid",
        f" {digits}x ": "repaired",
        f"{digits}7\n": "malformed",
        f"{digits}７": "malformed",
        "N/A": "malformed",
        " 000": "placeholder",
        " ": "missing",
        None: "missing",
    }
    actual = evaluate_expression(
        spark, identifiers.classify_national_id(x), "string", list(expected)
    )
    assert actual == list(expected.values())


def test_listing_line_splits_on_first_colon(spark, x):
    lines = ["location:hdfs://a:1/b", "owner:", ":", "owner", "owner:bo::"]
    parts = F.array(
        listing.parse_line_key(x),
        listing.parse_line_value(x),
        listing.parse_line_value(x, compat=True),
    )
    assert evaluate_expression(spark, parts, "string", lines) == [
        ["location", "hdfs://a:1/b", ""],
        ["owner", "", ""],
        ["", "", ""],
        [None, None, None],
        ["owner", "bo::", "bo"],
    ]


def reference_entries(column_list):
    entries, depth = [""], 0
    for char in column_list:
        depth += (char in "(<") - (char in ")>")
        if char == "," and depth == 0:
            entries.append("")
        else:
            entries[-1] += char
    return [entry.strip(" ") for entry in entries if entry.strip(" ")]


NESTED_TEXT_STRATEGY = st.recursive(
    st.text("a é\n,{}", max_size=5),
    lambda inner: st.builds(
        str.format, st.sampled_from(["{}({})", "<{}>{}"]), inner, inner
    ),
    max_leaves=12,
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(NESTED_TEXT_STRATEGY, min_size=20, max_size=20))
def test_column_lists_split_on_top_level_commas(session, column_lists):
    very_deep = "i32 a, " + "map<string," * 40 + "i32" + ">" * 40 + " b, i32 c"
    very_wide = ", ".join(f"decimal(10,2) c{n}" for n in range(5000))
    column_lists = [*column_lists, very_deep, very_wide, "i32 a, decimal(10,2 b, i32 c"]
    texts = [f"struct columns {{{column_list}}}" for column_list in column_lists]
    entries = evaluate_expression(
        session, listing.split_column_entries(F.col("x")), "string", texts
    )
    assert entries == [reference_entries(column_list) for column_list in column_lists]


def test_column_list_requires_both_braces(spark, x):
    texts = ["struct columns { i32 a, i32", "i32 a}", "", None, "struct columns { }"]
    assert evaluate_expression(
        spark, listing.split_column_entries(x), "string", texts
    ) == [*[None] * 4, []]
