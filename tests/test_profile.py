"""Test table profiling with arbitrary names and data types."""

import pytest
from pyspark.sql import functions as F
from lakegauge.operators.profile import (
    column_blanks,
    count_duplicates,
    profile_each_table,
    profile,
)
from lakegauge.operators.sketches import estimate_cardinalities, estimate_profile
from tests.compare import assert_same_rows
from tests.tables import create_df

# (SQL array of values, distinct count, blank count). The invalid UTF-8 strings are synthetic.
PROFILE_CASES = [
    ("array('', ' ', NULL, NULL, 'a', 'A')", 5, 3),
    ("array(0D, -0D, double('nan'), -double('nan'), NULL)", 3, 1),
    ("array(repeat('a', 999), repeat('a', 999), repeat('a', 998) || 'b')", 2, 0),
    ("array(repeat('a', 999), sha2(repeat('a', 999), 256))", 2, 0),
    ("array('a' COLLATE UTF8_LCASE, 'A', 'a', '')", 3, 1),
    ("array(string(X'FE'), string(X'FF'), string(X'FF'))", 2, 0),
    (
        "array(array(), array(NULL), array(1, NULL), array(NULL, 1), array(1), NULL)",
        6,
        1,
    ),
    (
        "array(array(array(0F), array()), array(array(-0F), array()), array(array(0F)))",
        2,
        0,
    ),
    ("array(named_struct('it\\'s.', 1), named_struct('it\\'s.', NULL), NULL)", 3, 1),
    (
        "array(map(1, 'a', 2, 'b'), map(2, 'b', 1, 'a'), map(1, 'b', 2, 'a'), map())",
        3,
        0,
    ),
    ("array(array(map(1, array(0D))), array(map(1, array(-0D))), array(NULL))", 2, 0),
    (
        """array(parse_json('{"a":1,"b":2}'), parse_json('{"b":2,"a":1}'), parse_json('1'))""",
        2,
        0,
    ),
    (
        "array(array_repeat(0D, 99), array_repeat(-0D, 99), array_repeat(1E-300, 99), NULL)",
        3,
        1,
    ),
    ("array(X'', X'00', X'00', NULL)", 3, 1),
    (
        "array(unhex(repeat('FE', 999)), unhex(repeat('FE', 999)), unhex(repeat('FF', 999)))",
        2,
        0,
    ),
    (
        "array(DATE '0001-01-01', DATE '0000-01-01', DATE '1582-10-10', DATE '1582-10-15')",
        4,
        0,
    ),
    ("array(TIMESTAMP_NTZ '0001-01-01', TIMESTAMP_NTZ '0000-01-01')", 2, 0),
    ("array(timestamp_micros(1), timestamp_micros(2), timestamp_micros(2))", 2, 0),
]


def test_rows_with_same_value_in_different_columns_are_distinct(spark):
    df = create_df(
        spark, "a string, b string", [("x", None), (None, "x"), ("x", ""), ("", "x")]
    )
    assert_same_rows(profile(df), [(4, 4, 4)])
    assert_same_rows(estimate_profile(df), [(4, 4, 4, 1.0)])


def test_nan_is_blank_only_when_count_nan_is_enabled(spark):
    df = spark.sql("SELECT float('nan') AS a, double('inf') AS b, 'NaN' AS c")
    assert_same_rows(profile(df), [(1, 1, 0)])
    assert_same_rows(profile(df, count_nan=True), [(1, 1, 1)])


def test_tables_without_rows_or_columns_have_zero_counts(spark):
    tables = {
        "no_rows": create_df(spark, "a string", []),
        "no_columns": spark.range(0).select(),
    }
    assert_same_rows(
        profile_each_table(tables, profile), [(name, 0, 0, 0) for name in tables]
    )
    assert_same_rows(
        profile_each_table(tables, estimate_profile),
        [(n, 0, 0, 0, 0.0) for n in tables],
    )
    assert_same_rows(
        profile_each_table(tables, column_blanks), [("no_rows", "a", 0, 0, 0, 0, 0.0)]
    )
    assert_same_rows(
        profile_each_table(tables, estimate_cardinalities), [("no_rows", "a", 0, 0)]
    )


def test_profiles_very_wide_table(spark):
    df = spark.range(3).selectExpr(*(f"nullif(id % 2, 1) AS c{n}" for n in range(1200)))
    assert_same_rows(profile(df), [(3, 2, 1200)])


def test_counts_duplicate_rows_and_conflicting_ids(spark):
    df = create_df(
        spark, "id int, name string", [(1, "a"), (1, "a"), (1, None), (2, "")]
    )
    counts_df = count_duplicates(df, "id")
    assert_same_rows(counts_df, [(1, "a", 2, 2), (1, None, 1, 2), (2, "", 1, 1)])
    deduplicated_counts_df = count_duplicates(counts_df.select(df.columns), "id")
    assert_same_rows(deduplicated_counts_df, counts_df.withColumn("copies", F.lit(1)))
