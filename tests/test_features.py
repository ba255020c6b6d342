"""Test feature engineering against MLlib, hand-computed values and exhaustive search."""

import math

import pytest
from pyspark.ml.feature import Bucketizer, MinMaxScaler, VectorAssembler
from pyspark.sql import functions as F
from pytest import approx

from lakegauge.operators import features, information
from lakegauge.operators.weights import fit_weights, compute_entropy_weights
from lakegauge.queries import features as runs
from tests.by_hand import entropy, is_finite, read_rows
from tests.compare import assert_same_rows
from tests.tables import create_df

MATRIX = [(0.1, 0.2, 0.9), (0.0, 0.8, 0.7), (0.4, 0.5, 1.0), (0.2, 0.1, 0.3)]


@pytest.fixture
def matrix(spark):
    return create_df(spark, "a double, b double, c double", MATRIX)


def test_binning_matches_mllib(matrix):
    splits = [-math.inf, 0.2, 0.5, math.inf]
    bucketed_df = Bucketizer(splits=splits, inputCol="b", outputCol="bucket").transform(
        matrix
    )
    binned_df = features.bin_features(bucketed_df, {"b": splits[1:-1]}, {"b": "bin"})
    assert "b" not in binned_df.columns
    assert [(row.bin, row.bucket) for row in binned_df.collect()] == [
        (1, 1),
        (2, 2),
        (2, 2),
        (0, 0),
    ]


def test_scaling_matches_mllib(matrix):
    columns = ["a", "b", "constant"]
    df = matrix.withColumn("constant", F.lit(3))
    df = VectorAssembler(inputCols=columns, outputCol="vector").transform(df)
    df = MinMaxScaler(inputCol="vector", outputCol="expected").fit(df).transform(df)
    for row in features.min_max_scale(df, columns, as_vector=True).collect():
        assert row.norm_features.toArray() == approx(row.expected.toArray())


def test_smoothing_keeps_rows_with_null_or_non_finite_values(spark):
    values = [1.0, 2.0, 6.0, 10.0, None, math.nan, math.inf]
    df = create_df(spark, "`x.y` double", [(value,) for value in values])
    outputs = {name: name for name in features.BIN_STATISTICS}
    smoothed_df = features.smooth_feature(df, "x.y", [10, 20], outputs)
    assert smoothed_df.columns == ["mean", "min", "max", "median"]
    assert_same_rows(
        smoothed_df, [(3.0, 1.0, 6.0, 2.0)] * 3 + [(10.0,) * 4] + [(None,) * 4] * 3
    )


def test_rejects_unknown_statistics_and_mismatched_lengths(matrix):
    with pytest.raises(ValueError, match="mode"):
        features.smooth_feature(matrix, "a", [1], {"usual": "mode"})
    with pytest.raises(ValueError, match="equally many"):
        features.add_weighted_sum(matrix, ["a", "b"], [1.0])


def test_entropy_weights_match_worked_example(matrix):
    result = compute_entropy_weights(matrix, ["a", "b", "c"]).first()
    assert result.entropies == approx([0.689392, 0.824699, 0.943560], abs=1e-6)
    assert result.weights == approx([0.572708, 0.323226, 0.104066], abs=1e-6)


def test_normalizing_by_another_column_sum_can_yield_negative_entropy(matrix):
    result = compute_entropy_weights(matrix, ["a", "b", "c"], shares_of="a").first()
    assert result.entropies == approx([0.689392, 0.522003, -0.338692], abs=1e-6)
    assert result.weights == approx([0.146011, 0.224697, 0.629292], abs=1e-6)


def test_weights_are_scale_invariant(matrix):
    rescaled_df = matrix.withColumn("b", F.col("b") * 1e6)
    assert fit_weights(rescaled_df, matrix.columns) == approx(
        fit_weights(matrix, matrix.columns)
    )


@pytest.mark.parametrize("rows", [[], MATRIX[:1], MATRIX[:1] * 1000])
def test_weights_are_uniform_for_empty_or_constant_input(spark, rows):
    df = create_df(spark, "a double, b double, c double", rows)
    assert fit_weights(df, df.columns) == approx([1 / 3] * 3)


def reference_splits(pairs, depth=1):
    """Recursively split (value, label) pairs, trying every cut to maximize information gain."""

    def split_at(cut):
        return [pair for pair in pairs if pair[0] < cut], [
            pair for pair in pairs if pair[0] >= cut
        ]

    def weighted_entropy(subset):
        return len(subset) * entropy([label for _, label in subset])

    cut_points = sorted({value for value, _ in pairs})[1:]
    parent_entropy = weighted_entropy(pairs)
    gains = {
        cut: (parent_entropy - sum(map(weighted_entropy, split_at(cut)))) / len(pairs)
        for cut in cut_points
    }
    best_gain = max(gains.values(), default=0)
    if best_gain < 1e-6:
        return []
    cut = min(cut for cut in cut_points if gains[cut] >= best_gain - 1e-12)
    child_splits = [
        s
        for subset in split_at(cut)
        if depth < 3
        for s in reference_splits(subset, depth + 1)
    ]
    return [(float(cut), depth, len(pairs), gains[cut]), *child_splits]


def test_entropy_cut_points_match_exhaustive_search(spark, data_dir):
    labelled_rows = [
        row for row in read_rows(data_dir, "checkups_d") if row["risk_class"]
    ]
    expected = []
    for column in runs.RISK_FACTORS:
        pairs = [
            (row[column], row["risk_class"])
            for row in labelled_rows
            if is_finite(row[column])
        ]
        expected += [(column, *split) for split in reference_splits(pairs)]
    assert_same_rows(runs.entropy_cut_points(spark, data_dir), expected)


def test_ties_use_smaller_cut_point_and_pure_ranges_are_not_split(spark):
    pairs = [(1, "a"), (2, "b"), (3, "b"), (4, "a")]
    cut_points_df = information.entropy_cut_points(
        create_df(spark, "x int, y string", pairs), ["x"], "y"
    )
    assert_same_rows(
        cut_points_df.select("cut_value", "depth", "row_cnt"),
        [(2.0, 1, 4), (4.0, 2, 3)],
    )


def test_cut_points_handle_high_cardinality_labels(spark):
    pairs = [(n * n % 41 // 3 + n // 700, f"class {n // 2}") for n in range(4000)]
    cut_points_df = information.entropy_cut_points(
        create_df(spark, "x int, y string", pairs), ["x"], "y"
    )
    assert_same_rows(cut_points_df.drop("feature_name"), reference_splits(pairs))
