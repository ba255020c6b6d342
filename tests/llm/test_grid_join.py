"""Tests that the grid join links the same vectors as a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from lakegauge.llm import queries
from lakegauge.llm.grid_join import find_nearby_intervals, near_duplicate_vectors
from lakegauge.queries import get_reference_sql
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import get_component_ids, with_conflicting_columns
from tests.tables import create_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_rows():
    """Build random vectors, a dense cluster, duplicates and a chain on a circle, with two labels."""
    rng = np.random.default_rng(1)
    angles = np.arange(0, 6, 0.19)[:, None]
    chain = np.hstack([np.cos(angles), np.sin(angles), np.zeros((len(angles), 3))])
    cluster = rng.normal(1, 0.1, (400, 5))
    vectors = np.vstack(
        [rng.normal(size=(700, 5)), cluster, cluster[[0] * 30], 3 * chain]
    )
    ids = rng.permutation(len(vectors)).tolist()
    return [(ids[n], vector, int(n < 100)) for n, vector in enumerate(vectors.tolist())]


@pytest.mark.parametrize("block_rows", [20, 16_384])
def test_degrees_and_components_match_brute_force(spark, block_rows):
    rows = make_clustered_rows()
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = get_component_ids(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = (adjacency.sum(1) - 1).tolist()
    expected = [
        (n, degree, component_ids[n], component_ids[n] == n)
        for n, degree in zip(ids.tolist(), degrees)
    ]
    assert_same_rows(
        near_duplicate_vectors(
            create_df(spark, VECTORS_SCHEMA, rows), block_rows=block_rows
        ),
        expected,
    )


def test_prunes_distant_intervals():
    points = np.random.default_rng(0).uniform(size=(40_000, 2))
    points = points[np.lexsort((points // 0.05).T[::-1])]
    indices = range(len(points))
    pairs = find_nearby_intervals(points, indices, indices, 0.05)
    assert (
        sum(len(indices[left]) * len(indices[right]) for left, right in pairs)
        < len(points) ** 2 / 20
    )


@pytest.mark.usefixtures("large_plans")
def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    expected_isolated = [(row[0], 0, row[0], True) for row in rows]
    rows += [(30, [1e300, 1e300], 1), (31, [1e-300, 1e-300], 1), (None, [2.0, 2.0], 1)]
    rows += [(40, [5.0], 2), (40, [5.0], 2), (None, None, None)]
    expected_linked = [(30, 2, 30, True), (31, 2, 30, False), (None, 2, 30, False)]
    expected_duplicate_ids = [
        (40, 1, 40, True),
        (40, 1, 40, True),
        (None, 0, None, False),
    ]
    vectors = with_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, rows), "node group copies kept n"
    )
    assert_same_rows(
        near_duplicate_vectors(vectors),
        expected_isolated + expected_linked + expected_duplicate_ids,
    )


def test_embedding_duplicates_query_matches_reference_sql(spark, tmp_path):
    vectors = create_df(
        spark, VECTORS_SCHEMA.replace("double", "float"), make_clustered_rows()[600:]
    )
    vectors.write.parquet(str(tmp_path / "embeddings.parquet"))
    query = queries.embedding_duplicates
    assert_matches_sql(query(spark, str(tmp_path)), get_reference_sql(query), tmp_path)
